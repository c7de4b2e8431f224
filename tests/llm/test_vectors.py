"""Operators on embedding vectors against plain NumPy versions, on small odd rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from farpoint.llm import clusters, jobs, vector_codes
from farpoint.llm.vectors import squared_distances, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, codes string, size long"


def made_up(n: int, dimensions: int, seed: int = 1) -> list[tuple]:
    """Made-up vectors in loose clouds, with repeats, ties and rows to be left out."""
    rng = np.random.default_rng(seed)
    clouds = rng.normal(size=(5, dimensions))
    rows = [(k, (clouds[k % 5] + rng.normal(scale=0.3, size=dimensions)).astype(np.float32).tolist(), k % 3 or None) for k in range(n)]
    rows += [(n + k, rows[k % 7][1], None) for k in range(30)]
    rows += [(2 * n + k, [float(k % 2)] * dimensions, 9) for k in range(6)]
    bad = [None, [], [1.0], [None] * dimensions, [math.nan] * dimensions, [0.0] * (dimensions - 1) + [-math.inf]]
    return [(*row, 7, "x", 7) for row in rows + [(3 * n + k, vector, 1) for k, vector in enumerate(bad)]]


def kept(rows: list[tuple], dimensions: int) -> dict[int, list[int]]:
    whole = [(r[0], r[1]) for r in rows if r[1] and len(r[1]) == dimensions and all(x is not None and math.isfinite(x) for x in r[1])]
    return {k: [math.floor(1024 * x) for x in vector] for k, vector in whole}


def lloyd(vectors: list[list[int]], centres: list[list[int]], rounds: int) -> tuple[list[int], list[int], list[list[int]]]:
    """Plain k-means in whole numbers: clusters, squared distances, centres."""
    data, centres = np.array(vectors), [list(c) for c in centres]
    for left in range(rounds, -1, -1):
        distances = np.stack([((data - np.array(c)) ** 2).sum(axis=1) for c in centres], axis=1).tolist()
        found = [row.index(min(row)) for row in distances]
        for k in range(len(centres)) if left else ():
            members = [x for x, c in zip(vectors, found) if c == k]
            if members:
                centres[k] = [sum(column) // len(members) for column in zip(*members)]
    return found, [min(row) for row in distances], centres


@pytest.mark.parametrize("n, k", [(200, 8), (40, 90)])
def test_clusters_equal_plain_k_means(spark, n, k):
    rows = made_up(n, 6)
    vectors = kept(rows, 6)
    order = sorted(vectors, key=lambda v: hashlib.sha256(f"3:{v}".encode()).hexdigest())
    found, distances, centres = lloyd([*vectors.values()], [vectors[v] for v in order[:k]], 10)
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.vec_id: tuple(r)[1:] for r in clusters.centroid_clusters(table, k=k, dimensions=6).collect()}
    inertia = [sum(d for d, c in zip(distances, found) if c == own) for own in found]
    digests = [hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest() for c in found]
    assert got == {v: (c, d, i, sum(distances), h) for v, c, d, i, h in zip(vectors, found, distances, inertia, digests)}


def test_bounds_spare_most_distances():
    rng = np.random.default_rng(2)
    vectors = rng.normal(scale=900, size=(4000, 16)).astype(np.int64) + rng.integers(0, 4, 4000)[:, None] * 3000
    centres = np.array([[3000 * k] * 16 for k in range(4)])
    history = np.stack([centres, centres + 40, centres - 40, centres + 15])
    measured = np.sqrt(squared_distances(vectors, history[0])).astype(np.int64)
    start = measured.argmin(axis=1)
    found, _, _, anew = clusters.assign(vectors, start, measured, np.zeros(4000, int), history)
    assert (found == squared_distances(vectors, history[-1]).argmin(axis=1)).all()
    assert anew.mean() < 0.1


@pytest.mark.parametrize("n, entries", [(150, 16), (40, 256)])
def test_vector_codes_equal_plain_k_means(spark, n, entries):
    rows = made_up(n, 12)
    vectors = kept(rows, 12)
    coded, codebooks = vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA), entries=entries, dimensions=12, keep=["label"])
    got = {r.vec_id: (r.codes, r.error, r.label) for r in coded.collect()}
    errors, codes = dict.fromkeys(vectors, 0), {v: [] for v in vectors}
    for part in range(4):
        pieces = {v: x[3 * part : 3 * part + 3] for v, x in vectors.items()}
        found, distances, centres = lloyd([*pieces.values()], [pieces[v] for v in sorted(pieces)[:entries]], 4)
        assert codebooks[part].tolist() == centres
        for v, code, distance in zip(pieces, found, distances):
            codes[v].append(code)
            errors[v] += distance
    labels = {r[0]: r[2] for r in rows}
    assert got == {v: (codes[v], errors[v], labels[v]) for v in vectors}


@pytest.mark.parametrize("scale", [3, 1000, 10**6])
def test_rings_hold_the_nearest_entry(scale):
    rng = np.random.default_rng(3)
    parts, entries = (rng.integers(-scale, scale, (n, 4)) for n in (3000, 100))
    entries[50:60] = entries[40:50]  # ties
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    for held_by in (distances.argmin(axis=1), rng.integers(0, 100, 3000)):
        found, best = vector_codes.nearest_entries(parts, held_by, entries)
        assert (found == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_large_components_stay_exact():
    a, b = np.array([[2**27 - 1, 3]]), np.array([[-(2**27), 0]])
    assert squared_distances(a, b).tolist() == [[(2**28 - 1) ** 2 + 9]]
    with pytest.raises(ValueError):
        squared_distances(a * 64, b)


def test_tables_without_vectors(spark):
    nothing = spark.createDataFrame([(1, None, None, 1, "", 1)], SCHEMA)
    assert whole_vectors(nothing, 64).count() == clusters.centroid_clusters(nothing).count() == 0
    coded, codebooks = vector_codes.vector_codes(nothing)
    assert coded.count() == 0 and codebooks.shape == (4, 0, 16)


def test_vector_jobs_report_losses_and_digests(spark, tmp_path):
    rows = made_up(60, 64)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.compressed_vectors(spark, str(tmp_path)).collect()
    labels = {r[0]: r[2] for r in rows}
    assert {r.vec_id for r in got} == set(kept(rows, 64)) == {r.vec_id for r in jobs.vector_clusters(spark, str(tmp_path)).collect()}
    for r in got:
        assert r.label_error == sum(other.error for other in got if labels[other.vec_id] == labels[r.vec_id])
        assert len(r.code) == 8 and int(r.code, 16) >= 0 and len(r.codebooks_sha256) == 64
