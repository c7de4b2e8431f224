"""Neighbour counts by whole cells against measuring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.operators import crowds
from farpoint.operators.neighbors import neighbor_counts, weighted_coords


def crowd(n: int, seed: int = 5) -> np.ndarray:
    """A dense town, a few far strays and a stack of equal coordinates."""
    rng = np.random.default_rng(seed)
    town = rng.uniform(-1, 1, (n, 2)) * [1.0, 0.7]
    return np.concatenate([town, town[:5], rng.uniform(-60, 60, (20, 2)), np.full((4, 2), 0.25), [[3e14, 1.0], [3e14 + 0.5, 1.0]]])


def brute_force(xy: np.ndarray, d: float) -> list[int]:
    dx, dy = (xy[:, None, k] - xy[None, :, k] for k in (0, 1))
    return (np.sqrt(dx * dx + dy * dy) <= d).sum(axis=1).tolist()


def frame(spark, xy: np.ndarray):
    return spark.createDataFrame([(k, float(x), float(y)) for k, (x, y) in enumerate(xy)], "id bigint, x double, y double")


@pytest.mark.parametrize("pair_work", [2, 500])
def test_counts_equal_brute_force(spark, pair_work):
    xy = crowd(400)
    counts = crowds.all_coordinate_counts(weighted_coords(frame(spark, xy)), 0.5, pair_work=pair_work)
    got = {(r.x, r.y): r.n_neighbors for r in counts.collect()}
    assert [got[x, y] for x, y in xy.tolist()] == brute_force(xy, 0.5)


def test_points_on_a_lattice_at_exactly_the_distance(spark):
    # Many pairs lie at exactly D = 5 (3, 4, 5 triangles).
    xy = np.array([(x, y) for x in range(18) for y in range(18)], float)
    counts = crowds.all_coordinate_counts(weighted_coords(frame(spark, xy)), 5.0, pair_work=4)
    got = {(r.x, r.y): r.n_neighbors for r in counts.collect()}
    assert [got[x, y] for x, y in xy.tolist()] == brute_force(xy, 5.0)


def test_keys_are_counted_apart_and_null_is_a_key(spark):
    xy = crowd(60)
    both = frame(spark, xy).withColumn("fleet", F.when(F.col("id") % 2 == 0, "a"))
    got = {r.id: r.n_neighbors for r in neighbor_counts(both, 0.5, ["fleet"]).collect()}
    for part in (0, 1):
        assert [got[k] for k in range(part, len(xy), 2)] == brute_force(xy[part::2], 0.5)


def test_work_grows_slower_than_the_square_of_density(spark):
    def work(n: int) -> tuple[int, int]:
        coords = weighted_coords(frame(spark, np.random.default_rng(1).uniform(0, 1, (n, 2))))
        levels = [
            pairs.where("fate = 'measured'").agg(F.sum(F.col("a_n") * F.col("b_n")), F.max(F.col("a_n") * F.col("b_n"))).first()
            for pairs in crowds.cell_pairs(coords, 0.5, pair_work=64)
        ]
        return sum(total or 0 for total, _ in levels), max(largest or 0 for _, largest in levels)

    (few, _), (many, largest) = work(1000), work(16000)
    assert many < 16**1.7 * few  # every pair would be 256 times as many
    assert largest <= 64  # a crowd is many small join keys
