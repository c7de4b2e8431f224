"""Short codes for embedding vectors: each part of a vector by its nearest codebook entry.

The codebooks are learnt by ball k-means (Xia et al. 2020).  The parts that an
entry holds lie in a ball around it, and only entries at most two radii away, its
neighbours, can take parts from it.  A part that is nearer to its entry than half
the way to the closest neighbour, in the stable core, is settled without
measuring anything else.  Every other part lies in a ring, and competes only
between the neighbours that are at most twice its own distance away.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.tables import stored
from farpoint.llm.vectors import TOTALS, lists, matrix, next_centres, squared_distances, totals_batch, whole_vectors

RING_CELLS = 1 << 22  # numbers held at once while the parts of a ring are measured


def nearest_entries(parts: np.ndarray, held_by: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part, ties to the lower number, and its squared distance.

    ``held_by`` names any entry for each part; the closer it is, the fewer others
    are measured.
    """
    found = held_by.copy()
    best = ((parts - entries[held_by]) ** 2).sum(axis=1)
    radii = np.zeros(len(entries), np.int64)
    np.maximum.at(radii, held_by, best)
    between = squared_distances(entries, entries)
    between[between > 4 * radii[:, None]] = np.iinfo(np.int64).max  # no neighbours
    order = np.argsort(between, axis=1, kind="stable")
    between = np.take_along_axis(between, order, axis=1)
    # How many entries, its own included, each part has within twice its distance.
    rivals = np.zeros(len(parts), np.int64)
    by_entry = np.argsort(held_by, kind="stable")
    for rows in np.split(by_entry, np.flatnonzero(np.diff(held_by[by_entry])) + 1):
        if len(rows):
            rivals[rows] = np.searchsorted(between[held_by[rows[0]]], 4 * best[rows], "right")
    inner = 1
    while inner < len(entries):
        outer = min(2 * inner, len(entries))
        ring = np.flatnonzero((rivals > inner) & (rivals <= outer))
        step = max(1, RING_CELLS // (outer * parts.shape[1]))
        for rows in (ring[at : at + step] for at in range(0, len(ring), step)):
            if 4 * outer > len(entries):  # one product is cheaper than looking up so many
                distances = squared_distances(parts[rows], entries)
                found[rows] = distances.argmin(axis=1)
                best[rows] = distances.min(axis=1)
                continue
            near = order[held_by[rows], :outer]
            distances = ((parts[rows, None] - entries[near]) ** 2).sum(axis=2)
            best[rows] = distances.min(axis=1)
            found[rows] = np.where(distances == best[rows, None], near, len(entries)).min(axis=1)
        inner = outer
    return found, best


def _coded(vectors: DataFrame, keep: Sequence[str], codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with the nearest entries of the codebooks as ``codes``, and the
    squared distances to them, summed, as ``error``."""
    n_parts, n_entries, width = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = matrix(batch.column("vector"), n_parts * width).reshape(-1, n_parts, width)
            codes, error = matrix(batch.column("codes"), n_parts).copy(), np.zeros(len(parts), np.int64)
            for part in range(n_parts):
                codes[:, part], distances = nearest_entries(parts[:, part], codes[:, part], codebooks[part])
                error += distances
            columns = [*batch.select(["vec_id", *keep, "vector"]).columns, lists(codes), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = vectors.select("vec_id", *keep, "vector", "codes", F.lit(0).cast("long").alias("error")).schema
    return vectors.mapInArrow(encode, schema)


def _next_codebooks(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its parts."""
    n_parts, n_entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts * n_entries, width + 1), np.int64)
        for batch in batches:
            entries = (matrix(batch.column("codes"), n_parts) + np.arange(n_parts) * n_entries).reshape(-1)
            parts = matrix(batch.column("vector"), n_parts * width).reshape(-1, width)
            totals[:, -1] += np.bincount(entries, minlength=len(totals))
            for k in range(width):  # doubles hold the sums of one batch exactly
                totals[:, k] += np.bincount(entries, parts[:, k], len(totals)).astype(np.int64)
        yield totals_batch(totals)

    totals = coded.select("codes", "vector").mapInArrow(add_up, TOTALS)
    return next_centres(totals, codebooks.reshape(-1, width)).reshape(codebooks.shape)


def vector_codes(
    embeddings: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, dimensions: int = 64, keep: Sequence[str] = ()
) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors of ``embeddings`` (vec_id, embedding), and the codebooks.

    Returns ``vec_id, *keep, codes, error``, with the number of the nearest entry for
    each of the equal consecutive ``parts`` and the squared distances summed, and an
    array of shape (parts, entries, components of a part).

    Components count in steps of 1/1024, rounded down; vectors that are null, have
    another number of ``dimensions`` or a component that is null, NaN or infinite are
    left out.  Codebooks start as the vectors with the smallest ids, so there are
    fewer entries if there are fewer vectors.  Repeated rows count each time.
    Columns not in ``keep`` are ignored, and without vectors the result is empty.
    """
    if dimensions % parts:
        raise ValueError(f"{dimensions} components cannot be cut into {parts} equal parts")
    vectors = whole_vectors(embeddings, dimensions, keep)
    first = [row["vector"] for row in vectors.orderBy("vec_id", "vector").limit(entries).collect()]
    codebooks = np.array(first, np.int64).reshape(-1, parts, dimensions // parts).transpose(1, 0, 2)
    coded = vectors.withColumn("codes", F.array_repeat(F.lit(0).cast("long"), parts))
    if not first:
        return coded.select("vec_id", *keep, "codes", F.lit(0).cast("long").alias("error")), codebooks
    for _ in range(rounds):
        coded = stored(_coded(coded, keep, codebooks).drop("error"), "vector-codes")
        codebooks = _next_codebooks(coded, codebooks)
    return stored(_coded(coded, keep, codebooks).drop("vector"), "vector-codes"), codebooks
