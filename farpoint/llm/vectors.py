"""Embedding vectors as matrices of whole numbers, with exact distances."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024.0  # whole steps to a unit
TOTALS = "slot long, amount long"


def whole_vectors(embeddings: DataFrame, dimensions: int, keep: Sequence[str] = ()) -> DataFrame:
    """``vec_id, *keep, vector``: each component x as floor(1024 x).

    Rows are left out if their embedding is null, has another number of
    components, or has one that is null, NaN or infinite.
    """
    embedding = F.col("embedding")
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE))
    return embeddings.where((F.size(embedding) == dimensions) & finite).select("vec_id", *keep, steps.alias("vector"))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A column of equally long lists of numbers, a row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def lists(rows: np.ndarray) -> pa.ListArray:
    """The reverse of ``matrix``."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.reshape(-1))


def squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector from each centre."""
    largest = max((int(np.abs(part).max()) for part in (vectors, centres) if part.size), default=0)
    bound = 4 * vectors.shape[1] * largest**2  # no squared distance is greater
    if bound > 2**60:
        raise ValueError(f"vector component beyond ±{largest / SCALE:.0f}: its distances do not fit a long")
    if bound > 2**52:  # more than doubles hold exactly
        return np.stack([((vectors - centre) ** 2).sum(axis=1) for centre in centres], axis=1)
    a, b = vectors.astype(np.float64), centres.astype(np.float64)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def totals_batch(totals: np.ndarray) -> pa.RecordBatch:
    """What one task has added up, as (slot, amount) rows for ``next_centres``.

    ``totals`` has a row for each centre: the sum of its vectors, then their number.
    """
    slots = np.flatnonzero(totals)
    return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.reshape(-1)[slots])], ["slot", "amount"])


def next_centres(totals: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Means of the vectors of each centre, rounded down; one without vectors stays."""
    rows = totals.groupBy("slot").agg(F.sum("amount").alias("amount")).collect()
    sums = np.zeros((len(centres), centres.shape[1] + 1), np.int64)
    sums.reshape(-1)[[row["slot"] for row in rows]] = [row["amount"] for row in rows]
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centres)
