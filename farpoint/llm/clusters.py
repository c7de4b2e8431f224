"""k-means clusters of embedding vectors with few distance computations.

Every vector keeps its distances from all centroids as of the round in which
they were last measured.  The history of the centroids tells how far each has
moved since then; that one displacement, not the sum of its moves in each round,
loosens the stored distances into bounds.  Where the bounds leave no doubt the
vector stays in its cluster, and all others are measured anew, exactly
(ns-bounds; Newling and Fleuret 2016).

Stored distances of any age will do, so the vectors are written again only after
1, 2, 4, 8, ... rounds; the rounds between send nothing but sums to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.tables import stored
from farpoint.llm.vectors import TOTALS, lists, matrix, next_centres, squared_distances, totals_batch, whole_vectors

STATE = ["vec_id", "vector", "cluster", "measured", "round"]


def assign(
    vectors: np.ndarray, clusters: np.ndarray, measured: np.ndarray, rounds: np.ndarray, history: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest of the latest centroids for each vector, ties to the smaller number.

    ``history`` has the centroids of every round; ``measured`` holds whole
    distances, rounded down, from those of the vector's round in ``rounds``.
    Returns (clusters, measured, rounds, which vectors were measured anew).
    """
    moved = np.sqrt(((history - history[-1]).astype(np.float64) ** 2).sum(axis=2))[rounds]
    slack = 1 + measured * 1e-12  # for rounding
    nearest, farthest = measured - moved - slack, measured + moved + slack
    rows = np.arange(len(vectors))
    own = farthest[rows, clusters]
    nearest[rows, clusters] = np.inf
    unsure = own >= nearest.min(axis=1)
    squares = squared_distances(vectors[unsure], history[-1])
    clusters, measured, rounds = clusters.copy(), measured.copy(), rounds.copy()
    clusters[unsure] = squares.argmin(axis=1)
    measured[unsure] = np.sqrt(squares)
    rounds[unsure] = len(history) - 1
    return clusters, measured, rounds, unsure


def _assigned(batches: Iterator[pa.RecordBatch], history: np.ndarray) -> Iterator[tuple]:
    """Each batch with its vectors and what ``assign`` finds for them."""
    _, k, width = history.shape
    for batch in batches:
        vectors, measured = matrix(batch.column("vector"), width), matrix(batch.column("measured"), k)
        clusters, rounds = (batch.column(name).to_numpy() for name in ("cluster", "round"))
        yield batch, vectors, *assign(vectors, clusters, measured, rounds, history)[:3]


def _updated(state: DataFrame, history: np.ndarray) -> DataFrame:
    """``state`` with clusters for the latest centroids, and ``distance``, squared."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors, clusters, measured, rounds in _assigned(batches, history):
            distance = ((vectors - history[-1][clusters]) ** 2).sum(axis=1)
            columns = [*batch.select(["vec_id", "vector"]).columns, clusters, lists(measured), rounds, distance]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*STATE, "distance"])

    return state.mapInArrow(update, "vec_id long, vector array<long>, cluster int, measured array<long>, round int, distance long")


def _next_centroids(state: DataFrame, history: np.ndarray) -> np.ndarray:
    """The means of the clusters for the latest centroids."""
    _, k, width = history.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, width + 1), np.int64)
        for _, vectors, clusters, _, _ in _assigned(batches, history):
            totals[:, -1] += np.bincount(clusters, minlength=k)
            for cluster in np.unique(clusters):
                totals[cluster, :-1] += vectors[clusters == cluster].sum(axis=0)
        yield totals_batch(totals)

    return next_centres(state.mapInArrow(add_up, TOTALS), history[-1])


def centroid_clusters(embeddings: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``
    for the vectors of ``embeddings`` (vec_id, embedding).

    Components count in steps of 1/1024, rounded down; vectors that are null,
    have another number of ``dimensions`` or a component that is null, NaN or
    infinite are left out.  The first centroids are the ``k`` vectors whose
    SHA-256 of ``seed`` and vec_id comes first, or all if there are fewer.  Ties
    go to the smaller cluster number.  Distances are squared; inertia is their
    sum over the cluster and over all.  Repeated rows count each time, other
    columns are ignored, and without vectors the result is empty.
    """
    vectors = whole_vectors(embeddings, dimensions)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [row["vector"] for row in vectors.orderBy(draw, "vec_id", "vector").limit(k).collect()]
    k = max(len(first), 1)
    history = np.array(first or [[0] * dimensions], np.int64)[None]
    # Distances of 0 from all centroids leave every vector in doubt.
    nothing = [F.lit(0).alias("cluster"), F.array_repeat(F.lit(0).cast("long"), k).alias("measured"), F.lit(0).alias("round")]
    state = stored(_updated(vectors.select("vec_id", "vector", *nothing), history), "clusters").select(STATE)
    for done in range(1, rounds + 1):
        history = np.concatenate([history, _next_centroids(state, history)[None]])
        if done & (done - 1) == 0 and done < rounds:
            state = stored(_updated(state, history).select(STATE), "clusters")
    found = stored(_updated(state, history).select("vec_id", "cluster", "distance"), "clusters")

    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in history[-1].tolist()]
    rows = [(cluster, own, sum(inertia.values()), digests[cluster]) for cluster, own in inertia.items()]
    per_cluster = embeddings.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
