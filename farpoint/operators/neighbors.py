"""Exact distance-based outliers.

B(p) counts the points q with sqrt(dx² + dy²) <= D, p itself and equal
points included; p is an outlier when B(p) <= M.

The all-pairs loop becomes a range self-join written as an equi-join:
points are bucketed on a square grid slightly wider than D, each query
point is sent to the 3×3 buckets around its own, and the distance filter
runs after the equi-join on the bucket.  Two things keep the join small:

* equal coordinates are collapsed first into one weighted row, so a depot
  or a stuck receiver reporting one position thousands of times costs one
  row, not a quadratic number of pairs;
* for outlier questions only points that can still be outliers probe the
  join: a point whose 3×3 block of cells of side 0.99·Λ already holds
  more than M points has B(p) > M and is skipped.  The surviving cells
  hold at most M points each, so even a crowded neighbouring bucket is
  probed by at most a bounded number of points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.geometry import (
    as_col,
    block_offsets,
    bucket_index,
    cell_side,
    check_distance,
    check_threshold,
    distance,
    floor_index,
    in_buckets,
    normalize_zero,
)
from farpoint.functions.joins import key_join
from farpoint.operators.crowds import BUCKET_SLACK, all_coordinate_counts
from farpoint.operators.grid import block_sums
from farpoint.operators.tile_counts import Case, points_within
from farpoint.session import stored

# Pruning cells are 1% narrower than Λ so that a 3×3 block certainly lies
# within D of its middle cell in double arithmetic.
PRUNE_SLACK = 0.99
BLOCK = 1000  # points of a crowded bucket that are paired in one go


def weighted_coords(points: DataFrame, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Collapse equal coordinates: ``by..., x, y, w`` with w the number of
    points there.  -0.0 and 0.0 are the same coordinate."""
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    return (
        points.select(*by, normalize_zero(F.col("x")).alias("x"), normalize_zero(F.col("y")).alias("y"), w.alias("w"))
        .groupBy(*by, "x", "y")
        .agg(F.sum("w").alias("w"))
    )


def _buckets(df: DataFrame, d, by: Sequence[str]) -> DataFrame:
    side = as_col(d) * F.lit(BUCKET_SLACK)
    return df.withColumn("bx", bucket_index(F.col("x"), side)).withColumn("bj", bucket_index(F.col("y"), side))


def near_pairs(left: DataFrame, right: DataFrame, d, by: Sequence[str], left_cols: Sequence[str], right_cols: Sequence[str]) -> DataFrame:
    """Range join: rows of ``left`` and ``right`` (same keys ``by``) whose
    coordinates lie within D.  Left columns come out prefixed ``l_``,
    right ones ``r_``, plus ``dist``."""
    o = F.col("o")
    lb = _buckets(left, d, by)
    lq = lb.select(
        *by,
        *[F.col(c).alias(f"l_{c}") for c in left_cols],
        F.explode(block_offsets(1)).alias("o"),
        "bx",
        "bj",
    ).select(
        *by,
        *[f"l_{c}" for c in left_cols],
        (F.col("bx") + o["a"]).alias("bx"),
        (F.col("bj") + o["b"]).alias("bj"),
    )
    rb = _buckets(right, d, by).select(*by, "bx", "bj", *[F.col(c).alias(f"r_{c}") for c in right_cols])
    joined = key_join(lq, rb, [*by, "bx", "bj"], null_safe=by)
    dist = distance(F.col("l_x"), F.col("l_y"), F.col("r_x"), F.col("r_y"))
    return joined.withColumn("dist", dist).where(F.col("dist") <= as_col(d)).drop("bx", "bj")


def distance_join(points: DataFrame, d, by: Sequence[str] = ()) -> DataFrame:
    """All ordered pairs within distance D, self-pairs included:
    ``by..., id, neighbor_id, dist``.  The rows of an id number B(p).

    Buckets are two distances wide, so a point goes to four of them at most.
    The neighbours in a crowded bucket are dealt into blocks of about ``BLOCK``
    points.  Many tasks then share the pairs of one spot, and as the same few
    neighbours follow each id, columnar files hold them in little space.
    """
    check_distance(d)
    side, reach = as_col(d) * F.lit(2 * BUCKET_SLACK), as_col(d) * F.lit((1 + BUCKET_SLACK) / 2)
    pts = stored(points.select(*by, "id", "x", "y"), "points")
    keys = [*by, "bx", "bj"]
    held = pts.select(*by, "id", "x", "y", bucket_index(F.col("x"), side).alias("bx"), bucket_index(F.col("y"), side).alias("bj"))
    sizes = held.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    crowded = stored(sizes.where(F.col("blocks") > 1), "crowded")

    def buckets(axis: str):
        return F.explode(F.sequence(bucket_index(F.col(axis) - reach, side), bucket_index(F.col(axis) + reach, side)))

    def with_blocks(rows: DataFrame) -> DataFrame:
        return key_join(rows, F.broadcast(crowded), keys, how="left", null_safe=by).withColumn("blocks", F.coalesce("blocks", F.lit(1)))

    asking = with_blocks(pts.withColumn("bx", buckets("x")).withColumn("bj", buckets("y"))).select(
        *keys, "id", "x", "y", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block")
    )
    near = with_blocks(held).select(
        *keys, F.col("id").alias("neighbor_id"), F.col("x").alias("nx"), F.col("y").alias("ny"),
        F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"),
    )
    pairs = key_join(asking, near, [*keys, "block"], null_safe=by)
    dist = distance(F.col("x"), F.col("y"), F.col("nx"), F.col("ny"))
    return pairs.select(*by, "id", "neighbor_id", dist.alias("dist")).where(F.col("dist") <= as_col(d))


def coordinate_counts(queries: DataFrame, coords: DataFrame, d, by: Sequence[str] = ()) -> DataFrame:
    """B for each query coordinate: ``by..., x, y, n_neighbors``.

    ``queries`` holds distinct ``by..., x, y``; ``coords`` the weighted
    coordinates of the whole set (``weighted_coords``)."""
    pairs = near_pairs(queries, coords, d, by, ["x", "y"], ["x", "y", "w"])
    return pairs.groupBy(*by, F.col("l_x").alias("x"), F.col("l_y").alias("y")).agg(
        F.sum("r_w").alias("n_neighbors")
    )


def outlier_candidates(coords: DataFrame, d, m, by: Sequence[str] = ()) -> DataFrame:
    """Weighted coordinates that may still have B <= M.

    A coordinate whose 3×3 block of pruning cells (side 0.99·Λ) holds more
    than M points has more than M points within D and is dropped.
    Coordinates too far out for cells of their own stay.
    """
    side = cell_side(d) * F.lit(PRUNE_SLACK)
    in_cells = in_buckets(F.col("x"), side) & in_buckets(F.col("y"), side)
    cells = coords.where(in_cells).withColumn("ci", floor_index(F.col("x"), side)).withColumn("cj", floor_index(F.col("y"), side))
    sizes = cells.groupBy(*by, F.col("ci").alias("i"), F.col("cj").alias("j")).agg(F.sum("w").alias("size"))
    sparse = (
        block_sums(sizes, by, radius=1, inner=1)
        .where(F.col("n_inner") <= as_col(m))
        .select(*by, F.col("i").alias("ci"), F.col("j").alias("cj"))
    )
    kept = key_join(cells, sparse, [*by, "ci", "cj"], how="left_semi", null_safe=by).drop("ci", "cj")
    return kept.unionByName(coords.where(~in_cells))


def outlier_coords(coords: DataFrame, d, m, by: Sequence[str] = ()) -> DataFrame:
    """Coordinates with B <= M and their weight: ``by..., x, y, w, n_neighbors``."""
    check_distance(d)
    check_threshold(m)
    cand = outlier_candidates(coords, d, m, by)
    counts = coordinate_counts(cand.select(*by, "x", "y"), coords, d, by)
    return key_join(cand, counts, [*by, "x", "y"], null_safe=by).where(F.col("n_neighbors") <= as_col(m))


def outliers_among(probes: DataFrame, coords: DataFrame, d, m, by: Sequence[str] = ()) -> DataFrame:
    """B for the probe points that are outliers of the whole set:
    ``by..., id, x, y, n_neighbors`` for probes with B <= M.  Only probes
    in sparse cells take part in the range join, so asking about a few
    labelled or sampled points costs little however large the set is."""
    check_distance(d)
    check_threshold(m)
    probe_coords = weighted_coords(probes, by).select(*by, "x", "y")
    cand = key_join(outlier_candidates(coords, d, m, by), probe_coords, [*by, "x", "y"], how="left_semi", null_safe=by)
    counts = coordinate_counts(cand.select(*by, "x", "y"), coords, d, by).where(F.col("n_neighbors") <= as_col(m))
    return attach_to_points(probes, counts, by, ["n_neighbors"]).select(*by, "id", "x", "y", "n_neighbors")


def attach_to_points(points: DataFrame, per_coord: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Join per-coordinate results back to the points at that coordinate."""
    keyed = points.select(
        *by, "id", "x", "y", normalize_zero(F.col("x")).alias("_kx"), normalize_zero(F.col("y")).alias("_ky")
    )
    right = per_coord.select(*by, F.col("x").alias("_kx"), F.col("y").alias("_ky"), *cols)
    return key_join(keyed, right, [*by, "_kx", "_ky"], null_safe=by).drop("_kx", "_ky")


def neighbor_counts(points: DataFrame, d, by: Sequence[str] = ()) -> DataFrame:
    """B(p) for every point: ``by..., id, n_neighbors`` (always >= 1)."""
    check_distance(d)
    coords = weighted_coords(points, by)
    counts = all_coordinate_counts(coords, d, by) if by else points_within(coords, [Case(float(d))])
    return attach_to_points(points, counts, by, ["n_neighbors"]).select(*by, "id", "n_neighbors")


def exact_outliers(points: DataFrame, d, m, by: Sequence[str] = ()) -> DataFrame:
    """Every point with B <= M: ``by..., id, x, y, n_neighbors``."""
    coords = weighted_coords(points, by)
    found = outlier_coords(coords, d, m, by)
    return attach_to_points(points, found, by, ["n_neighbors"]).select(*by, "id", "x", "y", "n_neighbors")


def exact_outlier_count(points: DataFrame, d, m, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Number of points with B <= M: ``by..., n_exact`` (0 when none for
    the unkeyed form)."""
    coords = weighted_coords(points, by, weight)
    found = outlier_coords(coords, d, m, by)
    if by:
        return found.groupBy(*by).agg(F.sum("w").alias("n_exact"))
    return found.agg(F.coalesce(F.sum("w"), F.lit(0).cast("bigint")).alias("n_exact"))


def rank_outliers(outliers: DataFrame, top: int, by: Sequence[str] = ()) -> DataFrame:
    """The ``top`` most isolated outliers (ascending B, ties by id) per key,
    numbered from 1.  A filtered ``row_number`` plans a per-partition
    group limit before the shuffle, so a key never ships more than
    ``top`` rows from any task."""
    if top < 0:
        raise ValueError(f"top must be >= 0, got {top}")
    order = [F.col("n_neighbors").asc(), F.col("id").asc()]
    if not by:
        picked = outliers.orderBy(*order).limit(top)
        return picked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return outliers.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)


def top_outliers(points: DataFrame, d, m, top: int) -> DataFrame:
    """``rank, id, x, y, n_neighbors`` of the ``top`` most isolated outliers."""
    ranked = rank_outliers(exact_outliers(points, d, m), top)
    return ranked.select("rank", "id", "x", "y", "n_neighbors")
