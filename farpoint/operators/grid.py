"""Grid approximation of distance-based outliers.

Points are binned into square cells of side Λ = D / (2·sqrt 2).  For a
cell, n3 counts the points of its 3×3 block and n7 those of its 7×7
block.  Every point of the 3×3 block lies within D of every point of the
middle cell and every point outside the 7×7 block lies farther than D,
so n3 <= B(p) <= n7 for each point p of the cell, where B(p) counts the
points within D of p, p included.  Hence:

* sure      (n7 <= M): certainly an outlier,
* uncertain (n3 <= M < n7): maybe an outlier,
* inlier    (n3 > M): certainly not.

All operators take a DataFrame of points with ``x`` and ``y`` (double)
columns and an optional list of key columns ``by``; each key value is an
independent point set (a fleet, a day, a file, a run).  ``d`` and ``m``
are numbers, or names of columns that are constant within a key (then
they must also be listed in ``by``).  An optional ``weight`` column gives
the multiplicity of a row, so collapsed duplicate coordinates count
with their full weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.joins import key_join
from farpoint.functions.geometry import (
    as_col,
    block_offsets,
    cell_side,
    check_distance,
    check_threshold,
    floor_index,
)

SURE = "sure"
UNCERTAIN = "uncertain"
INLIER = "inlier"
SQUARE = 5  # cells are dealt out in squares of 2^SQUARE a side, wider than any block's radius


def _weight(points: DataFrame, weight: str | None) -> Column:
    return F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")


def assign_cells(points: DataFrame, d, by: Sequence[str] = (), side: Column | None = None) -> DataFrame:
    """Add the cell indexes ``i = floor(x/Λ)`` and ``j = floor(y/Λ)``."""
    check_distance(d)
    lam = side if side is not None else cell_side(d)
    return points.withColumn("i", floor_index(F.col("x"), lam)).withColumn(
        "j", floor_index(F.col("y"), lam)
    )


def cell_counts(points: DataFrame, d, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Points per non-empty cell: ``by..., i, j, size``.

    A plain hash aggregate: the partial aggregation before the shuffle
    collapses a crowded cell to one row per task, so hot cells cost no
    more than sparse ones.
    """
    cells = assign_cells(points, d, by)
    return cells.groupBy(*by, "i", "j").agg(F.sum(_weight(cells, weight)).alias("size"))


def block_sums(cells: DataFrame, by: Sequence[str] = (), radius: int = 3, inner: int = 1) -> DataFrame:
    """For each non-empty cell, the points in its (2·inner+1)² and
    (2·radius+1)² blocks: ``by..., i, j, size, n_inner, n_outer``.

    The cells are shuffled once, by squares of 2^SQUARE cells a side, and those
    near an edge go to the next square too.  Within its square each cell then
    sends its size to every cell of the block around it, and one aggregation
    adds the contributions up; the cell's own contribution marks it non-empty.
    """
    o = F.col("o")
    in_inner = (F.abs(o["a"]) <= inner) & (F.abs(o["b"]) <= inner)
    is_self = (o["a"] == 0) & (o["b"] == 0)

    def square(index: Column) -> Column:
        return F.shiftright(index, SQUARE)

    touched = [
        F.struct(square(F.col("i") + a).alias("a"), square(F.col("j") + b).alias("b"))
        for a in (-radius, radius)
        for b in (-radius, radius)
    ]
    dealt = (
        cells.select(*by, "i", "j", "size", F.explode(F.array_distinct(F.array(*touched))).alias("s"))
        .select(*by, F.col("s.a").alias("si"), F.col("s.b").alias("sj"), "i", "j", "size")
        .repartition(*by, "si", "sj")
    )
    spread = dealt.select("*", F.explode(block_offsets(radius)).alias("o")).select(
        *by,
        "si",
        "sj",
        (F.col("i") + o["a"]).alias("i"),
        (F.col("j") + o["b"]).alias("j"),
        F.when(in_inner, F.col("size")).otherwise(F.lit(0).cast("bigint")).alias("c_inner"),
        F.col("size").alias("c_outer"),
        F.when(is_self, F.col("size")).alias("c_self"),
    )
    return (
        spread.where((square(F.col("i")) == F.col("si")) & (square(F.col("j")) == F.col("sj")))
        .groupBy(*by, "si", "sj", "i", "j")
        .agg(
            F.max("c_self").alias("size"),
            F.sum("c_inner").alias("n_inner"),
            F.sum("c_outer").alias("n_outer"),
        )
        .where(F.col("size").isNotNull())
        .drop("si", "sj")
    )


def cell_neighborhoods(points: DataFrame, d, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """``by..., i, j, size, n3, n7`` for every non-empty cell; absent
    cells add 0 and the cell itself is included."""
    sums = block_sums(cell_counts(points, d, by, weight), by, radius=3, inner=1)
    return sums.select(
        *by,
        "i",
        "j",
        "size",
        F.col("n_inner").alias("n3"),
        F.col("n_outer").alias("n7"),
    )


def label_expr(n3: Column, n7: Column, m) -> Column:
    mm = as_col(m)
    return (
        F.when(n7 <= mm, F.lit(SURE))
        .when(n3 <= mm, F.lit(UNCERTAIN))
        .otherwise(F.lit(INLIER))
    )


def classify_cells(points: DataFrame, d, m, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Label each non-empty cell sure, uncertain or inlier:
    ``by..., i, j, size, n3, n7, label``."""
    check_threshold(m)
    stats = cell_neighborhoods(points, d, by, weight)
    return stats.withColumn("label", label_expr(F.col("n3"), F.col("n7"), m))


def totals_from_cells(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum cell sizes per label: ``by..., n_points, n_sure, n_uncertain``."""
    zero = F.lit(0).cast("bigint")
    aggs = [
        F.coalesce(F.sum("size"), zero).alias("n_points"),
        F.coalesce(F.sum(F.when(F.col("label") == SURE, F.col("size"))), zero).alias("n_sure"),
        F.coalesce(F.sum(F.when(F.col("label") == UNCERTAIN, F.col("size"))), zero).alias("n_uncertain"),
    ]
    if by:
        return labelled.groupBy(*by).agg(*aggs)
    return labelled.agg(*aggs)


def approx_outliers(points: DataFrame, d, m, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Numbers of points (not cells) labelled sure and uncertain:
    ``by..., n_sure, n_uncertain``; one row of zeros for an empty set."""
    totals = totals_from_cells(classify_cells(points, d, m, by, weight), by)
    return totals.select(*by, "n_sure", "n_uncertain")


def point_labels(points: DataFrame, d, m, by: Sequence[str] = ()) -> DataFrame:
    """Every point with its cell, the cell's n3 and n7, and its label.

    The per-cell statistics are joined back to the points on the cell;
    with adaptive execution a crowded cell's points are split across
    tasks by the skew-join handling instead of landing in one task.
    """
    check_threshold(m)
    cells = assign_cells(points, d, by)
    stats = block_sums(
        cells.groupBy(*by, "i", "j").agg(F.count(F.lit(1)).alias("size")), by, radius=3, inner=1
    ).select(*by, "i", "j", F.col("n_inner").alias("n3"), F.col("n_outer").alias("n7"))
    return key_join(cells, stats, [*by, "i", "j"], null_safe=by).withColumn(
        "label", label_expr(F.col("n3"), F.col("n7"), m)
    )


def ranked_cells(cells: DataFrame, top: int, ascending: bool = True) -> DataFrame:
    """The ``top`` cells by size (ascending or descending), ties by i then
    j, numbered 1..top.  ``orderBy().limit()`` plans as a per-partition
    top-k followed by one merge, never a full sort."""
    if top < 0:
        raise ValueError(f"top must be >= 0, got {top}")
    size_order = F.col("size").asc() if ascending else F.col("size").desc()
    picked = cells.orderBy(size_order, F.col("i").asc(), F.col("j").asc()).limit(top)
    w = Window.orderBy(size_order, F.col("i").asc(), F.col("j").asc())
    return picked.select(F.row_number().over(w).cast("int").alias("rank"), "i", "j", "size")


def smallest_cells(points: DataFrame, d, top: int) -> DataFrame:
    """The ``top`` least populated non-empty cells, whatever their label."""
    return ranked_cells(cell_counts(points, d), top, ascending=True)


def dense_cells(points: DataFrame, d, top: int) -> DataFrame:
    """The ``top`` most crowded cells: the hot spots of neighbour counting."""
    return ranked_cells(cell_counts(points, d), top, ascending=False)
