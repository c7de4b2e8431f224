"""Neighbour counts of every coordinate, with crowds counted cell by cell.

Measuring every pair makes a place that is 100 times as dense cost 10,000
times as much.  Here pairs of cells are compared first.  Where all points of
one cell lie within D of all points of the other, each side is credited with
the other's total; where none can, the pair is dropped.  Only what the edge of
the circle may cut is looked at more closely: small pairs point by point,
larger ones by their own cells, a quarter as wide.

No pair of cells that is measured holds more than ``pair_work`` pairs of
points, so a crowded bucket becomes many small join keys that any number of
tasks can share.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.geometry import LAST_BUCKET, as_col, distance
from farpoint.functions.joins import key_join
from farpoint.session import stored

# The widest cells are 1% wider than D, so that rounding in x / side can never
# push a neighbour at distance exactly D two cells away.
BUCKET_SLACK = 1.01
PAIR_WORK = 4096
LEVELS = 10  # then cells are a millionth of D wide, as narrow as EDGE
# Cells this close to the edge of the circle are measured, whatever rounding did
# to their indexes; that holds for indexes below NEAR.
EDGE = 1e-6
NEAR = float(2**30)
# Each unordered pair of neighbouring cells is visited once.
HALF_BLOCK = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]


def _index(value: Column, side: Column, level: int) -> Column:
    """Cell index; that of the wider cell around it is a quarter, rounded down."""
    limit = F.lit(LAST_BUCKET if level == 0 else 2 * NEAR)
    return F.floor(F.greatest(F.least(value / side, limit), -limit) * F.lit(4.0**level))


def _in_cells(coords: DataFrame, side: Column, level: int) -> DataFrame:
    return coords.withColumn("i", _index(F.col("x"), side, level)).withColumn("j", _index(F.col("y"), side, level))


def _named(df: DataFrame, by: Sequence[str], prefix: str) -> DataFrame:
    return df.select(*by, *[F.col(c).alias(prefix + c) for c in df.columns if c not in by])


def _judged(pairs: DataFrame, d, side: Column, level: int, pair_work: int) -> DataFrame:
    """Add ``fate``: what becomes of each pair of cells; pairs too far apart go."""
    def reach(extra: int) -> Column:
        along = [F.greatest(F.abs(F.col(f"a_{c}") - F.col(f"b_{c}")) + extra, F.lit(0)).cast("double") for c in "ij"]
        return F.sqrt(along[0] * along[0] + along[1] * along[1]) * side / F.lit(4.0**level)

    near = F.greatest(*[F.abs(f"{p}_{c}") for p in "ab" for c in "ij"]) < F.lit(NEAR * 4.0**level)
    fate = (
        F.when(near & (reach(1) <= as_col(d) * (1 - EDGE)), "whole")
        .when(near & (reach(-1) > as_col(d) * (1 + EDGE)), "apart")
        .when(~near | (F.col("a_n") * F.col("b_n") <= pair_work) | F.lit(level == LEVELS), "measured")
        .otherwise("split")
    )
    return pairs.withColumn("fate", fate).where("fate != 'apart'")


def cell_pairs(coords: DataFrame, d, by: Sequence[str] = (), pair_work: int = PAIR_WORK) -> list[DataFrame]:
    """Pairs of cells that may hold neighbours, one table per cell width.

    ``a_`` and ``b_`` columns give the two cells (i, j), their coordinates (n)
    and points (w); ``same`` marks a cell paired with itself.
    """
    side = as_col(d) * F.lit(BUCKET_SLACK)

    def sizes(level: int) -> DataFrame:
        return _in_cells(coords, side, level).groupBy(*by, "i", "j").agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"))

    cells = sizes(0)
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in HALF_BLOCK])
    probes = _named(cells, by, "a_").withColumn("o", F.explode(offsets)).select(
        "*", (F.col("a_i") + F.col("o.a")).alias("b_i"), (F.col("a_j") + F.col("o.b")).alias("b_j")
    )
    pairs = key_join(probes, _named(cells, by, "b_"), [*by, "b_i", "b_j"], null_safe=by).withColumn(
        "same", (F.col("o.a") == 0) & (F.col("o.b") == 0)
    ).drop("o")
    found = [stored(_judged(pairs, d, side, 0, pair_work), "cell-pairs")]
    while not (wide := found[-1].where("fate = 'split'")).isEmpty():
        level = len(found)
        pairs = wide.select(*by, "same", *[F.col(f"{p}_{c}").alias(f"{p}_up_{c}") for p in "ab" for c in "ij"])
        for p in "ab":
            inner = _named(sizes(level), by, f"{p}_").select(
                "*", *[F.shiftright(f"{p}_{c}", 2).alias(f"{p}_up_{c}") for c in "ij"]
            )
            pairs = key_join(pairs, inner, [*by, f"{p}_up_i", f"{p}_up_j"], null_safe=by)
        a, b = F.struct("a_i", "a_j"), F.struct("b_i", "b_j")
        pairs = pairs.where(~F.col("same") | (a <= b)).withColumn("same", F.col("same") & (a == b))
        pairs = pairs.drop(*[f"{p}_up_{c}" for p in "ab" for c in "ij"])
        found.append(stored(_judged(pairs, d, side, level, pair_work), "cell-pairs"))
    return found


def _both_sides(pairs: DataFrame, by: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Credit each side of a pair with the points of the other."""
    sides = [F.struct(*[F.col(f"{p}_{k}").alias(k) for k in keys], F.col(f"{q}_w").alias("c")) for p, q in ("ab", "ba")]
    return pairs.select(*by, F.explode(F.array(*sides)).alias("e")).select(*by, "e.*")


def all_coordinate_counts(coords: DataFrame, d, by: Sequence[str] = (), pair_work: int = PAIR_WORK) -> DataFrame:
    """B for every weighted coordinate of the set: ``by..., x, y, n_neighbors``.

    ``coords`` holds distinct ``by..., x, y`` with the number w of points
    there.  The counts equal those of measuring every pair.
    """
    side = as_col(d) * F.lit(BUCKET_SLACK)
    coords = stored(coords.select(*by, "x", "y", "w"), "coordinates")
    credits = [coords.select(*by, "x", "y", F.col("w").alias("c"))]
    for level, pairs in enumerate(cell_pairs(coords, d, by, pair_work)):
        points = _in_cells(coords, side, level)
        measured = pairs.where("fate = 'measured'").select(*by, "same", "a_i", "a_j", "b_i", "b_j")
        for p in "ab":
            measured = key_join(measured, _named(points, by, f"{p}_"), [*by, f"{p}_i", f"{p}_j"], null_safe=by)
        once = ~F.col("same") | (F.struct("a_x", "a_y") < F.struct("b_x", "b_y"))
        near = distance(F.col("a_x"), F.col("a_y"), F.col("b_x"), F.col("b_y")) <= as_col(d)
        credits.append(_both_sides(measured.where(once & near), by, "xy"))
        if level == 0:
            continue  # the widest cells are wider than D, so none counts as a whole
        whole = pairs.where("fate = 'whole'")
        others = _both_sides(whole.where("NOT same"), by, "ij").withColumn("own", F.lit(0))
        inside = whole.where("same").select(*by, F.col("a_i").alias("i"), F.col("a_j").alias("j"), F.col("a_w").alias("c"), F.lit(1).alias("own"))
        totals = others.unionByName(inside).groupBy(*by, "i", "j").agg(F.sum("c").alias("c"), F.max("own").alias("own"))
        # A coordinate's own points are counted already.
        credited = key_join(points, totals, [*by, "i", "j"], null_safe=by)
        credits.append(credited.select(*by, "x", "y", (F.col("c") - F.col("own") * F.col("w")).alias("c")))
    return reduce(DataFrame.unionByName, credits).groupBy(*by, "x", "y").agg(F.sum("c").alias("n_neighbors"))
