"""Nearest site of every point, for any number of sites.

Points and sites share a ladder of grids whose cells double in side.  For
each cell that holds points, the finest grid with a site in the 3×3 block
around it bounds how far the nearest site can be; of the sites within that
bound only those that can be nearest to some point of the cell are kept.
Points then meet the few sites of their own cell.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.functions.geometry import block_offsets, distance, is_finite

# Cells are taken this share of a side wider when sites are ruled out, so that
# rounding in x / side cannot lose one.
CELL_SLACK = 0.001
SHARES = 16


def _grid(points: DataFrame, sites: DataFrame) -> tuple[float, int] | None:
    """Side of the finest cells, about half the usual distance between sites,
    and the number of levels up to a grid that holds everything in one block."""
    s = sites.agg(
        F.count(F.lit(1)).alias("n"), (F.max("x") - F.min("x")).alias("w"), (F.max("y") - F.min("y")).alias("h"),
        F.max(F.greatest(F.abs("x"), F.abs("y"))).alias("reach"),
    ).first()
    if not s["n"]:
        return None
    far = points.agg(F.max(F.greatest(F.abs("x"), F.abs("y")))).first()[0] or 0.0
    reach = max(far, s["reach"])
    extent = max(s["w"], s["h"])
    side = max(extent / (2.0 * math.sqrt(s["n"])), reach * 2.0**-40) if extent else reach or 1.0
    return side, max(math.ceil(math.log2(max(reach / side, 1.0))), 0) + 2


def nearest_site(points: DataFrame, sites: DataFrame) -> DataFrame:
    """``id, x, y, site_id, dist`` for points (id, x, y) with unique ids and
    sites (site_id, x, y); ties go to the smallest site_id.

    Sites without finite coordinates are left out.  Without any site,
    site_id and dist are null.
    """
    sites = sites.where(is_finite(F.col("x")) & is_finite(F.col("y"))).select("site_id", "x", "y")
    grid = _grid(points, sites)
    if grid is None:
        return points.select("id", "x", "y", F.lit(None).cast("bigint").alias("site_id"), F.lit(None).cast("double").alias("dist"))
    side, n_levels = grid
    located = points.select("id", "x", "y", F.floor(F.col("x") / side).alias("i"), F.floor(F.col("y") / side).alias("j"))
    kept = _sites_by_cell(located.select("i", "j").distinct(), sites, side, n_levels)
    # The points of a dense cell are dealt over SHARES keys, each with the cell's sites.
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")
    around = kept.groupBy("i", "j").agg(F.collect_list(F.struct("site_id", "sx", "sy")).alias("sites")).select("*", shares)
    dealt = located.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int"))
    near = F.array_min(F.transform("sites", lambda s: F.struct(distance(F.col("x"), F.col("y"), s["sx"], s["sy"]).alias("dist"), s["site_id"].alias("site_id"))))
    return (
        dealt.join(around, ["i", "j", "share"]).select("id", "x", "y", near.alias("s"))
        .select("id", "x", "y", "s.site_id", "s.dist")
    )


def _sites_by_cell(cells: DataFrame, sites: DataFrame, side: float, n_levels: int) -> DataFrame:
    """The sites that can be nearest to a point of each cell: ``i, j, site_id, sx, sy``."""
    def up(index: str, levels: str):
        return F.expr(f"shiftright({index}, {levels})")

    # Sites are looked up two levels above the one that bounds the distance,
    # where 3×3 cells cover that bound.
    levels = F.explode(F.sequence(F.lit(0), F.lit(n_levels + 2))).alias("level")
    on_grid = sites.select(
        "site_id", F.col("x").alias("sx"), F.col("y").alias("sy"),
        F.floor(F.col("x") / side).alias("i"), F.floor(F.col("y") / side).alias("j"), levels,
    ).select("site_id", "sx", "sy", "level", up("i", "level").alias("ci"), up("j", "level").alias("cj"))
    around = (
        on_grid.select("level", "ci", "cj").distinct()
        .select("level", "ci", "cj", F.explode(block_offsets(1)).alias("o"))
        .select("level", (F.col("ci") + F.col("o.a")).alias("ci"), (F.col("cj") + F.col("o.b")).alias("cj"))
        .distinct()
    )
    bounded = (
        cells.select("i", "j", F.explode(F.sequence(F.lit(0), F.lit(n_levels))).alias("level"))
        .select("i", "j", "level", up("i", "level").alias("ci"), up("j", "level").alias("cj"))
        .join(around, ["level", "ci", "cj"], "left_semi")
        .groupBy("i", "j").agg((F.min("level") + 2).alias("level"))
    )
    probes = bounded.select("i", "j", "level", F.explode(block_offsets(1)).alias("o")).select(
        "i", "j", "level", (up("i", "level") + F.col("o.a")).alias("ci"), (up("j", "level") + F.col("o.b")).alias("cj")
    )

    def gap(site: str, index: str):
        """Smallest and largest distance along one axis from the site to the cell."""
        low = (F.col(index) - CELL_SLACK) * side - F.col(site)
        high = F.col(site) - (F.col(index) + 1 + CELL_SLACK) * side
        return F.greatest(low, high, F.lit(0.0)), F.greatest(F.abs(low), F.abs(high))

    (x_min, x_max), (y_min, y_max) = gap("sx", "i"), gap("sy", "j")
    reachable = F.min(F.sqrt(x_max * x_max + y_max * y_max)).over(Window.partitionBy("i", "j"))
    return (
        probes.join(on_grid, ["level", "ci", "cj"])
        .withColumn("reachable", reachable)
        .where(F.sqrt(x_min * x_min + y_min * y_min) <= F.col("reachable"))
        .select("i", "j", "site_id", "sx", "sy")
    )
