"""Clusters of any shape: points that are no outliers, chained by steps of at most D.

Cells are so small that all their points lie within D of each other and of
the points in the eight cells around.  Links are therefore found between
cells, and distances are measured only between cells farther apart that are
not connected yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.geometry import cell_side, distance, floor_index, in_buckets, normalize_zero
from farpoint.operators.neighbors import PRUNE_SLACK, near_pairs, outlier_coords
from farpoint.session import checkpoint_dir

# Half of the cells around a cell, so that each pair of cells comes up once.
ADJACENT = [(a, b) for a in (0, 1) for b in (-1, 0, 1) if (a, b) > (0, 0)]
WITHIN_REACH = [(a, b) for a in range(4) for b in range(-3, 4) if (a, b) > (0, 0) and (a, b) not in ADJACENT]


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b): the smallest node it is connected to.

    Each round links every node's larger, then its smaller neighbours to the
    smallest one (Kiveris et al. 2014), so that long chains fold up in few
    rounds.  Rounds end when the links no longer change.
    """
    checkpoint_dir(links.sparkSession)

    def fold(links: DataFrame, larger: bool) -> DataFrame:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        seen = both if larger else both.where("b < a")
        least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = seen.join(least, "a").where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return (moved if larger else moved.unionByName(least.select("a", F.col("least").alias("b")))).distinct()

    def state(links: DataFrame):
        return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    before, now = None, state(links)
    while now != before:
        links = fold(fold(links, larger=True), larger=False).checkpoint()
        before, now = now, state(links)
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _cell_pairs(cells: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Pairs of cells at the given offsets, by the name of each: ``a, b``."""
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in offsets])
    moved = cells.select(F.col("cell").alias("a"), "i", "j", F.explode(steps).alias("o")).select(
        "a", (F.col("i") + F.col("o.a")).alias("i"), (F.col("j") + F.col("o.b")).alias("j")
    )
    return moved.join(cells.select(F.col("cell").alias("b"), "i", "j"), ["i", "j"]).select("a", "b")


def density_clusters(points: DataFrame, d: float, m: int) -> DataFrame:
    """``id, cluster_id`` for every point (id, x, y): the smallest id of its
    cluster, null for outliers (at most M points within D).

    Equal coordinates share a cluster.  Coordinates too far out for cells of
    their own are linked by measured distances alone.
    """
    checkpoint_dir(points.sparkSession)
    at = points.select("id", normalize_zero(F.col("x")).alias("x"), normalize_zero(F.col("y")).alias("y"))
    coords = at.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"), F.min("id").alias("first_id")).checkpoint()
    outliers = outlier_coords(coords.select("x", "y", "w"), d, m).select("x", "y")
    side = cell_side(d) * F.lit(PRUNE_SLACK)
    near = in_buckets(F.col("x"), side) & in_buckets(F.col("y"), side)
    dense = coords.join(outliers, ["x", "y"], "left_anti").select("x", "y", "first_id", near.alias("near")).checkpoint()

    placed = dense.where("near").withColumn("i", floor_index(F.col("x"), side)).withColumn("j", floor_index(F.col("y"), side))
    cells = placed.groupBy("i", "j").agg(F.min("first_id").alias("cell")).checkpoint()
    adjacent = _cell_pairs(cells, ADJACENT)
    patches = connected_components(adjacent)

    def patch(pairs: DataFrame, cell: str, name: str) -> DataFrame:
        joined = pairs.join(patches.select(F.col("node").alias(cell), F.col("component").alias(name)), cell, "left")
        return joined.withColumn(name, F.coalesce(name, cell))

    apart = patch(patch(_cell_pairs(cells, WITHIN_REACH), "a", "pa"), "b", "pb").where("pa <> pb")
    members = placed.join(cells, ["i", "j"]).select("cell", "x", "y")
    measured = (
        apart.join(members.select(F.col("cell").alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay")), "a")
        .join(members.select(F.col("cell").alias("b"), F.col("x").alias("bx"), F.col("y").alias("by")), "b")
        .where(distance(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")) <= F.lit(float(d)))
    )
    links = measured.select(F.col("pa").alias("a"), F.col("pb").alias("b"))
    of_cells = patch(cells.select("i", "j", F.col("cell").alias("a")), "a", "patch").select("i", "j", "patch")
    far = dense.where("NOT near").select("x", "y", F.col("first_id").alias("patch"))
    located = placed.join(of_cells, ["i", "j"]).select("x", "y", "patch").unionByName(far)
    if not far.isEmpty():
        columns = ["x", "y", "patch"]
        links = links.unionByName(near_pairs(far, located, d, [], columns, columns).select(F.col("l_patch").alias("a"), F.col("r_patch").alias("b")))
    bridges = connected_components(links).select(F.col("node").alias("patch"), "component")
    of_coords = located.join(bridges, "patch", "left").select("x", "y", F.coalesce("component", "patch").alias("cluster_id"))
    return at.join(of_coords, ["x", "y"], "left").select("id", "cluster_id")
