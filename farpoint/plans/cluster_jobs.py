"""k-center jobs over the clean readings and the fixed service sites."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.functions.joins import key_join
from farpoint.operators import grid
from farpoint.operators import kcenter as kc
from farpoint.operators import neighbors as nb
from farpoint.operators import partial_cover
from farpoint.operators.density import density_clusters as clusters_of
from farpoint.operators.nearest import nearest_site
from farpoint.operators.tile_counts import Case, points_within
from farpoint.plans.outlier_jobs import load_points
from farpoint.session import run_path, stored
from farpoint.sources.readings import xy_only
from farpoint.sources.tables import read_table


def _persisted_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean points kept for the repeated passes of the traversal."""
    return xy_only(load_points(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def farthest_first(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    return kc.farthest_first(_persisted_points(spark, tables_dir), k).select("pick", "id", "x", "y", "dist")


def kcenter_coreset(spark: SparkSession, tables_dir: str, k: int = 8, groups: int = 4) -> DataFrame:
    return kc.kcenter_coreset(_persisted_points(spark, tables_dir), k, groups)


def kcenter(spark: SparkSession, tables_dir: str, k: int = 8, groups: int = 4) -> DataFrame:
    return kc.kcenter(_persisted_points(spark, tables_dir), k, groups)


def kcenter_with_outliers(
    spark: SparkSession, tables_dir: str, k: int = 32, percent: int = 1, left_out_path: str | None = None
) -> DataFrame:
    """k centres that serve all but the farthest ``percent`` of the points:
    ``pick, id, x, y, radius``.

    The points left out are written to ``left_out_path`` (id, x, y, dist), by
    default a folder of this run.
    """
    points = stored(xy_only(load_points(spark, tables_dir)), "points")
    centres, left_out = partial_cover.kcenter_with_outliers(points, k, points.count() * percent // 100)
    left_out.write.parquet(left_out_path or run_path(spark, "points_left_out"))
    return centres


def radius_by_k(spark: SparkSession, tables_dir: str, k_max: int = 16) -> DataFrame:
    return kc.radius_by_k(_persisted_points(spark, tables_dir), k_max)


def kcenter_assignments(spark: SparkSession, tables_dir: str, k: int = 8, groups: int = 4) -> DataFrame:
    points = _persisted_points(spark, tables_dir)
    centres = kc.kcenter(points, k, groups)
    return kc.nearest_centre(points, centres).select("id", "pick", "dist")


def kcenter_cluster_summary(spark: SparkSession, tables_dir: str, k: int = 8, groups: int = 4) -> DataFrame:
    points = _persisted_points(spark, tables_dir)
    centres = kc.kcenter(points, k, groups)
    near = kc.nearest_centre(points, centres)
    return near.groupBy("pick").agg(
        F.first("center_id").alias("center_id"),
        F.count(F.lit(1)).alias("n_points"),
        F.max("dist").alias("max_dist"),
        F.avg("dist").alias("mean_dist"),
    )


def auto_radius(
    points: DataFrame,
    m,
    k: int,
    groups,
    by: list[str] | None = None,
    centres: DataFrame | None = None,
    k_col: str | None = None,
    small_keys: bool = False,
) -> DataFrame:
    """Outlier distance from a two-round k-center radius, then grid totals
    at that distance: ``by..., n_points, radius, n_sure, n_uncertain``.

    With keys, every key gets its own centres, radius and grid (the grid
    side is a per-row column); a key whose radius is 0 gets null counts.
    ``centres`` may pass centres already computed by ``kcenter``; ``m``,
    ``groups`` and ``k_col`` may name key columns holding per-key values.
    """
    by = list(by or [])
    if centres is None:
        centres = kc.kcenter(points, k, groups, by, k_col, small_keys)
    radius = kc.clustering_radius(points, centres, by).select(*by, "radius")
    if not by:
        row = radius.collect()
        if not row or row[0]["radius"] is None:
            raise ValueError("no points: the k-center radius is undefined")
        r = row[0]["radius"]
        if r == 0:
            raise ValueError("the k-center radius is 0: every point coincides with a centre")
        totals = grid.totals_from_cells(grid.classify_cells(points, r, m))
        return totals.select("n_points", F.lit(r).alias("radius"), "n_sure", "n_uncertain")
    counts = points.groupBy(*by).agg(F.count(F.lit(1)).alias("n_points"))
    with_r = key_join(points, radius.where(F.col("radius") > 0), by, null_safe=by)
    totals = grid.totals_from_cells(grid.classify_cells(with_r, "radius", m, [*by, "radius"]), [*by, "radius"])
    out = key_join(key_join(counts, radius, by, how="left", null_safe=by), totals.drop("n_points", "radius"), by, how="left", null_safe=by)
    return out.select(*by, "n_points", "radius", "n_sure", "n_uncertain")


def auto_radius_outliers(spark: SparkSession, tables_dir: str, m: int = 5, k: int = 8, groups: int = 4) -> DataFrame:
    """D from the two-round k-center radius of the clean readings, then
    the sure and uncertain totals at that D."""
    return auto_radius(_persisted_points(spark, tables_dir), m, k, groups)


def auto_radius_by_fleet(spark: SparkSession, tables_dir: str, m: int = 5, k: int = 8, groups: int = 4) -> DataFrame:
    points = load_points(spark, tables_dir).select("fleet", "id", "x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    return auto_radius(points, m, k, groups, by=["fleet"])


def kcenter_by_day(spark: SparkSession, tables_dir: str, k: int = 8, groups: int = 4) -> DataFrame:
    """Per observation day, the two-round k-center radius of that day's
    clean points: ``day, n_points, radius, far_id``, with ``far_id`` the
    point reaching the radius.  Tracks how far the fleet spreads from day
    to day; every day is its own key in one set of distributed passes."""
    points = (
        load_points(spark, tables_dir)
        .select(F.to_date("observed_at").alias("day"), "id", "x", "y")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    by = ["day"]
    centres = kc.kcenter(points, k, groups, by)
    radius = kc.clustering_radius(points, centres, by)
    counts = points.groupBy("day").agg(F.count(F.lit(1)).alias("n_points"))
    return key_join(counts, radius, by, how="left", null_safe=by).select(
        "day", "n_points", "radius", F.col("id").alias("far_id")
    )


def novelty_by_training_radius(
    spark: SparkSession,
    tables_dir: str,
    split_at: str = "2026-03-22 00:00:00",
    k: int = 8,
    groups: int = 4,
    model_path: str | None = None,
) -> DataFrame:
    """Fit k-center on readings observed before ``split_at`` and flag later
    readings farther from every centre than the training radius.

    The fitted centres and radius are stored under ``model_path`` (by
    default in the shared checkpoint area) so new readings can be scored
    against them later with ``score_novelty``.
    """
    points = load_points(spark, tables_dir)
    cut = F.lit(split_at).cast("timestamp_ntz")
    train = xy_only(points.where(F.col("observed_at") < cut)).persist(StorageLevel.MEMORY_AND_DISK)
    test = xy_only(points.where(F.col("observed_at") >= cut))
    centres = kc.kcenter(train, k, groups)
    radius = kc.clustering_radius(train, centres).first()["radius"]
    model = centres.withColumn("radius", F.lit(radius).cast("double"))
    path = model_path or run_path(spark, "novelty_model")
    model.write.mode("overwrite").parquet(path)
    return score_novelty(test, spark.read.parquet(path))


def score_novelty(points: DataFrame, model: DataFrame) -> DataFrame:
    """Points farther from their nearest stored centre than the stored
    radius: ``id, pick, dist``."""
    centres = model.select("pick", "id", "x", "y")
    radius = model.agg(F.max("radius")).first()[0]
    if radius is None:
        return points.sparkSession.createDataFrame([], "id bigint, pick int, dist double")
    near = kc.nearest_centre(points, centres)
    return near.where(F.col("dist") > F.lit(float(radius))).select("id", "pick", "dist")


# Fixed service sites -------------------------------------------------------

def nearest_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean point with its nearest site: ``id, x, y, site_id, dist``;
    ties go to the smallest site_id."""
    return nearest_site(xy_only(load_points(spark, tables_dir)), read_table(spark, tables_dir, "sites"))


def nearest_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_sites(spark, tables_dir).select("id", "site_id", "dist")


def clustering_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    near = nearest_sites(spark, tables_dir)
    best = F.max(F.struct(F.col("dist"), (-F.col("id")).alias("nid"), "id", "site_id")).alias("b")
    return near.agg(best).select(
        F.col("b.dist").alias("radius"), F.col("b.id").alias("id"), F.col("b.site_id").alias("site_id")
    )


def site_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    sites = read_table(spark, tables_dir, "sites").select(
        "site_id", F.regexp_replace(F.col("name"), r"^\s+|\s+$", "").alias("name")
    )
    per_site = nearest_sites(spark, tables_dir).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.max("dist").alias("max_dist"), F.avg("dist").alias("mean_dist")
    )
    return sites.join(per_site, on="site_id", how="left").select(
        "site_id",
        "name",
        F.coalesce(F.col("n_points"), F.lit(0).cast("bigint")).alias("n_points"),
        "max_dist",
        "mean_dist",
    )


def outliers_by_site(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5) -> DataFrame:
    """Per service site, the clean points nearest to it and how many of
    them are exact, sure and uncertain outliers of the whole clean set:
    ``site_id, n_points, n_exact, n_sure, n_uncertain``.  Shows which
    sites' surroundings hold the isolated readings."""
    points = xy_only(load_points(spark, tables_dir))
    near = nearest_sites(spark, tables_dir).select("id", "site_id")
    labels = grid.point_labels(points, d, m).select("id", "label")
    exact = nb.exact_outliers(points, d, m).select("id", F.lit(True).alias("is_exact"))
    rows = near.join(labels, on="id").join(exact, on="id", how="left")

    def n(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    return rows.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        n(F.col("is_exact").isNotNull()).alias("n_exact"),
        n(F.col("label") == grid.SURE).alias("n_sure"),
        n(F.col("label") == grid.UNCERTAIN).alias("n_uncertain"),
    )


def propose_sites(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5, k: int = 8) -> DataFrame:
    """Where to open up to ``k`` further sites: ``pick, id, x, y, dist, radius_after``.

    Each proposal is the point farthest from all sites, existing or proposed
    before; points with at most ``m`` points within ``d`` are strays and never
    proposed.  ``dist`` is how far the point was from a site, ``radius_after``
    how far the worst served point is once the site is added.
    """
    served = stored(nearest_sites(spark, tables_dir).select("id", "x", "y", "dist"), "served")
    strays = points_within(nb.weighted_coords(served), [Case(float(d), int(m))]).select("x", "y")
    candidates = stored(served.join(strays, ["x", "y"], "left_anti"), "candidates")
    return kc.extend_centres(candidates.select("id", "x", "y", "dist"), k)


def density_clusters(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5) -> DataFrame:
    """Clusters of the clean points that are no outliers, chained by steps of
    at most ``d``: ``id, cluster_id`` (null for outliers)."""
    return clusters_of(xy_only(load_points(spark, tables_dir)), d, m)


def uncovered_points(spark: SparkSession, tables_dir: str, r: float = 10.0) -> DataFrame:
    return nearest_sites(spark, tables_dir).where(F.col("dist") > F.lit(float(r))).select(
        "id", "x", "y", "site_id", "dist"
    )


def nearest_site_distance_quantiles(
    spark: SparkSession, tables_dir: str, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """Approximate quantiles of the nearest-site distance, within 0.5% of the value.

    Distances are counted in buckets whose limits grow by 1%, with 0 apart,
    so the bound holds for any spread of distances and only the counts are
    sorted.
    """
    growth = math.log(1.01)
    bucket = F.when(F.col("dist") > 0, F.floor(F.log("dist") / growth))
    counts = nearest_sites(spark, tables_dir).groupBy(bucket.alias("bucket")).count()
    up_to = F.sum("count").over(Window.orderBy("bucket"))
    ranked = counts.select("bucket", up_to.alias("rank"), F.sum("count").over(Window.partitionBy()).alias("n"))
    asked = ranked.withColumn("p", F.explode(F.array(*(F.lit(float(p)) for p in probabilities))))
    first = asked.where(F.col("rank") >= F.col("p") * F.col("n")).groupBy("p").agg(F.min_by("bucket", "rank").alias("bucket"))
    return first.select("p", F.coalesce(F.exp((F.col("bucket") + 0.5) * growth), F.lit(0.0)).alias("dist_q"))
