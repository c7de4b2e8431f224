"""Outlier jobs over the clean readings and over other tables seen as points.

Each job takes a SparkSession and the folder holding the input tables
(one Parquet file per table) and returns a DataFrame; parameters default
to the values the jobs are normally run with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.operators import compare, grid
from farpoint.operators import neighbors as nb
from farpoint.session import run_path
from farpoint.sources.readings import (
    clean_points,
    embedding_points,
    event_points,
    exclusion_counts,
    lineitem_points,
    xy_only,
)
from farpoint.sources.tables import read_table


def load_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean point table derived from ``readings``."""
    return clean_points(read_table(spark, tables_dir, "readings"))


def prepare_points(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Build and store the clean point table.

    Writes the table (and the count of excluded point ids by reason next
    to it) under ``output_path``, by default a folder in the shared
    checkpoint area, and returns the stored table, so later jobs start
    from the written copy instead of recomputing it.
    """
    readings = read_table(spark, tables_dir, "readings")
    path = output_path or run_path(spark, "clean_points")
    clean_points(readings).write.mode("overwrite").parquet(f"{path}/points")
    exclusion_counts(readings).write.mode("overwrite").parquet(f"{path}/excluded")
    return spark.read.parquet(f"{path}/points")


def point_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_points(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_points"))


def assign_cells(spark: SparkSession, tables_dir: str, d: float = 0.5) -> DataFrame:
    return grid.assign_cells(xy_only(load_points(spark, tables_dir)), d).select("id", "i", "j")


def cell_counts(spark: SparkSession, tables_dir: str, d: float = 0.5) -> DataFrame:
    return grid.cell_counts(load_points(spark, tables_dir), d)


def cell_neighborhoods(spark: SparkSession, tables_dir: str, d: float = 0.5) -> DataFrame:
    return grid.cell_neighborhoods(load_points(spark, tables_dir), d)


def classify_cells(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5) -> DataFrame:
    return grid.classify_cells(load_points(spark, tables_dir), d, m)


def approx_outliers(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5) -> DataFrame:
    return grid.approx_outliers(load_points(spark, tables_dir), d, m)


def smallest_cells(spark: SparkSession, tables_dir: str, d: float = 0.5, top: int = 10) -> DataFrame:
    return grid.smallest_cells(load_points(spark, tables_dir), d, top)


def dense_cells(spark: SparkSession, tables_dir: str, d: float = 0.5, top: int = 10) -> DataFrame:
    return grid.dense_cells(load_points(spark, tables_dir), d, top)


def point_outlier_labels(
    spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5, output_path: str | None = None
) -> DataFrame:
    """Label every clean point and store the labels partitioned by label."""
    labels = grid.point_labels(xy_only(load_points(spark, tables_dir)), d, m).select(
        "id", "i", "j", "n3", "n7", "label"
    )
    path = output_path or run_path(spark, "point_outlier_labels")
    labels.write.mode("overwrite").partitionBy("label").parquet(path)
    return spark.read.parquet(path).select("id", "i", "j", "n3", "n7", "label")


def distance_join(spark: SparkSession, tables_dir: str, d: float = 0.02) -> DataFrame:
    return nb.distance_join(load_points(spark, tables_dir), d)


def neighbor_counts(spark: SparkSession, tables_dir: str, d: float = 0.1) -> DataFrame:
    return nb.neighbor_counts(load_points(spark, tables_dir), d)


def exact_outliers(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5) -> DataFrame:
    return nb.exact_outliers(load_points(spark, tables_dir), d, m)


def exact_outlier_count(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5) -> DataFrame:
    return nb.exact_outlier_count(load_points(spark, tables_dir), d, m)


def top_outliers(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5, top: int = 10) -> DataFrame:
    return nb.top_outliers(load_points(spark, tables_dir), d, m, top)


def exact_vs_approx_agreement(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5) -> DataFrame:
    return compare.agreement(load_points(spark, tables_dir), d, m)


def compare_outliers(
    spark: SparkSession,
    tables_dir: str,
    d: float = 0.5,
    m: int = 5,
    top: int = 10,
    listing_path: str | None = None,
) -> DataFrame:
    """Exact and grid totals for one D and M side by side:
    ``n_points, n_exact, n_sure, n_uncertain``.

    The two listings that go with the totals, the ``top`` most isolated
    exact outliers and the ``top`` smallest cells, are written under
    ``listing_path`` (by default in the shared checkpoint area).
    """
    path = listing_path or run_path(spark, "compare_outliers")
    # The clean points and the exact outliers are computed once and stored.
    xy_only(load_points(spark, tables_dir)).write.mode("overwrite").parquet(f"{path}/points")
    points = spark.read.parquet(f"{path}/points")
    coords = nb.weighted_coords(points)
    nb.outlier_coords(coords, d, m).write.mode("overwrite").parquet(f"{path}/outlier_coordinates")
    found = spark.read.parquet(f"{path}/outlier_coordinates")
    ranked = nb.rank_outliers(nb.attach_to_points(points, found, [], ["n_neighbors"]), top)
    ranked.select("rank", "id", "x", "y", "n_neighbors").write.mode("overwrite").parquet(f"{path}/top_outliers")
    grid.smallest_cells(points, d, top).write.mode("overwrite").parquet(f"{path}/smallest_cells")
    return compare.outlier_totals(points, d, m, coords=coords, found=found)


def duplicate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates held by two or more distinct ids: ``x, y, n_points,
    min_id``.  -0.0 and 0.0 are the same coordinate."""
    pts = load_points(spark, tables_dir)
    zero = F.lit(0.0)
    x = F.when(F.col("x") == zero, zero).otherwise(F.col("x"))
    y = F.when(F.col("y") == zero, zero).otherwise(F.col("y"))
    return (
        pts.select(x.alias("x"), y.alias("y"), "id")
        .groupBy("x", "y")
        .agg(F.count(F.lit(1)).alias("n_points"), F.min("id").alias("min_id"))
        .where(F.col("n_points") >= 2)
    )


def events_approx_outliers(spark: SparkSession, tables_dir: str, d: float = 10.0, m: int = 5) -> DataFrame:
    """Outlier totals over the event log: hours since 2024-01-01 against value."""
    return compare.outlier_totals(event_points(read_table(spark, tables_dir, "events")), d, m)


def embedding_plane_outliers(spark: SparkSession, tables_dir: str, d: float = 0.05, m: int = 5) -> DataFrame:
    """Outlier totals over vectors projected on their first two coordinates."""
    return compare.outlier_totals(embedding_points(read_table(spark, tables_dir, "embeddings")), d, m)


def lineitem_density_outliers(spark: SparkSession, tables_dir: str, d: float = 1.5, m: int = 30) -> DataFrame:
    """Outlier totals over order lines as quantity-price points, a dense and
    duplicate-heavy case: collapsing equal coordinates and pruning dense
    cells leave the exact join almost nothing to do."""
    return compare.outlier_totals(lineitem_points(read_table(spark, tables_dir, "lineitem")), d, m)


def outliers_by_fleet(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5) -> DataFrame:
    """Exact and grid totals within each fleet's own points (null fleet
    is its own group)."""
    pts = load_points(spark, tables_dir).select("fleet", "id", "x", "y")
    return compare.outlier_totals(pts, d, m, by=["fleet"])


def outliers_by_day(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5) -> DataFrame:
    """Grid totals per calendar day of observation, each day its own set."""
    pts = load_points(spark, tables_dir).select(F.to_date("observed_at").alias("day"), "id", "x", "y")
    totals = grid.totals_from_cells(grid.classify_cells(pts, d, m, by=["day"]), by=["day"])
    return totals.select("day", "n_points", "n_sure", "n_uncertain")


def outliers_by_source(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5) -> DataFrame:
    """Per device, its points labelled sure or uncertain against the whole
    clean set, and their share."""
    pts = load_points(spark, tables_dir).select("id", "x", "y", "source_id")
    labelled = grid.point_labels(pts, d, m)
    zero = F.lit(0).cast("bigint")
    out = labelled.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.sum(F.when(F.col("label") == grid.SURE, 1)), zero).cast("bigint").alias("n_sure"),
        F.coalesce(F.sum(F.when(F.col("label") == grid.UNCERTAIN, 1)), zero).cast("bigint").alias("n_uncertain"),
    )
    return out.withColumn("share", ((F.col("n_sure") + F.col("n_uncertain")) / F.col("n_points")).cast("double"))


def outlier_episodes(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5) -> DataFrame:
    """Unbroken runs of outliers in each device's points, in order of time:
    ``source_id, first_id, started_at, ended_at, n_points``.

    Long episodes point to a lasting fault, short ones to a stray fix.  The
    outlying points of one episode have the same number of normal points
    before them.  These are counted by day first, so that no task has to sort
    all points of a busy device.
    """
    points = load_points(spark, tables_dir).select("id", "x", "y", "source_id", "observed_at", F.to_date("observed_at").alias("day"))
    outliers = nb.exact_outliers(points, d, m).select("id", F.lit(1).alias("outlier"))
    flagged = points.join(outliers, "id", "left")
    normal = F.count(F.when(F.col("outlier").isNull(), 1))
    earlier_days = Window.partitionBy("source_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = flagged.groupBy("source_id", "day").agg(normal.alias("n")).select(
        "source_id", "day", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("before_day")
    )
    in_day = Window.partitionBy("source_id", "day").orderBy("observed_at", "id").rowsBetween(Window.unboundedPreceding, 0)
    runs = (
        flagged.withColumn("in_day", normal.over(in_day)).where("outlier = 1")
        .join(days, ["source_id", "day"]).withColumn("run", F.col("before_day") + F.col("in_day"))
    )
    moment = F.struct("observed_at", "id")
    return runs.groupBy("source_id", "run").agg(F.min(moment).alias("first"), F.max(moment).alias("last"), F.count(F.lit(1)).alias("n_points")).select(
        "source_id", F.col("first.id").alias("first_id"), F.col("first.observed_at").alias("started_at"),
        F.col("last.observed_at").alias("ended_at"), "n_points",
    )


def top_outliers_by_fleet(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5, top: int = 5) -> DataFrame:
    pts = load_points(spark, tables_dir).select("fleet", "id", "x", "y")
    ranked = nb.rank_outliers(nb.exact_outliers(pts, d, m, by=["fleet"]), top, by=["fleet"])
    return ranked.select("fleet", "rank", "id", "n_neighbors")
