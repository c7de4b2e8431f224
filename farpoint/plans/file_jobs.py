"""Jobs over uploaded point files (``point_lines``) and their manifest
(``point_files``)."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.operators import compare, grid
from farpoint.operators import kcenter as kc
from farpoint.operators import neighbors as nb
from farpoint.plans.cluster_jobs import auto_radius
from farpoint.plans.outlier_jobs import load_points
from farpoint.session import run_path, store_path
from farpoint.sources import text
from farpoint.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "point_lines").select("path", "line_no", "line")


def parse_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with its coordinates or the reason it fails."""
    return text.parse_points(_lines(spark, tables_dir))


def read_points(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Point sets of the fully valid files (``path, id, x, y``); each failed
    file and its first invalid line is written under ``report_path``."""
    lines = _lines(spark, tables_dir)
    path = report_path or run_path(spark, "read_points_failed")
    text.failed_files(lines).write.mode("overwrite").parquet(path)
    return text.read_points(lines)


def _content_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file an order-aware fingerprint of its whole line sequence: the
    line count and two independent sums of per-line hashes of
    (line_no, line).  Combinable per task, so a huge file costs no more
    than many small ones."""
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.hash("line_no", "line").cast("decimal(38,0)")
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("fp1"), F.sum(h2).alias("fp2")
    )


def identical_files(lines: DataFrame) -> DataFrame:
    """For each received file, the smallest other path with exactly the
    same line sequence: ``path, same_as``.

    Files are grouped by fingerprint; each is compared line by line with
    one candidate, the smallest other path of its group, through an
    equi-join on (line_no, line), which never gathers a file in one task
    and never forms all pairs of a group.
    """
    fp = _content_fingerprints(lines)
    key = ["n_lines", "fp1", "fp2"]
    firsts = fp.groupBy(*key).agg(
        F.min("path").alias("p1"),
        F.count(F.lit(1)).alias("n_files"),
    ).where(F.col("n_files") > 1)
    # The second smallest path of a group is the candidate of the smallest.
    seconds = fp.join(firsts.select(*key, "p1"), on=key).where(F.col("path") != F.col("p1")).groupBy(*key).agg(
        F.min("path").alias("p2")
    )
    cands = (
        fp.join(firsts.select(*key, "p1"), on=key)
        .join(seconds, on=key)
        .select("path", "n_lines", F.when(F.col("path") == F.col("p1"), F.col("p2")).otherwise(F.col("p1")).alias("same_as"))
    )
    a = lines.select("path", "line_no", "line")
    b = lines.select(F.col("path").alias("same_as"), "line_no", "line")
    matched = cands.join(a, on="path").join(b, on=["same_as", "line_no", "line"])
    agreed = matched.groupBy("path", "same_as", "n_lines").agg(F.count(F.lit(1)).alias("n_equal"))
    return agreed.where(F.col("n_equal") == F.col("n_lines")).select("path", "same_as")


def point_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest against received lines, per path found in either."""
    lines = _lines(spark, tables_dir)
    files = read_table(spark, tables_dir, "point_files").select("path", "dataset", "uploaded_at")
    status = text.file_status(text.parse_points(lines))
    same = identical_files(lines)
    listed = files.withColumn("in_manifest", F.lit(True))
    received = status.withColumn("received", F.lit(True))
    merged = listed.join(received, on="path", how="full_outer").join(same, on="path", how="left")
    zero = F.lit(0).cast("bigint")
    return merged.select(
        "path",
        F.coalesce(F.col("in_manifest"), F.lit(False)).alias("in_manifest"),
        F.coalesce(F.col("received"), F.lit(False)).alias("received"),
        F.coalesce(F.col("n_lines"), zero).alias("n_lines"),
        F.coalesce(F.col("n_valid"), zero).alias("n_valid"),
        F.coalesce(F.col("n_invalid"), zero).alias("n_invalid"),
        F.col("bad_line").alias("first_invalid"),
        "dataset",
        "uploaded_at",
        "same_as",
    )


# Exactly-once landing --------------------------------------------------------

def land_point_files(lines: DataFrame, files: DataFrame, store: str) -> str:
    """Land the valid lines of files not landed before, once.

    Valid lines are appended to ``<store>/points`` (partitioned by
    dataset) and invalid ones to ``<store>/quarantine`` with a reason,
    both tagged with a fresh batch id.  Only then is the batch committed
    by appending its paths to ``<store>/landed_files``.  Files already
    committed are skipped, so a rerun lands nothing twice; rows of a batch
    that stopped before committing are never read (see ``landed_points``)
    and its files are landed again by the next run.
    Returns the batch id.
    """
    spark = lines.sparkSession
    batch = uuid.uuid4().hex
    done = _committed(spark, store)
    todo = lines if done is None else lines.join(done.select("path").distinct(), on="path", how="left_anti")
    parsed = todo.select("path", "line_no", "line", text.parse_line(F.col("line")).alias("p"))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    with_ds = parsed.join(files.select("path", "dataset"), on="path", how="left")
    tag = F.lit(batch).alias("batch_id")
    (
        with_ds.where(F.col("p.problem").isNull())
        .select("path", "line_no", "dataset", F.col("p.x").alias("x"), F.col("p.y").alias("y"), tag)
        .write.mode("append")
        .partitionBy("dataset")
        .parquet(f"{store}/points")
    )
    (
        parsed.where(F.col("p.problem").isNotNull())
        .select("path", "line_no", "line", F.col("p.problem").alias("reason"), tag)
        .write.mode("append")
        .parquet(f"{store}/quarantine")
    )
    parsed.select("path").distinct().select("path", tag).write.mode("append").parquet(f"{store}/landed_files")
    parsed.unpersist()
    return batch


def _committed(spark: SparkSession, store: str) -> DataFrame | None:
    """The committed files, or None before the first batch; any other failure
    to read them is raised, as files would otherwise land twice."""
    try:
        return spark.read.parquet(f"{store}/landed_files")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def landed_points(spark: SparkSession, store: str) -> DataFrame:
    """The committed landed points: ``path, line_no, dataset, x, y``."""
    done = _committed(spark, store)
    if done is None:
        return spark.createDataFrame([], "path string, line_no bigint, dataset string, x double, y double")
    # The folder names hold the dataset; without a schema "007" would turn into 7.
    schema = "path string, line_no bigint, x double, y double, batch_id string, dataset string"
    pts = spark.read.schema(schema).parquet(f"{store}/points")
    return pts.join(done, on=["path", "batch_id"], how="left_semi").select("path", "line_no", "dataset", "x", "y")


def quarantined_lines(spark: SparkSession, store: str) -> DataFrame:
    done = _committed(spark, store)
    if done is None:
        return spark.createDataFrame([], "path string, line_no bigint, line string, reason string")
    q = spark.read.parquet(f"{store}/quarantine")
    return q.join(done, on=["path", "batch_id"], how="left_semi").select("path", "line_no", "line", "reason")


def ingest_point_files(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Land every valid line of the uploaded files as a typed point, once,
    and quarantine the invalid ones; returns the landed points."""
    where = store or store_path(spark, "ingest_point_files", tables_dir)
    lines = _lines(spark, tables_dir)
    files = read_table(spark, tables_dir, "point_files")
    land_point_files(lines, files, where)
    return landed_points(spark, where)


# Outlier reports per uploaded file -------------------------------------------

def _file_points(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lines parsed once and kept for the several passes of a report:
    (accepted points, per-file status, first invalid line of failed
    files)."""
    parsed = text.parse_keep_line(_lines(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    status = text.file_status(parsed).select(
        "path",
        F.when(F.col("bad_line").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "bad_line",
        "n_lines",
    )
    return text.accepted_points(parsed), status, text.first_invalid(parsed)


def outlier_report_from_text(
    spark: SparkSession, tables_dir: str, d: float = 1.0, m: int = 3, top: int = 5, listing_path: str | None = None
) -> DataFrame:
    """For each uploaded file: status, first invalid line, and the exact,
    sure and uncertain outlier counts of the accepted files (each file is
    its own point set, ids are line numbers).  The exact method runs on every
    accepted file, whatever its size.  The ``top`` most isolated exact
    outliers and smallest cells of each file, and the first invalid line
    of each rejected file, are written under ``listing_path``."""
    points, status, failed = _file_points(spark, tables_dir)
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    path = listing_path or run_path(spark, "outlier_report_from_text")
    by = ["path"]
    # The exact outliers feed both the listing and the totals.
    coords = nb.weighted_coords(points, by).persist(StorageLevel.MEMORY_AND_DISK)
    found = nb.outlier_coords(coords, d, m, by).persist(StorageLevel.MEMORY_AND_DISK)
    outl = nb.attach_to_points(points, found, by, ["n_neighbors"])
    nb.rank_outliers(outl, top, by=by).select("path", "rank", F.col("id").alias("line_no"), "x", "y", "n_neighbors").write.mode(
        "overwrite"
    ).parquet(f"{path}/top_outliers")
    cells = grid.cell_counts(points, d, by=by)
    w = Window.partitionBy("path").orderBy("size", "i", "j")
    cells.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).write.mode("overwrite").parquet(
        f"{path}/smallest_cells"
    )
    failed.write.mode("overwrite").parquet(f"{path}/rejected")
    totals = compare.outlier_totals(points, d, m, by=by, coords=coords, found=found)
    ok = F.col("status") == "ok"
    return status.join(totals, on="path", how="left").select(
        "path",
        "status",
        "bad_line",
        F.when(ok, F.col("n_lines")).alias("n_points"),
        F.when(ok, F.col("n_exact")).alias("n_exact"),
        F.when(ok, F.col("n_sure")).alias("n_sure"),
        F.when(ok, F.col("n_uncertain")).alias("n_uncertain"),
    )


def kcenter_outlier_report_from_text(
    spark: SparkSession,
    tables_dir: str,
    m: int = 3,
    k: int = 4,
    groups: int = 2,
    centres_path: str | None = None,
) -> DataFrame:
    """For each accepted file, D from its two-round k-center radius and the
    sure and uncertain counts at that D;
    rejected files get nulls.  The final centres of each file are written
    under ``centres_path``."""
    points, status, _ = _file_points(spark, tables_dir)
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    by = ["path"]
    centres = kc.kcenter(points, k, groups, by)
    path = centres_path or run_path(spark, "kcenter_outlier_report_from_text")
    centres.write.mode("overwrite").parquet(path)
    per_file = auto_radius(points, m, k, groups, by=by, centres=spark.read.parquet(path))
    ok = F.col("status") == "ok"
    return status.join(per_file, on="path", how="left").select(
        "path",
        "status",
        F.when(ok, F.col("n_points")).alias("n_points"),
        F.when(ok, F.col("radius")).alias("radius"),
        F.when(ok, F.col("n_sure")).alias("n_sure"),
        F.when(ok, F.col("n_uncertain")).alias("n_uncertain"),
    )


def export_point_text(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Export the clean points as ``x,y`` text with a folder for each fleet, and
    load them back: ``fleet, x, y``.

    The export lies in ``output_path``, by default a stored folder of this input
    that the next run exports to again.
    """
    path = output_path or store_path(spark, "point_text", tables_dir)
    text.write_point_text(load_points(spark, tables_dir).select("fleet", "x", "y"), path)
    return text.read_point_text(spark, path, partitions)
