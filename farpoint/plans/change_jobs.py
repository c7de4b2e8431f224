"""Corrections to readings, point sets as of a time, and stored tables
kept up to date by later runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.geometry import is_finite
from farpoint.operators import grid
from farpoint.plans.outlier_jobs import load_points
from farpoint.session import store_path
from farpoint.sources import store
from farpoint.sources.readings import dedupe_readings
from farpoint.sources.tables import read_table

UPSERT = "upsert"
DELETE = "delete"


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per point_id the change that wins: latest ``changed_at``, ties to the
    larger ``change_id``; redelivered copies (same change_id) are
    identical and count once.  Ops other than exactly 'upsert' and
    'delete' are not changes.  ``point_id, op, x, y, changed_at,
    change_id``."""
    known = changes.where(F.col("op").isin(UPSERT, DELETE))
    win = F.max(F.struct("changed_at", "change_id", "op", "x", "y")).alias("w")
    return known.groupBy("point_id").agg(win).select(
        "point_id",
        F.col("w.op").alias("op"),
        F.col("w.x").alias("x"),
        F.col("w.y").alias("y"),
        F.col("w.changed_at").alias("changed_at"),
        F.col("w.change_id").alias("change_id"),
    )


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Current points from base positions (``point_id, x, y``, one row per
    id) and raw changes: a winning delete removes the point, a winning
    upsert sets x and y (nulls included) or inserts the id.  Keeps the
    ids whose coordinates are finite: ``id, x, y, changed``."""
    win = winning_changes(changes).select(
        "point_id", "op", F.col("x").alias("cx"), F.col("y").alias("cy")
    )
    merged = base.select("point_id", "x", "y").join(win, on="point_id", how="full_outer")
    is_up = F.col("op") == UPSERT
    current = merged.where(F.col("op").isNull() | is_up).select(
        F.col("point_id").alias("id"),
        F.when(is_up, F.col("cx")).otherwise(F.col("x")).alias("x"),
        F.when(is_up, F.col("cy")).otherwise(F.col("y")).alias("y"),
        F.col("op").isNotNull().alias("changed"),
    )
    return current.where(is_finite(F.col("x")) & is_finite(F.col("y")))


def _base(readings: DataFrame) -> DataFrame:
    return dedupe_readings(readings, ["point_id", "x", "y"])


def current_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = read_table(spark, tables_dir, "readings")
    changes = read_table(spark, tables_dir, "point_changes")
    return apply_changes(_base(readings), changes)


POINT_SCHEMA = "id bigint, x double, y double, changed boolean"


def merge_point_changes(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply the changes to the readings' points and merge the result into
    the stored point table keyed by id; a second run with the same input
    finds nothing to change.  Returns the stored table."""
    path = store_dir or store_path(spark, "merged_points", tables_dir)
    store.sync_table(spark, path, current_points(spark, tables_dir), ["id"])
    return store.read_table(spark, path, POINT_SCHEMA).select("id", "x", "y", "changed")


def points_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-15 00:00:00") -> DataFrame:
    """The clean point set as known at ``as_of``: readings received and
    changes made by then."""
    t = F.lit(as_of).cast("timestamp_ntz")
    readings = read_table(spark, tables_dir, "readings").where(F.col("received_at") <= t)
    changes = read_table(spark, tables_dir, "point_changes").where(F.col("changed_at") <= t)
    return apply_changes(_base(readings), changes).select("id", "x", "y")


LABEL_SCHEMA = "id bigint, i bigint, j bigint, n3 bigint, n7 bigint, label string"


def refresh_outlier_labels(
    spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5, store_dir: str | None = None
) -> DataFrame:
    """Grid labels of the current (changed) point set, kept in a stored
    label table: changed labels are upserted and deleted points removed;
    a refresh with nothing new writes nothing.  Returns the stored table."""
    labels = grid.point_labels(current_points(spark, tables_dir).select("id", "x", "y"), d, m).select(
        "id", "i", "j", "n3", "n7", "label"
    )
    path = store_dir or store_path(spark, "outlier_labels", tables_dir)
    store.sync_table(spark, path, labels, ["id"])
    return store.read_table(spark, path, LABEL_SCHEMA).select("id", "i", "j", "n3", "n7", "label")


CELL_SCHEMA = "day date, i bigint, j bigint, size bigint"


def daily_cell_counts(points: DataFrame, d: float) -> DataFrame:
    pts = points.select(F.to_date("observed_at").alias("day"), "x", "y")
    return grid.cell_counts(pts, d, by=["day"]).select("day", "i", "j", "size")


def incremental_cell_counts(
    spark: SparkSession, tables_dir: str, d: float = 0.5, store_dir: str | None = None
) -> DataFrame:
    """Per-day cell counts upserted by (day, i, j) into a stored table, so
    it always equals the counts over all input seen; rerunning over the
    same input changes nothing.  Returns the stored table."""
    counts = daily_cell_counts(load_points(spark, tables_dir), d)
    path = store_dir or store_path(spark, "daily_cell_counts", tables_dir)
    store.upsert_table(spark, path, counts, ["day", "i", "j"])
    return store.read_table(spark, path, CELL_SCHEMA).select("day", "i", "j", "size")
