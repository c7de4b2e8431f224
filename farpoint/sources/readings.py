"""Clean point sets from the raw tables.

``readings`` holds device position reports as delivered: redelivered
copies share a ``point_id`` and are identical in every column, some
coordinates are null, NaN or infinite, and ``fleet`` carries case and
white-space variants.  ``clean_points`` turns it into the one-row-per-id
point table that every point job reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.geometry import is_finite

def normalize_fleet(c: Column) -> Column:
    """Fleet name trimmed of surrounding white space and lower-cased;
    null stays null."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def dedupe_readings(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``point_id``.  Copies are identical, so any survivor
    will do; the columns are pruned first so wide free-text columns never
    enter the shuffle."""
    cols = columns or ["point_id", "source_id", "fleet", "observed_at", "received_at", "x", "y"]
    if "point_id" not in cols:
        cols = ["point_id", *cols]
    return readings.select(*cols).dropDuplicates(["point_id"])


def clean_points(readings: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The clean point table: ``id, x, y, source_id, fleet, observed_at``.

    Rows with a null or non-finite coordinate are dropped before the
    de-duplication shuffle (copies share coordinates, so filtering first
    is exact and moves less data); ``fleet`` is normalised.  Coordinates
    are passed through unchanged.
    """
    wanted = ["point_id", "source_id", "fleet", "observed_at", "x", "y", *(extra or [])]
    kept = readings.select(*wanted).where(is_finite(F.col("x")) & is_finite(F.col("y")))
    deduped = kept.dropDuplicates(["point_id"])
    return deduped.select(
        F.col("point_id").alias("id"),
        "x",
        "y",
        "source_id",
        normalize_fleet(F.col("fleet")).alias("fleet"),
        "observed_at",
        *(extra or []),
    )


def exclusion_counts(readings: DataFrame) -> DataFrame:
    """Rows and distinct point ids excluded from the clean table, by
    reason: ``reason, n_rows, n_points`` with reasons ``null_coordinate``
    and ``non_finite_coordinate``."""
    x, y = F.col("x"), F.col("y")
    reason = (
        F.when(x.isNull() | y.isNull(), F.lit("null_coordinate"))
        .when(~(is_finite(x) & is_finite(y)), F.lit("non_finite_coordinate"))
    )
    return (
        readings.select("point_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("point_id").alias("n_points"))
    )


def xy_only(points: DataFrame) -> DataFrame:
    return points.select("id", "x", "y")


EPOCH_2024 = "2024-01-01 00:00:00"


def event_points(events: DataFrame) -> DataFrame:
    """The event log seen as points: x = hours since 2024-01-01, y = value.

    Every row is a point, repeated rows included; rows with a null
    timestamp or a null or non-finite value are left out.  ``id`` is the
    row's event id, which is only used to tell rows apart.
    """
    micros = F.expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'{EPOCH_2024}', ts)"
    ).cast("double")
    return events.where(F.col("ts").isNotNull() & is_finite(F.col("value"))).select(
        F.col("event_id").alias("id"),
        (micros / F.lit(3600000000.0)).alias("x"),
        F.col("value").cast("double").alias("y"),
    )


def embedding_points(embeddings: DataFrame) -> DataFrame:
    """Vectors projected on their first two coordinates, as double.

    Rows with fewer than two elements or a null or non-finite value there
    are left out."""
    e = F.col("embedding")
    x = F.get(e, 0).cast("double")
    y = F.get(e, 1).cast("double")
    return (
        embeddings.where(F.size(e) >= 2)
        .select(F.col("vec_id").alias("id"), x.alias("x"), y.alias("y"))
        .where(is_finite(F.col("x")) & is_finite(F.col("y")))
    )


def lineitem_points(lineitem: DataFrame) -> DataFrame:
    """Order lines as quantity-price points: x = l_quantity,
    y = l_extendedprice / 1000; every row counts, repeats included."""
    x = F.col("l_quantity").cast("double")
    y = F.col("l_extendedprice").cast("double") / F.lit(1000.0)
    return lineitem.select(x.alias("x"), y.alias("y")).where(is_finite(F.col("x")) & is_finite(F.col("y")))
