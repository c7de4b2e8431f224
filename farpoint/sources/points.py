"""Point sets from any table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.geometry import is_finite


def as_points(
    df: DataFrame,
    id_col: str,
    x_col: str,
    y_col: str,
    partitions: int | None = None,
    keep: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Any table's columns as a point set ``id, x, y`` (BIGINT, DOUBLE,
    DOUBLE).

    Rows with a null or non-finite coordinate are dropped, or fail the
    job with ``strict``.  ``partitions`` spreads the points over that
    many hash partitions of the id; ``keep`` persists them for repeated
    passes such as the k-center traversal.
    """
    x = F.col(x_col).cast("double")
    y = F.col(y_col).cast("double")
    pts = df.select(F.col(id_col).cast("bigint").alias("id"), x.alias("x"), y.alias("y"))
    good = is_finite(F.col("x")) & is_finite(F.col("y"))
    if strict:
        pts = pts.withColumn(
            "x",
            F.when(good, F.col("x")).otherwise(
                F.raise_error(F.concat(F.lit("point without finite coordinates: id "), F.col("id").cast("string"))).cast("double")
            ),
        )
    else:
        pts = pts.where(good)
    if partitions:
        pts = pts.repartition(int(partitions), "id")
    if keep:
        pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    return pts


def point_count(points: DataFrame) -> DataFrame:
    """Number of points, repeats included: one row ``n_points``."""
    return points.agg(F.count(F.lit(1)).alias("n_points"))
