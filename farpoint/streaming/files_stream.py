"""Streaming ingestion of uploaded point files.

Each uploaded file lands in the upload folder as one Parquet file of its
lines (``path, line_no, line``).  Spark's file source hands whole files
to micro-batches in modification-time order and records every file it
has taken in its checkpoint, so a file is processed once, even when the
job restarts mid-way or the file is listed again, and the lines of one
file always land together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.sources import text

LINES_SCHEMA = "path string, line_no bigint, line string"


def stream_point_files(
    spark: SparkSession,
    upload_dir: str,
    manifest: DataFrame,
    checkpoint: str,
    output: str,
    files_per_batch: int = 100,
) -> tuple[DataFrame, DataFrame]:
    """Land the valid lines of arriving files as typed points (partitioned
    by dataset) and quarantine the invalid ones with a reason.

    A batch takes up to ``files_per_batch`` whole files: uploads are small, and
    each batch has a cost of its own.

    Each batch writes into folders named by its batch id, replacing them
    if the batch is replayed after a failure, so every file's rows appear
    exactly once.  Returns (landed points, quarantined lines)."""
    lines = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", int(files_per_batch)).parquet(upload_dir)
    datasets = manifest.select("path", "dataset")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select("path", "line_no", "line", text.parse_line(F.col("line")).alias("p")).persist()
        good = parsed.where(F.col("p.problem").isNull()).join(datasets, on="path", how="left").select(
            "path", "line_no", "dataset", F.col("p.x").alias("x"), F.col("p.y").alias("y")
        )
        good.write.mode("overwrite").partitionBy("dataset").parquet(f"{output}/points/batch={batch_id}")
        parsed.where(F.col("p.problem").isNotNull()).select(
            "path", "line_no", "line", F.col("p.problem").alias("reason")
        ).write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")
        parsed.unpersist()

    query = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    schema = "path string, line_no bigint, x double, y double, batch bigint, dataset string"
    points = spark.read.schema(schema).option("basePath", f"{output}/points").parquet(f"{output}/points/batch=*")
    quarantine = spark.read.parquet(f"{output}/quarantine/batch=*")
    return (
        points.select("path", "line_no", "dataset", "x", "y"),
        quarantine.select("path", "line_no", "line", "reason"),
    )
