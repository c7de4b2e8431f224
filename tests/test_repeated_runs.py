"""Late, repeated and changed input over several runs of a job."""

from __future__ import annotations

import datetime as dt

from farpoint.plans import file_jobs, outlier_jobs
from farpoint.sources.text import parse_points

DAY = dt.datetime(2026, 3, 10)
SCHEMA = "point_id bigint, source_id bigint, fleet string, observed_at timestamp_ntz, received_at timestamp_ntz, x double, y double"


def land(spark, folder, rows):
    """Add one file of made-up readings (id, days after the first, x)."""
    rows = [(k, 1, "harbor", DAY, DAY + dt.timedelta(days=days), float(x), 0.0) for k, days, x in rows]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(spark, points, checkpoint, output):
    query = points.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query.format("parquet").option("path", output).start().awaitTermination()
    return sorted(r.id for r in spark.read.parquet(output).collect())


def test_labels_of_an_earlier_threshold_are_gone(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        land(spark, str(tmp_path / "readings.parquet"), [(k, 0, k // 3) for k in range(30)])
        for m in (5, 0):
            assert outlier_jobs.point_outlier_labels(spark, str(tmp_path), d=0.5, m=m).count() == 30
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_landed_files_keep_their_dataset_name(spark, tmp_path):
    lines = spark.createDataFrame([("a", 1, "1,2"), ("b", 1, "3,4")], "path string, line_no bigint, line string")
    files = spark.createDataFrame([("a", "007"), ("b", "x")], "path string, dataset string")
    for _ in range(2):
        file_jobs.land_point_files(lines, files, str(tmp_path / "store"))
        assert {(r.path, r.dataset) for r in file_jobs.landed_points(spark, str(tmp_path / "store")).collect()} == {("a", "007"), ("b", "x")}


def test_only_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("f", k, line) for k, line in enumerate(["1,2\r", "1,2\r\r", "1,2\n"])], "path string, line_no bigint, line string")
    assert [r.problem for r in parse_points(lines).orderBy("line_no").collect()] == [None, "not_a_number", "not_a_number"]
