"""Stored tables updated in place: repeating an update changes nothing."""

from __future__ import annotations

import os

from sample_tables import data_dir
from farpoint.plans import change_jobs, file_jobs


def test_merge_and_refresh_twice_equal_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    once = sorted(tuple(r) for r in change_jobs.merge_point_changes(spark, folder, str(tmp_path / "m")).collect())
    twice = sorted(tuple(r) for r in change_jobs.merge_point_changes(spark, folder, str(tmp_path / "m")).collect())
    assert once == twice
    logs = os.listdir(tmp_path / "m" / "_log")
    assert len([p for p in logs if p.startswith("version=")]) == 1
    l1 = sorted(tuple(r) for r in change_jobs.refresh_outlier_labels(spark, folder, store_dir=str(tmp_path / "l")).collect())
    l2 = sorted(tuple(r) for r in change_jobs.refresh_outlier_labels(spark, folder, store_dir=str(tmp_path / "l")).collect())
    assert l1 == l2


def test_ingest_twice_lands_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    first = file_jobs.ingest_point_files(spark, folder, str(tmp_path / "s")).count()
    second = file_jobs.ingest_point_files(spark, folder, str(tmp_path / "s")).count()
    assert first == second > 0


def test_uncommitted_batch_is_invisible(spark, tmp_path):
    s = str(tmp_path / "s")
    folder = data_dir("sf0.001")
    lines = spark.read.parquet(f"{folder}/point_lines.parquet")
    files = spark.read.parquet(f"{folder}/point_files.parquet")
    # A batch whose rows were written but whose commit never happened.
    lines.limit(3).selectExpr("path", "line_no", "'x' as dataset", "1.0 as x", "1.0 as y", "'dead' as batch_id").write.parquet(f"{s}/points/dataset=x")
    file_jobs.land_point_files(lines, files, s)
    landed = file_jobs.landed_points(spark, s)
    assert landed.where("dataset = 'x'").count() == 0
    assert landed.count() == file_jobs.ingest_point_files(spark, folder, str(tmp_path / "fresh")).count()
