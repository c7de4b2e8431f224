"""Uploaded point files taken as a stream."""

from __future__ import annotations

from farpoint.streaming.files_stream import stream_point_files


def test_many_small_files_share_a_batch(spark, tmp_path):
    lines = [(f"f{n}", 1, f"{n}.5,2") for n in range(6)]
    for line in lines:
        spark.createDataFrame([line], "path string, line_no bigint, line string").coalesce(1).write.mode("append").parquet(str(tmp_path / "upload"))
    manifest = spark.createDataFrame([(path, "a") for path, _, _ in lines], "path string, dataset string")
    points, _ = stream_point_files(spark, str(tmp_path / "upload"), manifest, str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    assert sorted((r["path"], r["x"]) for r in points.collect()) == [(f"f{n}", n + 0.5) for n in range(6)]
    assert len(list((tmp_path / "out" / "points").glob("batch=*"))) == 1
