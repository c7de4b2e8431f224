"""Line rules of uploaded point files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farpoint.sources import text


@pytest.mark.parametrize(
    "line,want",
    [
        ("1,2,extra", (1.0, 2.0, None)),
        (" 1 , 2 ", (1.0, 2.0, None)),
        ("1e0,2", (1.0, 2.0, None)),
        ("\t-1.5,+2.\r", (-1.5, 2.0, None)),
        (".5,1", (0.5, 1.0, None)),
        ("", (None, None, "blank")),
        ("   \r", (None, None, "blank")),
        ("x,y", (None, None, "not_a_number")),
        ("lon,lat", (None, None, "not_a_number")),
        ("1", (None, None, "one_field")),
        ("1,", (None, None, "not_a_number")),
        ("nan,1", (None, None, "not_finite")),
        ("1,-Infinity", (None, None, "not_finite")),
        ("inf,1", (None, None, "not_finite")),
        ("N/A,N/A", (None, None, "not_a_number")),
        ("1e999,1", (None, None, "not_a_number")),
        ("١,٢", (None, None, "not_a_number")),
        ("# comment, here", (None, None, "not_a_number")),
    ],
)
def test_parse_line(spark, line, want):
    df = spark.createDataFrame([(line,)], "line string")
    r = df.select(text.parse_line(F.col("line")).alias("p")).select("p.*").first()
    assert (r.x, r.y, r.problem) == want


def test_file_with_a_bad_line_yields_nothing(spark):
    lines = spark.createDataFrame(
        [("a", 1, "1,1"), ("a", 2, "2,2"), ("b", 1, "1,1"), ("b", 2, "oops"), ("b", 3, "3,3")],
        "path string, line_no bigint, line string",
    )
    assert sorted(tuple(r) for r in text.read_points(lines).collect()) == [("a", 1, 1.0, 1.0), ("a", 2, 2.0, 2.0)]
    failed = text.failed_files(lines).collect()
    assert [(r.path, r.bad_line, r.line, r.problem) for r in failed] == [("b", 2, "oops", "one_field")]


def test_lines_are_numbered_across_splits(spark, tmp_path):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        for name, numbers in (("a", range(1, 400)), ("b", range(400, 403)), ("c", []), ("d", range(403, 900))):
            (tmp_path / name).write_text("".join(f"{k},{k % 7}.5\r\n" for k in numbers))
        rows = text.read_point_file(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() > 4
        assert sorted(tuple(r) for r in rows.collect()) == [(k, float(k), k % 7 + 0.5) for k in range(1, 900)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_export_comes_back_exactly(spark, tmp_path):
    folder = str(tmp_path / "export")
    names = [None, "", "007", "7", "a/b", "unnamed", "named-", "2026-03-01", "null", "x=y %2F+é ", "__HIVE_DEFAULT_PARTITION__", ".", "NaN"]
    values = [0.1, -0.0, 5e-324, 1.7976931348623157e308, 1 / 3, 1e22, 2.0**53 + 2]
    first = [(name, values[k % 7], values[-k % 7]) for k, name in enumerate(names * 3)]
    for rows in (first, [("7", 1.0, 2.0), ("7", 1.0, 2.0)], []):
        text.write_point_text(spark.createDataFrame(rows, "fleet string, x double, y double"), folder)
        got = text.read_point_text(spark, folder, partitions=3)
        assert got.rdd.getNumPartitions() == 3
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, rows))


def test_read_point_file(spark, tmp_path):
    f = tmp_path / "points.txt"
    f.write_text("0.4,0.9\n0.5,4.1\n0.8,0.91")
    rows = text.read_point_file(spark, str(f)).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, 0.4, 0.9), (2, 0.5, 4.1), (3, 0.8, 0.91)]
    bad = tmp_path / "bad.txt"
    bad.write_text("0.4,0.9\nx,y\n")
    with pytest.raises(Exception):
        text.read_point_file(spark, str(bad)).collect()
