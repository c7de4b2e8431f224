"""Headerless ``x,y`` point files, one row per text line.

A line is valid when, after dropping one trailing carriage return and
trimming spaces and tabs around each comma-separated field, it has at
least two fields and the first two are finite decimal numbers (optional
sign, digits with an optional point, optional exponent).  Extra fields
are ignored: only the first two fields are coordinates.  Parsing is pure column expressions (regular expressions and a
cast), so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.sources.tables import read_if_present

# Decimal literal: optional sign, digits with an optional point (or a
# point followed by digits), optional exponent.  ASCII digits only.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# NaN and infinity spellings, in any case and optionally signed.
NOT_FINITE_WORDS = [sign + word for sign in ("", "+", "-") for word in ("nan", "inf", "infinity")]
# ASCII white space only; other characters are text.
ASCII_SPACE = " \t\n\x0b\f\r"

BLANK = "blank"
ONE_FIELD = "one_field"
NOT_FINITE = "not_finite"
NOT_A_NUMBER = "not_a_number"


def _field(fields: Column, n: int) -> Column:
    """The n-th comma-separated field (0-based), trimmed of spaces and
    tabs; empty when the line has fewer fields."""
    return F.btrim(F.coalesce(F.get(fields, n), F.lit("")), F.lit(" \t"))


def parse_line(line: Column) -> Column:
    """Struct (x, y, problem) for a raw line; x and y are null and problem
    names the first failed rule when the line is invalid.  Only the
    number check uses a regular expression; the rest are plain string
    functions."""
    body = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - F.lit(1))).otherwise(line)
    return _parse_body(body)


def _parse_body(body: Column) -> Column:
    fields = F.split(body, ",", 3)
    f0 = _field(fields, 0)
    f1 = _field(fields, 1)
    x = f0.try_cast("double")
    y = f1.try_cast("double")

    def numeric(f: Column, v: Column) -> Column:
        return f.rlike(NUMBER_PATTERN) & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))

    problem = (
        F.when(F.btrim(body, F.lit(ASCII_SPACE)) == F.lit(""), F.lit(BLANK))
        .when(~body.contains(","), F.lit(ONE_FIELD))
        .when(F.lower(f0).isin(*NOT_FINITE_WORDS) | F.lower(f1).isin(*NOT_FINITE_WORDS), F.lit(NOT_FINITE))
        .when(~(numeric(f0, x) & numeric(f1, y)), F.lit(NOT_A_NUMBER))
    )
    ok = problem.isNull()
    return F.struct(
        F.when(ok, x).alias("x"),
        F.when(ok, y).alias("y"),
        problem.alias("problem"),
    )


def parse_points(lines: DataFrame) -> DataFrame:
    """Every line parsed: ``path, line_no, x, y, problem``."""
    return lines.select("path", "line_no", parse_line(F.col("line")).alias("p")).select(
        "path", "line_no", "p.x", "p.y", "p.problem"
    )


def parse_text_column(df: DataFrame, col: str = "value") -> DataFrame:
    """Parse a column of ``x,y`` strings (for example ``spark.read.text``
    output), keeping the other columns: adds ``x, y, problem``."""
    return df.withColumn("_p", parse_line(F.col(col))).select(
        *[c for c in df.columns], "_p.x", "_p.y", "_p.problem"
    )


def file_status(parsed: DataFrame) -> DataFrame:
    """Per file: ``path, n_lines, n_valid, n_invalid, bad_line`` where
    bad_line is the smallest invalid line number.  A plain aggregate, so a
    huge file is combined partially in every task first."""
    invalid = F.col("problem").isNotNull()
    return parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~invalid, 1)).alias("n_valid"),
        F.count(F.when(invalid, 1)).alias("n_invalid"),
        F.min(F.when(invalid, F.col("line_no"))).alias("bad_line"),
    )


def parse_keep_line(lines: DataFrame) -> DataFrame:
    """Every line parsed, keeping the raw text:
    ``path, line_no, line, x, y, problem``."""
    return lines.select("path", "line_no", "line", parse_line(F.col("line")).alias("p")).select(
        "path", "line_no", "line", "p.x", "p.y", "p.problem"
    )


def failed_files(lines: DataFrame) -> DataFrame:
    """Files with an invalid line: ``path, bad_line, line, problem`` of the
    first invalid line."""
    return first_invalid(parse_keep_line(lines))


def first_invalid(parsed: DataFrame) -> DataFrame:
    """The first invalid line of each failed file from parsed lines that
    kept their raw text."""
    bad = parsed.where(F.col("problem").isNotNull())
    first = F.min(F.struct("line_no", "line", "problem")).alias("f")
    return bad.groupBy("path").agg(first).select(
        "path", F.col("f.line_no").alias("bad_line"), F.col("f.line").alias("line"), F.col("f.problem").alias("problem")
    )


def read_points(lines: DataFrame) -> DataFrame:
    """Point sets of the files whose lines are all valid:
    ``path, id, x, y`` with id = line number.  A file with any invalid
    line contributes nothing (see ``failed_files`` for the reason)."""
    return accepted_points(parse_points(lines))


def accepted_points(parsed: DataFrame) -> DataFrame:
    """``path, id, x, y`` of the files without an invalid line, from
    parsed lines."""
    bad = parsed.where(F.col("problem").isNotNull()).select("path").distinct()
    ok = parsed.join(bad, on="path", how="left_anti")
    return ok.select("path", F.col("line_no").alias("id"), "x", "y")


def number_lines(text: DataFrame) -> DataFrame:
    """``line_no, value`` for the lines of ``spark.read.text``, numbered from 1.

    Tasks read splits, so a line's number is its place in its split behind the
    lines of all earlier ones (by file, then by offset).  Lines are not shuffled:
    the files are read once to count the lines of each split and once to number them.
    """
    split = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    lines = text.select("value", *split).withColumn("place", F.monotonically_increasing_id())
    splits = lines.groupBy("file", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("file", "start")) - F.col("n")
    offsets = splits.select("file", "start", (before + 1 - F.col("first")).alias("offset"))
    return lines.join(offsets, ["file", "start"]).select((F.col("place") + F.col("offset")).alias("line_no"), "value")


def read_point_file(spark: SparkSession, path: str) -> DataFrame:
    """Load headerless text of points, one ``x,y`` per line: ``id, x, y`` with
    id the 1-based line number, counted on over the files of a folder.

    Any invalid line fails the read, quoting the line.
    """
    parsed = parse_text_column(number_lines(spark.read.text(path)))
    message = F.concat(F.lit("invalid point line "), F.col("line_no").cast("string"), F.lit(": "), F.col("value"))
    checked = F.when(F.col("problem").isNull(), F.col("x")).otherwise(F.raise_error(message).cast("double"))
    return parsed.select(F.col("line_no").alias("id"), checked.alias("x"), "y")


# Folder names of fleets.  They never look like numbers or dates, which Spark
# would convert, and keep an empty name apart from a missing one.
NO_FLEET = "unnamed"
FLEET = "named-"


def write_point_text(points: DataFrame, folder: str) -> None:
    """Export points (fleet, x, y) as headerless ``x,y`` lines below ``folder``,
    with a folder for each fleet.

    Every export has a folder of its own and counts once it is complete and listed
    in ``exports``; from then on ``read_point_text`` gives it in place of the one
    before.  Nothing is deleted.
    """
    spark = points.sparkSession
    number, _ = _last_export(spark, folder)
    number += 1
    path = f"{folder}/export-{number}-{uuid4().hex}"
    name = F.coalesce(F.concat(F.lit(FLEET), F.url_encode("fleet")), F.lit(NO_FLEET))
    line = F.concat_ws(",", F.col("x").cast("string"), F.col("y").cast("string"))
    points.select(name.alias("fleet"), line.alias("line")).write.partitionBy("fleet").text(path)
    spark.createDataFrame([(number, path)], "number long, path string").write.mode("append").parquet(f"{folder}/exports")


def _last_export(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    exports = read_if_present(spark, f"{folder}/exports", "number long, path string")
    last = exports and exports.agg(F.max(F.struct("number", "path"))).first()[0]
    return (last["number"], last["path"]) if last else (0, None)


def read_point_text(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """``fleet, x, y`` of the last complete export below ``folder``, a row for each
    line, spread over as many ``partitions`` as asked for."""
    _, path = _last_export(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no export of points in {folder}")
    lines = spark.read.text(path)
    name = F.col("fleet") if "fleet" in lines.columns else F.lit(NO_FLEET)  # no points, no folders
    fleet = F.when(name.startswith(FLEET), F.url_decode(F.substr(name, F.lit(len(FLEET) + 1))))
    x, y = (F.split("value", ",")[k].cast("double").alias(axis) for k, axis in enumerate("xy"))
    points = lines.select(fleet.alias("fleet"), x, y)
    return points.repartition(partitions) if partitions else points
