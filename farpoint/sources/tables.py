"""Reading the input tables of a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and column selections
    applied later reach the Parquet scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet files in ``path``, or None where there is no such folder."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
