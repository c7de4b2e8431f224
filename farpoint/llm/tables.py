"""Helpers shared by the corpus operators: stored steps and skew-proof joins."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.session import work_path

HEAVY_SHARE = 1000  # a group with at least 1/1000 of all rows is heavy


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder on shared storage and read it back.

    Later steps then start from files that outlive any executor, and steps
    that use the rows twice do not compute them twice.
    """
    path = work_path(df.sparkSession, "llm", f"{name}-{uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: list[str], size: str, total: int) -> DataFrame:
    """Give each row the columns of its group, whatever the group sizes.

    ``groups`` has one row per ``key``, with the number of ``rows`` in it under
    ``size``; ``total`` is the number of all rows.  At most ``HEAVY_SHARE``
    groups can hold a thousandth of all rows each, so those are broadcast and
    their rows stay where they are; only rows of the other groups shuffle.
    Rows without a group are dropped.
    """
    heavy = F.col(size) * HEAVY_SHARE >= total
    hot = groups.where(heavy)
    return rows.join(F.broadcast(hot), key).unionByName(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups.where(~heavy), key)
    )
