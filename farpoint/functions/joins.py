"""Joins on key columns, some of which may hold nulls.

A null fleet or day is a group of its own, so grouping keys are matched
with null-safe equality (``<=>``); Spark still plans that as an
equi-join.  Other keys use plain equality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

_SEMI_ANTI = {"left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"}


def key_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Join on ``keys``; those also in ``null_safe`` match null to null.
    The key columns appear once in the output, taken from ``left``."""
    keys = list(keys)
    if not keys:
        raise ValueError("key_join needs at least one key")
    tag = "__rk_"
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, tag + k)
    safe = set(null_safe)
    cond = [left[k].eqNullSafe(r[tag + k]) if k in safe else left[k] == r[tag + k] for k in keys]
    out = left.join(r, on=cond, how=how)
    if how in _SEMI_ANTI:
        return out
    return out.drop(*[tag + k for k in keys])
