"""Column expressions for planar geometry on the grid.

Everything here is a built-in Spark expression, so it runs inside
whole-stage codegen and never leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell indexes beyond this magnitude are rejected: adding a block offset
# to a saturated floor() would overflow a 64-bit integer.
MAX_CELL_INDEX = float(2**62)
# Up to here a quotient still tells neighbouring cells apart; buckets of a
# range join all end here, and coordinates beyond share the last one.
LAST_BUCKET = float(2**50)


def as_col(value) -> Column:
    """A parameter given as a number, a column name or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(float(value))


def check_distance(d) -> None:
    """Reject a distance that is not a finite, positive number."""
    if isinstance(d, (Column, str)):
        return
    if d is None or not math.isfinite(float(d)) or float(d) <= 0:
        raise ValueError(f"distance D must be finite and > 0, got {d!r}")


def check_threshold(m) -> None:
    if isinstance(m, (Column, str)):
        return
    if m is None or int(m) != m or int(m) < 0:
        raise ValueError(f"threshold M must be an integer >= 0, got {m!r}")


def cell_side(d) -> Column:
    """Grid side Λ = D / (2·sqrt 2): the 3×3 block around a cell lies
    within D of every point in it."""
    return as_col(d) / (F.lit(2.0) * F.sqrt(F.lit(2.0)))


def floor_index(value: Column, side: Column) -> Column:
    """floor(value / side) as BIGINT, rounding toward minus infinity.

    Non-finite quotients and indexes past ±2^62 raise instead of silently
    saturating; the check sits in the same expression so no optimisation
    can separate it from the index.
    """
    q = value / side
    return F.when(
        F.abs(q) < F.lit(MAX_CELL_INDEX), F.floor(q)
    ).otherwise(
        F.raise_error(
            F.concat(
                F.lit("coordinate outside the grid range: "),
                value.cast("string"),
                F.lit(" / "),
                side.cast("string"),
            )
        ).cast("bigint")
    )


def in_buckets(value: Column, side: Column) -> Column:
    """Whether a coordinate has a bucket that it shares with near ones only."""
    return F.abs(value / side) < F.lit(LAST_BUCKET)


def bucket_index(value: Column, side: Column) -> Column:
    """``floor_index`` for buckets whose pairs are measured afterwards: any
    finite coordinate has one, and near coordinates are at most one apart."""
    return F.floor(F.greatest(F.least(value / side, F.lit(LAST_BUCKET)), F.lit(-LAST_BUCKET)))


def distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance sqrt(dx*dx + dy*dy) in double, the form every
    count compares against D (comparing squares can differ at the edge)."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor ±infinity."""
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def normalize_zero(c: Column) -> Column:
    """Map -0.0 to 0.0 so equal coordinates group together."""
    return F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c)


def block_offsets(radius: int) -> Column:
    """Literal array of (a, b) offsets for the (2r+1)×(2r+1) block."""
    return F.array(
        *[
            F.struct(F.lit(a).cast("bigint").alias("a"), F.lit(b).cast("bigint").alias("b"))
            for a in range(-radius, radius + 1)
            for b in range(-radius, radius + 1)
        ]
    )
