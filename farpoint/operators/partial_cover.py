"""k-center clustering that may leave out some of the points.

For a guessed radius r, points are summed up in grid cells of a fraction of r, each
standing for its most frequent coordinate.  Centres are chosen one by one where a
disc just over r covers the most points not covered yet, and a search between
failing and working guesses ends near the best radius.

If all points within three times a disc count as covered by it, at most z points
stay uncovered whenever some k centres serve all but z points within r (Charikar et
al. 2001).  This proves a quarter of the radius found to be too small for any k
centres; where it does not, centres are also chosen by that rule.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.geometry import bucket_index, in_buckets, normalize_zero
from farpoint.operators.kcenter import nearest_centre
from farpoint.operators.neighbors import attach_to_points
from farpoint.session import stored

GUESSES_PER_OCTAVE = 4
OCTAVES = 60  # the smallest guess is this many halvings below the extent
BUCKETS = 4096


def nth_smallest(values: DataFrame, rank: int, column: str = "dist", weight: str = "w") -> float:
    """The value that the ``rank``-th row (from 1) would have in ascending order,
    rows counted ``weight`` times; values are not negative.

    Each pass counts the values by range and goes on within the one that holds the
    rank, so nothing is sorted and at most ``BUCKETS`` rows reach the driver.
    """
    value = F.least(F.col(column), F.lit(float(np.finfo(np.float64).max)))
    low, high = values.agg(F.min(value), F.max(value)).first()
    while low < high:
        if high > 2 * low:  # ranges grow with the values
            start = max(low, high * 2.0**-OCTAVES)
            share = F.log(F.greatest(value, F.lit(start)) / start) / math.log(high / start)
        else:
            share = (value - low) / (high - low)
        bucket = F.floor(F.least(share, F.lit(1.0)) * (BUCKETS - 1)).alias("bucket")
        inside = values.where(value.between(low, high)).groupBy(bucket)
        for row in sorted(inside.agg(F.sum(weight).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect()):
            if rank <= row["n"]:
                low, high = row["low"], row["high"]
                break
            rank -= row["n"]
    return low


def _heaviest_cells(coords: DataFrame, side: float, limit: int) -> np.ndarray:
    """The cells with the most points, as rows i, j, size, x, y."""
    x, y, s = F.col("x"), F.col("y"), F.lit(side)
    stands = F.max_by(F.struct("x", "y"), F.struct("w", -F.col("id"))).alias("at")
    cells = (
        coords.where(in_buckets(x, s) & in_buckets(y, s))
        .groupBy(bucket_index(x, s).alias("i"), bucket_index(y, s).alias("j")).agg(F.sum("w").alias("size"), stands)
    )
    rows = cells.orderBy(F.col("size").desc(), "i", "j").limit(limit).select("i", "j", "size", "at.x", "at.y").toPandas()
    return rows.to_records(index=False)


def greedy_cover(cells: np.ndarray, side: float, fineness: int, k: int, spread: int) -> tuple[list[int], int]:
    """Up to k cells whose discs hold the most points, each covering ``spread`` discs,
    and how many points are left uncovered."""
    error = math.sqrt(2) * side  # between a point and what stands for its cell
    disc = side * fineness + 2 * error
    # Cells within a disc of others, found by the hash of the cell at each offset;
    # there are too many such pairs to hold them all.
    factor = np.int64(0x5851F42D4C957F2D)
    with np.errstate(over="ignore"):
        keys = cells["i"] * factor + cells["j"]
        steps = np.arange(-math.ceil(disc / side) - 1, math.ceil(disc / side) + 2)
        offsets = (steps[:, None] * factor + steps).ravel()
    order = np.argsort(keys)
    ranked = keys[order]
    x, y, left = cells["x"], cells["y"], cells["size"].astype(np.int64)
    gains = np.zeros(len(cells), np.int64)

    def credit(rows: np.ndarray, points: np.ndarray) -> None:
        """Add the points of these cells to the gain of every cell whose disc holds them."""
        for offset in offsets:
            wanted = keys[rows] + offset
            other = order[np.minimum(np.searchsorted(ranked, wanted), len(keys) - 1)]
            near = (keys[other] == wanted) & (np.hypot(x[rows] - x[other], y[rows] - y[other]) <= disc)
            gains[other[near]] += points[near]

    credit(order, left[order])  # in the order of the keys, which are found faster so
    centres = []
    while len(centres) < k and left.any():
        centres.append(int(gains.argmax()))
        at = cells[centres[-1]]
        served = order[((np.hypot(x - at["x"], y - at["y"]) <= spread * disc) & (left > 0))[order]]
        credit(served, -left[served])
        left[served] = 0
    return centres, int(left.sum())


def _guess(coords: DataFrame, radius: float, k: int, z: int, spread: int, fineness: int) -> list[tuple[float, float]]:
    """Centres for this radius; none if they leave more than z points uncovered."""
    # k discs of the right radius meet no more cells than this; ten times as many
    # hold nearly all points that any good choice serves.
    limit = 10 * k * math.ceil(math.pi * (fineness + 2) ** 2)
    cells = _heaviest_cells(coords, radius / fineness, limit)
    centres, uncovered = greedy_cover(cells, radius / fineness, fineness, k, spread)
    return [(float(cells["x"][c]), float(cells["y"][c])) for c in centres] if uncovered <= z else []


def _search(coords: DataFrame, extent: float, k: int, z: int, spread: int, fineness: int) -> list[tuple[float, float]]:
    """Centres for about the smallest radius that works."""
    found = []

    def works(guess: int) -> bool:
        nonlocal found
        centres = _guess(coords, extent * 2.0 ** (1 - guess / GUESSES_PER_OCTAVE), k, z, spread, fineness)
        found = centres or found
        return bool(centres)

    good, bad = 0, GUESSES_PER_OCTAVE  # one disc of twice the extent covers everything
    while bad < OCTAVES * GUESSES_PER_OCTAVE and works(bad):
        good, bad = bad, 2 * bad
    while bad - good > 1:
        guess = (good + bad) // 2
        good, bad = (guess, bad) if works(guess) else (good, guess)
    return found


def _with_radius(coords: DataFrame, chosen: Sequence[tuple[float, float]], rank: int) -> tuple[DataFrame, float]:
    """Coordinates with ``dist`` to the nearest chosen one, and the ``rank``-th smallest."""
    rows = [(pick, pick, x, y) for pick, (x, y) in enumerate(chosen)]
    centres = coords.sparkSession.createDataFrame(rows, "pick int, id long, x double, y double")
    served = stored(nearest_centre(coords, centres).select("id", "dist").join(coords, "id"), "served_points")
    return served, nth_smallest(served, rank)


def kcenter_with_outliers(points: DataFrame, k: int, left_out: int) -> tuple[DataFrame, DataFrame]:
    """k centres that serve all but ``left_out`` points, and the points left out.

    Returns ``pick, id, x, y, radius``, at distinct coordinates, fewer than k only if
    there are no more, and ``id, x, y, dist`` of the points farthest from them (ties
    to the smaller ids).  ``radius`` is the largest distance that remains.  It is
    exact for these centres and meant to stay within 4 times the best that k points
    can reach.  With ``left_out`` of at least the number of points it is 0.
    """
    if int(k) != k or k < 1 or left_out < 0:
        raise ValueError(f"k must be an integer >= 1 and left_out >= 0, got {k!r} and {left_out!r}")
    at_coords = points.groupBy(*(normalize_zero(F.col(axis)).alias(axis) for axis in "xy"))
    coords = stored(at_coords.agg(F.count(F.lit(1)).alias("w"), F.min("id").alias("id")), "coordinates")
    n, width, height = coords.agg(F.sum("w"), F.max("x") - F.min("x"), F.max("y") - F.min("y")).first()
    spark = points.sparkSession
    if n is None:
        return spark.createDataFrame([], "pick int, id long, x double, y double, radius double"), points.select("id", "x", "y", F.lit(0.0).alias("dist"))
    crowded = [(r["x"], r["y"], r["w"]) for r in coords.orderBy(F.col("w").desc(), "id").limit(2 * k).collect()]
    rank = max(n - left_out, 1)

    def filled_up(found: list[tuple[float, float]]) -> list[tuple[float, float]]:
        return list(dict.fromkeys([*found, *((x, y) for x, y, _ in crowded)]))[:k]

    chosen = filled_up([])
    if sum(w for *_, w in crowded[:k]) >= rank:
        served, radius = _with_radius(coords, chosen, rank)
    else:
        extent = min(max(width, height), 1e150)
        chosen = filled_up(_search(coords, extent, k, left_out, spread=1, fineness=4))
        served, radius = _with_radius(coords, chosen, rank)
        if _guess(coords, radius / 4, k, left_out, spread=3, fineness=16):
            others = filled_up(_search(coords, extent, k, left_out, spread=3, fineness=8))
            again = _with_radius(coords, others, rank)
            if again[1] < radius:
                chosen, (served, radius) = others, again
    at = spark.createDataFrame([(pick, *spot) for pick, spot in enumerate(chosen)], "pick int, x double, y double")
    centres = coords.join(F.broadcast(at), ["x", "y"]).select("pick", "id", "x", "y", F.lit(radius).alias("radius"))

    far = attach_to_points(points, served.where(F.col("dist") >= radius), [], ["dist"]).select("id", "x", "y", "dist")
    beyond = served.where(F.col("dist") > radius).agg(F.coalesce(F.sum("w"), F.lit(0))).first()[0]
    ties = far.where(F.col("dist") == radius).orderBy("id").limit(max(min(left_out, n) - beyond, 0))
    return centres, far.where(F.col("dist") > radius).unionByName(ties)
