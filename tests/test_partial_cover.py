"""k-center that leaves points out, against every choice of centres."""

from __future__ import annotations

import math
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from farpoint.operators.partial_cover import greedy_cover, kcenter_with_outliers, nth_smallest


def distances(points, centres):
    return [min(math.sqrt((x - a) ** 2 + (y - b) ** 2) for _, a, b in centres) for _, x, y in points]


def made_up(kind: str) -> list[tuple]:
    rng = random.Random(3)
    if kind == "spread":
        spots = [(rng.uniform(0, 10), rng.uniform(0, 10)) for _ in range(40)]
    elif kind == "towns":
        spots = [(rng.gauss(c, 0.1), rng.gauss(0, 0.1)) for c in (0, 7, 9) for _ in range(15)] + [(500.0, 3.0), (-8e9, 1e12)]
    else:
        spots = [(1.0, 1.0)] * 9 + [(0.0, -0.0), (-0.0, 0.0), (5.0, 5.0)]
    return [(3 * i + 1, *spot) for i, spot in enumerate(spots)]


@pytest.mark.parametrize("kind, k, left_out", [("spread", 3, 4), ("towns", 3, 2), ("towns", 2, 0), ("repeats", 2, 1), ("repeats", 5, 0), ("repeats", 1, 50)])
def test_radius_is_exact_and_near_the_best(spark, kind, k, left_out):
    points = made_up(kind)
    centres, out = kcenter_with_outliers(spark.createDataFrame(points, "id long, x double, y double"), k, left_out)
    centres, out = centres.orderBy("pick").collect(), out.collect()
    spots = {(x + 0.0, y + 0.0) for _, x, y in points}
    assert [c.pick for c in centres] == list(range(min(k, len(spots)))) and len({(c.x, c.y) for c in centres}) == len(centres)
    assert all((c.id, c.x + 0.0, c.y + 0.0) in {(i, x + 0.0, y + 0.0) for i, x, y in points} for c in centres)
    z = min(left_out, len(points))
    dist = distances(points, [tuple(c)[1:4] for c in centres])
    assert {c.radius for c in centres} == {sorted(dist)[max(len(points) - z, 1) - 1]}
    best = min(sorted(distances(points, some))[max(len(points) - z, 1) - 1] for some in combinations([(0, *s) for s in spots], len(centres)))
    assert centres[0].radius <= 4 * best
    assert sorted(r.dist for r in out) == sorted(dist)[len(points) - z :] and len({r.id for r in out}) == z


def test_nth_smallest_counts_weights(spark):
    rng = random.Random(5)
    rows = [(rng.choice([0.0, 1e-300, 1.0, 1.0 + 2**-52, 7.5, rng.random(), 10 ** rng.uniform(-9, 300), math.inf]), rng.randint(1, 3)) for _ in range(500)]
    values = spark.createDataFrame(rows, "dist double, w long").cache()
    ordered = sorted(d for d, w in rows for _ in range(w))
    for rank in (1, 2, len(ordered) // 3, len(ordered) // 2, len(ordered) - 200):
        assert nth_smallest(values, rank) == ordered[rank - 1]


def test_no_points(spark):
    centres, out = kcenter_with_outliers(spark.createDataFrame([], "id long, x double, y double"), 3, 1)
    assert centres.count() == out.count() == 0


def test_choosing_centres_holds_no_list_of_cell_pairs():
    side = np.arange(160)
    i, j = (a.ravel() for a in np.meshgrid(side, side))
    cells = np.rec.fromarrays([i, j, 1 + i * j % 7, i + 0.5, j + 0.5], names="i,j,size,x,y")
    tracemalloc.start()
    centres, uncovered = greedy_cover(cells, 1.0, 12, 3, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    reach = 12 + 2 * math.sqrt(2)
    left = cells["size"].copy()
    for centre in centres:
        left[np.hypot(i - i[centre], j - j[centre]) <= reach] = 0
    assert (len(centres), uncovered) == (3, left.sum())
    assert peak < 200 * len(cells)  # each cell has some 700 others in its disc
