"""Nearest sites, proposed sites and density clusters against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from farpoint.operators.density import connected_components, density_clusters
from farpoint.operators.kcenter import extend_centres
from farpoint.operators.nearest import nearest_site


def _dist(a, b):
    dx, dy = a[1] - b[1], a[2] - b[2]
    return math.sqrt(dx * dx + dy * dy)


def _towns(seed, n, far=()):
    rng = random.Random(seed)
    spots = [(rng.uniform(-40, 40), rng.uniform(-40, 40)) for _ in range(6)]
    rows = [(i, *(round(rng.gauss(c, 1.5), 1) for c in rng.choice(spots))) for i in range(n)]
    return rows + [(n + i, x, y) for i, (x, y) in enumerate(far)]


@pytest.mark.parametrize("n_sites", [0, 1, 3, 200])
def test_nearest_site_equals_brute_force(spark, n_sites):
    points = _towns(1, 300, far=[(1e7, -3.0), (-5e5, 2e6), (0.0, 0.0)])
    sites = _towns(2, n_sites)
    found = nearest_site(
        spark.createDataFrame(points, "id long, x double, y double"),
        spark.createDataFrame([*sites, (999, None, 1.0)], "site_id long, x double, y double"),
    ).collect()
    want = {p[0]: min(((_dist(p, s), s[0]) for s in sites), default=(None, None)) for p in points}
    assert {r.id: (r.dist, r.site_id) for r in found} == want
    assert len(found) == len(points)


def test_extended_centres_are_the_worst_served_points(spark):
    points = _towns(3, 200)
    site = (0, 1.0, 1.0)
    rows = [(*p, _dist(p, site)) for p in points]
    got = extend_centres(spark.createDataFrame(rows, "id long, x double, y double, dist double"), 5).orderBy("pick").collect()
    sites = [site]
    for r in got:
        far = max(points, key=lambda p: (min(_dist(p, s) for s in sites), -p[0]))
        assert (r.id, r.dist) == (far[0], min(_dist(far, s) for s in sites))
        sites.append(far)
        assert r.radius_after == max(min(_dist(p, s) for s in sites) for p in points)
    assert len(got) == 5


def test_extending_no_centres_starts_from_the_smallest_id(spark):
    rows = [(7, 1.0, 1.0, None), (3, 0.0, 0.0, None), (9, 0.0, 0.0, None)]
    got = extend_centres(spark.createDataFrame(rows, "id long, x double, y double, dist double"), 5).orderBy("pick").collect()
    assert [(r.id, r.dist, r.radius_after) for r in got] == [(3, None, 2**0.5), (7, 2**0.5, 0.0)]


def test_long_chains_are_one_component(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1002, 1001)]
    random.Random(4).shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000, 1002: 1000}


def test_density_clusters_equal_brute_force(spark):
    d, m = 0.5, 2
    # A chain of steps of exactly D, doubled points, a far stack and a stray.
    chain = [(60 + 0.5 * i, 60.0) for i in range(40)] * 2
    points = _towns(5, 500, far=[*chain, *[(1e300, 0.0)] * 4, (-90.0, 90.0)])
    dense = [p for p in points if sum(_dist(p, q) <= d for q in points) > m]
    want = {p[0]: None for p in points}
    left = {p[0]: p for p in dense}
    for p in dense:
        if p[0] in left:
            group, edge = [], [left.pop(p[0])]
            while edge:
                at = edge.pop()
                group.append(at[0])
                near = [i for i, q in left.items() if _dist(at, q) <= d]
                edge += [left.pop(i) for i in near]
            want |= dict.fromkeys(group, min(group))
    got = density_clusters(spark.createDataFrame(points, "id long, x double, y double"), d, m).collect()
    assert {r.id: r.cluster_id for r in got} == want


def test_far_chains_are_linked_by_distance(spark):
    # At 3e14 doubles are 1/16 apart, far closer than D.
    rows = [(k, 3e14 + k / 16, 0.0) for k in range(7)] + [(10 + k, 3e14 + 2 + k / 16, 0.0) for k in range(7)] + [(20 + k, k / 16, 0.0) for k in range(7)]
    got = density_clusters(spark.createDataFrame(rows, "id long, x double, y double"), 0.5, 2).collect()
    assert {r.id: r.cluster_id for r in got} == {k: k // 10 * 10 for k, _, _ in rows}


def test_points_meet_their_sites_without_being_sorted_again(spark):
    # All points lie in one cell: grouping them by that cell alone would put them in one task.
    points = spark.range(400).select("id", (F.col("id") / 1000).alias("x"), F.lit(0.25).alias("y"))
    sites = spark.createDataFrame([(1, 0.0, 0.0), (2, 50.0, 0.0)], "site_id bigint, x double, y double")
    found = nearest_site(points, sites)
    assert "SortAggregate(key=[id" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r["site_id"] for r in found.collect()} == {1} and found.count() == 400
