"""Laws of the operators on random small point sets, checked against
brute force in NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farpoint.operators import kcenter as kc

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

coords = st.lists(
    st.tuples(
        st.sampled_from([0.0, 0.1, 0.25, 0.3, 1.0, -0.7, 2.5]) | st.floats(-3, 3, allow_nan=False),
        st.sampled_from([0.0, 0.2, 0.5, -1.0]) | st.floats(-3, 3, allow_nan=False),
    ),
    min_size=1,
    max_size=40,
)


def frame(spark, pts):
    return spark.createDataFrame([(n, float(x), float(y)) for n, (x, y) in enumerate(pts)], "id bigint, x double, y double")


def brute_b(pts, d):
    a = np.array(pts, dtype=float)
    dx = a[:, None, 0] - a[None, :, 0]
    dy = a[:, None, 1] - a[None, :, 1]
    return (np.sqrt(dx * dx + dy * dy) <= d).sum(axis=1)


def brute_ff(pts, k):
    a = np.array(pts, dtype=float)
    chosen = [0]
    near = np.sqrt(((a - a[0]) ** 2).sum(axis=1))
    while len(chosen) < k:
        far = near.max()
        if far <= 0:
            break
        nxt = int(np.flatnonzero(near == far)[0])
        chosen.append(nxt)
        dx = a[:, 0] - a[nxt, 0]
        dy = a[:, 1] - a[nxt, 1]
        near = np.minimum(near, np.sqrt(dx * dx + dy * dy))
    return chosen, float(near.max())


@SETTINGS
@given(pts=coords, k=st.integers(1, 5))
def test_farthest_first_matches_brute_force(spark, pts, k):
    df = frame(spark, pts)
    ids, radius = brute_ff(pts, k)
    centres = kc.farthest_first(df, k)
    assert [r.id for r in centres.orderBy("pick").collect()] == ids
    assert kc.clustering_radius(df, centres).first().radius == pytest.approx(radius, rel=1e-12, abs=1e-12)
    one_group = kc.kcenter(df, k, 1)
    assert [r.id for r in one_group.orderBy("pick").collect()] == ids


def test_radius_never_grows_with_k(spark):
    rng = np.random.default_rng(7)
    pts = [tuple(p) for p in rng.normal(size=(60, 2))]
    df = frame(spark, pts)
    radii = [r.radius for r in kc.radius_by_k(df, 8).orderBy("k").collect()]
    assert all(a >= b for a, b in zip(radii, radii[1:]))
    for k in (1, 3, 6):
        _, want = brute_ff(pts, k)
        assert radii[k - 1] == pytest.approx(want, rel=1e-12)


def test_two_round_radius_within_four_times_optimum(spark):
    rng = np.random.default_rng(3)
    pts = [tuple(p) for p in rng.uniform(0, 10, size=(12, 2))]
    df = frame(spark, pts)
    import itertools

    a = np.array(pts)
    best = min(
        np.sqrt(((a[:, None, :] - a[list(c)][None, :, :]) ** 2).sum(axis=2)).min(axis=1).max()
        for c in itertools.combinations(range(len(pts)), 3)
    )
    r2 = kc.clustering_radius(df, kc.farthest_first(df, 3)).first().radius
    r4 = kc.clustering_radius(df, kc.kcenter(df, 3, 3)).first().radius
    assert r2 <= 2 * best + 1e-12
    assert r4 <= 4 * best + 1e-12
