"""Boundary and degenerate inputs."""

from __future__ import annotations

import pytest

from farpoint.operators import grid, kcenter as kc, neighbors as nb


def pts(spark, coords):
    return spark.createDataFrame([(n + 1, float(x), float(y)) for n, (x, y) in enumerate(coords)], "id bigint, x double, y double")


def counts(df, d):
    return {r.id: r.n_neighbors for r in nb.neighbor_counts(df, d).collect()}


def test_distance_is_inclusive(spark):
    df = pts(spark, [(0, 0), (3, 4)])
    assert counts(df, 5.0) == {1: 2, 2: 2}
    assert nb.exact_outlier_count(df, 5.0, 1).first().n_exact == 0


def test_square_root_form_is_kept(spark):
    # sqrt(0.21² + 0.28²) rounds to exactly 0.35; the squared comparison
    # would not count the pair.
    df = pts(spark, [(0, 0), (0.21, 0.28)])
    assert counts(df, 0.35) == {1: 2, 2: 2}


def test_negative_cells_round_down(spark):
    df = pts(spark, [(-0.1, -0.1), (0.1, 0.1)])
    cells = sorted((r.i, r.j) for r in grid.cell_counts(df, 1.0).collect())
    assert cells == [(-1, -1), (0, 0)]
    assert {r.n3 for r in grid.cell_neighborhoods(df, 1.0).collect()} == {2}


def test_duplicates_count_each_time(spark):
    df = pts(spark, [(1, 1)] * 3)
    assert counts(df, 1.0) == {1: 3, 2: 3, 3: 3}
    assert nb.exact_outlier_count(df, 1.0, 2).first().n_exact == 0


def test_farthest_tie_goes_to_smallest_id(spark):
    df = pts(spark, [(0, 0), (1, 0), (-1, 0)])
    c = kc.farthest_first(df, 2)
    assert [r.id for r in c.orderBy("pick").collect()] == [1, 2]
    assert kc.clustering_radius(df, c).first().radius == 1.0


def test_too_few_distinct_points(spark):
    df = pts(spark, [(1, 1)] * 3)
    c = kc.farthest_first(df, 2)
    assert [r.id for r in c.collect()] == [1]
    assert kc.clustering_radius(df, c).first().radius == 0.0


@pytest.mark.parametrize("d", [0.0, -1.0, float("nan"), float("inf")])
def test_bad_distance_is_rejected(spark, d):
    with pytest.raises(ValueError):
        grid.approx_outliers(pts(spark, [(0, 0)]), d, 3)


def test_threshold_zero_gives_no_outliers(spark):
    df = pts(spark, [(0, 0), (10, 10)])
    assert nb.exact_outliers(df, 1.0, 0).count() == 0
    assert {r.label for r in grid.classify_cells(df, 1.0, 0).collect()} == {"inlier"}


def test_far_coordinates_fail_loudly(spark):
    df = pts(spark, [(0, 0), (1e300, 0)])
    with pytest.raises(Exception):
        grid.cell_counts(df, 1e-3).collect()


def test_as_points_casts_and_drops_bad_rows(spark):
    from farpoint.sources.points import as_points, point_count

    raw = spark.createDataFrame(
        [(1, "1.5", 2), (2, None, 1), (3, "nan", 1), (4, "3", 4)], "k int, a string, b int"
    )
    got = sorted(tuple(r) for r in as_points(raw, "k", "a", "b", partitions=3).collect())
    assert got == [(1, 1.5, 2.0), (4, 3.0, 4.0)]
    assert point_count(as_points(raw, "k", "a", "b")).first().n_points == 2
    with pytest.raises(Exception):
        as_points(raw, "k", "a", "b", strict=True).collect()


def test_distant_points_do_not_fail_exact_counts(spark):
    xs = [0.0, 0.1, 0.2, 1e300, 1e300, -1e300, 1e17, 1e17 + 64]
    pts = spark.createDataFrame([(k, x, 0.0) for k, x in enumerate(xs)], "id bigint, x double, y double")
    want = {k: sum(abs(x - other) <= 0.5 for other in xs) for k, x in enumerate(xs)}
    assert {r.id: r.n_neighbors for r in nb.neighbor_counts(pts, 0.5).collect()} == want
    assert {r.id for r in nb.exact_outliers(pts, 0.5, 1).collect()} == {k for k, n in want.items() if n <= 1}
