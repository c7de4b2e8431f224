"""A 15-point sample, with values derived by hand from the definitions (B counts the point itself, cells are
floor(x/Λ) with Λ = D/(2·sqrt 2))."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farpoint.operators import grid, kcenter as kc, neighbors as nb

SAMPLE = [
    (0.4, 0.9), (0.5, 4.1), (0.8, 0.91), (0.81, 1.1), (1.1, 5.0), (1.11, 5.1), (1.5, 1.1), (1.52, 1.11),
    (1.53, 1.12), (1.54, 1.13), (1.51, 3.2), (1.52, 3.6), (3.21, 4.6), (4.11, 4.11), (4.32, 4.3),
]

# id: (i, j, size, n3, n_neighbors, n7, label at M=3) for D = 1.0
AT_D1 = {
    1: (1, 2, 1, 3, 3, 7, "uncertain"), 2: (1, 11, 1, 1, 1, 5, "uncertain"),
    3: (2, 2, 1, 3, 7, 7, "uncertain"), 4: (2, 3, 1, 3, 7, 7, "uncertain"),
    5: (3, 14, 2, 2, 2, 3, "sure"), 6: (3, 14, 2, 2, 2, 3, "sure"),
    7: (4, 3, 4, 4, 6, 7, "inlier"), 8: (4, 3, 4, 4, 6, 7, "inlier"),
    9: (4, 3, 4, 4, 6, 7, "inlier"), 10: (4, 3, 4, 4, 6, 7, "inlier"),
    11: (4, 9, 1, 2, 2, 3, "sure"), 12: (4, 10, 1, 2, 2, 3, "sure"),
    13: (9, 13, 1, 1, 1, 3, "sure"), 14: (11, 11, 1, 2, 2, 3, "sure"), 15: (12, 12, 1, 2, 2, 3, "sure"),
}


@pytest.fixture(scope="module")
def sample(spark):
    return spark.createDataFrame([(n + 1, x, y) for n, (x, y) in enumerate(SAMPLE)], "id bigint, x double, y double")


def test_cells_and_labels(sample):
    labels = {r.id: r for r in grid.point_labels(sample, 1.0, 3).collect()}
    counts = {r.id: r.n_neighbors for r in nb.neighbor_counts(sample, 1.0).collect()}
    for pid, (i, j, size, n3, b, n7, label) in AT_D1.items():
        r = labels[pid]
        assert (r.i, r.j, r.n3, r.n7, r.label) == (i, j, n3, n7, label)
        assert counts[pid] == b
    sizes = {(r.i, r.j): r.size for r in grid.cell_counts(sample, 1.0).collect()}
    for pid, (i, j, size, *_rest) in AT_D1.items():
        assert sizes[(i, j)] == size


def test_pairs_and_smallest_cells(sample):
    assert nb.distance_join(sample, 1.0).count() == 55
    cells = grid.smallest_cells(sample, 1.0, 3).orderBy("rank").collect()
    assert [(r.i, r.j) for r in cells] == [(1, 2), (1, 11), (2, 2)]


@pytest.mark.parametrize(
    "k,ids,radius",
    [
        (1, [1], 5.189065426452051),
        (2, [1, 15], 3.308186814555671),
        (3, [1, 15, 6], 1.9416487838947594),
        (4, [1, 15, 6, 11], 1.1713667231059623),
    ],
)
def test_farthest_first(sample, k, ids, radius):
    centres = kc.farthest_first(sample, k)
    assert [r.id for r in centres.orderBy("pick").collect()] == ids
    assert kc.clustering_radius(sample, centres).first().radius == pytest.approx(radius, rel=1e-12)


@pytest.mark.parametrize(
    "k,groups,ids,radius,sure,uncertain",
    [
        (3, 1, [1, 15, 6], 1.9416487838947594, 1, 8),
        (3, 2, [1, 15, 5], 1.846104005737488, 2, 7),
        (4, 5, [1, 15, 6, 11], 1.1713667231059623, 7, 4),
    ],
)
def test_two_round_kcenter(sample, k, groups, ids, radius, sure, uncertain):
    centres = kc.kcenter(sample, k, groups)
    assert [r.id for r in centres.orderBy("pick").collect()] == ids
    r = kc.clustering_radius(sample, centres).first().radius
    assert r == pytest.approx(radius, rel=1e-12)
    t = grid.approx_outliers(sample, r, 3).first()
    assert (t.n_sure, t.n_uncertain) == (sure, uncertain)


def test_coreset_groups(sample):
    core = kc.kcenter_coreset(sample, 3, 2).orderBy("group_id", "pick").collect()
    assert [(r.group_id, r.id) for r in core] == [(0, 2), (0, 14), (0, 8), (1, 1), (1, 15), (1, 5)]
    # Every group smaller than k contributes all its points.
    assert kc.kcenter_coreset(sample, 4, 5).count() == 15


def test_labels_are_stable_under_repartitioning(sample):
    a = sorted(tuple(r) for r in grid.point_labels(sample, 1.0, 3).collect())
    b = sorted(tuple(r) for r in grid.point_labels(sample.repartition(7), 1.0, 3).collect())
    assert a == b
    c1 = [r.id for r in kc.kcenter(sample.repartition(5), 3, 2).orderBy("pick").collect()]
    assert c1 == [1, 15, 5]
