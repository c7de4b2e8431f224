"""Jobs whose result SQL does not state: checked against exact
recomputation with the operators, brute force, or their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sample_tables import data_dir
from farpoint.operators import grid, kcenter as kc
from farpoint.plans import cluster_jobs, outlier_jobs
from farpoint.sources.readings import xy_only

FOLDER = "sf0.001"


def test_auto_radius_by_fleet_matches_single_fleets(spark):
    folder = data_dir(FOLDER)
    rows = {r.fleet: r for r in cluster_jobs.auto_radius_by_fleet(spark, folder).collect()}
    points = outlier_jobs.load_points(spark, folder)
    for fleet, got in rows.items():
        pts = xy_only(points.where(F.col("fleet").eqNullSafe(F.lit(fleet))))
        r = kc.clustering_radius(pts, kc.kcenter(pts, 8, 4)).first().radius
        assert got.radius == pytest.approx(r, rel=1e-12)
        assert got.n_points == pts.count()
        if r > 0:
            t = grid.approx_outliers(pts, r, 5).first()
            assert (got.n_sure, got.n_uncertain) == (t.n_sure, t.n_uncertain)


def test_distance_quantiles_are_within_one_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.p: r.dist_q for r in cluster_jobs.nearest_site_distance_quantiles(spark, folder).collect()}
    d = np.sort(np.array([r.dist for r in cluster_jobs.nearest_center(spark, folder).collect()]))
    for p, q in got.items():
        exact = d[max(math.ceil(p * len(d)) - 1, 0)]
        assert abs(q - exact) <= 0.01 * exact


def test_novelty_flags_points_beyond_the_training_radius(spark):
    folder = data_dir(FOLDER)
    got = {r.id: (r.pick, r.dist) for r in cluster_jobs.novelty_by_training_radius(spark, folder).collect()}
    points = outlier_jobs.load_points(spark, folder)
    cut = F.lit("2026-03-22 00:00:00").cast("timestamp_ntz")
    train = xy_only(points.where(F.col("observed_at") < cut))
    test = [(r.id, r.x, r.y) for r in points.where(F.col("observed_at") >= cut).collect()]
    centres = [(r.pick, r.x, r.y) for r in kc.kcenter(train, 8, 4).orderBy("pick").collect()]
    radius = kc.clustering_radius(train, kc.kcenter(train, 8, 4)).first().radius
    want = {}
    for pid, x, y in test:
        best = min((math.sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)), pick) for pick, cx, cy in centres)
        if best[0] > radius:
            want[pid] = (best[1], best[0])
    assert set(got) == set(want)
    for pid, (pick, dist) in want.items():
        assert got[pid][0] == pick and got[pid][1] == pytest.approx(dist, rel=1e-12)


def test_kcenter_summary_laws(spark):
    folder = data_dir(FOLDER)
    summary = cluster_jobs.kcenter_cluster_summary(spark, folder).collect()
    n = outlier_jobs.point_count(spark, folder).first().n_points
    assert sum(r.n_points for r in summary) == n
    pts = xy_only(outlier_jobs.load_points(spark, folder))
    radius = kc.clustering_radius(pts, kc.kcenter(pts, 8, 4)).first().radius
    assert max(r.max_dist for r in summary) == pytest.approx(radius, rel=1e-12)
    assert all(r.n_points >= 1 for r in summary)


def test_kcenter_report_matches_each_file_alone(spark):
    from farpoint.plans import file_jobs
    from farpoint.sources import text

    folder = data_dir(FOLDER)
    rows = {r.path: r for r in file_jobs.kcenter_outlier_report_from_text(spark, folder).collect()}
    points = text.read_points(spark.read.parquet(f"{folder}/point_lines.parquet"))
    accepted = {r.path for r in points.select("path").distinct().collect()}
    for path, got in rows.items():
        if path not in accepted:
            assert got.status == "rejected" and got.radius is None
            continue
        pts = points.where(F.col("path") == path).select("id", "x", "y")
        r = kc.clustering_radius(pts, kc.kcenter(pts, 4, 2)).first().radius
        assert got.status == "ok" and got.n_points == pts.count()
        assert got.radius == pytest.approx(r, rel=1e-12)
        if r > 0:
            t = grid.approx_outliers(pts, r, 3).first()
            assert (got.n_sure, got.n_uncertain) == (t.n_sure, t.n_uncertain)


def test_kcenter_by_day_matches_each_day_alone(spark):
    folder = data_dir(FOLDER)
    rows = {r.day: r for r in cluster_jobs.kcenter_by_day(spark, folder).collect()}
    points = outlier_jobs.load_points(spark, folder).select(F.to_date("observed_at").alias("day"), "id", "x", "y")
    days = sorted(rows)
    assert len(days) == points.select("day").distinct().count()
    for day in days[:3] + days[-2:]:
        pts = points.where(F.col("day") == F.lit(day)).select("id", "x", "y")
        r = kc.clustering_radius(pts, kc.kcenter(pts, 8, 4)).first()
        assert rows[day].n_points == pts.count()
        assert rows[day].radius == pytest.approx(r.radius, rel=1e-12)
        assert rows[day].far_id == r.id
