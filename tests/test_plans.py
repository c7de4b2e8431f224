"""The physical plans stay inside Spark's own operators: range joins are
equi-joins, and no Python UDF runs in the hot path."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sample_tables import data_dir
from farpoint.operators import kcenter as kc
from farpoint.plans import cluster_jobs, outlier_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        outlier_jobs.distance_join,
        outlier_jobs.exact_outliers,
        outlier_jobs.cell_neighborhoods,
        outlier_jobs.compare_outliers,
        outlier_jobs.neighbor_counts,
    ],
)
def test_no_nested_loop_or_python(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = outlier_jobs.approx_outliers(spark, data_dir("sf0.001"))
    df.collect()
    plan = plan_text(df)
    assert "ReadSchema: struct<point_id:bigint,x:double,y:double>" in plan
    assert "PushedFilters: [IsNotNull(x)" in plan


def test_sites_are_joined_by_cell(spark):
    plan = plan_text(cluster_jobs.nearest_center(spark, data_dir("sf0.001")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan


def test_known_keys_find_their_best_point_without_a_sort(spark):
    points = spark.range(1000).selectExpr("nullif(id % 4, 3) AS g", "id", "double(id * 7 % 31) AS x")
    keys = points.select("g").distinct().collect()
    best, grouped = (kc.best_by_key(points, ["g"], F.max, F.struct("x", "id"), known) for known in (keys, None))
    assert "Sort [" in plan_text(grouped) and "Sort [" not in plan_text(best)
    assert best.count() == 4 and set(best.collect()) == set(grouped.collect())
