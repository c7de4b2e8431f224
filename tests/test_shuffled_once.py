"""Large jobs shuffle their points a fixed number of times."""

from __future__ import annotations

from sample_tables import data_dir
from farpoint.operators import grid
from farpoint.plans import cluster_jobs, label_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_candidate_distances_share_their_shuffles(spark):
    def exchanges(*candidate_d: float) -> int:
        return plan_text(label_jobs.tune_outlier_params(spark, data_dir("sf0.001"), candidate_d, (1, 5))).count("Exchange hashpartitioning")

    assert exchanges(0.1, 0.5, 2.0) == exchanges(0.5)


def test_served_points_are_found_once(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(cluster_jobs, "stored", lambda df, name, keep=cluster_jobs.stored: keep(kept.setdefault(name, df), name))
    assert cluster_jobs.propose_sites(spark, data_dir("sf0.001"), k=2).count() == 2
    assert "readings.parquet" not in plan_text(kept["candidates"])


def test_cells_are_shuffled_before_they_spread(spark):
    cells = spark.createDataFrame([(i, -i, 1) for i in range(40)], "i bigint, j bigint, size bigint")
    sums = grid.block_sums(cells)
    after_shuffle = plan_text(sums).split("Exchange hashpartitioning")[0]
    assert "Generate explode" in after_shuffle
    assert {r.i: (r.size, r.n_inner, r.n_outer) for r in sums.collect()} == {
        i: (1, *(sum(0 <= i + a < 40 for a in range(-r, r + 1)) for r in (1, 3))) for i in range(40)
    }
