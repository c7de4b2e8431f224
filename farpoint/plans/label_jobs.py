"""Analyst labels on readings: current labels, and how well the outlier
methods reproduce them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.geometry import normalize_zero
from farpoint.operators import grid
from farpoint.operators import neighbors as nb
from farpoint.operators.tile_counts import Case, points_within
from farpoint.plans.outlier_jobs import load_points
from farpoint.session import stored
from farpoint.sources.readings import xy_only
from farpoint.sources.tables import read_table

POSITIVE = "outlier"
NEGATIVE = "normal"


def latest_labels(labels: DataFrame) -> DataFrame:
    """The winning label per point_id: latest ``labeled_at``, ties to the
    larger ``label_id``.  A max over a struct is a partial aggregate, so
    a heavily labelled point costs one row per task."""
    win = F.max(F.struct("labeled_at", "label_id", "label", "labeled_by")).alias("w")
    return labels.groupBy("point_id").agg(win).select(
        "point_id",
        F.col("w.label").alias("label"),
        F.col("w.labeled_by").alias("labeled_by"),
        F.col("w.labeled_at").alias("labeled_at"),
        F.col("w.label_id").alias("label_id"),
    )


def latest_point_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current label of each labelled reading whose point_id occurs in
    readings (whatever its coordinates)."""
    labels = latest_labels(read_table(spark, tables_dir, "point_labels"))
    known = read_table(spark, tables_dir, "readings").select("point_id")
    return labels.join(known, on="point_id", how="left_semi").select("point_id", "label", "labeled_by", "labeled_at")


def _judged_points(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean points, and the clean points with a decisive latest label
    (``id, truth`` with truth true for 'outlier')."""
    points = load_points(spark, tables_dir)
    labels = latest_labels(read_table(spark, tables_dir, "point_labels")).where(
        F.col("label").isin(POSITIVE, NEGATIVE)
    )
    judged = labels.select(F.col("point_id").alias("id"), (F.col("label") == POSITIVE).alias("truth")).join(
        points.select("id"), on="id", how="left_semi"
    )
    return points, judged


def _confusion(flags: DataFrame, by: list[str]) -> DataFrame:
    """tp, fp, fn, tn from ``truth`` and ``flag`` per key."""
    t, f = F.col("truth"), F.col("flag")

    def n(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    return flags.groupBy(*by).agg(
        n(t & f).alias("tp"), n(~t & f).alias("fp"), n(t & ~f).alias("fn"), n(~t & ~f).alias("tn")
    )


def _ratio(num: str, a: str, b: str):
    den = F.col(a) + F.col(b)
    return F.when(den > 0, F.col(num) / den).cast("double")


def label_quality_report(spark: SparkSession, tables_dir: str, d: float = 0.5, m: int = 5) -> DataFrame:
    """Precision and recall of the exact flag (B <= M), the sure label and
    the sure-or-uncertain label against the analysts' latest labels."""
    points, judged = _judged_points(spark, tables_dir)
    pts = xy_only(points)
    probes = pts.join(judged.select("id"), on="id", how="left_semi")
    exact = nb.outliers_among(probes, nb.weighted_coords(pts), d, m).select("id", F.lit(True).alias("is_exact"))
    labelled = grid.point_labels(pts, d, m).select("id", "label")
    flags = judged.join(exact, on="id", how="left").join(labelled, on="id", how="left")
    methods = F.array(
        F.struct(F.lit("exact").alias("method"), F.coalesce(F.col("is_exact"), F.lit(False)).alias("flag")),
        F.struct(F.lit("sure").alias("method"), (F.col("label") == grid.SURE).alias("flag")),
        F.struct(
            F.lit("sure_or_uncertain").alias("method"),
            F.col("label").isin(grid.SURE, grid.UNCERTAIN).alias("flag"),
        ),
    )
    per_method = flags.select("truth", F.explode(methods).alias("m")).select("truth", "m.method", "m.flag")
    conf = _confusion(per_method, ["method"])
    # Every method appears even when no labelled point exists.
    all_methods = spark.createDataFrame([("exact",), ("sure",), ("sure_or_uncertain",)], "method string")
    zero = F.lit(0).cast("bigint")
    out = all_methods.join(conf, on="method", how="left").select(
        "method", *[F.coalesce(F.col(c), zero).alias(c) for c in ("tp", "fp", "fn", "tn")]
    )
    return out.select(
        "method", "tp", "fp", "fn", "tn",
        _ratio("tp", "tp", "fp").alias("precision"),
        _ratio("tp", "tp", "fn").alias("recall"),
    )


CANDIDATE_D = (0.1, 0.25, 0.5, 1.0, 2.0)
CANDIDATE_M = (1, 3, 5, 10, 20)


def tune_outlier_params(
    spark: SparkSession,
    tables_dir: str,
    candidate_d: tuple[float, ...] = CANDIDATE_D,
    candidate_m: tuple[int, ...] = CANDIDATE_M,
) -> DataFrame:
    """F1 of the exact flag against the analysts' labels for every (D, M)
    candidate, and the chosen best (ties to smaller D, then smaller M).

    B depends on D alone, and a flag only needs to know whether B <= M, so
    one search with the largest M gives, for every candidate D, the exact B of
    each labelled point that can be flagged for any M; the others have B above
    every candidate M.
    """
    points, judged = _judged_points(spark, tables_dir)
    pts = stored(xy_only(points), "points")
    m_max = max(int(m) for m in candidate_m)
    judged = stored(judged, "judged")
    marked = pts.join(judged.select("id", F.lit(True).alias("asked")), on="id", how="left")
    probes = stored(marked.where("asked").select("id", "x", "y"), "labelled")
    coords = marked.groupBy(normalize_zero(F.col("x")).alias("x"), normalize_zero(F.col("y")).alias("y")).agg(
        F.count(F.lit(1)).alias("w"), F.coalesce(F.max("asked"), F.lit(False)).alias("asked")
    )
    found = points_within(coords, [Case(float(d), m_max) for d in candidate_d])
    distances = F.array(*[F.lit(float(d)) for d in candidate_d])
    counts = nb.attach_to_points(probes, found.withColumn("d", distances[F.col("case")]), [], ["d", "n_neighbors"])
    grid_df = spark.createDataFrame([(float(d), int(m)) for d in candidate_d for m in candidate_m], "d double, m int")
    candidates = F.array(
        *[F.struct(F.lit(float(d)).alias("d"), F.lit(int(m)).alias("m")) for d in candidate_d for m in candidate_m]
    )
    flags = (
        judged.select("id", "truth", F.explode(candidates).alias("c"))
        .select("id", "truth", "c.d", "c.m")
        .join(counts, on=["id", "d"], how="left")
        .select("d", "m", "truth", F.coalesce(F.col("n_neighbors") <= F.col("m"), F.lit(False)).alias("flag"))
    )
    conf = grid_df.join(_confusion(flags, ["d", "m"]), on=["d", "m"], how="left")
    zero = F.lit(0).cast("bigint")
    conf = conf.select("d", "m", *[F.coalesce(F.col(c), zero).alias(c) for c in ("tp", "fp", "fn")])
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    scored = conf.withColumn("f1", F.when(den > 0, (2 * F.col("tp")) / den).otherwise(F.lit(0.0)).cast("double"))
    best = scored.orderBy(F.col("f1").desc(), F.col("d").asc(), F.col("m").asc()).limit(1).select(
        "d", "m", F.lit(True).alias("chosen")
    )
    return scored.join(F.broadcast(best), on=["d", "m"], how="left").select(
        "d", "m", "tp", "fp", "fn", "f1", F.coalesce(F.col("chosen"), F.lit(False)).alias("chosen")
    )
