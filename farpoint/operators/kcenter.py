"""Farthest-first traversal and two-round k-center clustering.

Farthest-first (Gonzalez 1985) starts from the point with the smallest
id and repeatedly adds the point farthest from its nearest chosen centre
(ties: smallest id), stopping after k centres or when every point
coincides with a centre.  Its radius is within twice the optimum.

The two-round form (Malkomes et al. 2015) runs the traversal separately
in ``groups`` fixed groups (group = id mod groups), then traverses the
union of the group centres, the coreset, for the final k centres: a
4-approximation whose second round touches only groups·k points.

Each step of the traversal is one distributed pass: every point measures
its distance to the centres chosen so far (a short array joined on the
key), and a max-aggregate per key picks the next centre.  No group is
ever gathered into one task or onto the driver; the chosen centres, at
most k per key, are the only state carried between passes.  When the
number of keys is bounded by parameters that state is a small local
relation; otherwise it is checkpointed to shared storage at each step,
so lineage stays flat either way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farpoint.functions.geometry import distance
from farpoint.functions.joins import key_join

#: Up to so many known keys get an aggregate each; more are grouped.
AGGREGATES_AT_ONCE = 64


def _check_k(k: int, name: str = "k") -> None:
    if k is None or int(k) != k or int(k) < 1:
        raise ValueError(f"{name} must be an integer >= 1, got {k!r}")


def _nearest(c: Column) -> Column:
    """Struct (dist, pick, id) of the nearest centre in array ``c`` of
    structs (pick, id, x, y); ties go to the smallest pick."""
    return F.array_min(
        F.transform(
            c,
            lambda v: F.struct(
                distance(F.col("x"), F.col("y"), v["x"], v["y"]).alias("dist"),
                v["pick"].alias("pick"),
                v["id"].alias("id"),
            ),
        )
    )


def centre_arrays(centres: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per key with the key's centres as an array ``c`` of
    structs (pick, id, x, y) in pick order."""
    item = F.struct(
        F.col("pick").cast("int").alias("pick"),
        F.col("id").alias("id"),
        F.col("x").alias("x"),
        F.col("y").alias("y"),
    )
    agg = F.array_sort(F.collect_list(item)).alias("c")
    return centres.groupBy(*by).agg(agg) if by else centres.agg(agg)


def _with_centres(points: DataFrame, arrays: DataFrame, by: Sequence[str], small: bool) -> DataFrame:
    """Attach each key's centre array to its points.  Without keys the
    array is a single row of at most k centres, read once and inlined as
    a literal;
    with ``small`` the number of keys is bounded by a parameter and it is
    broadcast too; otherwise adaptive execution picks the join from the
    measured size."""
    if not by:
        row = arrays.first()
        centres = row["c"] if row is not None and row["c"] is not None else []
        return points.withColumn("c", _literal_centres(centres))
    right = F.broadcast(arrays) if small else arrays
    return key_join(points, right, by, null_safe=by)


def _literal_centres(centres) -> Column:
    """A short list of centres as a literal array of (pick, id, x, y)."""
    typ = "array<struct<pick:int,id:bigint,x:double,y:double>>"
    if not centres:
        return F.lit(None).cast(typ)
    return F.array(
        *[
            F.struct(
                F.lit(int(c["pick"])).cast("int").alias("pick"),
                F.lit(int(c["id"])).cast("bigint").alias("id"),
                F.lit(float(c["x"])).cast("double").alias("x"),
                F.lit(float(c["y"])).cast("double").alias("y"),
            )
            for c in centres
        ]
    )


def _materialize(df: DataFrame, small: bool) -> DataFrame:
    """Cut the lineage of the centre table between traversal steps.

    When the number of keys is bounded by parameters the table holds at
    most k·keys rows and is rebuilt as a local relation on the driver;
    otherwise it is checkpointed to the shared checkpoint folder."""
    if small:
        spark = df.sparkSession
        return spark.createDataFrame(df.collect(), df.schema)
    from farpoint.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def farthest_first(
    points: DataFrame, k: int, by: Sequence[str] = (), small_keys: bool = False, k_col: str | None = None
) -> DataFrame:
    """Farthest-first traversal per key: ``by..., pick, id, x, y, dist``.

    ``dist`` is the centre's distance to its nearest earlier centre when
    picked (null for pick 0).  Fewer than k rows for a key whose distinct
    coordinates run out.  ``points`` is scanned once per centre, so the
    caller should persist it.  ``small_keys`` declares that the number of
    keys is bounded by a parameter (for example the number of groups), so
    the centre arrays may be broadcast.  ``k_col`` names a key column
    holding each key's own number of centres (at most ``k``).
    """
    _check_k(k)
    pts = points.select(*by, "id", "x", "y")
    small = small_keys or not by
    # The caller bounds the number of these keys.
    keys = pts.select(*by).distinct().collect() if by and small else None
    seed = best_by_key(pts, by, F.min, F.struct("id", "x", "y"), keys)
    centres = seed.select(
        *by,
        F.lit(0).cast("int").alias("pick"),
        F.col("best.id").alias("id"),
        F.col("best.x").alias("x"),
        F.col("best.y").alias("y"),
        F.lit(None).cast("double").alias("dist"),
    )
    if small:
        return _traverse_small(pts, centres, k, by, k_col, keys)
    centres = _materialize(centres, small)
    for pick in range(1, int(k)):
        arrays = centre_arrays(centres, by)
        near = _with_centres(pts, arrays, by, small_keys).select(
            *by, "id", "x", "y", _nearest(F.col("c"))["dist"].alias("d")
        )
        chosen = _farthest(near, by, pick, k_col)
        step = _materialize(chosen, small)
        if step.isEmpty():
            break
        centres = centres.unionByName(step)
    return centres


def extend_centres(points: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` centres added to existing ones by farthest-first traversal:
    ``pick, id, x, y, dist, radius_after``.

    ``points`` (id, x, y, dist) carry their distance to the nearest existing
    centre, null where there is none; then the smallest id comes first.
    ``radius_after`` is the largest distance left once the centre is added.
    """
    _check_k(k)
    rows: list[tuple] = []
    left = F.col("dist")
    order = F.struct(F.coalesce("d", F.lit(float("inf"))), -F.col("id"))
    for pick in range(int(k) + 1):
        farthest = points.select("id", "x", "y", left.alias("d")).agg(F.max_by(F.struct("id", "x", "y", "d"), order)).first()[0]
        if farthest is None:
            break
        if rows:
            rows[-1] = (*rows[-1][:5], farthest["d"])
        if pick == int(k) or farthest["d"] == 0:
            break
        rows.append((pick, farthest["id"], farthest["x"], farthest["y"], farthest["d"], None))
        # least() skips nulls: without an existing centre the new one counts.
        to_new = distance(F.col("x"), F.col("y"), F.lit(farthest["x"]), F.lit(farthest["y"]))
        left = F.least(left, to_new)
    return points.sparkSession.createDataFrame(rows, "pick int, id bigint, x double, y double, dist double, radius_after double")


def best_by_key(
    points: DataFrame, by: Sequence[str], choose: Callable[[Column], Column], value: Column, keys: Sequence[Row] | None = None
) -> DataFrame:
    """The smallest or largest (``choose``: F.min or F.max) struct ``value`` of
    each key: ``by..., best``.

    Spark sorts all points of a task by key before it aggregates structs in
    groups.  When the ``keys`` are known and few, each therefore has its own
    column in one aggregate over all points, which holds a row per task.
    """
    if not by:
        return points.agg(choose(value).alias("best")).where(F.col("best").isNotNull())
    if not keys or len(keys) > AGGREGATES_AT_ONCE:
        return points.groupBy(*by).agg(choose(value).alias("best"))
    each = []
    for key in keys:
        known = {c: F.lit(key[c]).cast(points.schema[c].dataType) for c in by}
        same = reduce(and_, (F.col(c).eqNullSafe(v) for c, v in known.items()))
        each.append(F.struct(*(v.alias(c) for c, v in known.items()), choose(F.when(same, value)).alias("best")))
    return points.agg(F.array(*each).alias("each")).select(F.inline("each")).where(F.col("best").isNotNull())


def _farthest(near: DataFrame, by: Sequence[str], pick: int, k_col: str | None, keys: Sequence[Row] | None = None) -> DataFrame:
    """Per key the point farthest from its nearest centre (ties: smallest
    id), as the centre numbered ``pick``; keys whose points all sit on
    centres, or that have their k centres, give none."""
    order = F.struct(F.col("d"), (-F.col("id")).alias("nid"), "id", "x", "y")
    chosen = best_by_key(near, by, F.max, order, keys).where(F.col("best.d") > 0)
    if k_col is not None:
        chosen = chosen.where(F.lit(pick) < F.col(k_col))
    return chosen.select(
        *by,
        F.lit(pick).cast("int").alias("pick"),
        F.col("best.id").alias("id"),
        F.col("best.x").alias("x"),
        F.col("best.y").alias("y"),
        F.col("best.d").alias("dist"),
    )


def _traverse_small(
    pts: DataFrame, seed: DataFrame, k: int, by: Sequence[str], k_col: str | None, keys: Sequence[Row] | None
) -> DataFrame:
    """The traversal when the keys are bounded by parameters: the chosen
    centres (at most k per key) stay on the driver between passes and go
    out to the tasks inside the expression, as a literal array (no keys)
    or a literal map from the key to its array (one key column), so each
    pass is a single scan and aggregate with no join."""
    spark = pts.sparkSession
    schema = seed.schema
    rows = seed.collect()
    for pick in range(1, int(k)):
        if not rows:
            break
        if not by:
            c = _literal_centres([r.asDict() for r in rows])
        elif len(by) == 1 and all(r[by[0]] is not None for r in rows):
            key_type = pts.schema[by[0]].dataType
            groups: dict = {}
            for r in rows:
                groups.setdefault(r[by[0]], []).append(r.asDict())
            pairs = [
                x
                for key, cs in groups.items()
                for x in (F.lit(key).cast(key_type), _literal_centres(sorted(cs, key=lambda v: v["pick"])))
            ]
            c = F.element_at(F.create_map(*pairs), F.col(by[0]))
        else:
            arrays = centre_arrays(spark.createDataFrame(rows, schema), by)
            near_c = key_join(pts, F.broadcast(arrays), by, null_safe=by).select(*by, "id", "x", "y", "c")
            c = None
        source = near_c if c is None else pts.withColumn("c", c)
        near = source.select(*by, "id", "x", "y", _nearest(F.col("c"))["dist"].alias("d"))
        new = _farthest(near, by, pick, k_col, keys).collect()
        if not new:
            break
        rows = rows + new
    return spark.createDataFrame(rows, schema)


def kcenter_coreset(
    points: DataFrame,
    k: int,
    groups,
    by: Sequence[str] = (),
    k_col: str | None = None,
    small_keys: bool = False,
) -> DataFrame:
    """Round 1: farthest-first within each group ``pmod(id, groups)``:
    ``by..., group_id, pick, id, x, y``.  A group with fewer than k
    distinct coordinates contributes one centre per coordinate; physical
    partitioning never changes the groups.  ``groups`` may name a key
    column holding each key's own number of groups."""
    _check_k(k)
    if isinstance(groups, str):
        g = F.col(groups).cast("bigint")
    else:
        _check_k(groups, "groups")
        g = F.lit(int(groups)).cast("bigint")
    grouped = points.select(*by, F.pmod(F.col("id"), g).alias("group_id"), "id", "x", "y")
    centres = farthest_first(grouped, k, [*by, "group_id"], small_keys=small_keys or not by, k_col=k_col)
    return centres.select(*by, "group_id", "pick", "id", "x", "y")


def kcenter(
    points: DataFrame,
    k: int,
    groups,
    by: Sequence[str] = (),
    k_col: str | None = None,
    small_keys: bool = False,
) -> DataFrame:
    """Two-round k-center: ``by..., pick, id, x, y``.  Round 2 traverses
    only the coreset, at most groups·k points per key.  ``small_keys``
    declares the keys bounded by parameters (see ``farthest_first``)."""
    coreset = kcenter_coreset(points, k, groups, by, k_col, small_keys)
    final = farthest_first(coreset.select(*by, "id", "x", "y"), k, by, small_keys=small_keys, k_col=k_col)
    return final.select(*by, "pick", "id", "x", "y")


def nearest_centre(points: DataFrame, centres: DataFrame, by: Sequence[str] = (), small_keys: bool = False) -> DataFrame:
    """Each point's nearest centre: ``by..., id, x, y, pick, center_id,
    dist``; ties go to the smallest pick.  The points are not shuffled
    when the centre arrays are broadcast."""
    arrays = centre_arrays(centres, by)
    near = _with_centres(points.select(*by, "id", "x", "y"), arrays, by, small_keys)
    n = _nearest(F.col("c"))
    return near.select(
        *by,
        "id",
        "x",
        "y",
        n["pick"].alias("pick"),
        n["id"].alias("center_id"),
        n["dist"].alias("dist"),
    )


def clustering_radius(points: DataFrame, centres: DataFrame, by: Sequence[str] = (), small_keys: bool = False) -> DataFrame:
    """Radius of the centres over the points: ``by..., radius, id,
    center_id`` with ``id`` the point reaching it (smallest id on ties)."""
    near = nearest_centre(points, centres, by, small_keys)
    best = F.max(F.struct(F.col("dist"), (-F.col("id")).alias("nid"), "id", "center_id")).alias("b")
    agg = near.groupBy(*by).agg(best) if by else near.agg(best)
    return agg.select(
        *by,
        F.col("b.dist").alias("radius"),
        F.col("b.id").alias("id"),
        F.col("b.center_id").alias("center_id"),
    )


def radius_by_k(points: DataFrame, k_max: int) -> DataFrame:
    """Radius of the first k farthest-first centres for k = 1..k_max:
    ``k, center_id, radius``.

    The traversal already records, for each pick, the largest
    nearest-centre distance before it was chosen, which is the radius of
    the earlier centres; the radius of all chosen centres takes one more
    pass."""
    centres = farthest_first(points, k_max + 1 if k_max >= 1 else 1)
    picked = centres.where(F.col("pick") < k_max)
    later = centres.select((F.col("pick")).alias("k"), F.col("dist").alias("next_dist"))
    out = picked.select((F.col("pick") + 1).cast("int").alias("k"), F.col("id").alias("center_id"))
    joined = out.join(later, on="k", how="left")
    # Without a later pick every point sits on a centre: the radius is 0.
    return joined.select(
        "k",
        "center_id",
        F.coalesce(F.col("next_dist"), F.lit(0.0)).alias("radius"),
    )
