"""URL allow and block rules applied by a sorted sweep.

A rule such as ``example.net/en/`` covers a host with all its subdomains and the
paths that begin with the rule's.  Keys put the labels of a host in reverse
order and the path behind them, so everything a rule covers of one host is an
interval of the sorted keys, and the intervals of nested rules nest.  Rules and
URLs are sorted together.  Sweeping over them, a rule is put on a stack where
its interval opens and taken off where it ends, and the top of the stack is the
longest rule that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.tables import stored


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end."""
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)


def _mark() -> Column:
    """A byte above all others, never part of UTF-8 text: it parts host and path
    and closes an interval."""
    return F.unhex(F.lit("FF"))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, ".").cast("binary"), _mark(), path.cast("binary"))


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_segments(rules: DataFrame) -> DataFrame:
    """Cut the keys where the longest fitting rule changes.

    ``rules`` has host, path and verdict (``allow`` or ``block``; of a rule
    given twice, ``block`` counts).  Returns key and top: the rule that holds
    from that key on, null where none does.  The running count of open
    intervals is the height of the stack, and the top is the last rule that was
    put on it at that height.
    """
    host, path = F.lower("host"), F.coalesce("path", F.lit(""))
    unique = rules.where("host IS NOT NULL").groupBy(host.alias("host"), path.alias("path")).agg(F.max("verdict").alias("verdict"))
    start = _key(_reversed_labels(F.col("host")), F.col("path"))
    name = F.concat("host", "path")
    rule = F.struct(F.char_length(name).alias("length"), name.alias("rule"), "verdict")
    opens = F.struct(start.alias("key"), F.lit(1).alias("step"))
    closes = F.struct(F.concat(start, _mark()).alias("key"), F.lit(-1).alias("step"))
    events = unique.select("host", rule.alias("rule"), F.explode(F.array(opens, closes)).alias("event")).select("host", "rule", "event.*")
    along = Window.partitionBy("host").orderBy("key")
    stacked = events.withColumn("height", F.sum("step").over(along))
    level = Window.partitionBy("host", "height").orderBy("key")
    top = F.last(F.when(F.col("step") == 1, F.col("rule")), ignorenulls=True).over(level)
    return stacked.select("key", F.when(F.col("height") > 0, top).alias("top"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Apply the longest fitting rule to each URL of ``pages`` (page_id, url).

    Returns one row per input row: page_id, host, path, rule (host and path of
    the rule, null where none fits) and verdict (the rule's, else ``default``).
    A null URL or one without ``://`` has an empty host and path, which no rule
    fits.  Repeated rows are all returned, other columns are not, and an empty
    table gives an empty result.

    Sorting splits the keys evenly over tasks, even those of one host or one
    URL, and each task learns from a table with a row per task which rule held
    where it begins.
    """
    segments = rule_segments(rules)
    labels = rules.agg(F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0))).first()[0]
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    own = _reversed_labels(F.col("host"))
    # A rule can name the host or any domain above it: one key for each.
    depth = F.least(F.size(own), F.lit(labels))
    keys = F.transform(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))), lambda n: _key(F.slice(own, 1, n), F.col("path")))
    probes = parts.select("page_id", "url", "host", "path", F.posexplode(keys).alias("part", "key"))
    rows = probes.unionByName(segments.withColumn("part", F.lit(-1)), allowMissingColumns=True)
    swept = stored(
        rows.repartitionByRange("key", "part", "page_id").select("*", F.spark_partition_id().alias("task")), "url-sweep"
    )
    last = swept.where("part < 0").groupBy("task").agg(F.max_by(F.struct("top"), "key").alias("last"))
    tasks = swept.groupBy("task").count().join(last, "task", "left")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = tasks.select("task", F.last("last", ignorenulls=True).over(before).alias("carried"))
    sweep = Window.partitionBy("task").orderBy("key", "part").rowsBetween(Window.unboundedPreceding, 0)
    met = F.last(F.when(F.col("part") < 0, F.struct("top")), ignorenulls=True).over(sweep)
    judged = swept.withColumn("met", met).where("part >= 0").join(F.broadcast(carried), "task")
    found = F.coalesce("met", "carried")["top"]
    # The parts of one URL meet again; equal rows share a group and are counted.
    return (
        judged.groupBy("page_id", "url", "host", "path")
        .agg(F.max(found).alias("found"), F.count_if(F.col("part") == 0).cast("int").alias("rows"))
        .select(
            "page_id",
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
            F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row"),
        )
        .drop("row")
    )
