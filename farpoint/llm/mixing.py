"""Mixing of sources to target weights by pivotal rounding.

To hit its target, a source needs each of its documents r times, r being
target size over source size.  Everybody gets the whole copies; the fraction
left over is rounded pivotally.  Two documents meet and one passes its chance
of a further copy to the other, weighed by their sizes, until one chance is 0
or 1; the other document goes on to meet the next.  Chances stay right on
average and the size taken stays exactly on target, up to the one document of
a source that is left at the end.  The pairing runs as a reduction tree:
blocks of documents are settled in parallel and the one left in each meets
those of other blocks at the next level.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.tables import join_groups, stored

BLOCK_ROWS = 4096  # documents that one branch of the reduction tree settles
MAX_COPIES = 3


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share the size of all sources out by weight.

    ``sizes`` has one row per source: stratum, source_size, weight.  Adds
    ``target``: no source gets more than ``max_copies`` times its size, and
    what one can't take goes to the others by weight.
    """
    cap = max_copies * F.col("source_size")
    ordered = Window.orderBy(cap / F.col("weight"), "stratum")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    rest = total - F.coalesce(F.sum(cap).over(before), F.lit(0))
    rest_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    # From the source with the least room per weight on: it is full when the
    # share it would get of what is left exceeds its room.
    filled = sizes.withColumn("full", cap * rest_weight <= rest * F.col("weight"))
    full_size = F.sum(F.when(F.col("full"), cap).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    share = (total - full_size) * F.col("weight") / open_weight
    return filled.withColumn("target", F.when(F.col("full"), cap.cast("double")).otherwise(share)).drop("full")


def settle(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Round the chances of one block; at most one row keeps a chance between
    0 and 1.  From the largest down, each document meets as many smaller ones
    as it takes to settle it, so what is left over in the end is small."""
    rows = rows.sort_values(["mass", "row_hash"], ascending=[False, True], ignore_index=True)
    draws = np.random.default_rng([seed, int(rows["row_hash"].iloc[0]) & (2**63 - 1)]).random(2 * len(rows)).tolist()
    sizes, chances = rows["mass"].tolist(), rows["chance"].tolist()

    def pass_mass(to: int, mass: float) -> None:
        chance = chances[to] + mass / sizes[to]
        chances[to] = 0.0 if chance < 1e-9 else 1.0 if chance > 1 - 1e-9 else chance

    for old, size in enumerate(sizes):
        chance = chances[old]
        if chance in (0.0, 1.0):
            continue
        # Taken, it gets (1 - chance) of its size from the others; not taken, it
        # gives them all it has.  Each takes part in the same proportion.
        lacking, shares = size * (1 - chance), []
        for new in range(old + 1, len(sizes)):
            if lacking <= 1e-9 * size:
                break
            if chances[new] not in (0.0, 1.0):
                most = min(chances[new], (1 - chances[new]) * (1 - chance) / chance)
                shares.append((new, min(lacking, sizes[new] * most)))
                lacking -= shares[-1][1]
        if lacking > 1e-9 * size:
            break
        taken = draws[old] < chance
        for new, share in shares:
            pass_mass(new, -share if taken else share * chance / (1 - chance))
        chances[old] = 1.0 if taken else 0.0
    # The few that are left are too small to settle the largest of them at once:
    # they meet it one by one.
    old, *others = [k for k, chance in enumerate(chances) if chance not in (0.0, 1.0)] or [0]
    for new in others:
        gain = min(sizes[old] * (1 - chances[old]), sizes[new] * chances[new])
        loss = min(sizes[old] * chances[old], sizes[new] * (1 - chances[new]))
        moved = gain if draws[len(rows) + new] * (gain + loss) < loss else -loss
        pass_mass(old, moved)
        pass_mass(new, -moved)
        old = new if chances[old] in (0.0, 1.0) else old
    return rows.assign(chance=chances)


def row_key() -> Column:
    """Identifies a document row; rows equal in all three columns share it."""
    return F.xxhash64("doc_id", "source", "text")


def copy_counts(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0, max_copies: int = MAX_COPIES) -> DataFrame:
    """Decide how often a mixture takes each document of ``docs`` (doc_id, text, source).

    ``weights`` gives a weight per source, and sources it lacks are left out;
    without it the sources weigh 1, 2, 3, 1, 2, 3, ... in code point order,
    null last.  Sizes are words: runs of characters other than space and
    ``\\t \\n \\v \\f \\r``; a null text has none.

    Returns, per distinct row: doc_id, row_hash (see ``row_key``), repeats (how
    many rows are equal), size, source_size, target (the source's) and copies,
    from 0 to ``max_copies``.  Equal rows get the same number of copies, texts
    without words are taken without rounding, and an empty table gives an empty
    result.  The same rows and seed give the same decisions.
    """
    stratum = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("~"))  # "~" sorts after "="
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = stored(
        docs.select("doc_id", stratum.alias("stratum"), words.alias("size"), row_key().alias("row_hash"))
        .groupBy("doc_id", "stratum", "size", "row_hash")
        .agg(F.count(F.lit(1)).alias("repeats"))
        .withColumn("mass", F.col("size") * F.col("repeats")),
        "mix-sizes",
    )
    sources = rows.groupBy("stratum").agg(F.sum("mass").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    if weights is None:
        sources = sources.withColumn("weight", (F.row_number().over(Window.orderBy("stratum")) - 1) % 3 + 1)
    else:
        sources = sources.join(weights.select(stratum.alias("stratum"), "weight"), "stratum")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(
        source_targets(sources, max_copies)
        .withColumn("copies", F.floor(ratio))
        .withColumn("chance", ratio - F.floor(ratio))
        .drop("weight"),
        "mix-targets",
    )
    total, largest = targets.agg(F.coalesce(F.sum("source_rows"), F.lit(0)), F.coalesce(F.max("source_rows"), F.lit(0))).first()
    rows = join_groups(rows, targets, ["stratum"], "source_rows", total)

    undecided = (F.col("chance") > 0) & (F.col("chance") < 1) & (F.col("mass") > 0)
    decided = [rows.where(~undecided).withColumn("chance", F.when(F.col("mass") > 0, F.col("chance")).otherwise(0.0))]
    left, branch = rows.where(undecided), BLOCK_ROWS
    while True:
        block = F.pmod("row_hash", F.ceil(F.col("source_rows") / branch))
        level = stored(
            left.groupBy("stratum", block).applyInPandas(lambda key, block_rows: settle(block_rows, seed), left.schema),
            "mix-level",
        )
        if branch >= largest:
            break
        decided.append(level.where(~undecided))
        left, branch = level.where(undecided), branch * BLOCK_ROWS
    # One document per source is left; a last draw settles it.
    draw = F.pmod(F.xxhash64(F.lit(seed), "row_hash"), F.lit(1 << 20)) / float(1 << 20)
    decided.append(level.withColumn("chance", F.when(draw < F.col("chance"), 1.0).otherwise(0.0)))
    return reduce(DataFrame.unionByName, decided).select(
        "doc_id", "row_hash", "repeats", "size", "source_size", "target", (F.col("copies") + F.col("chance").cast("long")).alias("copies")
    )


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as it is taken.

    See ``copy_counts`` for the arguments and the rules.
    """
    taken = copy_counts(docs, weights, seed, max_copies).where("copies > 0")
    taken = taken.toDF(*(f"_taken_{name}" for name in taken.columns))
    same = (row_key() == F.col("_taken_row_hash")) & F.col("doc_id").eqNullSafe(F.col("_taken_doc_id"))
    copy = F.explode(F.sequence(F.lit(1), F.col("_taken_copies").cast("int"))).alias("_copy")
    return docs.join(taken, same).select(*docs.columns, copy).drop("_copy")
