"""Training shards that each match the mixture of sources.

Rows of every source are put in a seeded random order; a row's fractional rank
is its place in that order divided by the size of its source.  Sorted by
fractional rank, the sources interleave in proportion, and equal cuts of that
order give shards with the same mixture and, to one row, the same size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.tables import stored

BLOCKS = 4096  # ranks are counted per block, so no source is ranked in one task


def _ranked(rows: DataFrame, group: str, block: Column, order: list[str]) -> DataFrame:
    """Add ``rank``, each row's number from 0 within its group, and ``of``, the
    group's size.  Rows are ordered by ``block``, then ``order``.

    Only a block of a group is sorted at a time; the blocks' sizes, summed up
    in order, give where each block starts.
    """
    rows = rows.withColumn("block", block)
    blocks = rows.groupBy(group, "block").count()
    before = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        group,
        "block",
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
        F.sum("count").over(Window.partitionBy(group)).alias("of"),
    )
    place = F.row_number().over(Window.partitionBy(group, "block").orderBy(*order)) - 1
    return (
        rows.withColumn("place", place)
        .join(starts, [group, "block"])
        .withColumn("rank", F.col("start") + F.col("place"))
        .drop("block", "place", "start")
    )


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text, source) in one of ``shards``.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, shard
    (from 0) and slot (gapless from 0 within the shard).  Row counts differ by
    at most one between shards, and each source is spread evenly over them.  A
    null text has no bytes, null sources form a source of their own, repeated
    rows are placed one by one, and an empty table gives an empty result.  The
    same rows and seed give the same placement.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("stratum"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("shuffle", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
    order = ["shuffle", "doc_id", "text_crc32", "size"]
    # Hashes spread evenly over the blocks, however uneven the sources are.
    by_source = _ranked(rows, "stratum", F.pmod(F.shiftright("shuffle", 40), F.lit(BLOCKS)), order)
    fraction = (F.col("rank") + 0.5) / F.col("of")
    interleaved = stored(by_source.select(*order, "stratum", fraction.alias("fraction"), F.lit(0).alias("all")), "ranks")
    placed = _ranked(interleaved, "all", F.floor(F.col("fraction") * BLOCKS), ["fraction", "stratum", *order])
    shard = F.expr(f"rank * {shards} div of")
    first = F.expr(f"(shard * of + {shards} - 1) div {shards}")
    return placed.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot")
    )


def write_shards(docs: DataFrame, placement: DataFrame, path: str) -> None:
    """Write ``docs`` as Parquet, one folder per shard, rows in slot order.

    ``placement`` is the result of ``assign_shards``; doc_id must be unique.
    """
    rows = docs.join(placement.select("doc_id", "shard", "slot"), "doc_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
