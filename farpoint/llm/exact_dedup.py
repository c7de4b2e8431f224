"""Exact deduplication of texts through an extendible-hash index.

The index is a set of files on shared storage.  A text's 64-bit key selects a
slot of the directory by its leading bits, and slots share a bucket until the
bucket overflows: the directory then doubles and the bucket splits in two.
Which buckets split follows from the number of distinct keys per slot, so the
whole directory is known before any entry is written and no bucket is ever
rewritten.  Inside a bucket, texts with one key form a chain of entries that
differ in their bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.llm.tables import join_groups, stored

MAX_DEPTH = 12  # leading key bits the directory can use: 4,096 slots at most


def directory(keys: DataFrame, bucket_entries: int) -> DataFrame:
    """Directory of the hash index: ``slot`` -> (``depth``, ``bucket``).

    A bucket of depth d holds the slots that share their first d bits.  It
    exists where its entries fit (or the depth is used up) while those of the
    bucket it came from did not.
    """
    slots = keys.groupBy(F.shiftrightunsigned("key", 64 - MAX_DEPTH).alias("slot")).agg(
        F.approx_count_distinct("key").alias("entries")
    )
    levels = slots.select("slot", "entries", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth"))
    prefix = F.expr(f"shiftright(slot, {MAX_DEPTH} - depth)")
    sized = levels.withColumn("bucket", prefix).withColumn(
        "fill", F.sum("entries").over(Window.partitionBy("depth", "bucket"))
    )
    fits = (F.col("fill") <= bucket_entries) | (F.col("depth") == MAX_DEPTH)
    return sized.where(fits).groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("at")).select("slot", "at.*")


def hash_index(
    docs: DataFrame, bucket_entries: int = 1 << 16, hash_text: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Index of the distinct texts of ``docs`` (doc_id, text), on shared storage.

    Returns one entry per distinct text: depth, bucket, key, chain (its place
    among texts with the same key), text_sha256, keep_id (largest doc_id) and
    group_size.  Equality is decided on whole texts, byte by byte; equal texts
    are combined before they are shuffled, so a text that fills a third of the
    table costs one row per task.
    """
    keyed = docs.select("doc_id", "text", hash_text(F.col("text")).alias("key"))
    slots = directory(keyed.select("key"), bucket_entries)
    entries = (
        keyed.groupBy("key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(
            "key",
            F.shiftrightunsigned("key", 64 - MAX_DEPTH).alias("slot"),
            F.sha2("text", 256).alias("text_sha256"),
            "keep_id",
            "group_size",
        )
        .join(F.broadcast(slots), "slot")
    )
    owned = entries.repartitionByRange("bucket", "depth", "key")
    chain = Window.partitionBy("bucket", "depth", "key").orderBy("text_sha256")
    return stored(owned.withColumn("chain", F.row_number().over(chain)).drop("slot"), "hash-index")


def exact_duplicates(
    docs: DataFrame, bucket_entries: int = 1 << 16, hash_text: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Group documents with identical texts; the largest doc_id of a group stays.

    Takes doc_id and text (further columns are ignored) and returns one row
    per input row: doc_id, keep_id, group_size, kept, text_sha256.  A null
    text counts as empty.  A row whose doc_id is null stays only when its
    group has no other id; repeated rows each count, and each is kept when its
    doc_id is the one that stays.  An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    index = hash_index(texts, bucket_entries, hash_text)
    looked_up = texts.select("doc_id", hash_text(F.col("text")).alias("key"), F.sha2("text", 256).alias("text_sha256"))
    total = index.agg(F.coalesce(F.sum("group_size"), F.lit(0))).first()[0]
    found = join_groups(
        looked_up,
        index.select("key", "text_sha256", "keep_id", "group_size"),
        ["key", "text_sha256"],
        "group_size",
        total,
    )
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
