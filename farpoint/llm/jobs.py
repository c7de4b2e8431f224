"""Corpus jobs over a folder of Parquet tables (documents, pages, labels).

Each job applies one operator of this package with production settings to a
whole table and reduces its output to ids, counts and digests.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm import bpe, clusters, exact_dedup, line_dedup, mixing, near_dedup, packing, quality, sharding, url_rules, vector_codes
from farpoint.llm.tables import join_groups

# Rules of the URL job: a host with its subdomains, the beginning of the path, a verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies of another, and which copy stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mixture of the sources takes."""
    counts = mixing.copy_counts(_table(spark, folder, "documents"))
    row = F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))
    return counts.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), row.alias("row")
    ).drop("row")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document in 40 shards that match the mixture of sources."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), shards=40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _held_out() -> Column:
    """Documents whose labels the classifier must not see: a third, by checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality labels (doc_id, label) outside the held-out third."""
    return _table(spark, folder, "labels").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learnt from labels outside the held-out third."""
    scored = quality.quality_scores(_table(spark, folder, "documents"), training_labels(spark, folder))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _tokenizer_path(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names, or a path of its own."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def encoded(docs: DataFrame, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """``docs`` with ids (binary, four bytes each), n_tokens and decoded text."""
    return bpe.encode(docs, _tokenizer_path(tokenizer), decoded=True).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's token ids and decoded text."""
    digests = [F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")]
    return encoded(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "n_tokens", *digests)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses because other documents repeat them."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    host, path, verdict = (F.array(*map(F.lit, column)) for column in zip(*URL_RULES))
    rules = spark.range(1).select(F.inline(F.arrays_zip(host.alias("host"), path.alias("path"), verdict.alias("verdict"))))
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte code of each embedding vector, and how much of it and of its label the codes lose."""
    coded, codebooks = vector_codes.vector_codes(_table(spark, folder, "embeddings"), keep=["label"])
    coded = coded.withColumn("group", F.struct("label"))  # structs of null are equal, nulls are not
    losses = coded.groupBy("group").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("size"))
    code = F.concat(*[F.lpad(F.lower(F.hex(F.col("codes")[part])), 2, "0") for part in range(len(codebooks))])
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return join_groups(coded, losses, ["group"], "size", coded.count()).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Which of eight clusters each embedding vector belongs to, and how far it lies from the centroid."""
    return clusters.centroid_clusters(_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in training sequences of 2048 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(bpe.encode(docs, _tokenizer_path("word_bpe_49k.json")))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
