"""Removal of lines that many documents repeat.

Most lines occur once, and those never leave their task.  A first pass enters
a hash of every line into two Bloom filters: one for hashes seen, one for
hashes seen again.  Only lines that the second filter suspects are shuffled,
counted exactly, and kept in one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from farpoint.llm.tables import join_groups, stored

MIN_CHARS = 40  # shorter lines are never dropped
MIN_DOCS = 5  # documents that a line must be in to be dropped
PAGE_BITS = 1 << 16  # filters are merged in pages, with two bytes for a bit's number
MIN_PAGES, MAX_PAGES = 16, 1 << 14  # at most 128 MB a filter
BITS_PER_LINE = 8
_SPACE = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """Number and 128-bit key of each line with enough characters.  Lines match
    when they are equal after trimming and lower-casing A-Z."""
    for number, line in enumerate(text.lower().split(b"\n")):
        line = line.strip(_SPACE)
        if len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars):
            yield number, hashlib.blake2b(line, digest_size=16).digest()


def _bits(keys: np.ndarray, pages: int) -> np.ndarray:
    """The two bits of each key, both in the page that the key belongs to.

    ``keys`` has two 64-bit numbers a row; the result has two bit numbers a row.
    """
    page = keys[:, :1] % np.uint64(pages) * np.uint64(PAGE_BITS)
    inside = np.stack([keys[:, 1], keys[:, 1] >> np.uint64(32)], axis=1) % np.uint64(PAGE_BITS)
    return (page + inside).astype(np.int64)


def _as_numbers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)


def _task_filters(batches: Iterable[pa.RecordBatch], pages: int, min_chars: int) -> Iterator[pa.RecordBatch]:
    """Bits of the two filters over the lines of one task, by page: a line that
    a document repeats is entered once for it."""
    seen: dict[bytes, bool] = {}
    for batch in batches:
        for text in batch.column(0):
            for key in {key for _, key in line_keys(text.as_py() or b"", min_chars)}:
                seen[key] = key in seen
    keys, again = _as_numbers(list(seen)), np.fromiter(seen.values(), bool, len(seen))
    order = np.argsort(keys[:, 0] % np.uint64(pages), kind="stable")
    bits, again = _bits(keys[order], pages), again[order]
    numbers, starts = np.unique(bits[:, 0] // PAGE_BITS, return_index=True)
    once, twice = [], []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(bits)]):
        inside = (bits[start:end] % PAGE_BITS).astype("<u2")
        once.append(inside.tobytes())
        twice.append(inside[again[start:end]].tobytes())
    columns = [pa.array(numbers, pa.int32()), pa.array(once, pa.binary()), pa.array(twice, pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, ["page", "once", "twice"])


def _merged_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the tasks' bits, sorted by page: a bit is seen again if one task
    has seen it again or two have seen it."""
    numbers, merged = [], []
    for batch in batches:
        for number, *bits in zip(*(column.to_pylist() for column in batch.columns)):
            once, twice = (np.frombuffer(b, "<u2") for b in bits)
            if not numbers or numbers[-1] != number:
                numbers.append(number)
                merged.append(np.zeros(PAGE_BITS, bool))
                seen = np.zeros(PAGE_BITS, bool)
                if len(merged) > 1:
                    merged[-2] = np.packbits(merged[-2]).tobytes()
            merged[-1][twice] = True
            merged[-1][once[seen[once]]] = True
            seen[once] = True
    if numbers:
        merged[-1] = np.packbits(merged[-1]).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(merged, pa.binary())], ["page", "twice"])


def repeated_line_filter(docs: DataFrame, min_chars: int = MIN_CHARS) -> np.ndarray:
    """Bloom filter, as packed bits, of the lines that two documents or more have.

    It has no false negatives.  Its size follows the text, up to
    ``MAX_PAGES``; past that it suspects more lines than need be, which costs
    time but no correctness.
    """
    text = docs.select(F.col("text").cast("binary").alias("text"))
    lines = text.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // min_chars
    pages = int(min(MAX_PAGES, max(MIN_PAGES, 2 ** int(np.ceil(np.log2(1 + lines * BITS_PER_LINE / PAGE_BITS))))))
    local = text.mapInArrow(lambda it: _task_filters(it, pages, min_chars), "page int, once binary, twice binary")
    merged = local.repartition("page").sortWithinPartitions("page").mapInArrow(_merged_pages, "page int, twice binary")
    bits = np.zeros((pages, PAGE_BITS // 8), np.uint8)
    for page, twice in merged.collect():
        bits[page] = np.frombuffer(twice, np.uint8)
    return bits.reshape(-1)


def _suspects(batches: Iterable[pa.RecordBatch], twice: np.ndarray, min_chars: int) -> Iterator[pa.RecordBatch]:
    """Row number key, line key and line numbers of each suspected line."""
    pages = len(twice) * 8 // PAGE_BITS
    for batch in batches:
        rows, keys, numbers = [], [], []
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            lines: dict[bytes, list[int]] = {}
            for number, key in line_keys(text.as_py() or b"", min_chars):
                lines.setdefault(key, []).append(number)
            rows += [row] * len(lines)
            keys += lines
            numbers += lines.values()
        bits = _bits(_as_numbers(keys), pages)
        hit = (twice[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8) & 1).all(axis=1)
        columns = [pa.array(rows, pa.int64()), pa.array(keys, pa.binary()), pa.array(numbers, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(hit)) for c in columns], ["doc_id", "line", "numbers"])


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Lines to drop: doc_id and the numbers (from 0) of its repeated lines.

    A line with at least ``min_chars`` characters that at least ``min_docs``
    documents hold stays in the document with the largest doc_id only.
    """
    twice = docs.sparkSession.sparkContext.broadcast(repeated_line_filter(docs, min_chars))
    suspects = stored(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
            lambda it: _suspects(it, twice.value, min_chars), "doc_id long, line binary, numbers array<int>"
        ),
        "suspected-lines",
    )
    confirmed = stored(
        suspects.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keep_id")).where(F.col("docs") >= min_docs),
        "repeated-lines",
    )
    drops = join_groups(suspects, confirmed, ["line"], "docs", suspects.count()).where("NOT doc_id <=> keep_id")
    return drops.groupBy("doc_id").agg(F.flatten(F.collect_list("numbers")).alias("dropped"))


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept = []
    for text, numbers in zip(texts.to_pylist(), dropped.to_pylist()):
        if numbers:
            numbers = set(numbers)
            text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in numbers)
        kept.append(text)
    return pa.array(kept, pa.string())


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without repeated lines, plus n_lines (before) and n_dropped.

    ``docs`` needs doc_id and text; other columns pass through, and columns
    called n_lines or n_dropped are replaced.  Lines match when they are equal
    after trimming white space and lower-casing A-Z; see ``repeated_lines`` for
    which are dropped.  A null or empty text is one empty line, and a null stays
    null.  Rows that share a doc_id count as documents of their own but lose
    the same lines, a null doc_id loses none, and an empty table stays empty.
    """
    drops = repeated_lines(docs, min_chars, min_docs).toDF("_dropped_from", "_dropped")
    joined = docs.join(drops, F.col("doc_id") == F.col("_dropped_from"), "left")
    others = [F.col(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return joined.select(
        *others,
        _without_lines("text", "_dropped").alias("text"),
        F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
