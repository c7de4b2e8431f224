"""BPE encoding and decoding of whole texts, with reuse of repeated passages.

A text is cut where a rolling hash of its last eight bytes hits a fixed
pattern, so the cuts follow the content and a passage that many documents share
falls into the same chunks in each.  A chunk met before is not encoded again.
A cut can fall inside a word: such joins are repaired by encoding anew what
lies between the white space before the cut and that after it, where the
tokens of both sides agree with those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from farpoint.llm.words import text_slices, word_hashes

CHUNK_BYTES = 512  # mean distance between cuts
MAX_WORDS = 600_000  # words whose ids a Python worker remembers
MAX_CHUNK_BYTES = 8 << 20  # and the size of the chunks that it does
_SPACE = re.compile(rb"[ \t-\r]")
_LAST_SPACE = re.compile(rb"[ \t-\r](?=[^ \t-\r]*\Z)")
# Letters and the punctuation behind them, but nothing that could begin a
# contraction or a special token.
_PLAIN_WORD = re.compile(rb"([A-Za-z]+)([!-&(-/:;=-@\[-^`{-~]*)")


def cuts(text: bytes) -> list[int]:
    """Positions where the content cuts ``text``, ends included."""
    if len(text) <= CHUNK_BYTES // 4:
        return [0, len(text)]
    windows = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    hits = np.flatnonzero(windows * np.uint64(0x9E3779B97F4A7C15) < np.uint64(2**64 // CHUNK_BYTES))
    return [0, *(hits + 8).tolist(), len(text)]


def _parts(text: bytes) -> tuple[list[bytes], list[bytes]]:
    """Part a text into joins and chunks, in turn: join, chunk, join, ..., join.

    A chunk is kept from its first white space to its last; what lies outside
    belongs to the joins with its neighbours.
    """
    joins, chunks, join, at = [], [], b"", cuts(text)
    for start, end in zip(at, at[1:]):
        chunk = text[start:end]
        first = _SPACE.search(chunk)
        if first is None:
            join += chunk
            continue
        last = _LAST_SPACE.search(chunk).end()
        joins.append(join + chunk[: first.start()])
        chunks.append(chunk[first.start() : last])
        join = chunk[last:]
    return [*joins, join], chunks


class WordIds:
    """Token ids of the words met so far, by word hash, in a few arrays."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.starts = np.zeros(0, np.int32)
        self.sizes = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes are not known."""
        if not len(self.hashes):
            return np.ones(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes

    def add(self, hashes: np.ndarray, ids: list[bytes]) -> None:
        """Remember new words; ``hashes`` must be sorted."""
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of known words start, and how many there are."""
        at = np.searchsorted(self.hashes, hashes)
        return self.starts[at], self.sizes[at]


class ChunkEncoder:
    """Encodes texts exactly as ``tokenizer`` does, but repeated chunks and
    words only once while they are remembered."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.words = WordIds()
        self.chunks: dict[bytes, bytes] = {}
        self.chunk_bytes = 0
        # Chunks can only be joined where the tokenizer lets white space part words.
        self.parts_words = self._ids(["A b\n\tc  1"]) == [b"".join(self._ids(["A", "b", "c", "1"]))]
        # Most tokenizers part letters from punctuation and ignore case; then new
        # words need the vocabulary only and not the steps before it.
        self.parts_letters = self.parts_words and self._ids(["Strengths,!"])[0] == self._letters(b"Strengths") + self._ids([",!"])[0]

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _letters(self, letters: bytes) -> bytes:
        tokens = self.tokenizer.model.tokenize(letters.lower().decode())
        return b"".join([token.id.to_bytes(4, "little") for token in tokens])

    def _new_words(self, words: list[bytes]) -> list[bytes]:
        plain = list(map(_PLAIN_WORD.fullmatch, words)) if self.parts_letters else [None] * len(words)
        others = list({word if match is None else match[2] for word, match in zip(words, plain)})
        ids = dict(zip(others, self._ids([word.decode() for word in others])))
        return [ids[word] if match is None else self._letters(match[1]) + ids[match[2]] for word, match in zip(words, plain)]

    def _by_word(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces of text that begin and end at white space."""
        data = b"".join(pieces)
        offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))])
        hashes, bounds, starts, ends = word_hashes(np.frombuffer(data, np.uint8), offsets, ignore_case=False)
        distinct, first, of = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.words.hashes) > MAX_WORDS:
            self.words = WordIds()
        new = self.words.missing(distinct)
        words = [data[start:end] for start, end in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
        self.words.add(distinct[new], self._new_words(words))
        at, sizes = (column[of] for column in self.words.look_up(distinct))
        behind = np.cumsum(sizes, dtype=np.int64)
        ids = self.words.ids[np.repeat(at - behind + sizes, sizes) + np.arange(behind[-1] if len(behind) else 0)]
        cuts_at = np.concatenate([[0], behind])[bounds].tolist()
        return [ids[start:end].tobytes() for start, end in zip(cuts_at, cuts_at[1:])]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of UTF-8 texts as little-endian unsigned 32-bit integers."""
        if not self.parts_words:
            return self._ids([text.decode() for text in texts])
        if self.chunk_bytes > MAX_CHUNK_BYTES:
            self.chunks, self.chunk_bytes = {}, 0
        parted = [_parts(text) for text in texts]
        chunks = list({chunk for _, inside in parted for chunk in inside}.difference(self.chunks))
        joins = [join for between, _ in parted for join in between]
        ids = self._by_word(chunks + joins)
        self.chunks.update(zip(chunks, ids))
        self.chunk_bytes += sum(map(len, chunks)) + sum(map(len, ids[: len(chunks)]))
        joined, encoded = iter(ids[len(chunks) :]), []
        for between, inside in parted:
            ids = [next(joined)]
            for chunk in inside:
                ids += [self.chunks[chunk], next(joined)]
            encoded.append(b"".join(ids))
        return encoded

    def decode(self, ids: bytes) -> str:
        """The tokenizer's text for ids in the layout of ``encode``."""
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> ChunkEncoder:
    """The encoder of this Python worker, kept between tasks."""
    return ChunkEncoder(Tokenizer.from_str(definition))


def _definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids``: the token ids of its column ``text``, as the
    ``tokenizers`` library gives them without added special tokens, truncation
    or padding.  ``decoded=True`` adds the text that the ids decode to.

    Ids are binary, four bytes each (little-endian, unsigned), the usual layout
    of training files.  A null text counts as empty and has no ids.  Other
    columns pass through, and columns called ids or decoded are replaced.  The
    tokenizer file is read by the calling process and sent along.
    """
    definition = _definition(tokenizer_path)
    docs = docs.drop("ids", "decoded")
    schema = StructType([*docs.schema, StructField("ids", BinaryType()), *[StructField("decoded", StringType())] * decoded])

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for start, end, _, _ in text_slices(texts):  # small batches out, whatever comes in
                ids = encoder.encode([text or b"" for text in texts[start:end].to_pylist()])
                columns = [*batch.slice(start, end - start).columns, pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array(map(encoder.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.mapInArrow(encode_batches, schema)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """Text of a column of token ids in the layout of ``encode``, special
    tokens included; null ids give an empty text."""
    definition = _definition(tokenizer_path)

    @F.arrow_udf("string")
    def decode_ids(rows: pa.Array) -> pa.Array:
        encoder = _encoder(definition)
        return pa.array((encoder.decode(row.as_py()) for row in rows), pa.string())

    return decode_ids(F.coalesce(ids, F.lit(b"")))
