"""Packing into sequences: valid places, whole documents, and close to the bound."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farpoint.llm import jobs, packing


def check_places(rows, capacity: int) -> int:
    """Pieces fill each sequence without gaps; returns the number of sequences."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= capacity
    return len(sequences)


def lower_bound(lengths: list[int], capacity: int) -> int:
    counts = np.bincount(lengths, minlength=capacity + 1)
    return packing.fewest_sequences(counts, *packing.dual_feasible(counts))


def fewest(lengths: list[int], capacity: int) -> int:
    """The fewest sequences, by trying every way to fill the first one."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    ways = [c for n in range(len(rest) + 1) for c in combinations(range(len(rest)), n) if first + sum(rest[k] for k in c) <= capacity]
    return 1 + min(fewest([x for k, x in enumerate(rest) if k not in way], capacity) for way in ways)


def test_bound_never_exceeds_the_best_packing():
    rng = random.Random(1)
    met = 0
    for _ in range(150):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(1, 7))]
        bound, best = lower_bound(lengths, 12), fewest(lengths, 12)
        assert bound <= best <= packing.best_fit_decreasing(np.array(lengths), 12)[0].max() + 1
        met += bound == best
    assert met > 140


@pytest.mark.parametrize("lowest, highest", [(1, 100), (30, 60), (100, 100), (51, 60)])
def test_groups_together_pack_nearly_as_one(spark, monkeypatch, lowest, highest):
    monkeypatch.setattr(packing, "GROUP_PIECES", 300)
    rng = random.Random(2)
    rows = [(k // 2, rng.randint(lowest, highest), None) for k in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, offset string").repartition(5)
    got = packing.pack(pieces, 100).collect()
    assert sorted((r.doc_id, r.length) for r in got) == sorted(row[:2] for row in rows)
    lengths = np.array([row[1] for row in rows])
    one_group = packing.best_fit_decreasing(lengths, 100)[0].max() + 1
    assert check_places(got, 100) <= 1.01 * one_group + 1


def test_documents_come_out_whole(spark, tmp_path):
    texts = {1: None, 2: "", 3: "a word", 4: "word, " * 9000, 5: "b " * 2047, 6: "b " * 2048, 7: " \n", 8: "a word"}
    spark.createDataFrame([(*row, "x") for row in texts.items()], "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.packed_sequences(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for k, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[start : start + 2048], "<u4")
            want.append((k, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert [tuple(r)[:5] for r in got] == want
    assert check_places(got, 2048) == lower_bound([row[3] for row in want], 2048)


def test_nothing_to_pack(spark):
    docs = spark.createDataFrame([], "doc_id long, ids binary")
    assert packing.pack(packing.token_pieces(docs)).count() == 0
    no_ids = docs.sparkSession.createDataFrame([(None, None)], docs.schema)
    assert packing.pack(packing.token_pieces(no_ids).withColumn("n", F.lit(1))).drop("ids").first().asDict() == {
        "doc_id": None, "piece": 0, "start": 0, "length": 1, "n": 1, "sequence_id": 0, "offset": 0
    }
