"""Operators on documents against plain Python versions, on small odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from farpoint.llm import bpe, exact_dedup, line_dedup, mixing, near_dedup, quality, sharding
from farpoint.llm.fingerprints import PrefixHashes, fingerprint, fingerprint_likeness, likeness, text_fingerprint

SCHEMA = "doc_id long, text string, source string, n_lines long, copies long, key string, bucket int"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\x0b\x0c\r"


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n))


def texts() -> dict[int, str | None]:
    """Made-up texts: null, empty, blank, very long, equal and nearly equal ones."""
    base = words(120, 1)
    found = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "ONE", 5: "one two three", 6: words(30_000, 2), 7: "é" * 50, 8: "\n\n"}
    found |= {10 + k: base for k in range(5)}
    found |= {20 + k: base.replace(" ", f" x{k} ", 1) for k in range(12)}
    found |= {40 + k: f"{words(9, k)}\n  A line that Many documents share, letter by letter.\t\n{words(9, 90 + k)}" for k in range(7)}
    # A chain: neighbours are alike, its ends are not.
    chain = words(200, 3).split()
    found |= {60 + k: " ".join([*chain[4 * k :], *(f"new{j}" for j in range(4 * k))]) for k in range(12)}
    return found


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with further columns whose names the operators use themselves."""
    rows = [(k, text, None if k % 7 == 0 else "a" if k % 2 else "b", 9, 9, "k", 9) for k, text in texts().items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("hash_text", [F.xxhash64, lambda text: F.octet_length(text).cast("long")])
def test_exact_duplicates(docs, hash_text):
    # The second hash is the length, so different texts collide.
    groups = defaultdict(list)
    for k, text in texts().items():
        groups[text or ""].append(k)
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, bucket_entries=4, hash_text=hash_text).collect()}
    for text, ids in groups.items():
        for k in ids:
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert tuple(got[k]) == (k, max(ids), len(ids), k == max(ids), digest)
    assert len(got) == len(texts())


def test_directory_splits_full_buckets_only(spark):
    keys = spark.range(64).select(F.when(F.col("id") < 60, F.col("id")).otherwise(F.shiftleft("id", 57)).alias("key"))
    slots = exact_dedup.directory(keys, bucket_entries=8).collect()
    assert {r.depth for r in slots if r.slot == 0} == {exact_dedup.MAX_DEPTH}  # 60 keys share all leading bits
    assert all(r.depth < exact_dedup.MAX_DEPTH for r in slots if r.slot > 1)


def test_repeated_lines(docs):
    def key(line: str) -> str:
        return line.strip(SPACE).translate(FOLD)

    holders = defaultdict(set)
    for k, text in texts().items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(k)
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    dropped = 0
    for k, text in texts().items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == k]
        dropped += len(lines) - len(kept)
        assert (got[k].text or "", got[k].n_lines, got[k].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert got[k].copies == 9
    assert dropped >= 10


def test_line_filter_merges_to_lines_seen_twice(spark):
    rows = [(f"{'x' * 40}{k}",) for k in [*range(300), *range(100)]]
    bits = line_dedup.repeated_line_filter(spark.createDataFrame(rows, "text string").repartition(7))
    keys = [next(line_dedup.line_keys(text.encode(), 40))[1] for (text,) in rows[:300]]
    at = line_dedup._bits(line_dedup._as_numbers(keys), len(bits) * 8 // line_dedup.PAGE_BITS)
    hit = (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=1)
    assert hit[:100].all() and hit[100:].sum() < 5


def components(least: float = 0.85) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, text in texts().items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        sets[k] = {tuple(found[j : j + 5]) for j in range(max(1, len(found) - 4))} if found else set()
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k]) for k in sets}


@pytest.mark.parametrize("block_rows", [near_dedup.BLOCK_ROWS, 3])
def test_near_duplicates(docs, monkeypatch, block_rows):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", block_rows)  # small blocks split each crowd
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {k: (n, root, k == root) for k, (n, root) in components().items()}
    assert len({root for _, root in components().values()}) < len(got) - 20


def test_sets_are_compared_in_small_blocks(spark, monkeypatch):
    # Made-up template: documents share a long passage and are about 60% alike,
    # a few pairs are near copies.
    shared = words(150, 5)
    rows = [(k, f"{shared} {words(50, 100 + k // 2 if k < 12 else 100 + k)} end{k}") for k in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    find, seen = near_dedup._cross_links, spark.sparkContext.accumulator(0)

    def counted(bucket, columns, *limits):
        seen.add(len(columns[0]))
        assert (columns[3]).sum() <= 40 and (~columns[3]).sum() <= 40
        return find(bucket, columns, *limits)

    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 16)
    monkeypatch.setattr(near_dedup, "_cross_links", counted)
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {k: k - k % 2 if k < 12 else k for k in range(240)}
    assert seen.value < 240  # few pairs need their whole sets


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_bands_find_pairs_at_the_limit(percent):
    band = near_dedup.band_values(percent)
    assert (1 - (percent / 100) ** band) ** (2 * near_dedup.PERMUTATIONS // band) < 1 / 50_000


def same_by_polynomial(length: int) -> tuple[str, str]:
    """Two opposite Thue-Morse words, which any polynomial modulo 2^64 maps alike."""
    word = "".join("ab"[k.bit_count() % 2] for k in range(length))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_long_words_do_not_collide(spark):
    a, b = same_by_polynomial(1024)
    docs = spark.createDataFrame([(1, a), (2, b), (3, a.upper())], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {1: 1, 2: 2, 3: 1}


def test_pipeline_drops_documents_that_share_four_fifths(spark):
    # Made-up pairs of 196 shingles each: the first five share 176 (81% of their union), the others 170 (77%).
    rows = []
    for k in range(0, 20, 2):
        text = words(200, k).split()
        changed = 20 if k < 10 else 26
        rows += [(k, " ".join(text)), (k + 1, " ".join([*text[:-changed], *(f"new{j}" for j in range(changed))]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert left == {*range(0, 10, 2), *range(10, 20)}


def test_connected_components_of_a_long_path(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in near_dedup.connected(edges).collect()} == {(k, 1) for k in range(2, 61)}


def test_mixture_meets_targets(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(["w"] * rng.randint(0, 60)), rng.choice(["a", "b", "b", "b", "c", None])) for k in range(3000)]
    rows += [(3000, None, "a"), (3001, "w w", "tiny"), (3002, "w " * 900, "a"), (3002, "w " * 900, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    counts = mixing.copy_counts(docs)
    got = counts.collect()
    assert sum(r.repeats for r in got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    source = {k: s for k, _, s in rows}
    taken, targets = Counter(), {}
    for r in got:
        taken[source[r.doc_id]] += r.copies * r.repeats * r.size
        targets[source[r.doc_id]] = (r.target, r.source_size)
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(size for _, size in targets.values()))
    assert targets["tiny"] == (6.0, 2)  # stops at three times its size
    assert all(abs(taken[s] - target) <= 60 for s, (target, _) in targets.items())
    assert {tuple(r) for r in mixing.copy_counts(docs.repartition(5)).collect()} == {tuple(r) for r in got}
    mixed = {r.doc_id: r["count"] for r in mixing.mix_sources(docs).groupBy("doc_id").count().collect()}
    assert mixed == {r.doc_id: r.copies * r.repeats for r in got if r.copies}


def test_settling_keeps_mass_and_chances():
    import pandas as pd

    rows = pd.DataFrame({"mass": [50, 9, 7, 5, 5, 3, 2, 2, 1, 1], "row_hash": range(10), "chance": 0.3})
    runs = np.array([mixing.settle(rows, seed)["chance"].to_numpy() for seed in range(4000)])
    assert np.allclose(runs @ rows["mass"], 0.3 * rows["mass"].sum())
    assert (((runs > 0) & (runs < 1)).sum(axis=1) <= 1).all()
    assert np.abs(runs.mean(axis=0) - 0.3).max() < 0.04


def test_shards_match_the_mixture(spark):
    rows = [(k, None if k % 50 == 0 else "é" * (k % 9), "big" if k % 3 else None if k % 2 else "small") for k in range(1003)]
    docs = spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, source string")
    placed = sharding.assign_shards(docs, shards=7, seed=3)
    got = placed.collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.size == 16 + 2 * (0 if r.doc_id % 50 == 0 else r.doc_id % 9)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 7
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    source = {k: s for k, _, s in rows}
    share = Counter((r.shard, source[r.doc_id]) for r in got)
    for name in {"big", "small", None}:
        counts = [share[shard, name] for shard in range(7)]
        assert max(counts) - min(counts) <= 2
    assert sorted(map(tuple, sharding.assign_shards(docs.repartition(5), 7, 3).collect())) == sorted(map(tuple, got))


def test_token_ids_equal_the_librarys():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, encoder = Tokenizer.from_file(path), bpe.ChunkEncoder(Tokenizer.from_file(path))
    parts = ["a", "The", "é", "e\u0301", "\u0301", " ", "\n", "  ", "\x85", "\xa0", "\x1c", "<|endoftext|>", "<|END", "'s", "12", "!?", "İ", "漢字", "\x00", "_x"]
    rng = random.Random(1)
    made = ["".join(rng.choices(parts, k=rng.choice([2, 40, 900]))) for _ in range(300)]
    made += [text or "" for text in texts().values()] + [*same_by_polynomial(2048)]
    for text, ids in zip(made, encoder.encode([text.encode() for text in made])):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_other_tokenizers_encode_whole_texts(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = bpe.encode(docs.where("doc_id != 6"), path, decoded=True)
    assert got.columns == [*docs.columns, "ids", "decoded"]
    again = got.select("doc_id", "decoded", bpe.decode(F.col("ids"), path).alias("again")).collect()
    assert all(r.decoded == r.again == (texts()[r.doc_id] or "") for r in again)  # this one loses nothing


def test_fingerprints(docs):
    prints = {r.doc_id: r for r in docs.select("doc_id", fingerprint(F.col("text")).alias("f")).withColumn("own", likeness(F.col("f"), F.col("f"))).collect()}
    assert all(r.own == 1.0 for r in prints.values())
    assert (prints[0].f == prints[1].f) and prints[10].f == prints[14].f != prints[20].f
    a, b = words(400, 7), words(400, 8)
    assert fingerprint_likeness(text_fingerprint(a), text_fingerprint(b)) < 0.05
    half = a[: len(a) // 2] + b[: len(a) // 2]
    assert 0.4 < fingerprint_likeness(text_fingerprint(a), text_fingerprint(half)) <= 0.6


def test_likeness_of_scattered_edits_and_moved_passages():
    def alike(a: str, b: str) -> float:
        return fingerprint_likeness(text_fingerprint(a), text_fingerprint(b))

    text, other = words(2000, 7), words(2000, 8)
    tenth = len(text) // 10
    assert alike(text, "#" + text[1:-1] + "#") > 0.8
    assert alike(text, text[:tenth] + "#" + text[tenth + 1 : 9 * tenth] + "#" + text[9 * tenth + 1 :]) > 0.8
    assert alike(text, text[5 * tenth :] + text[: 5 * tenth]) > 0.8
    assert 0.3 < alike(text, other[: 3 * tenth] + text[3 * tenth : 8 * tenth] + other[8 * tenth :]) < 0.7
    assert alike("a" * 100, "a" * 1000) == 0.1
    assert alike("", text) == alike("short", "") == 0.0 and alike("", "") == 1.0


def test_common_extension_equals_a_scan():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ("".join(rng.choices("aé", k=rng.randint(0, 30))) for _ in range(2))
        i, j = rng.randint(0, len(a)), rng.randint(0, len(b))
        length = len(os.path.commonprefix([a[i:], b[j:]]))
        assert PrefixHashes(a).common_extension(i, PrefixHashes(b), j) == length


def test_quality_on_unseen_texts(spark):
    # Made-up good texts have plain words; bad ones repeat a word or shout.
    rows = [(k, words(40, k) if k % 3 else (f"{words(1, k)} " * 40 if k % 2 else words(40, k).upper() + "!!")) for k in range(600)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(400)] + [(None, 1), (5000, 0), (1, None)], "doc_id long, label int")
    got = {r.doc_id: r.score for r in quality.quality_scores(docs, labels).collect()}
    assert len(got) == 602 and all(0 <= score <= 1 for score in got.values()) and got[900] == got[901]
    assert np.mean([(got[k] >= 0.5) == (k % 3 > 0) for k in range(400, 600)]) > 0.95
    unlabelled = quality.quality_scores(docs, labels.limit(0)).collect()
    assert {r.score for r in unlabelled} == {0.5}


def test_empty_tables(nothing, spark):
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    assert line_dedup.drop_repeated_lines(nothing).count() == 0
    assert near_dedup.near_duplicates(nothing).count() == 0
    assert mixing.mix_sources(nothing).count() == 0
    assert sharding.assign_shards(nothing, 3).count() == 0
    assert quality.quality_scores(nothing, spark.createDataFrame([], "doc_id long, label int")).count() == 0


def test_missing_and_repeated_ids(spark):
    rows = [(None, words(20, 1), None)] * 2 + [(1, words(20, 1), "a")] * 2 + [(1, words(20, 2), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert exact_dedup.exact_duplicates(docs).count() == 5
    assert line_dedup.drop_repeated_lines(docs).count() == 5
    assert sorted(r.kept for r in near_dedup.near_duplicates(docs).collect()) == [True] * 5
    assert sum(r.repeats for r in mixing.copy_counts(docs).collect()) == 5
    assert sharding.assign_shards(docs, 2).count() == 5
