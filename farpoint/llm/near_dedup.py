"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles.  Each random permutation of all
shingles gives two values of its signature, the set's minimum and its maximum,
so half as many hash evaluations serve as with minima alone.  Documents that
agree in all values of a band are candidates, and candidates are linked if
their whole sets are similar enough.

Only links that connect what is not yet connected matter for the groups, so a
crowd of copies of one text costs about one comparison of sets per document:
in each band the documents are first compared along a spanning tree of the
highest estimated similarities, and after that only between groups that are
still apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.tables import join_groups, stored
from farpoint.llm.words import shingle_sets, text_slices

SHINGLE_WORDS = 5
MIN_PERCENT = 85  # Jaccard similarity that links two documents
PERMUTATIONS = 72
MISSED = 1 / 60_000  # chance at most that two documents at the limit share no band
BLOCK_ROWS = 1024  # documents of a band compared with each other in one go
BLOCK_SHINGLES = 1 << 21  # and how many shingles they may have
TILE_BLOCKS = 32  # blocks on each side whose signatures are compared in one go, at most
PAIRS_AT_ONCE = 1 << 17  # signatures compared in one step; keeps the work arrays in cache
_DEVIATIONS = 4.0  # an estimate this far below the limit rules a pair out

_MULTIPLIERS = np.random.default_rng(5).integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, 2 * PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = "shingles long, set_key binary, bands array<long>, signature binary"


def min_max_values(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Minimum and maximum of each set under each permutation, one row per set."""
    values = np.empty((len(starts), 2 * PERMUTATIONS), np.uint64)
    for k, multiplier in enumerate(_MULTIPLIERS):
        permuted = shingles * multiplier
        values[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        values[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    return values


def band_values(min_percent: int) -> int:
    """Signature values per band: as many as still find pairs at the limit, since
    wider bands have fewer candidates."""
    share, n = min_percent / 100, 2 * PERMUTATIONS
    return max((k for k in range(1, n + 1) if (1 - share**k) ** (n // k) <= MISSED), default=1)


def _sketches(shingles: np.ndarray, at: np.ndarray, band: int) -> list[pa.Array]:
    """Number of shingles, key of the set, band hashes and signature of each set."""
    sizes = np.diff(at)
    full = sizes > 0
    key = np.zeros((len(sizes), 2), np.uint64)
    bands = np.zeros((len(sizes), 2 * PERMUTATIONS // band), np.uint64)
    signature = np.zeros((len(sizes), 2 * PERMUTATIONS), np.uint8)
    if full.any():
        starts = at[:-1][full]
        # Two sums over the set identify it, whatever the order.
        key[full, 0] = np.add.reduceat(shingles, starts)
        key[full, 1] = np.add.reduceat(shingles * (shingles >> np.uint64(31)), starts)
        values = min_max_values(shingles, starts)
        by_band = values[:, : band * bands.shape[1]].reshape(len(starts), -1, band)
        bands[full] = (by_band * _BAND_MULTIPLIERS[:band]).sum(axis=2) + np.arange(bands.shape[1], dtype=np.uint64)
        signature[full] = (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.uint8)
    band_offsets = np.arange(0, bands.size + 1, bands.shape[1])
    return [
        pa.array(sizes, pa.int64()),
        pa.array(map(bytes, key), pa.binary()),
        _lists(bands.reshape(-1), band_offsets),
        pa.array(map(bytes, signature), pa.binary()),
    ]


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values.view(np.int64)))


def _of_shingles(docs: DataFrame, width: int, function: Callable[[np.ndarray, np.ndarray], list[pa.Array]], columns: str) -> DataFrame:
    """doc_id of each document and what ``function`` makes of its shingle set,
    in small batches whatever the length of the texts."""
    names = ["doc_id", *(column.split()[0] for column in columns.split(", "))]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_slices(batch.column(1)):
                ids = batch.column(0).slice(start, end - start)
                yield pa.RecordBatch.from_arrays([ids, *function(*shingle_sets(data, offsets, width))], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(apply, f"doc_id long, {columns}")


def _least_matches(min_percent: int) -> float:
    """Signature values that similar documents share, less a margin for chance."""
    share = min_percent / 100
    n = 2 * PERMUTATIONS
    return n * share - _DEVIATIONS * (n * share * (1 - share)) ** 0.5


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """One bucket and block at a time, from batches sorted by both: the bucket
    and its rows' further columns, binary ones as one row of bytes each."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        if held is None or not len(held):
            continue
        bucket, block = held.column("bucket").to_numpy(), held.column("block").to_numpy()
        cuts = np.flatnonzero((bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1])) + 1
        cuts = [0, *cuts.tolist(), *([len(held)] if batch is None else [])]
        columns = [
            np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(held), -1)
            if pa.types.is_binary(column.type)
            else column.to_numpy()
            for column in held.columns[2:]
        ]
        for start, end in zip(cuts, cuts[1:]):
            if end - start > 1:
                yield int(bucket[start]), tuple(column[start:end] for column in columns)
        held = held.slice(cuts[-1])


def _tree_pairs(bucket: int, columns: tuple[np.ndarray, ...], least: float) -> Iterator[tuple[int, int]]:
    """Pairs of a spanning tree of highest estimated similarity (Prim's algorithm)."""
    ids, signatures = columns
    best = (signatures == signatures[0]).sum(axis=1).astype(np.int32)
    nearest = np.zeros(len(ids), np.int64)
    best[0] = -1  # in the tree
    for _ in range(len(ids) - 1):
        new = int(best.argmax())
        if best[new] >= least:
            yield int(ids[nearest[new]]), int(ids[new])
        matches = (signatures == signatures[new]).sum(axis=1)
        closer = (matches > best) & (best >= 0)
        best[closer], nearest[closer] = matches[closer], new
        best[new] = -1


def _passing(members: np.ndarray, probes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a probe and a member whose signatures agree in at least ``least``
    values, as row numbers, for a few probes at a time."""
    columns = np.ascontiguousarray(members.T)
    step = max(1, PAIRS_AT_ONCE // len(members))
    for start in range(0, len(probes), step):
        some = probes[start : start + step]
        matches = np.zeros((len(some), len(members)), np.uint8)
        for k, column in enumerate(columns):
            matches += some[:, k, None] == column
        probe, member = np.nonzero(matches >= least)
        yield probe + start, member


def _doubtful_rows(bucket: int, columns: tuple[np.ndarray, ...], least: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows of a tile whose signature is close to one of another group on the
    other side: the pair of blocks that meet there, id, group and side of each."""
    ids, signatures, parts, probes, bands, blocks = columns
    bands, members, probes = np.stack(bands), np.flatnonzero(~probes), np.flatnonzero(probes)
    if not len(members) or not len(probes):
        return
    member_blocks, of_member = np.unique(blocks[members], return_inverse=True)
    probe_blocks, of_probe = np.unique(blocks[probes], return_inverse=True)
    member_meets = np.zeros((len(members), len(probe_blocks)), bool)
    probe_meets = np.zeros((len(probes), len(member_blocks)), bool)
    for probe, member in _passing(signatures[members], signatures[probes], least):
        apart = parts[probes[probe]] != parts[members[member]]
        probe, member = probe[apart], member[apart]
        shared = bands[probes[probe]] == bands[members[member]]
        first = bands[probes[probe], shared.argmax(axis=1)] == bucket
        probe, member = probe[first], member[first]
        member_meets[member, of_probe[probe]] = True
        probe_meets[probe, of_member[member]] = True
    row, block = np.nonzero(member_meets)
    yield member_blocks[of_member[row]] << 31 | probe_blocks[block], ids[members[row]], parts[members[row]], np.zeros(len(row), bool)
    row, block = np.nonzero(probe_meets)
    yield member_blocks[block] << 31 | probe_blocks[of_probe[row]], ids[probes[row]], parts[probes[row]], np.ones(len(row), bool)


def _cross_links(bucket: int, columns: tuple[np.ndarray, ...], least: float, min_percent: int) -> Iterator[tuple[int, int]]:
    """Links between documents of different groups, enough to join all groups
    that are linked.  A pair that shares several bands is compared in the first."""
    ids, signatures, parts, probes, bands, sets = columns
    bands, parts, members = np.stack(bands), parts.copy(), np.flatnonzero(~probes)
    for probe in np.flatnonzero(probes):
        here = np.flatnonzero(bands[probe] == bucket)[0]
        others = members[parts[members] != parts[probe]]
        others = others[(signatures[others] == signatures[probe]).sum(axis=1) >= least]
        others = others[(bands[others] == bands[probe]).argmax(axis=1) == here]
        if not len(others):
            continue
        own, shingles = sets[probe].view(np.uint64), np.concatenate(sets[others]).view(np.uint64)
        sizes = np.fromiter(map(len, sets[others]), np.int64, len(others))
        at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
        common = np.add.reduceat((own[at] == shingles).astype(np.int64), np.cumsum(sizes) - sizes)
        for other in others[100 * common >= min_percent * (len(own) + sizes - common)]:
            if parts[other] != parts[probe]:
                yield int(ids[probe]), int(ids[other])
                parts[parts == parts[other]] = parts[probe]


def _pairs(rows: DataFrame, find: Callable[[int, tuple[np.ndarray, ...]], Iterator[tuple[int, int]]]) -> DataFrame:
    """Distinct pairs (a < b) that ``find`` makes of the blocks of ``rows``, whose
    first columns are bucket and block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {(min(pair), max(pair)) for group in _groups(batches) for pair in find(*group) if pair[0] != pair[1]}
        table = np.array(sorted(found), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])

    blocks = rows.repartition("bucket", "block").sortWithinPartitions("bucket", "block", "id")
    return blocks.mapInArrow(search, "a long, b long").distinct()


def _in_doubt(tiles: DataFrame, least: float) -> DataFrame:
    """The rows of ``tiles`` whose whole sets must be compared, once for each
    pair of blocks where they have a counterpart."""
    names = ["bucket", "block", "id", "part", "probe"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, columns in _groups(batches):
            for found in _doubtful_rows(bucket, columns, least):
                buckets = np.full(len(found[0]), bucket, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in (buckets, *found)], names)

    tiles = tiles.repartition("bucket", "block").sortWithinPartitions("bucket", "block")
    return tiles.mapInArrow(search, "bucket long, block long, id long, part long, probe boolean")


def _linked(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The ``pairs`` whose whole shingle sets are similar enough."""
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return pairs.join(left, "a").join(right, "b").where(common * 100 >= union * min_percent).select("a", "b")


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): each id with the smallest id
    of its component, as (id, root), without the roots themselves.

    Each round points every node at the smallest neighbour, first for the
    larger and then for the smaller neighbours, which shortens all paths; the
    number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("edge"))
        edges = stored(smaller.select("edge.*").where("u != v").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        state = now


def _blocks(rows: str, shingles: str) -> Column:
    """Number of blocks for so many rows with so many shingles."""
    return F.ceil(F.greatest(F.col(rows) / BLOCK_ROWS, F.col(shingles) / BLOCK_SHINGLES)).cast("long")


def _block(blocks: str) -> Column:
    """Block of a row, at random."""
    return F.pmod(F.xxhash64("id", "bucket"), blocks)


def _crossing_tiles(rows: DataFrame) -> DataFrame:
    """Every member of a bucket with every probe, in tiles of bounded size.

    ``rows`` has the number of blocks of members and of probes of its bucket.
    A tile holds several blocks of each side, more in larger buckets, so that
    rows are not copied once for each block.
    """

    def tiles(blocks: str) -> Column:
        return F.ceil(F.greatest(F.sqrt(blocks), F.col(blocks) / TILE_BLOCKS)).cast("long")

    def side(own: str, other: str, probe: bool) -> DataFrame:
        placed = rows.where("part != main") if probe else rows
        placed = placed.withColumn("own_block", _block(own)).withColumn("across", F.explode(F.sequence(F.lit(0).cast("long"), tiles(other) - 1)))
        tile = F.floor(F.col("own_block") * tiles(own) / F.col(own))
        block = F.col("across") * tiles(own) + tile if probe else tile * tiles(other) + F.col("across")
        return placed.select("bucket", block.alias("block"), "id", "part", F.lit(probe).alias("probe"), "own_block")

    return side("blocks", "probe_blocks", False).unionByName(side("probe_blocks", "blocks", True))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that are linked by similarity.

    Two documents are linked when their sets of ``shingle_words``-word
    shingles have a Jaccard similarity of at least ``min_percent`` / 100; a
    document with fewer words has its whole word sequence as one shingle.
    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to, its own included) and kept (whether
    that is its own).

    A document without words (a null or empty text) and a row without doc_id
    are linked with nothing and kept.  Rows with the same doc_id count as one
    document.  Other columns are ignored, and an empty table gives an empty
    result.
    """
    least, band = _least_matches(min_percent), band_values(min_percent)
    sketches = stored(_of_shingles(docs, shingle_words, lambda *found: _sketches(*found, band), _SKETCH), "sketches")
    linkable = (F.col("shingles") > 0) & F.col("doc_id").isNotNull()

    # Documents with equal sets are one class, named by the smallest doc_id.
    classes = stored(
        sketches.where(linkable)
        .groupBy("set_key", "shingles")
        .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"), F.first("signature").alias("signature")),
        "classes",
    )
    buckets = classes.select("id", "shingles", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.sum("shingles").alias("total")).where("size > 1")
    members = stored(
        buckets.join(shared, "bucket")
        .join(classes.select("id", "signature"), "id")
        .withColumn("blocks", _blocks("size", "total"))
        .withColumn("block", _block("blocks"))
        .drop("size", "total"),
        "band-members",
    )
    candidates = members.select(F.col("id").alias("doc_id")).distinct()
    # Joined the same way at every size: at scale neither side can be broadcast.
    compared = docs.select("doc_id", "text").join(candidates.hint("merge"), "doc_id")
    sets = _of_shingles(compared, shingle_words, lambda *found: [_lists(*found)], "shingles array<long>")
    sets = stored(sets.withColumnRenamed("doc_id", "id"), "shingle-sets")

    trees = members.select("bucket", "block", "id", "signature")
    links = _linked(_pairs(trees, lambda *group: _tree_pairs(*group, least)), sets, min_percent)
    roots = connected(links)

    # Where a band's documents are still apart, its smaller groups are held against
    # all of it: first by signature, then by whole sets where that leaves a doubt.
    parted = members.drop("block", "signature").join(roots, "id", "left").withColumn("part", F.coalesce("root", "id")).drop("root")
    groups = parted.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("size"), F.sum("shingles").alias("shingles"))
    largest = F.max(F.struct("size", "part", "shingles")).alias("largest")
    apart = groups.groupBy("bucket").agg(largest, F.count(F.lit(1)).alias("parts"), F.sum("size").alias("size"), F.sum("shingles").alias("total"))
    others = [(F.col("size") - F.col("largest.size")).alias("size"), (F.col("total") - F.col("largest.shingles")).alias("total")]
    apart = apart.where("parts > 1").select("bucket", F.col("largest.part").alias("main"), *others)
    open_rows = stored(parted.join(apart.select("bucket", "main", _blocks("size", "total").alias("probe_blocks")), "bucket"), "open-bands")
    tiles = _crossing_tiles(open_rows).join(classes.select("id", "signature", "bands"), "id")
    doubtful = stored(_in_doubt(tiles.select("bucket", "block", "id", "signature", "part", "probe", "bands", "own_block"), least), "doubtful-rows")
    crossing = (
        doubtful.join(classes.select("id", "signature", "bands"), "id")
        .join(sets, "id")
        .select("bucket", "block", "id", "signature", "part", "probe", "bands", "shingles")
    )
    more = _pairs(crossing, lambda *group: _cross_links(*group, least, min_percent))
    roots = connected(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(more))

    components = classes.join(roots, "id", "left").select("set_key", "copies", F.coalesce("root", "id").alias("component_id"))
    grouped = join_groups(sketches.where(linkable), stored(components, "components"), ["set_key"], "copies", sketches.count())
    alone = sketches.where(~F.coalesce(linkable, F.lit(False))).withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", F.col("shingles").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")]
    return grouped.select(*columns).unionByName(alone.select(*columns))
