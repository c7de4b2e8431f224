"""Packing documents into as few training sequences of fixed length as possible.

Pieces are dealt into groups that each fill sequences on their own, by best-fit
decreasing.  A dual feasible function of the lengths gives a number of sequences
that no packing of all pieces can undercut, and how many of them fall to each
group.  Groups with a gap to that bound put back all sequences that are not full.
Groups without one are done but for a few sequences: the emptiest, and some of short
pieces that can fill gaps.  What was put back is dealt anew, into fewer groups, and
packed again.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from farpoint.llm.tables import stored

GROUP_PIECES = 1 << 15  # packed together in one task
EXCHANGES = 4  # times that groups exchange pieces at most


def token_pieces(encoded: DataFrame, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the token ids of each document and
    ``end_id`` behind them, cut every ``capacity`` ids.

    ``encoded`` holds ids as ``bpe.encode`` gives them; null ids count as none.
    """
    end = F.lit(bytearray(end_id.to_bytes(4, "little")))
    ids = F.concat(F.coalesce("ids", F.lit(bytearray())), end)
    last = F.floor((F.octet_length("ids") / 4 - 1) / capacity)

    def piece(k):
        part = F.substring(F.col("ids"), (k * 4 * capacity + 1).cast("int"), F.lit(4 * capacity))
        return F.struct(k.cast("int").alias("piece"), (k * capacity).alias("start"), (F.octet_length(part) / 4).cast("long").alias("length"), part.alias("ids"))

    # Pieces come out of one array, so that long documents are not copied for each.
    return encoded.select("doc_id", ids.alias("ids")).select("doc_id", F.inline(F.transform(F.sequence(F.lit(0).cast("long"), last), piece)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: longest first, each into the fullest
    sequence that has room for it."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has room for exactly r more
    opened = 0
    order = np.argsort(-lengths, kind="stable")
    for row, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, opened
            opened += 1
        sequences[row], offsets[row] = sequence, capacity - room
        if room > length:
            with_room[room - length].append(sequence)
            rooms |= 1 << (room - length)
    return sequences, offsets


def dual_feasible(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """What each length weighs, and the weight of a sequence.

    ``counts`` has the number of pieces of each length from 0 to the capacity.
    Pieces that fit into one sequence never weigh more than it does, so no packing
    needs fewer sequences than the total weight fills.  Taken is the function with
    the greatest total from two families (Fekete and Schepers 2001): one counts long
    pieces as whole sequences and short ones not at all, the other rounds lengths to
    multiples of a fraction of the capacity.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    total, up_to = np.cumsum(lengths * counts), np.cumsum(counts)
    shortest = np.arange(capacity // 2 + 1)
    longest = capacity - shortest
    totals = total[longest] - total[shortest] + shortest * (counts[shortest]) + capacity * (up_to[-1] - up_to[longest])
    short = int(totals.argmax())
    best = np.where(lengths > capacity - short, capacity, np.where(lengths < short, 0, lengths)), capacity
    for k in range(1, 101):
        steps = (k + 1) * lengths
        weights = np.where(steps % capacity == 0, k * lengths, steps // capacity * capacity)
        if int(weights @ counts) * best[1] > int(best[0] @ counts) * k * capacity:
            best = weights, k * capacity
    return best


def fewest_sequences(counts: np.ndarray, weights: np.ndarray, full: int) -> int:
    """Sequences that pieces with these weights need at least."""
    return -(-int(weights @ counts) // full)


def _length_counts(pieces: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        if not 1 <= length <= capacity:
            raise ValueError(f"a piece of {length} tokens; sequences hold 1 to {capacity}")
        counts[length] = count
    return counts


def _packed(pieces: DataFrame, groups: int, first_group: int, capacity: int, bound: tuple[np.ndarray, int]) -> DataFrame:
    """Pack each group, and mark the sequences that it puts back."""
    dealt = pieces.withColumn("_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)) + first_group)
    schema = StructType([*pieces.schema, *[StructField(name, LongType()) for name in ("sequence_id", "offset")], StructField("_put_back", BooleanType())])

    def pack_group(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy().astype(np.int64)
        sequences, offsets = best_fit_decreasing(lengths, capacity)
        room = capacity - np.bincount(sequences, lengths).astype(np.int64)
        # The last sequences hold short pieces only, which fill the gaps of other groups.
        put_back = np.arange(len(room)) >= len(room) - math.isqrt(len(room))
        if len(room) > fewest_sequences(np.bincount(lengths, minlength=capacity + 1), *bound):
            put_back |= room > 0
        else:
            put_back[room.argmax()] = True
        number = group["_group"][0].as_py()
        columns = [*group.drop_columns("_group").columns, pa.array(sequences + (number << 32)), pa.array(offsets), pa.array(put_back[sequences])]
        return pa.Table.from_arrays(columns, schema.names)

    return dealt.groupBy("_group").applyInArrow(pack_group, schema)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in as few
    sequences of ``capacity`` tokens as can be found.

    ``length`` must lie between 1 and ``capacity``.  Other columns pass through, so
    leave long ones out and join them afterwards; columns called sequence_id or offset
    are replaced.  Repeated rows are placed each on their own.
    """
    columns = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    waiting = stored(pieces.select(columns), "pieces")
    placed, first_group, sequences = [], 0, None
    for exchange in range(EXCHANGES + 1):
        counts = _length_counts(waiting, capacity)
        groups = max(1, math.ceil(counts.sum() / GROUP_PIECES))
        packed = stored(_packed(waiting.select(columns), groups, first_group, capacity, dual_feasible(counts)), "packed")
        if sequences is not None and packed.select("sequence_id").distinct().count() >= sequences:
            packed = waiting  # the exchange saved nothing
            break
        if groups == 1 or exchange == EXCHANGES:
            break
        placed.append(packed.where("NOT _put_back"))
        waiting = packed.where("_put_back")
        sequences = waiting.select("sequence_id").distinct().count()
        first_group += groups
    return reduce(DataFrame.unionByName, [*placed, packed]).select(*columns, "sequence_id", "offset")
