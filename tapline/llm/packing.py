"""Packing tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut; everything else stays whole. Pieces
are packed group by group with best-fit decreasing. A dual-feasible function
gives a lower bound on the sequences that a group needs at all. What a group
uses beyond its bound is its gap: groups with a gap give up their emptiest
sequences, and the documents from all of them are mixed and packed again, until
one group is left or no gap remains. A group keeps the fuller half of its
sequences, so each round at least halves the tokens that wait.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from tapline.llm.store import stored
from tapline.llm.tokens import encoded
from tapline.llm.words import expand

PIECE_SCHEMA = "id long, piece int, start long, length long, ids binary"
#: Pieces packed together by one task.
GROUP_ROWS = 16_000
#: Emptiest sequences that a group gives up for each sequence of its gap.
GIVEN_UP = 4
#: Most equal items in a bin for which the lower bound rounds sizes.
MOST_PARTS = 20


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut only those over ``capacity`` tokens.

    One row per piece: ``id``, ``piece`` from 0, ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit). A NULL
    or empty text gives one piece with the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids, first in encoded(batch.column(1), tokenizer_file):
                total = np.diff(first) + 1
                count = -(-total // capacity)
                row = np.repeat(np.arange(part.rows), count)
                piece = expand(np.zeros(part.rows, np.int64), count)
                start = piece * capacity
                length = np.minimum(capacity, total[row] - start)
                whole = np.insert(ids, first[1:], end_id).astype("<u4").tobytes()
                at = 4 * (first[:-1][row] + row + start)
                values = [whole[a:b] for a, b in zip(at.tolist(), (at + 4 * length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(part.first_row + row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(values, pa.binary())], ["id", "piece", "start", "length", "ids"])

    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    return texts.mapInArrow(cut, PIECE_SCHEMA)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset in it) of every item, each put where it leaves least room."""
    of, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n_bins = 0, 0  # bit r of rooms: some bin has room for exactly r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, target, n_bins = capacity, n_bins, n_bins + 1
        of[item], offset[item] = target, capacity - room
        if left := room - size:
            open_bins[left].append(target)
            rooms |= 1 << left
    return of, offset


def least_bins(sizes: np.ndarray, capacity: int) -> float:
    """A lower bound on the bins needed, before rounding up.

    For a threshold t, items over capacity - t count as a whole bin each, items
    under t as nothing and the others as their share of a bin. No packing can
    put more than 1 of that measure into a bin. The best t up to half a bin counts.
    Likewise, at most k items over 1 / (k + 1) of a bin share one, so items count
    as their size rounded down to such parts, each worth 1 / k; exact multiples
    count as their share.
    """
    count = np.bincount(sizes, minlength=capacity + 1).astype(np.int64)
    items, volume = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    below = np.where(t > 0, volume[t - 1], 0)
    best = np.max(items[-1] - items[capacity - t] + (volume[capacity - t] - below) / capacity)
    size, k = np.arange(capacity + 1), np.arange(1, MOST_PARTS + 1)[:, None]
    parts, left = np.divmod((k + 1) * size, capacity)
    return float(max(best, np.max(np.where(left == 0, size / capacity, parts / k) @ count)))


def pack(pieces: DataFrame, capacity: int = 2048, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` needs a ``length`` between 1 and ``capacity``; its other columns
    are passed on (columns of the two new names are replaced). Offsets of a
    sequence are gapless from 0. An empty input gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset", "given_up")
    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType()).add("given_up", BooleanType())
    waiting, done, level = stored(pieces, "pieces"), None, 0
    while True:
        groups = -(-waiting.count() // group_rows)
        packed = stored(_pack_groups(waiting, schema, capacity, max(1, groups), level), "packed")
        final = packed.where(~F.col("given_up")).drop("given_up")
        done = final if done is None else done.unionByName(final)
        waiting, level = packed.where("given_up").select(*pieces.columns), level + 1
        if groups <= 1 or waiting.isEmpty():
            return done


def _pack_groups(waiting: DataFrame, schema: StructType, capacity: int, groups: int, level: int) -> DataFrame:
    """Deal the pieces to groups in turn by falling length, so that all groups get the same mix of lengths.

    The pieces are sorted over all partitions; equal lengths spread over several.
    """

    def work(key: tuple, table: pa.Table) -> pa.Table:
        group, sizes = key[0].as_py(), table["length"].to_numpy()
        of, offset = best_fit_decreasing(sizes, capacity)
        filled = np.bincount(of, weights=sizes)
        gap = round(len(filled) - least_bins(sizes, capacity), 6)
        give = np.zeros(len(filled), bool)
        if groups > 1 and gap > 0:
            give[np.argsort(filled, kind="stable")[: min(GIVEN_UP * int(np.ceil(gap)), len(filled) // 2)]] = True
            give &= filled < capacity
        sequence = (level << 56) | (group << 28) | of
        return (table.append_column("sequence_id", pa.array(sequence, pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64())).append_column("given_up", pa.array(give[of], pa.bool_())))

    pieces = waiting.select(F.struct(*waiting.columns).alias("piece"), F.monotonically_increasing_id().alias("row"))
    ranked = pieces.orderBy(F.desc("piece.length"), "row") if groups > 1 else pieces
    dealt = ranked.select(F.pmod(F.monotonically_increasing_id(), F.lit(groups)).alias("group"), "piece")

    def unwrapped(key: tuple, table: pa.Table) -> pa.Table:
        return work(key, pa.Table.from_struct_array(table["piece"]))

    return dealt.groupBy("group").applyInArrow(unwrapped, schema)
