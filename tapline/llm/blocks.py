"""Finding what documents share without shuffling a row per occurrence.

Documents are dealt into blocks. Each block sends its distinct 64-bit keys,
packed into one binary value per key range ("slot"), with a number for each
key: how many documents hold it, or the smallest document id that does. A slot
combines the numbers of equal keys and answers only the blocks for which the
combined number differs from their own. A key held by a third of all documents
is thus sent once per block, not once per document, and no task sees more than
one slot or one block. The number of both follows
``spark.sql.shuffle.partitions``: size it so that a partition of the texts fits
comfortably in a Python worker.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NO_ID = 2**63 - 1
KEYS_SCHEMA = "slot int, block int, keys binary, numbers binary"
REPLY_SCHEMA = pa.schema([("block", pa.int32()), ("slot", pa.int32()), ("keys", pa.binary()), ("numbers", pa.binary())])


def slot_count(spark: SparkSession) -> int:
    """One slot per shuffle partition; there are twice as many blocks, as these hold whole texts."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deal(docs: DataFrame, id_col: str, text_col: str, rest: bool = False) -> DataFrame:
    """(block, id, text): blocks depend on id and text, so neither a repeated id nor one source fills one.

    With ``rest``, a struct of that name carries all other input columns along,
    under their own names.
    """
    count = 2 * slot_count(docs.sparkSession)
    doc_id, text = docs[id_col].cast("long"), docs[text_col].cast("string")
    columns = [F.pmod(F.xxhash64(doc_id, F.length(text), F.substring(text, 1, 64)), F.lit(count)).cast("int").alias("block"),
               doc_id.alias("id"), text.alias("text")]
    if rest:
        columns.append(F.struct(*[docs[c] for c in docs.columns if c != text_col]).alias("rest"))
    return docs.select(*columns)


def slots_of(keys: np.ndarray, slots: int) -> np.ndarray:
    """Equal key ranges: sorted keys are also sorted by slot."""
    return ((keys >> np.uint64(32)) * np.uint64(slots)) >> np.uint64(32)


def pack(block: int, keys: np.ndarray, numbers: np.ndarray | None, slots: int, wide: bool = False) -> pa.Table:
    """Rows for ``exchange`` from sorted distinct keys.

    ``wide`` sends all 64 bits of a key. Otherwise the low 32 are sent, which is
    enough for a filter whose hits are checked again.
    """
    slot = slots_of(keys, slots)
    cut = np.flatnonzero(np.diff(slot)) + 1
    edges = [0, *cut.tolist(), len(keys)] if len(keys) else [0]
    sent = keys if wide else keys.astype(np.uint32)
    pieces = list(zip(edges[:-1], edges[1:], strict=True))
    return pa.table({
        "slot": pa.array([int(slot[a]) for a, _ in pieces], pa.int32()),
        "block": pa.array([block] * len(pieces), pa.int32()),
        "keys": pa.array([sent[a:b].tobytes() for a, b in pieces], pa.binary()),
        "numbers": pa.array([b"" if numbers is None else numbers[a:b].tobytes() for a, b in pieces], pa.binary()),
    })


def exchange(packed: DataFrame, smallest: bool = False, wide: bool = False, totals: bool = False) -> DataFrame:
    """Answer each block with those of its keys that other blocks change.

    Numbers are 64-bit ids of which the ``smallest`` counts, or 32-bit counts
    that are added up (1 where none were sent). ``totals`` returns the combined
    numbers too.
    """
    kind, number = (np.uint64 if wide else np.uint32), (np.int64 if smallest else np.uint32)

    def answer(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x, kind) for x in table["keys"].to_pylist()]
        keys, edges = np.concatenate(sent), np.cumsum([0, *map(len, sent)])
        del sent
        own = np.frombuffer(b"".join(table["numbers"].to_pylist()), number)
        own = own if len(own) else np.ones(len(keys), number)
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        total = (np.minimum if smallest else np.add).reduceat(own[order], first)
        combined = np.empty(len(keys), number)
        combined[order] = np.repeat(total, np.diff([*first, len(keys)]))
        hit = combined != own
        parts = [(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        answered = [keys[a:b][hit[a:b]].tobytes() for a, b in parts]
        numbers = [combined[a:b][hit[a:b]].tobytes() if totals else b"" for a, b in parts]
        out = pa.table([table["block"], table["slot"], pa.array(answered, pa.binary()), pa.array(numbers, pa.binary())],
                       schema=REPLY_SCHEMA)
        return out.filter(pa.array([len(x) > 0 for x in answered], pa.bool_()))

    return packed.groupBy("slot").applyInArrow(answer, "block int, slot int, keys binary, numbers binary")


def merge(keys: np.ndarray, numbers: np.ndarray, smallest: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, with their numbers combined as ``exchange`` does."""
    if not len(keys):
        return keys, numbers
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    return ranked[first], (np.minimum if smallest else np.add).reduceat(numbers[order], first)


class Replies:
    """Answers to one block, for looking up its keys."""

    def __init__(self, table: pa.Table, slots: int, wide: bool = False, smallest: bool = False):
        self.slots, self.wide = slots, wide
        kind = np.uint64 if wide else np.uint32
        parts = [np.frombuffer(x, kind) for x in table["keys"].to_pylist()]
        slot = np.repeat(table["slot"].to_numpy().astype(np.uint64), [len(p) for p in parts])
        keys = np.concatenate([np.zeros(0, kind), *parts])
        keys = keys if wide else (slot << np.uint64(32)) | keys.astype(np.uint64)
        numbers = np.frombuffer(b"".join(table["numbers"].to_pylist()), np.int64 if smallest else np.uint32)
        order = np.argsort(keys)
        self.keys, self.numbers = keys[order], numbers[order] if len(numbers) else numbers

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), int)
        wanted = keys if self.wide else (slots_of(keys, self.slots) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return self.keys[at] == wanted, at

    def has(self, keys: np.ndarray) -> np.ndarray:
        return self._find(keys)[0]

    def number(self, keys: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """The combined number of each key; ``otherwise`` where no answer came."""
        hit, at = self._find(keys)
        return np.where(hit, self.numbers[at], otherwise) if len(self.keys) else otherwise


def ids_of(texts: pa.Table) -> np.ndarray:
    """The ids of a block's rows; a NULL id ranks behind every other."""
    return texts["id"].combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False)


def by_block(dealt: DataFrame, work: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``work(block, texts)`` on every block of ``deal``."""
    return dealt.groupBy("block").applyInArrow(lambda key, texts: work(key[0].as_py(), texts), schema)


def with_replies(dealt: DataFrame, replies: DataFrame, work: Callable[[int, pa.Table, pa.Table], pa.Table],
                 schema: str | StructType) -> DataFrame:
    """Run ``work(block, texts, answers)`` on every block; the texts' shuffle is reused."""
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        lambda key, texts, answers: work(key[0].as_py(), texts, answers), schema)
