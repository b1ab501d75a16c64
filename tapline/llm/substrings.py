"""Removal of repeated word passages through difference-cover anchors.

A difference cover D modulo v has, for any two positions i and j, a shift
d < v with (i + d) mod v and (j + d) mod v both in D. If short anchors are
hashed only where a document's word index modulo v lies in D, two equal windows
of v - 1 + anchor words share at least one anchor at the same offset, wherever
they start. So a third of all positions is enough to find every repeat. Anchors
that repeat are then extended: every full window around one is hashed and
compared with the same window elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType

from tapline.llm import blocks
from tapline.llm.words import TextSlice, Words, slices, windows, words

#: Perfect difference sets: modulo the key, each difference occurs exactly once.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

#: Stands for the id of an earlier document in another block.
EARLIER = -(2**63)


def cover_for(window: int) -> tuple[int, int]:
    """(period, anchor words) for windows of so many words; period - 1 + anchor is the window."""
    period = max((p for p in COVERS if 3 * p <= 2 * window), default=1)
    return period, window - period + 1


def _anchors(found: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    period, anchor = cover_for(window)
    start, key = windows(found, anchor)
    base = np.repeat(found.first[:-1], np.diff(found.first))
    held = np.isin((start - base[start]) % period, COVERS.get(period, (0,)))
    return start[held], key[held]


def _covered(start: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n positions lie in [start, start + size) of any start."""
    edge = np.bincount(start, minlength=n + 1)[: n + 1].astype(np.int64)
    edge -= np.bincount(np.minimum(start + size, n), minlength=n + 1)[: n + 1]
    return np.cumsum(edge)[:n] > 0


def _candidates(found: Words, window: int, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Full windows that hold a repeated anchor (given by its word index)."""
    start, key = windows(found, window)
    reach = window - cover_for(window)[1] + 1
    near = _covered(np.maximum(repeated - reach + 1, 0), reach, len(found.hashes))
    held = near[start]
    return start[held], key[held]


def _kept_text(part: TextSlice, row: int, removed: np.ndarray, keep_layout: bool) -> str:
    raw = part.bytes_of(row)
    if not removed.any():
        return (raw if keep_layout else b" ".join(raw.split())).decode("utf-8", "replace")
    tokens = raw.split()
    edges = np.flatnonzero(np.diff(np.concatenate([[True], removed, [True]]).astype(np.int8)))
    kept = [b" ".join(tokens[a:b]) for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return (b"\n" if keep_layout else b" ").join(kept).decode("utf-8", "replace")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                             keep_layout: bool = False) -> DataFrame:
    """Drop every word of a ``window``-word passage that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same
    document. Passages are judged on the input, not on what is left of it.
    Words are runs of characters other than ASCII white space.

    Returns one row per input row: ``id``, ``text`` (the kept words, joined by
    single spaces; with ``keep_layout`` an unchanged document keeps its white
    space and kept passages are joined by line breaks), ``n_words``,
    ``n_removed`` and ``rest``, a struct of the other input columns.

    NULL and empty texts have no words and give an empty text. Rows that share
    an id are not earlier than one another. A NULL id ranks behind all others.
    """
    slots = blocks.slot_count(docs.sparkSession)
    dealt = blocks.deal(docs, id_col, text_col, rest=True)

    def send_anchors(block: int, texts: pa.Table) -> pa.Table:
        keys = [np.unique(_anchors(words(part), window)[1]) for part in slices(texts["text"])]
        return blocks.pack(block, np.unique(np.concatenate(keys)), None, slots)

    def send_windows(block: int, texts: pa.Table, answers: pa.Table) -> pa.Table:
        replies, ids = blocks.Replies(answers, slots), blocks.ids_of(texts)
        found = [(part, words(part)) for part in slices(texts["text"])]
        anchors = [_anchors(w, window) for _, w in found]
        distinct, count = np.unique(np.concatenate([k for _, k in anchors]), return_counts=True)
        repeated = distinct[(count > 1) | replies.has(distinct)]
        keys, owners = [], []
        for (part, w), (start, key) in zip(found, anchors, strict=True):
            at, full = _candidates(w, window, start[np.isin(key, repeated)])
            keys.append(full)
            owners.append(ids[part.first_row + w.row[at]])
        return blocks.pack(block, *blocks.merge(np.concatenate(keys), np.concatenate(owners), smallest=True), slots, wide=True)

    def strip(block: int, texts: pa.Table, answers: pa.Table) -> pa.Table:
        replies, ids = blocks.Replies(answers, slots, wide=True), blocks.ids_of(texts)
        found = [(part, w, *windows(w, window)) for part in slices(texts["text"]) for w in [words(part)]]
        every = np.concatenate([key for *_, key in found])
        owner = np.concatenate([ids[part.first_row + w.row[start]] for part, w, start, _ in found])
        own_keys, first = blocks.merge(every, owner, smallest=True)
        first[replies.has(own_keys)] = EARLIER
        kept, n_words, n_removed = [], [], []
        for part, w, start, key in found:
            row = w.row
            again = np.ones(len(key), bool)
            order = np.lexsort((start, key, row[start]))
            again[order[:1]] = False
            again[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (row[start[order[1:]]] == row[start[order[:-1]]])
            earlier = first[np.searchsorted(own_keys, key)] < ids[part.first_row + row[start]] if len(key) else again
            removed = _covered(start[again | earlier], window, len(row))
            for r in range(part.rows):
                gone = removed[w.first[r]: w.first[r + 1]]
                kept.append(_kept_text(part, r, gone, keep_layout))
                n_words.append(len(gone))
                n_removed.append(int(gone.sum()))
        return pa.table({"id": texts["id"], "text": pa.array(kept, pa.string()), "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "rest": texts["rest"]})

    anchors = blocks.exchange(blocks.by_block(dealt, send_anchors, blocks.KEYS_SCHEMA))
    starts = blocks.exchange(blocks.with_replies(dealt, anchors, send_windows, blocks.KEYS_SCHEMA), smallest=True, wide=True)
    schema = (StructType().add("id", LongType()).add("text", StringType()).add("n_words", LongType())
              .add("n_removed", LongType()).add("rest", dealt.schema["rest"].dataType))
    return blocks.with_replies(dealt, starts, strip, schema)
