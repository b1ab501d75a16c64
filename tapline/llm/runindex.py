"""Removal of long repeated strings with run-length compressed text indexes.

Every 50-byte window is assigned to the smallest hash among its 24-byte
substrings, so equal windows are assigned alike wherever they occur. Stretches
of windows whose substring occurs again go, with their text, to the slot of that
hash. A slot sorts its windows as a Burrows-Wheeler transform does, keeps the
preceding byte of each as runs, and samples the document at the head of every
run. In repetitive text there are far fewer runs than windows. The samples tell
the earliest document of each window, and with it which windows of a document
match an earlier one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapline.llm import blocks
from tapline.llm.words import SLICE_BYTES, TextSlice, expand, mix, slices, span_hash, span_sums

ANCHOR = 24
#: Windows of one stretch; each has a bit in the answer.
STRETCH = 32
#: A slot is indexed in so many shares, one after the other; equal windows are in the same share.
SHARES = 16
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_STRETCHES = "slot int, block int, keys binary, shares binary, owners binary, sizes binary, text binary"


def _sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    step = 1
    while 2 * step <= size:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    return np.minimum(x[: len(x) - (size - step)], x[size - step:]) if size > step else x


class _Stretches:
    """Runs of up to 32 windows of one document with the same anchor."""

    def __init__(self, part: TextSlice, length: int):
        self.part, n = part, len(part.data) - length + 1
        self.first = self.windows = np.zeros(0, np.int64)
        self.anchor = self.key = np.zeros(0, np.uint64)
        self.row = np.zeros(0, np.int64)
        if n <= 0:
            return
        sums = span_sums(_CODES[part.data])
        start = np.arange(len(part.data) - ANCHOR + 1)
        least = _sliding_min(span_hash(sums, start, start + ANCHOR), length - ANCHOR + 1)
        row = np.searchsorted(part.offsets, np.arange(n), side="right") - 1
        valid = np.arange(n) + length <= part.offsets[row + 1]
        new = valid.copy()
        new[1:] &= (least[1:] != least[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        stop = np.concatenate([np.flatnonzero(new | ~valid), [n]])
        count = stop[np.searchsorted(stop, first, side="right")] - first
        pieces = -(-count // STRETCH)
        offset = STRETCH * expand(np.zeros(len(first), np.int64), pieces)
        self.first = np.repeat(first, pieces) + offset
        self.windows = np.minimum(STRETCH, np.repeat(count, pieces) - offset)
        self.size = self.windows + length - 1
        # Smallest hashes crowd at the low end; mixed again, they fill all slots evenly.
        self.anchor, self.row = mix(least[self.first]), row[self.first]
        self.key = span_hash(sums, self.first, self.first + self.size)


class RunLengthIndex:
    """Sorted windows of a collection of strings, stored as runs of preceding bytes.

    ``strings`` is their concatenation, ``start`` the first byte of each window
    and ``before`` the byte in front of it (-1 at a string's start). Windows come
    with the document they belong to.
    """

    def __init__(self, strings: np.ndarray, start: np.ndarray, before: np.ndarray, document: np.ndarray, length: int):
        windows = np.lib.stride_tricks.sliding_window_view(strings, length)[start]
        windows = np.ascontiguousarray(windows).view(f"S{length}").ravel()
        by_document = np.argsort(document, kind="stable")
        self.order = by_document[np.argsort(windows[by_document], kind="stable")]
        ranked, preceding = windows[self.order], before[self.order]
        new_window = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        heads = np.flatnonzero(new_window | np.concatenate([[True], preceding[1:] != preceding[:-1]]))
        self.symbols, self.lengths = preceding[heads], np.diff([*heads, len(start)])
        self.samples = document[self.order[heads]]  # the earliest document of the run
        self.groups = np.flatnonzero(new_window[heads])

    def earliest_documents(self) -> np.ndarray:
        """For each window, the earliest document that holds it, from the run samples alone."""
        earliest = np.minimum.reduceat(self.samples, self.groups)
        runs = np.repeat(earliest, np.diff([*self.groups, len(self.samples)]))
        out = np.empty(len(self.order), np.int64)
        out[self.order] = np.repeat(runs, self.lengths)
        return out


def _matched_windows(strings: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """A bit mask for each string: its windows that a string of an earlier document holds."""
    windows, first = sizes - length + 1, np.cumsum(sizes) - sizes
    start, begin = expand(first, windows), np.cumsum(windows) - windows
    before = strings[start - 1].astype(np.int16)
    before[begin] = -1
    owner = np.repeat(owners, windows)
    earlier = RunLengthIndex(strings, start, before, owner, length).earliest_documents() < owner
    bit = np.uint32(1) << expand(np.zeros(len(sizes), np.int64), windows).astype(np.uint32)
    return np.bitwise_or.reduceat(np.where(earlier, bit, np.uint32(0)), begin)


def _matches(table: pa.Table, length: int) -> pa.Table:
    """Answer each block with the windows of its stretches that an earlier document holds."""
    column = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    keys, shares, owners, sizes = column("keys", np.uint64), column("shares", np.uint8), column("owners", np.int64), column("sizes", np.uint8)
    strings, sizes = column("text", np.uint8), sizes.astype(np.int64)
    first, masks = np.cumsum(sizes) - sizes, np.zeros(len(keys), np.uint32)
    for share in np.unique(shares):
        some = np.flatnonzero(shares == share)
        masks[some] = _matched_windows(strings[expand(first[some], sizes[some])], sizes[some], owners[some], length)
    edges = np.cumsum([0, *(len(x) // 8 for x in table["keys"].to_pylist())])
    found = [(keys[a:b][masks[a:b] > 0], masks[a:b][masks[a:b] > 0]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    out = pa.table([table["block"], table["slot"], pa.array([k.tobytes() for k, _ in found], pa.binary()),
                    pa.array([m.tobytes() for _, m in found], pa.binary())], schema=blocks.REPLY_SCHEMA)
    return out.filter(pa.array([len(k) > 0 for k, _ in found], pa.bool_()))


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Drop every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Works on UTF-8 bytes; strings never cross documents and are judged on the
    input. One row per input row: ``id``, ``kept`` (the remaining bytes, which
    may cut a character), ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept_sha256``. NULL texts count as empty. Rows that share an id do not
    match one another, and a NULL id ranks behind all others. ``length`` is at
    most 200 and more than 24.
    """
    slots, dealt = blocks.slot_count(docs.sparkSession), blocks.deal(docs, id_col, text_col)

    def send_anchors(block: int, texts: pa.Table) -> pa.Table:
        found = [np.unique(_Stretches(part, length).anchor) for part in slices(texts["text"], SLICE_BYTES // 2)]
        return blocks.pack(block, np.unique(np.concatenate(found)), None, slots)

    def send_stretches(block: int, texts: pa.Table, answers: pa.Table) -> pa.Table:
        replies, ids = blocks.Replies(answers, slots), blocks.ids_of(texts)
        found = [_Stretches(part, length) for part in slices(texts["text"], SLICE_BYTES // 2)]
        distinct, count = np.unique(np.concatenate([s.anchor for s in found]), return_counts=True)
        repeated = distinct[(count > 1) | replies.has(distinct)]
        kept = [(s, np.flatnonzero(np.isin(s.anchor, repeated))) for s in found]
        key = np.concatenate([s.key[at] for s, at in kept])
        anchor = np.concatenate([s.anchor[at] for s, at in kept])
        owner = np.concatenate([ids[s.part.first_row + s.row[at]] for s, at in kept])
        size = np.concatenate([s.size[at] if len(at) else np.zeros(0, np.int64) for s, at in kept])
        text = np.concatenate([s.part.data[expand(s.first[at], s.size[at])] if len(at) else np.zeros(0, np.uint8) for s, at in kept])
        order = np.lexsort((owner, key, anchor))  # equal stretches are sent once, for their first document
        order = order[np.concatenate([[True], key[order][1:] != key[order][:-1]])[: len(order)]]
        slot, begin = blocks.slots_of(anchor[order], slots), np.cumsum(size) - size
        edges = np.concatenate([[0], np.flatnonzero(np.diff(slot)) + 1, [len(order)]]) if len(order) else np.zeros(1, int)
        pieces = [order[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
        share = (mix(anchor) % np.uint64(SHARES)).astype(np.uint8)
        columns = [[int(slot[a]) for a in edges[:-1].tolist()], [block] * len(pieces), [key[p].tobytes() for p in pieces],
                   [share[p].tobytes() for p in pieces],
                   [owner[p].tobytes() for p in pieces], [size[p].astype(np.uint8).tobytes() for p in pieces],
                   [text[expand(begin[p], size[p])].tobytes() for p in pieces]]
        kinds = (pa.int32(), pa.int32(), *[pa.binary()] * 5)
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                        names=["slot", "block", "keys", "shares", "owners", "sizes", "text"])

    def strip(block: int, texts: pa.Table, answers: pa.Table) -> pa.Table:
        replies, ids = blocks.Replies(answers, slots, wide=True), blocks.ids_of(texts)
        found = [_Stretches(part, length) for part in slices(texts["text"], SLICE_BYTES // 2)]
        owner = [ids[s.part.first_row + s.row] for s in found]
        keys, least = blocks.merge(np.concatenate([s.key for s in found]), np.concatenate(owner), smallest=True)
        masks = replies.number(keys, np.zeros(len(keys), np.uint32))
        kept, removed, spans = [], [], []
        for s, own in zip(found, owner, strict=True):
            gone = _matched_bytes(s, own > least[np.searchsorted(keys, s.key)], masks[np.searchsorted(keys, s.key)], length)
            begins = gone & ~np.concatenate([[False], gone[:-1]])
            begins[s.part.offsets[:-1][s.part.offsets[:-1] < len(gone)]] |= gone[s.part.offsets[:-1][s.part.offsets[:-1] < len(gone)]]
            totals, starts = (np.concatenate([[0], np.cumsum(x)])[s.part.offsets] for x in (gone, begins))
            removed.append(np.diff(totals))
            spans.append(np.diff(starts))
            left, edges = s.part.data[~gone].tobytes(), (s.part.offsets - totals).tolist()
            kept += [left[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        removed = np.concatenate(removed)
        return pa.table({"id": texts["id"], "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(removed + [len(x) for x in kept], pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(np.concatenate(spans), pa.int64()),
                         "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())})

    anchors = blocks.exchange(blocks.by_block(dealt, send_anchors, blocks.KEYS_SCHEMA))
    stretches = blocks.with_replies(dealt, anchors, send_stretches, _STRETCHES)
    earlier = stretches.groupBy("slot").applyInArrow(lambda table: _matches(table, length), "block int, slot int, keys binary, numbers binary")
    return blocks.with_replies(dealt, earlier, strip, "id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _matched_bytes(s: _Stretches, again: np.ndarray, mask: np.ndarray, length: int) -> np.ndarray:
    """Bytes under a matched window: all windows of a stretch seen ``again``, else those in its mask."""
    some = np.flatnonzero(again | (mask > 0))
    offset = expand(np.zeros(len(some), np.int64), s.windows[some])
    hit = np.repeat(again[some], s.windows[some]) | ((np.repeat(mask[some], s.windows[some]) >> offset.astype(np.uint32)) & np.uint32(1) > 0)
    start = (np.repeat(s.first[some], s.windows[some]) + offset)[hit]
    edge = np.zeros(len(s.part.data) + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + length, -1)
    return np.cumsum(edge)[:-1] > 0
