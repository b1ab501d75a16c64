"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of bytes other than the six ASCII white-space bytes.
Texts are hashed straight from Arrow's UTF-8 buffer, many documents at a time,
in slices of a few megabytes, so memory does not depend on the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
#: Longest text that sums of powers tell apart reliably. With patterns such as abbabaab... they lose bits as the length grows.
POWER_BYTES = 64
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def expand(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indexes first[0], first[0] + 1, ... of every run, one run after another."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - length), length)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_tables: dict[str, np.ndarray] = {}


def _tables_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse, for n positions."""
    if len(_tables.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        _tables["up"] = _powers(_BASE, size)
        _tables["down"] = _powers(pow(_BASE, -1, 2**64), size)
    return _tables["up"], _tables["down"]


def span_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of values times rising powers; see ``span_hash``."""
    up, _ = _tables_for(len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Position-independent hash of each span of the summed sequence."""
    _, down = _tables_for(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def text_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one string array in which NULL reads as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.cast(pa.large_string()).combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    return pc.fill_null(column.cast(pa.large_string()), "")


@dataclass
class TextSlice:
    """Consecutive rows of a text column: their bytes and each row's offsets."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def bytes_of(self, row: int) -> bytes:
        return self.data[self.offsets[row]: self.offsets[row + 1]].tobytes()


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into runs of rows of about ``size`` bytes; longer texts stand alone."""
    texts = text_column(column)
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield TextSlice(row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of a slice in text order; ``first[r]:first[r + 1]`` are those of row r.

    ``start`` and ``end`` are byte positions in the slice.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def word_spans(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word of the slice."""
    data, n = part.data, len(part.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_SPACES[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = part.offsets[1:-1]
    starts[edges] = inside[edges + 1]
    ends[edges] = inside[edges]
    return np.flatnonzero(starts[:n]), np.flatnonzero(ends)


def hash_spans(part: TextSlice, start: np.ndarray, end: np.ndarray, lower: bool = False) -> Words:
    """Hash the given byte spans, which lie in text order and inside one row each."""
    codes = (_LOWER_CODES if lower else _CODES)[part.data]
    hashes = span_hash(span_sums(codes), start, end)
    long = np.flatnonzero(end - start > POWER_BYTES)
    if len(long):  # each byte is weighted by its place in the span, with weights that follow no rule
        size = end[long] - start[long]
        weights = mix(np.arange(1, size.max() + 1, dtype=np.uint64))
        terms = codes[expand(start[long], size)] * weights[expand(np.zeros_like(size), size)]
        hashes[long] = mix(np.add.reduceat(terms, np.cumsum(size) - size) + size.astype(np.uint64))
    return Words(hashes, np.searchsorted(start, part.offsets), start, end)


def words(part: TextSlice, lower: bool = False) -> Words:
    """Hash every word; ``lower`` folds A-Z to a-z first."""
    return hash_spans(part, *word_spans(part), lower)


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start (word index) and hash of every run of ``size`` words inside one row."""
    n = len(found.hashes)
    start = np.arange(max(0, n - size + 1))
    last = np.repeat(found.first[1:], np.diff(found.first))
    start = start[start + size <= last[: len(start)]]
    return start, span_hash(span_sums(found.hashes), start, start + size)
