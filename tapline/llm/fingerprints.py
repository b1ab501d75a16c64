"""Document fingerprints from prefix polynomial hashes.

For every text the hashes of all its prefixes are kept, modulo two primes. The
hash of any span follows from two of them, so spans are compared in constant
time, the longest common extension of two texts is found by binary search, and
the hashes of all spans of a fixed length cost one pass. A fingerprint keeps
the smallest such hash in each of 128 hash ranges: the share of equal entries
estimates the share of spans that two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, LongType, StringType

from tapline.llm.words import TextSlice, expand, mix, slices, text_column

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003, 998_244_353)
SPAN = 12
RANGES = 128
#: Bytes hashed at a time; the arrays take about a hundred times as much memory.
SLICE = 1 << 18
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    """The first n or more powers of the base modulo the prime, built by doubling."""
    if len(_tables.get(base, ())) < n:
        table, top = np.ones(1, np.uint64), base
        while len(table) < n:
            table = np.concatenate([table, table * np.uint64(top) % np.uint64(prime)])
            top = top * top % prime
        _tables[base] = table
    return _tables[base]


class PrefixHashes:
    """Prefix hashes of the bytes of a slice of texts, one array per prime."""

    def __init__(self, part: TextSlice):
        codes = part.data.astype(np.uint64) + np.uint64(1)
        self.sums = []
        for base, prime in zip(BASES, PRIMES, strict=True):
            power, total = _powers(base, prime, len(codes) + 1), np.zeros(len(codes) + 1, np.uint64)
            for a in range(0, len(codes), 1 << 24):  # so many 40-bit terms add up within 64 bits
                b = min(a + (1 << 24), len(codes))
                total[a + 1: b + 1] = (np.cumsum(codes[a:b] * power[a:b]) + total[a]) % np.uint64(prime)
            self.sums.append(total)

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte spans [start, end): equal spans have equal hashes in any slice."""
        out = np.zeros(len(start), np.uint64)
        for total, base, prime in zip(self.sums, BASES, PRIMES, strict=True):
            p, back = np.uint64(prime), _powers(pow(base, -1, prime), prime, len(total))
            out = (out << np.uint64(31)) | ((total[end] + p - total[start]) % p * back[start] % p)
        return out

    def common_extension(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the longest equal spans that start at ``a`` and ``b``, at most ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.span(a, a + middle) == self.span(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _pieces(part: TextSlice) -> Iterator[TextSlice]:
    """The slice itself, or a long text in pieces that share one byte less than a span."""
    if part.rows > 1 or len(part.data) <= SLICE:
        yield part
        return
    for a in range(0, len(part.data) - SPAN + 1, SLICE):
        data = part.data[a: a + SLICE + SPAN - 1]
        yield TextSlice(part.first_row, data, np.array([0, len(data)]))


def _least_hashes(part: TextSlice) -> np.ndarray:
    """The smallest span hash of every row in each hash range."""
    size = np.diff(part.offsets)
    count = np.where(size >= SPAN, size - SPAN + 1, np.minimum(size, 1))
    start = expand(part.offsets[:-1], count)
    row = np.repeat(np.arange(part.rows), count)
    value = mix(PrefixHashes(part).span(start, np.minimum(start + SPAN, part.offsets[row + 1])))
    least = np.full(part.rows * RANGES, 2**57 - 1, np.uint64)
    np.minimum.at(least, row * RANGES + (value % np.uint64(RANGES)).astype(np.int64), value >> np.uint64(7))
    return least


def _fingerprints(part: TextSlice) -> list[str]:
    least = reduce(np.minimum, map(_least_hashes, _pieces(part)))
    kept = np.where(least == 2**57 - 1, 0, least % np.uint64(65_535) + np.uint64(1)).astype(">u2").reshape(part.rows, RANGES)
    return [x.tobytes().hex() for x in kept]


@arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """512 hexadecimal digits: for each of 128 hash ranges, 16 bits of the smallest span hash.

    Spans are 12 bytes of UTF-8; a shorter text is one span. NULL counts as the
    empty text, whose fingerprint is all zeros.
    """
    return pa.array([x for part in slices(text, SLICE) for x in _fingerprints(part)], pa.string())


@arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated share of spans in common (twice those in both over the sum of both), 0 to 1.

    Equal fingerprints give 1, also those of two empty texts.
    """
    x, y = (np.frombuffer(bytes.fromhex("".join(c.to_pylist())), ">u2").reshape(-1, RANGES) for c in (a, b))
    used, same = ((x > 0) | (y > 0)).sum(axis=1), ((x == y) & (x > 0)).sum(axis=1)
    shared = np.where(used == 0, 1.0, same / np.maximum(used, 1))
    return pa.array(2 * shared / (1 + shared), pa.float64())


def _common_start(a: np.ndarray, b: np.ndarray) -> int:
    """Bytes that two long texts have in common at their start, found block by block."""
    most = min(len(a), len(b))
    for done in range(0, most, SLICE):
        size = min(SLICE, most - done)
        both = np.concatenate([a[done: done + size], b[done: done + size]])
        same = int(PrefixHashes(TextSlice(0, both, np.array([0, 2 * size]))).common_extension(*np.array([[0], [size], [size]]))[0])
        if same < size:
            return done + same
    return most


@arrow_udf(LongType())
def common_prefix_bytes(a: pa.Array, b: pa.Array) -> pa.Array:
    """Bytes of UTF-8 that two texts have in common at their start; NULL counts as empty."""
    first, second = text_column(a), text_column(b)
    size, out = pc.binary_length(first).to_numpy(), []
    for part in slices(pc.binary_join_element_wise(first, second, pa.scalar("", pa.large_string())), SLICE):
        start, end = part.offsets[:-1], part.offsets[1:]
        middle = start + size[part.first_row: part.first_row + part.rows]
        if part.rows == 1:
            out.append(np.array([_common_start(part.data[: middle[0]], part.data[middle[0]:])]))
        else:
            out.append(PrefixHashes(part).common_extension(start, middle, np.minimum(middle - start, end - middle)))
    return pa.array(np.concatenate([np.zeros(0, np.int64), *out]), pa.int64())
