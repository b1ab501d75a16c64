"""Stretches of text that repeat the same few words over and over.

A text that repeats itself every q words matches itself on the diagonal of lag
q. Going through the words once, every word looks up its earlier occurrence and
adds one to the match length of that lag; where the match ends, a long enough
one is reported.

A common word has countless earlier occurrences, which would take time with the
square of the text. So occurrences are looked up together with the words that
follow, 1, 2, 4, 8 ... in all. Inside a stretch of smallest period q, q or more
words in a row were last seen exactly q words before. One earlier occurrence per
word and size thus finds every stretch, and at most one lag per size is active.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tapline.llm.words import TextSlice, Words, expand, mix, slices, windows, words

RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())


class Runs(NamedTuple):
    """Periodic stretches of a slice, by first word and then period; ``start`` counts the slice's words."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _last_seen(found: Words, start: np.ndarray, key: np.ndarray) -> np.ndarray:
    """How many words before each window the same one started in the same row; 0 if it did not."""
    own = mix(key + found.row[start].astype(np.uint64))
    order = np.argsort(own, kind="stable")
    again = own[order[1:]] == own[order[:-1]]
    lag = np.zeros(len(start), np.int64)
    lag[order[1:][again]] = (start[order[1:]] - start[order[:-1]])[again]
    return lag


def find_runs(found: Words, least_words: int = 6, least_repeats: int = 4) -> Runs:
    """All maximal stretches with ``least_words`` words that hold their smallest period ``least_repeats`` times.

    Three repeats are the least that surely have room for the words looked up together.
    """
    if least_repeats < 3:
        raise ValueError("least_repeats must be 3 or more")
    longest = int(np.diff(found.first).max(initial=0))
    starts, lengths, periods, size = [], [], [], 1
    while least_repeats * (size // 2 + 1) <= longest:
        start, key = windows(found, size)
        lag = _last_seen(found, start, key)
        lag[(lag <= size // 2) | (lag > size)] = 0
        # The first window of a row has lag 0, so matches never run on into the next row.
        edge = np.flatnonzero(np.diff(lag, prepend=0, append=0))
        first, end = edge[:-1][lag[edge[:-1]] > 0], edge[1:][lag[edge[:-1]] > 0]
        period = lag[first]
        length = period + (end - first) + size - 1
        enough = length >= np.maximum(least_words, least_repeats * period)
        starts.append((start[first] - period)[enough])
        lengths.append(length[enough])
        periods.append(period[enough])
        size *= 2
    if not starts:
        return Runs(*(np.zeros(0, np.int64) for _ in range(3)))
    start, length, period = (np.concatenate(x) for x in (starts, lengths, periods))
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def _joined(part: TextSlice, found: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every row, joined by single spaces."""
    row = found.row[kept]
    last = np.ones(len(kept), bool)
    last[:-1] = row[1:] != row[:-1]
    size = found.end[kept] - found.start[kept]
    data = np.append(part.data, np.uint8(32))[expand(found.start[kept], size + ~last)]
    after = np.cumsum(size + ~last)
    data[after[~last] - 1] = 32
    ends = np.concatenate([[0], after])[np.searchsorted(row, np.arange(part.rows + 1))]
    return pa.Array.from_buffers(pa.large_string(), part.rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """Keep the first period of every stretch that repeats itself.

    Words are runs of characters other than ASCII white space and are compared
    exactly. A run is a stretch of at least ``least_words`` words that holds its
    smallest period at least ``least_repeats`` times (3 or more) and cannot be
    extended.

    Returns one row per input row: ``id``, ``text`` (the words left, joined by
    single spaces), ``n_words`` before, ``runs`` (structs of ``start``, counted
    in words from 0, ``length`` and ``period``, by start and then period) and
    ``rest``, a struct of the other input columns. NULL and empty texts have no
    words and no runs. Rows do not influence one another.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"),
                        F.struct(*[docs[c] for c in docs.columns if c != text_col]).alias("rest"))
    schema = (StructType().add("id", LongType()).add("text", StringType()).add("n_words", LongType()).add("runs", ArrayType(RUN))
              .add("rest", texts.schema["rest"].dataType))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = words(part)
                runs = find_runs(found, least_words, least_repeats)
                repeats = np.zeros(len(found.hashes) + 1, np.int64)
                np.add.at(repeats, runs.start + runs.period, 1)
                np.subtract.at(repeats, runs.start + runs.length, 1)
                kept = np.flatnonzero(np.cumsum(repeats[:-1]) == 0)
                row = found.row[runs.start]
                values = pa.StructArray.from_arrays(
                    [pa.array(x, pa.int64()) for x in (runs.start - found.first[row], runs.length, runs.period)], RUN.names)
                listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(part.rows + 1)), pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first_row, part.rows), _joined(part, found, kept), pa.array(np.diff(found.first), pa.int64()),
                     listed, batch.column(2).slice(part.first_row, part.rows)], schema.names)

    return texts.mapInArrow(work, schema)
