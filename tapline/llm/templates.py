"""Benchmark leaks found through templates, so re-parameterised questions count too.

Numbers, units and names are replaced by typed placeholders ("slots"). Windows
of the resulting templates are hashed and joined between documents and benchmark
items. A leak must also fill the slots consistently: whoever is Ann in the item
is the same other name throughout the document. A capitalised word that opens a
sentence may be a name or not, so windows with one are read both ways. Items
that are too short, or mostly slots, are looked for word for word instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.store import stored
from tapline.llm.words import TextSlice, Words, expand, hash_spans, mix, slices, windows, word_spans

#: Measures that follow a number, and numbers written as words.
UNITS = ("mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg lb lbs pound pounds ounce ounces ton tons ml l litre litres "
         "liter liters gallon gallons second seconds sec minute minutes min hour hours day days week weeks month months year years percent "
         "dollar dollars cent cents euro euros degree degrees").split()
NUMBERS = ("two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty "
           "thirty forty fifty sixty seventy eighty ninety hundred thousand million dozen half twice").split()
NUMBER, UNIT, NAME = np.uint64(1), np.uint64(2), np.uint64(3)
WINDOW = 8
#: Windows with fewer literal words say too little about a text.
LEAST_LITERAL = 5
#: Bits of the filter that spares most document windows the join; it has this size for any benchmark.
FILTER_BITS = 22

_PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b"""!"#%&'()*+,-./:;<=>?@[\\]^_`{|}~""", np.uint8))
_DIGIT = np.isin(np.arange(256), np.frombuffer(b"0123456789$", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_STOP = np.isin(np.arange(256), np.frombuffer(b".!?:", np.uint8))
_FOUND = "id long, at long, key long, exact int, slots array<struct<place:int,value:long>>"


def _word_keys(values: list[str]) -> np.ndarray:
    part = next(slices(pa.array(values)))
    return hash_spans(part, *word_spans(part), lower=True).hashes


_UNIT_KEYS, _NUMBER_KEYS = _word_keys(UNITS), _word_keys(NUMBERS)


def templates(part: TextSlice) -> tuple[Words, np.ndarray, np.ndarray]:
    """The slice's words with slots replaced by their type, the same with capitalised openers as names, and every word's own hash."""
    start, end = word_spans(part)
    data, first, last = part.data, start.copy(), end.copy()
    for _ in range(3):
        last -= (last - first > 1) & _PUNCTUATION[data[last - 1]]
        first += (last - first > 1) & _PUNCTUATION[data[np.minimum(first, len(data) - 1)]]
    found = hash_spans(part, first, last, lower=True)
    found.first = np.searchsorted(start, part.offsets)
    value = found.hashes
    number = _DIGIT[data[first]] | np.isin(value, _NUMBER_KEYS)
    unit = np.zeros(len(value), bool)
    unit[1:] = number[:-1] & np.isin(value[1:], _UNIT_KEYS)
    opens = np.ones(len(value), bool)  # first word of a row, line or sentence
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    opens[1:] = _STOP[data[end[:-1] - 1]] | (breaks[start[1:]] > breaks[end[:-1]])
    opens[found.first[:-1][found.first[:-1] < len(value)]] = True
    capital = _CAPITAL[data[first]]
    typed, loose = (np.select([number, unit, name], [NUMBER, UNIT, NAME], value) for name in (capital & ~opens, capital))
    return Words(typed, found.first, start, end), loose, value


def _entries(ids: pa.Array, part: TextSlice, found: Words, value: np.ndarray, start: np.ndarray, key: np.ndarray, at: np.ndarray,
             exact: int = 0) -> pa.RecordBatch:
    """Rows of ``_FOUND`` for the windows from ``start``; ``exact`` is the size of those without slots."""
    slot = found.hashes <= NAME
    held = np.concatenate([[0], np.cumsum(slot)])
    count = held[start + (exact or WINDOW)] - held[start]
    place = np.flatnonzero(slot)[expand(held[start], count)]
    entries = pa.StructArray.from_arrays([pa.array(place - np.repeat(start, count), pa.int32()),
                                          pa.array(value[place].view(np.int64), pa.int64())], ["place", "value"])
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(part.first_row + found.row[start])), pa.array(at, pa.int64()), pa.array(key.view(np.int64), pa.int64()),
         pa.array(np.full(len(start), exact), pa.int32()),
         pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), entries)],
        ["id", "at", "key", "exact", "slots"])


def _readings(part: TextSlice) -> tuple[list[tuple[Words, np.ndarray, np.ndarray]], Words]:
    """The windows (words, start, key) of both readings of the templates, and the words as they stand."""
    found, loose, value = templates(part)
    opened = np.concatenate([[0], np.cumsum(found.hashes != loose)])
    other = replace(found, hashes=loose)
    start, key = windows(other, WINDOW)
    differs = opened[start + WINDOW] > opened[start]
    return [(found, *windows(found, WINDOW)), (other, start[differs], key[differs])], replace(found, hashes=value)


def _item_windows(items: DataFrame) -> DataFrame:
    """Windows with enough literal words, numbered in text order; those of the words themselves for items without any."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                readings, plain = _readings(part)
                found, every, _ = readings[0]
                held = np.concatenate([[0], np.cumsum(found.hashes <= NAME)])
                usable = np.zeros(len(plain.hashes) + 1, bool)
                usable[every] = held[every + WINDOW] - held[every] <= WINDOW - LEAST_LITERAL
                number = np.concatenate([[0], np.cumsum(usable)])
                for reading, start, key in readings:
                    start, key = start[usable[start]], key[usable[start]]
                    at = number[start] - number[plain.first[plain.row[start]]]
                    yield _entries(batch.column(0), part, reading, plain.hashes, start, key, at)
                size = np.minimum(np.diff(plain.first), WINDOW)
                size[number[plain.first[1:]] > number[plain.first[:-1]]] = 0
                for exact in np.unique(size[size > 0]).tolist():
                    start, key = windows(plain, exact)
                    keep = size[plain.row[start]] == exact
                    start, key = start[keep], key[keep]
                    yield _entries(batch.column(0), part, plain, plain.hashes, start, key, start - plain.first[plain.row[start]], exact)

    return items.mapInArrow(find, _FOUND)


def _text_windows(texts: DataFrame, wanted: np.ndarray, sizes: list[int]) -> DataFrame:
    """Windows in the filter: of the templates, and of the words themselves in the given sizes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                readings, plain = _readings(part)
                tried = [(*r, 0) for r in readings] + [(plain, *windows(plain, size), size) for size in sizes]
                for reading, start, key, exact in tried:
                    keep = wanted[key >> np.uint64(64 - FILTER_BITS)]
                    start, key = start[keep], key[keep]
                    yield _entries(batch.column(0), part, reading, plain.hashes, start, key, start - plain.first[plain.row[start]], exact)

    return texts.mapInArrow(find, _FOUND)


def _anchors(known: DataFrame, least_coverage: float, least_run: int) -> DataFrame:
    """Item windows of which every leak holds at least one, chosen among those that the fewest items share.

    If a share of an item's windows must be found, one of the others and one
    more must be among them. A run covers all of some stretch half its length.
    """
    items = known.groupBy("key", "exact").agg(F.countDistinct("item_id").alias("items"))
    places = known.join(items, ["key", "exact"]).groupBy("item_id", "item_at").agg(F.max("items").alias("items"))
    whole = Window.partitionBy("item_id")
    stretch = Window.partitionBy("item_id", F.floor(F.col("item_at") / ((least_run + 1) // 2)))
    spare = F.count("*").over(whole) - F.ceil(least_coverage * F.count("*").over(whole) - 1e-9)
    chosen = places.select("item_id", "item_at", (F.row_number().over(whole.orderBy("items", "item_at")) <= spare + 1).alias("rare"),
                           (F.row_number().over(stretch.orderBy("items", "item_at")) == 1).alias("rarest"))
    return known.join(chosen.where("rare or rarest"), ["item_id", "item_at"]).select("item_id", "key", "exact").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", least_coverage: float = 0.5, least_consistency: float = 0.8,
               least_run: int = 25) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers, units or names.

    One row per ``id`` and ``item_id``: ``coverage``, the share of the item's
    template windows found, and ``consistency``, the share of slot fillings that
    agree with the most common filling of that slot value (1 without slots).
    A document counts from ``least_coverage`` on, or if it holds ``least_run``
    windows of the item in a row, however long the item is. Items under eight
    words, and those with too few words beside their slots, count only word for
    word. Clean documents have no row. Texts without words and NULL ids cannot
    match. Rows that share an id are one document. Phrases that many items share
    are only compared where a document also holds something rarer of the item.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text")).where("id is not null")
    items = benchmark.select(benchmark[item_col].cast("long").alias("id"), benchmark[item_text_col].cast("string").alias("text"))
    known = _item_windows(items.where("id is not null")).select(
        F.col("id").alias("item_id"), F.col("at").alias("item_at"), "key", "exact", F.col("slots").alias("item_slots"))
    prefix = F.shiftrightunsigned("key", 64 - FILTER_BITS).cast("int").alias("prefix")
    wanted = np.zeros(2**FILTER_BITS, bool)
    filters = known.select(prefix, "exact").distinct().toArrow()
    wanted[filters["prefix"].to_numpy()] = True
    sizes = sorted(set(filters["exact"].to_pylist()) - {0})
    held = stored(_text_windows(texts, wanted, sizes), "leak-windows")
    pairs = held.select("id", "key", "exact").distinct().join(_anchors(known, least_coverage, least_run), ["key", "exact"])
    hits = pairs.select("id", "item_id").distinct().join(known, "item_id").join(held, ["id", "key", "exact"])
    size = known.groupBy("item_id").agg(F.countDistinct("item_at").alias("windows"))
    covered = hits.groupBy("id", "item_id").agg(F.sort_array(F.collect_set("item_at")).alias("found")).join(size, "item_id")
    in_a_row = F.exists(F.transform("found", lambda at, i: F.get("found", i + (least_run - 1)) == at + (least_run - 1)), lambda run: F.coalesce(run, F.lit(False)))
    covered = covered.withColumn("coverage", F.size("found") / F.col("windows")).where((F.col("coverage") >= least_coverage) | in_a_row)
    both = F.zip_with("slots", "item_slots", lambda a, b: F.struct(a["value"].alias("value"), b["value"].alias("item_value")))
    filled = hits.select("id", "item_id", F.inline(both))
    agreed = (filled.groupBy("id", "item_id", "item_value", "value").count().groupBy("id", "item_id", "item_value")
              .agg(F.max("count").alias("most"), F.sum("count").alias("every"))
              .groupBy("id", "item_id").agg((F.sum("most") / F.sum("every")).alias("consistency")))
    found = covered.join(agreed, ["id", "item_id"], "left").withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
    return found.where(F.col("consistency") >= least_consistency).select("id", "item_id", "coverage", "consistency")
