"""Exact histogram of encoded document lengths, and what it answers.

A corpus of any size has few distinct lengths. Each task counts its own, the
counts are added up, and running sums over the lengths then give totals,
quantiles and truncated totals for every context limit without another look at
the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.store import stored
from tapline.llm.tokens import encoded

#: Lengths are summed in ranges this wide, then the ranges: no window spans all lengths.
RANGE = 1024


def length_histogram(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """(n_tokens, n_docs): how many documents have each encoded length.

    NULL and empty texts count with length 0. An empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.diff(first) for _, _, first in encoded(batch.column(0), tokenizer_file, with_ids=False)]
            length, number = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(length, pa.int64()), pa.array(number, pa.int64())], ["n_tokens", "n_docs"])

    counted = docs.select(docs[text_col].cast("string").alias("text")).mapInArrow(count, "n_tokens long, n_docs long")
    return counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """Running totals at every length that occurs, read as a context limit.

    Columns: ``n_tokens``, ``n_docs`` of exactly that length; ``docs_up_to`` and
    ``tokens_up_to`` of documents that fit; ``docs_over`` that are longer;
    ``truncated_tokens``, the corpus size if every document is cut there; and
    ``quantile``, the share of documents that fit. Between two listed lengths
    the documents that fit are those of the lower one.
    """
    histogram = stored(histogram, "lengths")  # it is read twice; the texts are encoded once
    tokens = (F.col("n_tokens") * F.col("n_docs")).alias("tokens")
    rows = histogram.select("n_tokens", "n_docs", tokens, F.floor(F.col("n_tokens") / RANGE).alias("range"))
    ranges = rows.groupBy("range").agg(F.sum("n_docs").alias("range_docs"), F.sum("tokens").alias("range_tokens"))
    order = Window.orderBy("range")
    whole = Window.partitionBy()
    ranges = ranges.select(
        "range", (F.sum("range_docs").over(order) - F.col("range_docs")).alias("docs_before"),
        (F.sum("range_tokens").over(order) - F.col("range_tokens")).alias("tokens_before"),
        F.sum("range_docs").over(whole).alias("all_docs"))
    within = Window.partitionBy("range").orderBy("n_tokens")
    summed = rows.withColumns({"docs_up_to": F.sum("n_docs").over(within), "tokens_up_to": F.sum("tokens").over(within)})
    summed = summed.join(ranges, "range").withColumns({
        "docs_up_to": F.col("docs_up_to") + F.col("docs_before"), "tokens_up_to": F.col("tokens_up_to") + F.col("tokens_before")})
    over = F.col("all_docs") - F.col("docs_up_to")
    return summed.select("n_tokens", "n_docs", "docs_up_to", "tokens_up_to", over.alias("docs_over"),
                         (F.col("tokens_up_to") + F.col("n_tokens") * over).alias("truncated_tokens"),
                         (F.col("docs_up_to") / F.col("all_docs")).alias("quantile"))
