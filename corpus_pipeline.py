"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and
works on what the step before kept; all but the last return documents with the
columns they came with. ``folder`` holds the tables ``labels`` and ``benchmark``.
An id stands for one document; documents without an id are never dropped for
something found elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import jaccard, queries, substrings, templates
from tapline.llm.store import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is probably of good quality, judged by a model of the labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return queries.score_documents(docs, labels, docs).where(F.col("score") >= queries.ACCEPTED).select("rest.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies; repeated rows once."""
    groups = jaccard.near_duplicate_groups(docs, size=5, percent=80)
    copies = groups.where("component_id < id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 or more words that start earlier in the corpus."""
    found = substrings.remove_repeated_passages(docs, window=50, keep_layout=True)
    given = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select([given[c].alias(c) if c in given else F.col(f"rest.{c}") for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, not even with other numbers or names."""
    leaks = templates.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, placed in sequences of 2,048."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("substring dedup", remove_shared_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
