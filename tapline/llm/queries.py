"""The corpus operators applied to the tables of a folder.

Every query takes ``(spark, folder)`` and works on whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import jaccard, lengths, lines, packing, pagetext, quality, runindex, substrings, templates


#: Documents with at least this probability of good quality are accepted.
ACCEPTED = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left per document after removing 20-word passages that start earlier in the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = substrings.remove_repeated_passages(docs, window=20)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that fit, and the corpus size after truncation, for every context limit."""
    docs = _table(spark, folder, "documents").select("text")
    return lengths.totals_by_limit(lengths.length_histogram(docs, _tokenizer()))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces placed in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """One row per piece of each document, with a checksum of its ids and its place."""
    pieces = packing.token_pieces(docs, _tokenizer(), capacity=2048)
    pieces = pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces, capacity=2048)


def _held_out(doc_id: str) -> Column:
    """One document in four, by a checksum of its id; its label is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score ``docs`` with a model fitted on the labels of ``labelled``, held-out ones left out."""
    model = quality.fit_quality_model(labelled, labels.where(~_held_out("doc_id")))
    return quality.score_quality(docs, model).withColumn("held_out", _held_out("rest.doc_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document, learnt from three quarters of the labels."""
    return score_documents(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels"),
                           _table(spark, folder, "documents")).select(
        "rest.doc_id", "held_out", "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without menus, notices, adverts, forms and comments."""
    found = pagetext.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("rest.page_id", "rest.url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, units or names."""
    found = templates.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams overlap by 85 % or more."""
    found = jaccard.near_duplicate_groups(_table(spark, folder, "documents"), size=4, percent=85)
    return found.withColumnRenamed("id", "doc_id")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left per document after removing 50-byte strings that an earlier document holds."""
    found = runindex.remove_repeated_strings(_table(spark, folder, "documents"), length=50)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines left per document after removing those that ten or more documents hold."""
    found = lines.remove_shared_lines(_table(spark, folder, "documents").select("doc_id", "text"), least_docs=10)
    return found.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
