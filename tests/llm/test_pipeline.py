"""Every stage of the corpus pipeline on real documents joined by odd rows, and on an empty table."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import odd_documents

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    """The documents with columns whose names the operators use themselves, and rows with NULLs, repeats and long texts."""
    given = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(None if i is None else 10**6 + i, t) for i, t in odd_documents()], "doc_id long, text string")
    # A made-up leak: a whole benchmark item inside another text.
    leak = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("length(text) > 80").orderBy("item_id").limit(1).select(
        F.lit(3 * 10**6).alias("doc_id"), F.concat(F.lit("So it says: "), "text").alias("text"))
    copies = given.where("length(text) > 500").orderBy("doc_id").limit(1).select((F.col("doc_id") + 2 * 10**6).alias("doc_id"), "text")
    every = given.unionByName(odd.unionByName(leak).unionByName(copies), allowMissingColumns=True)
    return every.withColumns({"id": F.lit("kept"), "rest": F.lit(1), "group": F.lit(2.5), "score": F.lit(None).cast("string")})


@pytest.mark.parametrize("name", STAGES)
def test_stage(spark, small_dir, docs, name):
    if name == "packing" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    kept = STAGES[name](spark, docs, small_dir)
    none = STAGES[name](spark, docs.limit(0), small_dir)
    assert none.count() == 0 and none.columns == kept.columns
    if name == "packing":
        assert kept.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
        return
    assert kept.columns == docs.columns and kept.schema.simpleString() == docs.schema.simpleString()
    rows = kept.collect()
    ids = {r.doc_id for r in rows}
    assert {(r.id, r.rest, r.group, r.score) for r in rows} == {("kept", 1, 2.5, None)}
    given = {r.doc_id for r in docs.select("doc_id").collect()}
    if name == "near duplicates":
        assert not any(i is not None and 2 * 10**6 <= i < 3 * 10**6 for i in ids) and len(ids) < len(given)
    elif name == "benchmark decontamination":
        assert 3 * 10**6 not in ids and None in ids
    elif name == "substring dedup":
        assert ids == given and all(r.n_chars == len(r.text) for r in rows)
