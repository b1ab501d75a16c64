"""Removing lines that many documents share, such as menus and licence notes.

Every line is reduced to a 64-bit hash of its normalised form. Documents are
counted per hash, and the lines whose hash reaches the threshold are marked by
position and left out when their document is put together again.

A line held by a third of all documents must not land in one task. At most
``HOT_KEYS`` hashes can each own more than that share of the repeated lines, so
those are broadcast, whatever the size of the corpus; lines with other hashes
meet the table of repeated lines in a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.store import stored

#: The six ASCII white-space characters.
SPACES = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Most hashes that are broadcast; 8 bytes each.
HOT_KEYS = 10_000


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case, all other characters as they are."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


def normalised(line: Column) -> Column:
    """The line without white space at its ends, A to Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def remove_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_docs: int = 10,
                        least_length: int = 1) -> DataFrame:
    """Drop every line whose normalised form has ``least_length`` code points and stands in ``least_docs`` documents.

    One row per input row: ``id``, ``text`` (the other lines as they were, joined
    by line feeds), ``n_lines`` before and ``n_dropped``, and the other input
    columns as the struct ``rest``. A NULL or empty text is one empty line.
    Rows that share an id are one document; so are all rows without an id.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    texts = docs.select(docs[id_col].cast("long").alias("id"), F.split(text, "\n").alias("given"), F.xxhash64(text).alias("text_hash"),
                        F.struct(*[docs[c] for c in docs.columns if c != text_col]).alias("rest"))
    lines = texts.select("id", "text_hash", F.posexplode("given").alias("at", "line"))
    lines = lines.select("id", "text_hash", "at", normalised(F.col("line")).alias("line")).where(F.char_length("line") >= least_length)
    lines = lines.select("id", "text_hash", "at", F.xxhash64("line").alias("line_hash"))

    known = F.coalesce("id", F.lit(-(2**63)))
    counts = lines.groupBy("line_hash").agg(F.countDistinct(known).alias("docs"), F.count(F.lit(1)).alias("lines"))
    shared = stored(counts.where(F.col("docs") >= least_docs).select("line_hash", "lines"), "shared-lines")
    total = shared.agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
    hot = shared.where(F.col("lines") * HOT_KEYS > total).select("line_hash", F.lit(True).alias("hot"))
    # Lines settled by the broadcast table spread by their place instead of their hash.
    key = F.when(F.col("hot"), F.xxhash64("id", "text_hash", "at")).otherwise(F.col("line_hash"))
    others = shared.select(F.col("line_hash").alias("key"), F.lit(True).alias("found"))
    dropped = lines.join(F.broadcast(hot), "line_hash", "left").withColumn("key", key).join(others, "key", "left").where("hot or found")
    dropped = dropped.groupBy("id", "text_hash").agg(F.collect_set("at").alias("dropped")).select(
        F.col("id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"), "dropped")

    same = texts["id"].eqNullSafe(dropped["dropped_id"]) & (texts["text_hash"] == dropped["dropped_hash"])
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("given") - 1), "dropped"), lambda at: F.get("given", at))
    return texts.join(dropped, same, "left").select(
        "id", F.array_join(F.coalesce(kept, "given"), "\n").alias("text"), F.size("given").cast("long").alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"), "rest")
