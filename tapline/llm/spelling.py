"""Grouping words with their spelling variants.

Two words are near if one edited code point turns one into the other. They are
found by walking words down tries. A state is a word, the position reached in
it, a trie node and whether the edit is spent; each level joins the states with
the table of edges. States that reach the end of a known word with one edit have
found a neighbour.

Three choices keep the frontier small. One edit leaves the first or the second
half of a word as it is, so walks start in the middle, once from each end, and no
state waits at the root. Words only share a trie with words of their own length
and one more. Edges run from one branching to the next, so a walk takes as many
levels as there are branchings, however long the words are.

Tables of words are joined by sorting. Spark judges a table by the size of its
compressed file, and one of 8 MB can hold millions of prefixes, too many to pass
through the driver for a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.lines import lower_ascii
from tapline.llm.store import stored
from tapline.llm.words import expand, mix, span_hash, span_sums

LETTERS = "[A-Za-z\\u00C0-\\u00FF]"
#: So few states may be broadcast to the edges, which then need no shuffle.
FEW_STATES = 50_000
_PREFIXES = "key long, path int, at int, node long, next int"


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = 1) -> DataFrame:
    """(id, word): every run of Latin letters with ``least_length`` code points or more, A to Z in lower case.

    One row per occurrence. NULL and empty texts have no words.
    """
    runs = F.regexp_extract_all(docs[text_col].cast("string"), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    return docs.select(docs[id_col].cast("long").alias("id"), F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def _prefixes(known: DataFrame) -> DataFrame:
    """The nodes on the second half of each word's way down its tries, with the code point that follows (0: none).

    ``path`` is 0 or 1 for the trie of the word's own length, read forwards or
    backwards, and 2 or 3 for that of words one shorter.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
            length = np.array([len(t) for t in texts], np.int64)
            first, sums, after = np.cumsum(length) - length, span_sums(mix(codes.astype(np.uint64) + np.uint64(1))), np.append(codes, 0)
            for path in range(4):
                trie = length - path // 2
                count = trie - trie // 2 + 1
                word, at = np.repeat(np.arange(len(texts)), count), expand(trie // 2, count)
                start = first[word] + (length[word] - at if path % 2 else 0)
                node = mix(span_hash(sums, start, start + at) + (2 * trie[word] + path % 2).astype(np.uint64))
                following = np.where(at == length[word], 0, after[start - 1 if path % 2 else start + at])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(word)), pa.array(np.full(len(word), path), pa.int32()), pa.array(at, pa.int32()),
                     pa.array(node.view(np.int64)), pa.array(following, pa.int32())], ["key", "path", "at", "node", "next"])

    return known.select("key", "word").mapInArrow(walk, _PREFIXES)


def _advance(met: DataFrame, position: Column, label: Column) -> DataFrame:
    """States whose word goes on like the edge's ``label`` from ``position`` on; at the end of a known word they carry it as ``near``."""
    end = position + F.length(label)
    goes_on = F.substring("text", position + 1, F.length(label)) == label
    whole = F.col("child").isNotNull() | (end == F.length("text"))
    return met.where(goes_on & whole).select("word", "n", "text", end.alias("position"), F.col("child").alias("node"), "near")


def near_words(known: DataFrame) -> DataFrame:
    """(word, near): structs of ``word`` and ``n`` for all pairs that differ by one code point, in both orders."""
    known = known.select("word", "n", F.xxhash64("word").alias("key"))
    prefixes = _prefixes(known)
    branchings = prefixes.groupBy("node").agg(F.min("next").alias("least"), F.max("next").alias("most")).where("least < most").select("node")
    steps = prefixes.join(branchings.hint("merge"), "node").groupBy("key", "path").agg(F.sort_array(F.collect_list(F.struct("at", "node", "next"))).alias("steps"))
    walks = stored(steps.join(known.hint("merge"), "key").select(
        "word", "n", "path", "steps", F.when(F.col("path") % 2 == 1, F.reverse("word")).otherwise(F.col("word")).alias("text")), "walks")

    passed = walks.select("*", F.posexplode("steps").alias("i", "step")).withColumn("after", F.get("steps", F.col("i") + 1))
    label = F.substring("text", F.col("step.at") + 1, F.coalesce("after.at", F.length("text")) - F.col("step.at"))
    edges = stored(passed.select(
        "step.node", "step.next", label.alias("label"), F.col("after.node").alias("child"),
        F.when(F.col("after").isNull(), F.struct("word", "n")).alias("near")).dropDuplicates(["node", "next"]), "edges")

    # Another letter in the word's place, met from the side of the smaller one, or one more letter.
    start = passed.where("path < 2").select("word", "n", "text", "step.*").withColumnRenamed("next", "own")
    met = start.join(edges.hint("merge"), "node").where("next > 0 and next != own")
    other = F.when((F.col("own") > 0) & (F.col("own") < F.col("next")), F.col("at") + 1)
    met = met.withColumn("position", F.explode(F.array_compact(F.array(other, "at"))))
    found, states = [], stored(_advance(met, F.col("position"), F.substring("label", F.lit(2), F.length("label"))), "states")
    while True:
        found.append(states.where("node is null").select(F.struct("word", "n").alias("word"), "near"))
        states = states.where("node is not null").drop("near")
        waiting = states.count()
        if not waiting:
            break
        following = states.withColumn("next", F.ascii(F.substring("text", F.col("position") + 1, F.lit(1))))
        following = following.join(edges if waiting <= FEW_STATES else edges.hint("merge"), ["node", "next"])
        states = stored(_advance(following, F.col("position"), F.col("label")), "states")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    pairs = pairs.where(F.levenshtein("word.word", "near.word", 1) == 1)  # nodes are 64-bit hashes
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): follow forms to the last one, twice as far in each round."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(reached.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        reached = step.drop("moved")
        if step.where("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, least_ratio: int = 2) -> DataFrame:
    """Name the usual spelling of every word in ``words``, a table with one row per occurrence in its column ``word``.

    Words of at least ``least_length`` code points that occur ``least_count``
    times take part. The ``form`` of a word is its most frequent near word (the
    first in code-point order among equals) if that is ``least_ratio`` times as
    frequent as the word itself.

    One row per word: ``word``, ``form`` or NULL, ``root`` (the last form reached
    by following forms, or the word), ``n`` occurrences, ``n_near`` near words and
    the form's occurrences ``form_n`` or NULL. NULL words are left out.
    """
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    known = stored(counted.where(F.col("n") >= least_count), "words")
    best = near_words(known).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near.n"), F.col("near.word"))).alias("best"))
    best = best.select("word.word", "n_near", F.col("best.word").alias("form"), (-F.col("best.col1")).alias("form_n"))
    listed = known.join(best.hint("merge"), "word", "left")
    usual = F.col("form_n") >= least_ratio * F.col("n")
    listed = stored(listed.select("word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                  F.when(usual, F.col("form_n")).alias("form_n")), "forms")
    roots = _roots(listed.where("form is not null"))
    return listed.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
