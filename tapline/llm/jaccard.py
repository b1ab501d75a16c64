"""Exact similarity join of documents by the Jaccard index of their word n-grams.

The Jaccard distance is a metric. Documents are gathered around pivots, and the
triangle inequality tells which of them can be close to one another:

1. Each document's n-grams are counted over the whole corpus. A document of
   which too few n-grams occur elsewhere has no partner. Equal sets become one.
2. Two linked sets share one of their rarest n-grams. The first holder of such an
   n-gram is a pivot; its region gets every set that shares one with it.
3. A region is cut into the Voronoi cells of a few of its members, and each cell
   also gets the sets within twice the distance limit of its border. Cells are
   cut again until they are small. There a set is compared only with those whose
   distances to the pivots differ by no more than the limit.
4. Links of all regions are joined into components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm import blocks
from tapline.llm.store import stored
from tapline.llm.words import Words, expand, mix, slices, windows, words

#: Sets that one task joins at a time. A larger region is dealt into parts, and every two parts meet.
REGION_SETS = 6_000
CELL_SETS = 200
CELL_PIVOTS = 4
_SETS = "id long, n_shingles long, signature binary, shingles binary, rare array<long>"


def shingle_sets(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each distinct n-gram of a row; a row with fewer words is one n-gram."""
    start, key = windows(found, size)
    row, count = found.row[start], np.diff(found.first)
    short = np.flatnonzero((count > 0) & (count < size))
    for words_in in np.unique(count[short]):
        some = short[count[short] == words_in]
        at, whole = windows(found, int(words_in))
        row = np.concatenate([row, some])
        key = np.concatenate([key, mix(whole[np.searchsorted(at, found.first[some])])])
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    return row[new], key[new]


def _shingled(texts: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    found = [(part.first_row + row, key) for part in slices(texts["text"]) for row, key in [shingle_sets(words(part, lower=True), size)]]
    return np.concatenate([r for r, _ in found]), np.concatenate([k for _, k in found])


def _candidate_sets(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Every document with its set size; sets that may have a partner also with their n-grams.

    Only the first of equal sets in a block carries them.
    """
    slots, dealt = blocks.slot_count(docs.sparkSession), blocks.deal(docs, id_col, text_col)

    def send(block: int, texts: pa.Table) -> pa.Table:
        key, count = np.unique(_shingled(texts, size)[1], return_counts=True)
        return blocks.pack(block, key, count.astype(np.uint32), slots)

    def choose(block: int, texts: pa.Table, answers: pa.Table) -> pa.Table:
        replies, (row, key) = blocks.Replies(answers, slots), _shingled(texts, size)
        distinct, which, own = np.unique(key, return_inverse=True, return_counts=True)
        total = replies.number(distinct, own)[which]
        n = np.bincount(row, minlength=texts.num_rows)
        repeated = np.bincount(row[total > 1], minlength=texts.num_rows)
        first = np.concatenate([[0], np.cumsum(n)])
        order = np.lexsort((key, total, row))
        signature, shingles, rare, seen = [None] * len(n), [None] * len(n), [None] * len(n), set()
        for r in np.flatnonzero((100 * repeated >= percent * n) & (n > 0)).tolist():
            held = key[first[r]: first[r + 1]]
            signature[r] = np.array([mix(held).sum(), mix(held ^ np.uint64(n[r])).sum()], np.uint64).tobytes()
            if signature[r] not in seen:
                seen.add(signature[r])
                prefix = order[first[r]: first[r] + n[r] - -(-percent * n[r] // 100) + 1]
                shingles[r], rare[r] = held.tobytes(), key[prefix][total[prefix] > 1].view(np.int64)
        return pa.table({"id": texts["id"], "n_shingles": pa.array(n, pa.int64()), "signature": pa.array(signature, pa.binary()),
                         "shingles": pa.array(shingles, pa.binary()), "rare": pa.array(rare, pa.list_(pa.int64()))})

    answers = blocks.exchange(blocks.by_block(dealt, send, blocks.KEYS_SCHEMA), totals=True)
    return blocks.with_replies(dealt, answers, choose, _SETS)


class _Region:
    """Sets of one region; ``link`` finds which of them are connected."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.size = np.array([len(s) for s in sets])
        distinct, self.token = np.unique(np.concatenate(sets), return_inverse=True)
        self.first, self.percent = np.concatenate([[0], np.cumsum(self.size)]), percent
        self.limit = 1 - percent / 100 + 1e-9
        self.marked = np.zeros(len(distinct), bool)
        self.root = np.arange(len(sets))

    def near(self, pivot: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances of the others from the pivot, and which are linked with it."""
        own = self.token[self.first[pivot]: self.first[pivot + 1]]
        self.marked[own] = True
        hit = self.marked[self.token[expand(self.first[others], self.size[others])]]
        self.marked[own] = False
        both = np.add.reduceat(hit.astype(np.int64), np.cumsum(self.size[others]) - self.size[others])
        either = self.size[others] + len(own) - both
        return 1 - both / either, 100 * both >= self.percent * either

    def join(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Link the pivot with what is near it; the distances."""
        distance, linked = self.near(pivot, others)
        joined = np.unique(self.root[np.append(others[linked], pivot)])
        if len(joined) > 1:
            self.root[np.isin(self.root, joined)] = joined[0]
        return distance

    def link(self, members: np.ndarray) -> None:
        pivots = members[np.linspace(0, len(members) - 1, min(len(members), CELL_PIVOTS)).astype(int)]
        distance = np.stack([self.join(p, members) for p in pivots])
        if len(members) > CELL_SETS:
            cells = distance <= distance.min(axis=0) + 2 * self.limit
            if cells.sum(axis=1).max() < 0.7 * len(members):
                for cell in cells:
                    self.link(members[cell])
                return
        for k in range(len(members) - 1):  # what is linked already needs no comparison
            later = np.flatnonzero(self.root[members[k + 1:]] != self.root[members[k]]) + k + 1
            if len(later):
                later = later[(np.abs(distance[:, later] - distance[:, [k]]) <= self.limit).all(axis=0)]
            if len(later):
                self.join(members[k], members[later])


def _links(sets: DataFrame, percent: int, region_sets: int) -> DataFrame:
    """(node, other): enough links between signatures to connect what belongs together."""
    held = sets.select("signature", F.explode("rare").alias("gram"))
    pivots = held.groupBy("gram").agg(F.min("signature").alias("pivot"), F.max("signature").alias("last")).where("pivot < last")
    regions = stored(held.join(pivots, "gram").select("pivot", "signature").distinct(), "regions")
    parts = regions.groupBy("pivot").count().select("pivot", F.ceil(F.col("count") / region_sets).cast("int").alias("parts"))
    dealt = regions.join(parts, "pivot").withColumn("part", F.pmod(F.xxhash64("signature"), F.col("parts")).cast("int"))
    # Part p meets every part: pair (p, q) holds both, so parts = 1 is the whole region once.
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "pivot", "signature", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def join_region(table: pa.Table) -> pa.Table:
        names = table["signature"].to_pylist()
        region = _Region([np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()], percent)
        region.link(np.arange(len(names)))
        moved = np.flatnonzero(region.root != np.arange(len(names))).tolist()
        return pa.table({"node": pa.array([names[i] for i in moved], pa.binary()),
                         "other": pa.array([names[region.root[i]] for i in moved], pa.binary())})

    return (paired.join(sets.select("signature", "shingles"), "signature").groupBy("pivot", "low", "high")
            .applyInArrow(join_region, "node binary, other binary"))


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node can reach.

    Each round takes over the smallest root among the neighbours and then that
    root's own root, so long chains shrink quickly.
    """
    both = stored(links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct(), "links")
    roots = stored(both.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("root")), "roots")
    while True:
        seen = both.join(roots.select(F.col("node").alias("other"), "root"), "other").groupBy("node").agg(F.min("root").alias("near"))
        nearer = roots.join(seen, "node").select("node", "root", F.least("root", "near").alias("near"))
        jumped = nearer.join(roots.select(F.col("node").alias("near"), F.col("root").alias("far")), "near")
        after = stored(jumped.select("node", F.least("near", "far").alias("root"), (F.least("near", "far") < F.col("root")).alias("moved")), "roots")
        roots = after.drop("moved")
        if after.where("moved").isEmpty():
            return roots


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80,
                          region_sets: int = REGION_SETS) -> DataFrame:
    """Link documents whose sets of ``size``-word n-grams have a Jaccard index of ``percent`` / 100 or more.

    One row per input row: ``id``, ``n_shingles`` (set size) and
    ``component_id``, the smallest id that links lead to, its own included.
    Words are split at ASCII white space and A-Z are lower-cased. A text with
    fewer words is one n-gram. NULL texts and texts without words have no set
    and no links. A NULL id ranks behind all others.
    """
    found = stored(_candidate_sets(docs, id_col, text_col, size, percent), "sets")
    able = found.where("signature is not null")
    sets = stored(able.groupBy("signature").agg(
        F.min("id").alias("least_id"), F.first("shingles", ignorenulls=True).alias("shingles"), F.first("rare", ignorenulls=True).alias("rare")), "sets")
    groups = components(_links(sets, percent, region_sets))
    named = sets.select("signature", "least_id").join(groups.withColumnRenamed("node", "signature"), "signature", "left")
    named = named.select("signature", "least_id", F.coalesce("root", "signature").alias("root"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = stored(named.join(least, "root").select("signature", "component_id"), "classes")
    alone = found.where("signature is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return alone.unionByName(able.join(classes, "signature").select("id", "n_shingles", "component_id"))
