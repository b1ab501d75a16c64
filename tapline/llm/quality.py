"""Quality classifier: a linear support vector machine on naive Bayes features.

Features are indicators of n-grams: single words, and runs of one to three word
shapes ("Xx", "x,", "X!"; a repeat of the word before is a shape of its own).
Each indicator is scaled by the log ratio of its frequency in good and in bad
documents. A hinge-loss model is then fitted by dual coordinate descent, one
document at a time, and its margin is turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.words import Words, mix, slices, span_hash, span_sums, windows, words

FEATURE_BITS = 20
_CLASSES = np.arange(1, 257, dtype=np.uint64)
for _first, _last in ((65, 90), (97, 122), (48, 57)):  # A-Z, a-z, 0-9
    _CLASSES[_first: _last + 1] = _first
_CLASSES[128:] = 97
_SAME_WORD = np.uint64(1)


def _shapes(data: np.ndarray, found: Words) -> Words:
    """The words' shapes: character classes with runs of one class squeezed."""
    codes = _CLASSES[data]
    kept = np.ones(len(codes), bool)
    kept[1:] = codes[1:] != codes[:-1]
    kept[found.start] = True
    at = np.concatenate([[0], np.cumsum(kept)])
    shape = span_hash(span_sums(mix(codes[kept])), at[found.start], at[found.end])
    same = np.zeros(len(shape), bool)
    same[1:] = found.hashes[1:] == found.hashes[:-1]
    same[found.first[:-1][found.first[:-1] < len(shape)]] = False
    return Words(np.where(same, _SAME_WORD, shape), found.first, found.start, found.end)


def features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(rows, row, feature) for slices of a text column: each feature of a row once."""
    for part in slices(column):
        found = words(part, lower=True)
        shapes, row = _shapes(part.data, words(part)), found.row
        grams = [(row, found.hashes)]
        for size in (1, 2, 3):
            start, key = windows(shapes, size)
            grams.append((row[start], mix(key + np.uint64(size))))
        every = np.concatenate([(r.astype(np.uint64) << np.uint64(FEATURE_BITS)) | (k >> np.uint64(64 - FEATURE_BITS)) for r, k in grams])
        every = np.unique(every)
        yield part.rows, (every >> np.uint64(FEATURE_BITS)).astype(np.int64), (every & np.uint64(2**FEATURE_BITS - 1)).astype(np.int64)


@dataclass
class QualityModel:
    """Weight of each feature, bias, and the line from margin to log odds."""

    ratio: np.ndarray
    weight: np.ndarray
    slope: float
    shift: float

    def margins(self, column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for rows, row, feature in features(column):
            length = np.sqrt(np.bincount(row, self.ratio[feature].astype(np.float64) ** 2, rows))
            out.append(np.bincount(row, self.weight[feature], rows) / np.maximum(length, 1e-9))
        return np.concatenate(out)

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(column) + self.shift, -30, 30)))


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray, size: int,
                            cost: np.ndarray, epochs: int = 12) -> np.ndarray:
    """Weights that minimise |w|^2 / 2 + sum of cost * hinge loss; rows are sparse."""
    weight, alpha = np.zeros(size), np.zeros(len(rows))
    norm = np.array([float(v @ v) for v in values])
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(np.flatnonzero(norm)).tolist():
            slope = sign[i] * (weight[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slope / norm[i], 0.0), cost[i])
            if new != alpha[i]:
                weight[rows[i]] += (new - alpha[i]) * sign[i] * values[i]
                alpha[i] = new
    return weight


def _calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, with smoothed targets."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x, coef = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ coef, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        coef = coef + np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * coef)
    return float(coef[0]), float(coef[1])


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", most_rows: int = 8_000) -> QualityModel:
    """Fit on at most ``most_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds 0 or 1 per id; NULLs are left out and the lowest label
    counts where an id has several. Four fifths of the rows fit the weights and
    the others the probabilities. Without rows of both labels, every score is
    the share of label 1, or 0.5 without any row.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("id"))
    known = known.agg(F.min(label_col).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(most_rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.astype(np.int32).tobytes() for n, row, feature in features(batch.column(2))
                     for x in np.split(feature, np.searchsorted(row, np.arange(1, n)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["id", "label", "features"])

    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("string").alias("text"))
    chosen = texts.join(F.broadcast(known), "id").select("id", "label", "text")  # known has most_rows rows at most
    sample = chosen.mapInArrow(extract, "id long, label int, features binary").dropDuplicates(["id"]).toPandas().sort_values("id")
    return _fit([np.frombuffer(x, np.int32) for x in sample["features"]], sample["label"].to_numpy() == 1)


def _fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    size = 2**FEATURE_BITS
    if good.all() or not good.any():
        share = min(max(good.mean() if len(good) else 0.5, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(size, np.float32), np.zeros(size, np.float32), 0.0, float(np.log(share / (1 - share))))
    held = np.arange(len(rows)) % 5 == 4 if min(good.sum(), (~good).sum()) >= 20 else np.zeros(len(rows), bool)
    fit = np.flatnonzero(~held)
    count = [1 + np.bincount(np.concatenate([rows[i] for i in fit if good[i] == side]), minlength=size) for side in (True, False)]
    ratio = np.log(count[0] / count[0].sum()) - np.log(count[1] / count[1].sum())
    values = [ratio[r] / max(np.linalg.norm(ratio[r]), 1e-9) for r in rows]
    balance = np.where(good, len(good) / (2 * good.sum()), len(good) / (2 * (~good).sum()))
    weight = dual_coordinate_descent([rows[i] for i in fit], [values[i] for i in fit], np.where(good, 1.0, -1.0)[fit], size, balance[fit])
    check = np.flatnonzero(held) if held.any() else fit
    slope, shift = _calibrate(np.array([weight[rows[i]] @ values[i] for i in check]), good[check])
    return QualityModel(ratio.astype(np.float32), (weight * ratio).astype(np.float32), slope, shift)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` in a struct ``rest``, and ``score``: the probability of label 1.

    NULL and empty texts have no features and get the score of a margin of 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1)), pa.float64())], ["rest", "score"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("rest"), docs[text_col].cast("string").alias("text"))
    schema = rows.drop("text").schema.add("score", "double")
    return rows.mapInArrow(score, schema)
