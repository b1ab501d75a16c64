"""Token pieces, packing and length totals against the tokenizer itself."""

import os

import numpy as np
import pytest

from tapline.llm import packing
from tapline.llm.lengths import length_histogram, totals_by_limit
from tapline.llm.packing import best_fit_decreasing, least_bins, pack, token_pieces
from tests.llm.helpers import frame, odd_documents, order

tokenizers = pytest.importorskip("tokenizers")
# Made-up texts with contractions, a special token's name, combining marks and odd spaces.
TRICKY = [(900, "don't  STOP, x's!!! <|endoftext|> á ́b c İ ΑΣ"), (901, "!!!"), (902, "é, ½ #tag***")]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoded(vocabulary):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary)
    rows = odd_documents() + TRICKY
    return rows, [tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows]


def test_pieces_hold_the_tokenizers_ids(spark, vocabulary, encoded):
    rows, ids = encoded
    expected = [(i, k // 512, k, len((x + [0])[k: k + 512]), np.array((x + [0])[k: k + 512], "<u4").tobytes())
                for (i, _), x in zip(rows, ids) for k in range(0, len(x) + 1, 512)]
    found = token_pieces(frame(spark, rows), vocabulary, capacity=512)
    assert order((*r[:4], bytes(r[4])) for r in found.collect()) == order(expected)


def test_length_totals(spark, vocabulary, encoded):
    rows, ids = encoded
    length = np.array([len(x) for x in ids])
    found = totals_by_limit(length_histogram(frame(spark, rows), vocabulary)).collect()
    assert sorted(r.n_tokens for r in found) == sorted(set(length.tolist()))
    for r in found:
        fits = length <= r.n_tokens
        assert (r.n_docs, r.docs_up_to, r.docs_over) == ((length == r.n_tokens).sum(), fits.sum(), (~fits).sum())
        assert (r.tokens_up_to, r.truncated_tokens) == (length[fits].sum(), np.minimum(length, r.n_tokens).sum())


@pytest.mark.parametrize("group_rows", [50, 10_000])
def test_packing_is_gapless_and_close_to_the_bound(spark, group_rows):
    sizes = np.random.default_rng(1).integers(1, 101, 1500)
    pieces = spark.createDataFrame([(i, int(s), 3, "x") for i, s in enumerate(sizes)], "id long, length long, offset long, group string")
    sequences = {}
    for r in pack(pieces, capacity=100, group_rows=group_rows).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(map(len, sequences.values())) == len(sizes)
    for found in map(sorted, sequences.values()):
        assert [a for a, _ in found] == np.cumsum([0, *(b for _, b in found)]).tolist()[:-1]
        assert sum(b for _, b in found) <= 100
    assert len(sequences) <= 1.02 * least_bins(sizes, 100) + 1


@pytest.mark.parametrize("bound", [least_bins, lambda sizes, capacity: 0.0])
def test_packing_ends_when_sequences_stay_partly_empty(spark, monkeypatch, bound):
    monkeypatch.setattr(packing, "least_bins", bound)
    pieces = spark.createDataFrame([(i, 35) for i in range(200)], "id long, length long")
    found = pack(pieces, capacity=100, group_rows=50).groupBy("sequence_id").count().collect()
    assert sum(r["count"] for r in found) == 200 and max(r["count"] for r in found) == 2
    assert len(found) <= 110


def test_bound_is_exact_for_equal_items():
    assert [round(least_bins(np.full(60, size), 100), 6) for size in (51, 50, 35, 26, 20)] == [60, 30, 30, 20, 12]


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(2)
    for _ in range(200):
        sizes = rng.integers(1, 21, int(rng.integers(1, 30)))
        assert least_bins(sizes, 20) <= best_fit_decreasing(sizes, 20)[0].max() + 1 + 1e-9


def test_empty_table(spark, vocabulary):
    none = frame(spark, [(1, "a")]).limit(0)
    assert totals_by_limit(length_histogram(none, vocabulary)).count() == 0
    assert pack(token_pieces(none, vocabulary)).count() == 0
