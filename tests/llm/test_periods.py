"""Repeating stretches against a plain search over all periods."""

import numpy as np
import pytest

from tapline.llm.periods import collapse_runs, find_runs
from tests.llm.helpers import frame, odd_documents, order, words


def plain_runs(w, least_words, least_repeats):
    """Every maximal stretch of every period, kept if no smaller period covers it."""
    found = {}
    for q in range(1, len(w) // least_repeats + 1):
        k = q
        while k < len(w):
            first = k
            while k < len(w) and w[k] == w[k - q]:
                k += 1
            if k - first + q >= max(least_words, least_repeats * q):
                found.setdefault((first - q, k - first + q), q)
            k += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def repetitive(seed):
    """Made-up texts of few different words, with planted repeats inside repeats."""
    rng = np.random.default_rng(seed)
    rows = [(i, " ".join(rng.choice(list("ab"), int(rng.integers(0, 40))))) for i in range(60)]
    for i in range(60, 120):
        unit = list(rng.choice(list("abcd"), int(rng.integers(1, 30)))) * int(rng.integers(2, 9))
        rows.append((i, " ".join([*rng.choice(list("abcd"), 5), *unit, *unit[:3], "x"] * int(rng.integers(1, 6)))))
    return rows


@pytest.mark.parametrize(("least_words", "least_repeats"), [(6, 4), (3, 3), (9, 3)])
def test_runs_and_what_is_left(spark, least_words, least_repeats):
    rows = repetitive(least_words) + [r for r in odd_documents() if len(r[1] or "") < 20_000] + [(500, "a\tA a a  a\na a a"), (501, "é é é é é é")]
    expected = []
    for i, text in rows:
        w = words(text)
        runs = plain_runs(w, least_words, least_repeats)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        expected.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), str(runs)))
    found = collapse_runs(frame(spark, rows), least_words=least_words, least_repeats=least_repeats)
    assert order((r.id, r.text, r.n_words, str([tuple(x) for x in r.runs])) for r in found.collect()) == order(expected)
    assert {r.rest.rest for r in found.select("rest").collect()} == {"kept"}


def test_long_repetitive_text(spark):
    rows = [(1, "x " * 300_000), (2, ("p q r " * 100_000) + "p q s")]
    found = {r.id: r for r in collapse_runs(frame(spark, rows)).collect()}
    assert [tuple(x) for x in found[1].runs] == [(0, 300_000, 1)] and found[1].text == "x"
    assert [tuple(x) for x in found[2].runs] == [(0, 300_002, 3)] and found[2].text == "p q r s"


def test_two_repeats_are_refused():
    with pytest.raises(ValueError):
        find_runs(None, least_repeats=2)


def test_empty_table(spark):
    assert collapse_runs(frame(spark, [(1, "a")]).limit(0)).count() == 0
