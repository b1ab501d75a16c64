"""Spelling variants against a comparison of all pairs."""

import re
from collections import Counter

import numpy as np
import pytest

from tapline.llm import spelling
from tapline.llm.spelling import spelling_variants, words_of
from tests.llm.helpers import frame, odd_documents, order


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def plain_variants(counts):
    """(word, form, root, n, n_near, form_n) for the given counts."""
    near_to = {w: sorted((v for v in counts if near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] for w, v in near_to.items() if v and counts[v[0]] >= 2 * counts[w]}
    out = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(near_to[w]), counts[form[w]] if w in form else None))
    return out


def made_up_words(seed):
    """Words over few letters, so that most have neighbours, with very unequal counts; long runs and other letters too."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("abé"), int(rng.integers(1, 9)))) for _ in range(400)]
    words += ["x" * 3000, "x" * 2999, "x" * 2998 + "y", "y" + "x" * 2999, "straße", "strase", "strasse", "ÀÉÎÕÜ", "àéîõü"]
    return {w: int(rng.integers(1, 4) ** rng.integers(1, 6)) for w in words}


@pytest.mark.parametrize(("seed", "least_length", "least_count"), [(1, 5, 3), (2, 1, 1)])
def test_variants(spark, seed, least_length, least_count):
    counts = made_up_words(seed)
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 9
    found = spelling_variants(spark.createDataFrame(rows, "word string").repartition(3), least_length, least_count)
    assert order(map(tuple, found.collect())) == order(plain_variants({w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}))


def test_word_tables_are_not_broadcast(spark, monkeypatch):
    """Their files are small, but their rows would fill the driver's memory."""
    plans = []

    def planned(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, label)

    stored = spelling.stored
    monkeypatch.setattr(spelling, "stored", planned)
    monkeypatch.setattr(spelling, "FEW_STATES", 0)
    found = spelling_variants(spark.createDataFrame([(w,) for w in ("house", "horse", "mouse", "moose", "hose", "houses") for _ in range(3)], "word string"))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in p for p in plans) >= 6
    assert not [p for p in plans if "Broadcast" in p]


def test_words_of_texts(spark):
    rows = odd_documents() + [(1, "Don't STOP ÀB×c x_y2z")]
    expected = Counter((i, "".join(c.lower() if c.isascii() else c for c in w)) for i, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) > 1)
    assert Counter((r.id, r.word) for r in words_of(frame(spark, rows), least_length=2).collect()) == expected


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
