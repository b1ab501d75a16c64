"""Duplicate removal and similarity links against brute force."""

import hashlib

import pytest

from tapline.llm.jaccard import near_duplicate_groups
from tapline.llm.runindex import remove_repeated_strings
from tapline.llm.substrings import COVERS, cover_for, remove_repeated_passages
from tests.llm.helpers import frame, odd_documents, order, words

LAST = 2**63


def rank(doc_id):
    return LAST if doc_id is None else doc_id


@pytest.mark.parametrize("period", COVERS)
def test_cover_holds_an_aligned_shift_for_every_pair(period):
    cover = set(COVERS[period])
    assert all(any((i + d) % period in cover and (j + d) % period in cover for d in range(period)) for i in range(period) for j in range(period))


@pytest.mark.parametrize("window", [2, 5, 20, 50])
def test_repeated_passages(spark, window):
    assert sum(cover_for(window)) == window + 1
    rows, first = odd_documents(window), {}
    for i, text in rows:
        w = words(text)
        for k in range(len(w) - window + 1):
            key = tuple(w[k: k + window])
            first[key] = min(first.get(key, LAST), rank(i))
    expected = []
    for i, text in rows:
        w, seen = words(text), set()
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            key = tuple(w[k: k + window])
            if key in seen or first[key] < rank(i):
                gone[k: k + window] = [True] * window
            seen.add(key)
        expected.append((i, " ".join(x for x, g in zip(w, gone) if not g), len(w), sum(gone)))
    found = remove_repeated_passages(frame(spark, rows), window=window)
    assert order(tuple(r) for r in found.drop("rest").collect()) == order(expected)
    assert {r.rest.rest for r in found.select("rest").collect()} == {"kept"}


def test_unchanged_texts_keep_their_layout(spark):
    rows = [(1, "a  b\n c"), (2, "p q r s t u"), (3, "x p q r s t y")]
    found = remove_repeated_passages(frame(spark, rows), window=5, keep_layout=True).collect()
    assert {r.id: r.text for r in found} == {1: "a  b\n c", 2: "p q r s t u", 3: "x\ny"}


def test_repeated_strings(spark):
    rows, first, expected = odd_documents(5), {}, []
    raw = [(i, (text or "").encode()) for i, text in rows]
    for i, text in raw:
        for k in range(len(text) - 49):
            first[text[k: k + 50]] = min(first.get(text[k: k + 50], LAST), rank(i))
    for i, text in raw:
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first[text[k: k + 50]] < rank(i):
                gone[k: k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((i, kept, len(text), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest()))
    found = remove_repeated_strings(frame(spark, rows))
    assert order((r[0], bytes(r[1]), *r[2:]) for r in found.collect()) == order(expected)


@pytest.mark.parametrize(("size", "percent", "region_sets"), [(4, 85, 6000), (5, 80, 6000), (2, 60, 7)])
def test_near_duplicates(spark, size, percent, region_sets):
    """The last case deals every region into small parts."""
    rows = odd_documents(size, copies=60)
    sets = []
    for _, text in rows:
        w = words("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(w[k: k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min(rank(rows[k][0]) for k in range(len(rows)) if group[k] == g) for g in set(group)}
    expected = [(i, len(s), None if least[g] == LAST else least[g]) for (i, _), s, g in zip(rows, sets, group)]
    found = near_duplicate_groups(frame(spark, rows), size=size, percent=percent, region_sets=region_sets)
    assert order(tuple(r) for r in found.collect()) == order(expected)


@pytest.mark.parametrize("length", [512, 1024, 4096])
def test_long_words_of_one_pattern_stay_apart(spark, length):
    """Made-up words: abbabaab... and the same with a and b exchanged, for which sums of powers are equal."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(length))
    other = word.translate(str.maketrans("ab", "ba"))
    found = near_duplicate_groups(frame(spark, [(1, word), (2, other), (3, word.upper()), (4, f"{other} one two three")]))
    assert order(tuple(r) for r in found.collect()) == [(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 1, 4)]


@pytest.mark.parametrize("work", [remove_repeated_passages, remove_repeated_strings, near_duplicate_groups])
def test_empty_table(spark, work):
    assert work(frame(spark, [(1, "a")]).limit(0)).count() == 0
