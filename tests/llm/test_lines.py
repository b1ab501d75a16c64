"""Shared lines against a plain version of their rule."""

from collections import defaultdict

import pytest

from tapline.llm import lines
from tests.llm.helpers import frame, odd_documents, order

# Made-up lines with odd spaces, other scripts' capitals and empty ones.
SHARED = ["Menu | Home", " menu | home\t", "ÉCOLE", "école", "", "  ", "x", "X\r", " x", "İ line", "All rights reserved"]


def documents():
    rows = [(1000 + i, "\n".join(SHARED[(i + k) % len(SHARED)] for k in range(i % 7)) + f"\nown line {i}") for i in range(60)]
    rows += [(2000 + i, "Menu | Home") for i in range(3)] + [(2000, "Menu | Home"), (None, "x\ny"), (None, "x\n"), (3000, "\n\n"), (3001, "x\n" * 5000)]
    return rows + odd_documents()


@pytest.mark.parametrize(("least_docs", "hot_keys"), [(10, lines.HOT_KEYS), (10, 2), (3, 1)])
def test_shared_lines(spark, monkeypatch, least_docs, hot_keys):
    """With fewer hot keys the other lines take the shuffle join."""
    monkeypatch.setattr(lines, "HOT_KEYS", hot_keys)
    rows, holders = documents(), defaultdict(set)
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(lines.SPACES))
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = []
    for i, text in rows:
        given = (text or "").split("\n")
        kept = [line for line in given if not key(line) or len(holders[key(line)]) < least_docs]
        expected.append((i, "\n".join(kept), len(given), len(given) - len(kept)))
    found = lines.remove_shared_lines(frame(spark, rows), least_docs=least_docs)
    assert order(tuple(r) for r in found.drop("rest").collect()) == order(expected)
    assert {r.rest.rest for r in found.select("rest").collect()} == {"kept"}


def test_empty_table(spark):
    assert lines.remove_shared_lines(frame(spark, [(1, "a")]).limit(0)).count() == 0
