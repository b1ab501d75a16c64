"""Made-up documents with odd rows, and plain versions of the word rules."""

import re

import numpy as np

VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ru", "té", "SO") for b in ("n", "ra", "b,", "x.", "ß")]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def odd_documents(seed=0, copies=40):
    """(id, text) rows: copies with small changes, shared passages, repeats, NULLs, empty and very long texts."""
    rng = np.random.default_rng(seed)
    text = lambda n: " ".join(rng.choice(VOCABULARY, n))
    base, shared = text(90), text(30)
    rows = []
    for i in range(copies):
        changed = base.split()
        for _ in range(int(rng.integers(0, 5))):
            changed[int(rng.integers(0, 90))] = "changed"
        rows.append((i, " ".join(changed)))
        rows.append((100 + i, f"{text(int(rng.integers(0, 60)))}\n{shared}  {text(5)}"))
    rows += [(300, None), (301, ""), (302, " \t\n"), (303, "one"), (304, "One"), (305, "two words"), (306, "ab " * 3000), (307, shared + " " + shared)]
    rows += [(308, text(20_000)), (309, "x" * 5000), (300, base), (300, base), (None, base), (None, None)]
    return rows


def frame(spark, rows, schema="doc_id long, text string"):
    """The rows with extra columns whose names the operators use themselves."""
    wide = [(*r, "kept", 7) for r in rows]
    return spark.createDataFrame(wide, f"{schema}, rest string, id int").repartition(3)


def order(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))
