"""Leak search, quotations, page text, quality scores and fingerprints on made-up rows."""

import itertools
import re
import time
from collections import Counter, defaultdict

import numpy as np

import pyarrow as pa

from tapline.llm import fingerprints, pagetext
from tapline.llm.fingerprints import common_prefix_bytes, fingerprint, likeness
from tapline.llm.pagetext import extract_main_text, main_text, minimum_cut
from tapline.llm.quality import fit_quality_model, score_quality
from tapline.llm.quotes import link_replies
from tapline.llm.templates import NUMBERS, UNITS, find_leaks
from tests.llm.helpers import frame, odd_documents, order

# A made-up test question, and the same one with other names and numbers.
ITEM = "At noon our friend Anna buys 12 apples for 3 dollars each. Then Anna gives 5 apples to Ben, who pays 2 dollars for them."
OTHER = ITEM.replace("Anna", "Carla").replace("12", "40").replace("Ben", "Otto")
MIXED = ITEM.replace("friend Anna", "friend Carla").replace("Then Anna", "Then Dora").replace("12", "40")


def test_leaks_with_other_numbers_and_names(spark):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "short"), (None, ITEM)], "item_id long, text string")
    rows = [(10, "Some text before.\n" + ITEM + " And after."), (11, OTHER), (12, "Our friend Anna buys apples."), (13, None), (None, ITEM), (10, ITEM)]
    found = find_leaks(frame(spark, rows + odd_documents()), items).collect()
    assert {(r.id, r.item_id) for r in found} == {(10, 1), (11, 1)}
    strict = find_leaks(frame(spark, [(1, OTHER), (2, MIXED)]), items, least_consistency=0.95).collect()
    assert {r.id for r in strict} == {1}
    assert find_leaks(frame(spark, rows), items.limit(0)).count() == 0


def test_leaks_with_other_names_at_sentence_starts(spark):
    # Made-up word problems.
    twice = "Anna has 12 apples. Anna gives 5 apples to Ben. Ben eats 2 apples. How many apples does Anna have left?"
    once = "Anna has 12 apples in a basket. She gives 5 of them to a friend. How many apples are left?"
    renamed = lambda text: text.replace("Anna", "Carla").replace("Ben", "Otto").replace("12", "30")
    items = spark.createDataFrame([(1, twice), (2, once)], "item_id long, text string")
    rows = [(1, renamed(twice)), (2, "The Carla of old. " + renamed(once)), (3, twice.replace(" ", "\n")), (4, "How many apples does Anna have?")]
    found = {(r.id, r.item_id): r.coverage for r in find_leaks(frame(spark, rows), items).collect()}
    assert found == {(1, 1): 1, (2, 2): 1, (3, 1): 1}


def test_leaks_of_short_items_sums_and_parts_of_long_items(spark):
    # Made-up items; the long one has 100 different words.
    long = [a + b for a in "bcdfghklmn" for b in ("a", "e", "i", "o", "u", "an", "en", "in", "on", "un")]
    items = spark.createDataFrame([(1, "Evaluate 3 + 5 * 2 - 4 + 6 - 1"), (2, "Who wrote Faust?"), (3, " ".join(long)), (4, "?"), (5, "")],
                                  "item_id long, text string")
    rows = [(1, "Now evaluate 3 + 5 * 2 - 4 + 6 - 1 at once."), (2, "Evaluate 7 + 1 * 9 - 2 + 3 - 8"), (3, "He asked: who wrote Faust? Nobody knew."),
            (4, "Who wrote Emma?"), (5, "So " + " ".join(long[30:75]) + " it goes"), (6, " and so on ".join([" ".join(long[k: k + 15]) for k in (0, 40, 80)]))]
    found = find_leaks(frame(spark, rows), items).collect()
    assert {(r.id, r.item_id) for r in found} == {(1, 1), (3, 2), (5, 3)}


def test_replies_are_linked_and_quotations_removed(spark):
    rows = [(1, 0, "Hello all.\nA question?"), (1, 1, "Someone wrote:\n> Hello all.\n> A  QUESTION?\n\nAn answer."),
            (1, 2, "> > A question?\n> An answer.\nThanks."), (1, 3, "> A question?\nMe too."), (1, 4, "> never written\nWhat?"),
            (2, 0, "An answer."), (2, 1, None), (None, 1, "> An answer.\nLost"), (2, None, "> An answer.\nNo order")]
    found = link_replies(spark.createDataFrame(rows, "conv_id long, turn long, text string"))
    assert order((r.group, r.order, r.text, r.parent, r.root, r.reply_level) for r in found.collect()) == order([
        (1, 0, "Hello all.\nA question?", None, 0, 0), (1, 1, "An answer.", 0, 0, 1), (1, 2, "Thanks.", 1, 0, 2), (1, 3, "Me too.", 0, 0, 1),
        (1, 4, "What?", None, 4, 0), (2, 0, "An answer.", None, 0, 0), (2, 1, "", None, 1, 0), (None, 1, "Lost", None, 1, 0),
        (2, None, "No order", None, None, 0)])


def test_repeated_answers_are_told_apart(spark):
    # Made-up chat turns.
    rows = [(1, 0, "Is it done?"), (1, 1, "> Is it done?\nYes."), (1, 2, "And tested?"), (1, 3, "> And tested?\nYes."), (1, 4, "> Yes.\nGood."),
            (1, 5, "They wrote:\n> Someone wrote:\n> > Is it done?\n> Yes.\nSince when?"), (1, 6, "Yes.")]
    rows += [(2, k, "> Same.\nSame." if k else "Same.") for k in range(300)]
    found = link_replies(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    parents = {(r.group, r.order): r.parent for r in found}
    assert [parents[1, k] for k in range(7)] == [None, 0, None, 2, 3, 1, None]
    assert [parents[2, k] for k in range(300)] == [None, *range(299)]


def test_long_reply_chains_reach_their_root(spark):
    rows = [(1, k, f"line {k}" if k == 0 else f"> line {k - 1}\nline {k}") for k in range(40)]
    found = link_replies(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert {(r.order, r.root, r.reply_level) for r in found} == {(k, 0, k) for k in range(40)}


def test_minimum_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(3)
    for _ in range(60):
        costs = [tuple(int(x) for x in rng.integers(0, 9, 2)) for _ in range(6)]
        links = [(a, b, int(rng.integers(1, 6))) for a, b in itertools.combinations(range(6), 2) if rng.random() < 0.5]
        price = lambda kept: (sum(k if keep else d for (d, k), keep in zip(costs, kept)) + sum(c for a, b, c in links if kept[a] != kept[b]))
        assert price(minimum_cut(costs, links)) == min(map(price, itertools.product([False, True], repeat=6)))


def plain_windows(text):
    """(start, key, slot values, slots) of every eight-word window in both readings of a text, and its words."""
    words, strict, loose, opens = [], [], [], True
    for line in (text or "").split("\n"):
        opens = True
        for given in line.split():
            word = re.sub(r"^[^\w$]{0,3}|[^\w$]{0,3}$", "", given)
            after_number = bool(strict) and strict[-1] == 1
            kind = (1 if re.match(r"[\d$]", word) or word.lower() in NUMBERS else 2 if after_number and word.lower() in UNITS else
                    3 if re.match("[A-Z]", word) else word.lower())
            strict.append(word.lower() if kind == 3 and opens else kind)
            loose.append(kind)
            words.append(word.lower())
            opens = given[-1] in ".!?:"
    found = []
    for k in range(len(words) - 7):
        slots = sum(isinstance(x, int) for x in strict[k: k + 8])
        for reading in {tuple(strict[k: k + 8]), tuple(loose[k: k + 8])}:
            found.append((k, reading, [w for w, x in zip(words[k: k + 8], reading) if isinstance(x, int)], slots))
    return found, words


def plain_leaks(docs, items, least_run):
    """Every document against every item, window by window."""
    leaks = set()
    for (doc, text), (item, question) in itertools.product(docs, items):
        (ours, words), (theirs, asked) = plain_windows(text), plain_windows(question)
        usable = [w for w in theirs if w[3] <= 3]
        at = {k: n for n, k in enumerate(sorted({w[0] for w in usable}))}
        places, filled = set(), defaultdict(Counter)
        for (_, a, values, _), (k, b, wanted, _) in itertools.product(ours, usable):
            if a == b:
                places.add(at[k])
                for x, y in zip(wanted, values):
                    filled[x][y] += 1
        if not usable:
            size = min(8, len(asked))
            at = range(len(asked) - size + 1) if size else []
            places = {k for k in at if any(words[j: j + size] == asked[k: k + size] for j in range(len(words) - size + 1))}
        every = sum(sum(c.values()) for c in filled.values())
        agreed = sum(max(c.values()) for c in filled.values()) / every if every else 1.0
        run = any(all(k + j in places for j in range(least_run)) for k in places)
        if places and (len(places) / len(at) >= 0.5 or run) and agreed >= 0.8:
            leaks.add((doc, item, round(len(places) / len(at), 6), round(agreed, 6)))
    return leaks


def test_leaks_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(11)
    vocabulary = "the red boat sails past old mills and takes some bread to people who live near cold lakes".split()
    phrase = "Read the question with care and write down only the last number you find."
    pick = lambda n: " ".join(str(rng.choice(["Anna", "Ben", "12", "7", "kg", *vocabulary * 2])) for _ in range(n))
    items = [(i, f"{phrase} {pick(int(rng.integers(4, 40)))}.") for i in range(12)] + [(20, "Add 3 and 4."), (21, None), (22, "")]
    docs = []
    for i in range(40):
        words = str(items[i % 13 if i % 13 < 12 else 12][1]).split()
        a, b = sorted(int(x) for x in rng.integers(0, len(words) + 1, 2))
        part = " ".join(words if i % 3 == 0 else words[a:b])
        docs.append((i, f"{pick(6)}. {part} {pick(5)}".replace("Anna", "Carla" if i % 2 else "Anna").replace("12", "31" if i % 4 else "12")))
    docs += [(50, phrase), (51, None), (52, "")]
    found = find_leaks(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"), least_run=12).collect()
    expected = plain_leaks(docs, items, 12)
    assert {(r.id, r.item_id, round(r.coverage, 6), round(r.consistency, 6)) for r in found} == expected and len(expected) > 12


def test_page_text(spark):
    page = """<body class="has-sidebar"><header><a href="/">Home</a></header><div class="cookie-notice">We use cookies. Is that fine?</div>
      <div id="content"><h1>A title</h1><p>A first paragraph &amp; more,
      with <b>bold</b> words.<div class="ad">Buy this now! Only today, and only here.</div><p>A second one with <a href="x">a link</a>.</div>
      <section id="comments"><p>Great text, thank you very much for it!</p></section><form><label>Name</label></form>
      <script>var x = "<p>no</p>";</script><footer>All rights reserved by us.</footer>"""
    text = "A title\nA first paragraph & more, with bold words.\nA second one with a link."
    assert main_text(page) == text
    rows = [(1, page), (2, None), (3, ""), (4, "<p"), (5, "<nav>Menu</nav>"), (6, "<article>" + "<p>Word.</p>" * 3000)]
    found = {r.rest.doc_id: r.text for r in extract_main_text(frame(spark, rows, "doc_id long, html string")).collect()}
    assert found == {1: text, 2: "", 3: "", 4: "", 5: "", 6: "\n".join(["Word."] * 3000)}


def test_page_text_inside_wrappers():
    text = "A title\nA first paragraph, which says what this page is about.\nA second one, which is nearly as long as the first."
    title, *others = text.split("\n")
    own = f"<h1>{title}</h1>" + "".join(f"<p>{p}</p>" for p in others)
    menu, side = '<nav><a href="/">Home</a></nav>', '<div class="sidebar"><p>Our shop has new books, and they are cheap.</p></div>'
    comments = '<div class="comments"><article><p>' + "I liked this text, thank you very much for it! " * 9 + "</p></article></div>"
    notice = '<div class="consent"><p>' + "We would like to store data on your device. " * 5 + "</p></div>"
    for page in (f'<form action="/page.aspx">{menu}<div>{own}</div>{side}</form>', f'<form>{menu}<article>{own}</article>{side}{comments}</form>',
                 f'<div class="content-sidebar-wrap"><main>{own}</main>{side}</div>{comments}', f'<div class="layout has-sidebar">{own}{side}</div>',
                 f'<div class="content-sidebar-wrap"><article>{own}</article>{side}</div>{notice}'):
        assert main_text(f"<body>{page}<footer>All rights reserved.</footer></body>") == text
    related = '<div class="related"><article><h2>Another text</h2><p>It is short.</p></article></div>'
    assert main_text(f"<body><div>{own}</div>{related}</body>") == text


def test_page_text_under_names_that_only_sound_like_comments():
    text = "A title\nA first paragraph, which says what this page is about.\nA second one, which is nearly as long as the first."
    title, *others = text.split("\n")
    own = f"<h1>{title}</h1>" + "".join(f"<p>{p}</p>" for p in others)
    thread = '<div id="comments"><div class="comment"><p>' + "I liked this text, thank you very much for it! " * 9 + "</p></div></div>"
    for kind in ('article class="post comments-open"', 'article class="comments-enabled"', 'div class="reader-content"', 'div class="page comments"'):
        assert main_text(f'<body><nav>Menu</nav><{kind}>{own}{thread}</{kind.split()[0]}><footer>All rights reserved.</footer>') == text


def test_neighbours_decide_on_unclear_blocks(monkeypatch):
    paragraphs = "<p>A first paragraph, which says what this page is about.</p><p>A second one, which is nearly as long as the first.</p>"
    inside = f'<body><nav>Menu</nav><div class="post"><header><h1>A title</h1></header>{paragraphs}</div>'
    outside = f"<body><header><h1>The Daily Paper</h1></header><nav>Menu</nav><div>{paragraphs}</div>"
    assert main_text(inside).startswith("A title\n") and main_text(outside).startswith("A first")
    monkeypatch.setattr(pagetext, "block_links", lambda blocks: [])
    assert main_text(inside).startswith("A first")


def test_large_cuts_are_fast():
    rng = np.random.default_rng(5)
    costs = [(int(a), int(b)) for a, b in rng.integers(0, 30, (16_000, 2))]
    links = [(i - 1, i, 18) for i in range(1, 16_000)] + [(max(0, i - 5), i, 6) for i in range(1, 16_000, 3)]
    began = time.process_time()
    assert len(minimum_cut(costs, links)) == 16_000
    assert time.process_time() - began < 10


def test_quality_on_held_out_documents(spark):
    good = [(i, t) for i, t in enumerate(x for s in range(4) for _, x in odd_documents(s) if x and len(x) < 2000)]
    bad = [(1000 + i, " | ".join(t.split()[::2]) + "!!") for i, t in good]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad if i % 4] + [(5000, None), (None, 1)], "doc_id long, quality int")
    docs = frame(spark, good + bad + [(7000, None), (7001, "")])
    scored = {r.rest.doc_id: r.score for r in score_quality(docs, fit_quality_model(docs, labels)).collect()}
    assert len(scored) == docs.count() and all(0 <= s <= 1 for s in scored.values()) and scored[7000] == scored[7001]
    held = [(i < 1000) == (scored[i] >= 0.5) for i, _ in good + bad if i % 4 == 0]
    assert np.mean(held) > 0.95
    unlabelled = score_quality(docs, fit_quality_model(docs, labels.limit(0))).select("score").distinct().collect()
    assert [r.score for r in unlabelled] == [0.5]


def test_fingerprints(spark):
    texts = [t for _, t in odd_documents()]
    rows = spark.createDataFrame([(a, b) for a, b in zip(texts, texts[1:] + texts[:1])], "a string, b string").repartition(3)
    found = rows.select("a", "b", fingerprint("a").alias("x"), fingerprint("b").alias("y"), common_prefix_bytes("a", "b").alias("prefix"))
    found = found.withColumn("like", likeness("x", "y")).collect()
    spans = lambda t: {t[k: k + 12] for k in range(max(1, len(t) - 11))} if t else set()
    for r in found:
        a, b = (r.a or "").encode(), (r.b or "").encode()
        assert r.prefix == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        both, every = spans(a) & spans(b), len(spans(a)) + len(spans(b))
        assert abs(r.like - (2 * len(both) / every if every else 1)) < 0.25
        assert (a != b) or (r.x == r.y and r.like == 1)
    assert len({r.x for r in found}) == len({r.a or "" for r in found})


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    texts = pa.array(["ab cd é" * 90 + "x", "", "short", "q" * 13, "the end " * 70])
    others = pa.array(["ab cd é" * 90 + "y", "a", "shore", "q" * 13, "the end " * 69 + "The"])
    whole = fingerprint.func(texts).to_pylist()
    monkeypatch.setattr(fingerprints, "SLICE", 64)
    assert fingerprint.func(texts).to_pylist() == whole
    assert common_prefix_bytes.func(texts, others).to_pylist() == [720, 0, 4, 13, 552]
