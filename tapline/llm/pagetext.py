"""Main text of web pages by minimum cut.

A page is read as a list of text blocks. Evidence for each block (landmark
elements and class names around it, share of linked text, length, sentence
marks) gives the cost of calling it content and of calling it boilerplate.
Blocks that follow each other cost extra if they are told apart, the more so the
closer they are in the element tree, and so do blocks of the same parent. Weak
evidence, such as that on a title in a ``header`` or on a short table cell, thus
yields to that on the blocks around it. The cheapest labelling is a minimum cut,
found by maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as part of a page.
SILENT = {"script", "style", "noscript", "template", "title", "head", "svg", "iframe", "object", "canvas", "datalist"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stay inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements and roles that hold something other than the page's own text.
ASIDE = {"nav", "footer", "aside", "menu", "dialog", "button", "select", "textarea", "fieldset", "navigation", "banner",
         "contentinfo", "complementary", "search", "alert", "alertdialog", "menubar", "toolbar"}
#: Words in class and id names with the same meaning.
ASIDE_NAMES = re.compile(
    r"(?i)(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|notification|alert|popup|modal|overlay|"
    r"nav\w*|menu|breadcrumbs?|pagination|pager|toolbar|footer|site-?header|page-?header|masthead|topbar|side-?bar|widget|related|"
    r"recommend\w*|share|sharing|social|subscribe|newsletter|signup|login|search)(?![a-z])")
#: Whole class and id names of readers' comments, which may be longer than the page's own text.
COMMENT_NAMES = re.compile(
    r"(?i)((the|user|reader|post|article)[-_]?)?comments?([-_]?(list|section|area|thread|box|item|body|text|content|form|wrap|wrapper|container))?|"
    r"disqus([-_]thread)?|replies|respond")
MAIN = {"article", "main"}
#: Costs are whole numbers, so flows are exact.
STRONG, HEADER, SAME_PARENT = 40, 10, 6
#: Cost of telling two successive blocks apart, by the steps between them in the element tree; ``DISTANT`` beyond, and at the edge of an aside.
CLOSE, DISTANT = {0: 18, 1: 18, 2: 18, 3: 18, 4: 3}, 1
#: Shares of the page's text from which a form or named element is a wrapper around the page, and an article inside one is the page's own.
WRAPPER_SHARE, ARTICLE_SHARE = 0.5, 0.25
#: An element named like comments is something else if it holds more of the page's text than this.
COMMENT_SHARE = 0.95


@dataclass
class Block:
    """A run of text without a block element in between."""

    parent: int
    aside: bool
    main: bool
    heading: bool
    header: bool  # in the head of something that may be the page or its text
    steps: int  # from the block before, up to the element around both and down again
    comments: tuple[int, ...] = ()  # elements named like comments around it
    wrappers: tuple[int, ...] = ()  # forms and elements named like an aside around it; articles as negative numbers
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class Element(NamedTuple):
    """An open element and what it and those around it say about the text inside."""

    tag: str = ""
    number: int = 0
    aside: bool = False
    main: bool = False
    header: bool = False
    comments: tuple[int, ...] = ()
    wrappers: tuple[int, ...] = ()
    depth: int = 0  # block elements around it, itself included
    holder: Element | None = None  # the nearest block element around it


class _Reader(HTMLParser):
    """Collects the blocks of a page; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element()]
        self.blocks: list[Block] = []
        self.fresh, self.elements, self.silent, self.links = True, 0, 0, 0
        self.last_depth = self.shared_depth = 0  # of the last block, and of the element around it and what follows

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.fresh = True
            self._close_paragraph()
        elif tag == "br" and self.blocks and not self.fresh:
            self.blocks[-1].parts.append(" ")
        if tag in VOID:
            return
        around = self.open[-1]
        self.elements += 1
        evidence = around[2:7] if tag in ("html", "body") else self._evidence(tag, {k: v or "" for k, v in attrs}, around)
        holder = around.holder if around.tag in INLINE else around
        self.open.append(Element(tag, self.elements, *evidence, around.depth + (tag not in INLINE), holder))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def _evidence(self, tag: str, given: dict[str, str], around: Element) -> tuple[bool, bool, bool, tuple[int, ...], tuple[int, ...]]:
        names = "" if tag == "main" else f"{given.get('class', '')} {given.get('id', '')}"
        role = given.get("role", "").lower()
        hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
        comments, wrappers = around.comments, around.wrappers
        if any(COMMENT_NAMES.fullmatch(name) for name in names.split()):
            comments += (self.elements,)
        if tag == "main" or role == "main":
            comments, wrappers = (), (-self.elements,)
        elif tag == "article":
            wrappers += (-self.elements,)
        if tag == "form" or ASIDE_NAMES.search(names):
            wrappers += (self.elements,)
        return (around.aside or tag in ASIDE or role in ASIDE or hidden, around.main or tag in MAIN or role in MAIN,
                around.header or (tag == "header" and not around.main), comments, wrappers)

    def _close_paragraph(self) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == "p":
                self._pop_to(k)
            if self.open[k - 1].tag not in INLINE and self.open[k - 1].tag != "p":
                return

    def _pop_to(self, k: int) -> None:
        for gone in self.open[k:]:
            self.silent -= gone.tag in SILENT
            self.links -= gone.tag == "a"
        del self.open[k:]
        self.shared_depth = min(self.shared_depth, self.open[-1].depth)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                return self._pop_to(k)

    def handle_data(self, data: str) -> None:
        if self.silent or (self.fresh and not data.strip()):
            return
        if self.fresh:
            inner = self.open[-1]
            holder = inner.holder if inner.tag in INLINE else inner
            parent = holder.holder or holder
            steps = self.last_depth + inner.depth - 2 * self.shared_depth
            self.last_depth = self.shared_depth = inner.depth
            self.blocks.append(Block(parent.number, inner.aside, inner.main, re.fullmatch("h[1-6]", holder.tag) is not None, inner.header, steps,
                                     inner.comments, inner.wrappers))
            self.fresh = False
        self.blocks[-1].parts.append(data)
        self.blocks[-1].linked += len(data.strip()) if self.links else 0


def blocks_of(html: str) -> list[Block]:
    reader = _Reader()
    reader.feed(re.sub(r"</?[a-zA-Z!][^<>]*$", "", html))  # a page may break off within a tag
    reader.close()
    found = [b for b in reader.blocks if b.text]
    _weigh_comments(found)
    _weigh_wrappers(found)
    return found


def _own_length(block: Block) -> int:
    """Characters of the block that may be the page's own text: not linked, not in an aside."""
    return 0 if block.aside else max(0, len(block.text) - block.linked)


def _weigh_comments(blocks: list[Block]) -> None:
    """Mark blocks in elements named like comments, unless next to nothing else is on the page."""
    held: Counter[int] = Counter()
    for block in blocks:
        held.update(dict.fromkeys((0, *block.comments), _own_length(block)))
    for block in blocks:
        block.aside |= any(held[k] <= COMMENT_SHARE * held[0] for k in block.comments)


def _weigh_wrappers(blocks: list[Block]) -> None:
    """Mark blocks in forms and elements named like an aside, unless those hold most of the page's text, and its article if it has one.

    An article of its own is never marked for what is around it. Linked text does not count.
    """
    held: Counter[int] = Counter()
    for block in blocks:
        held.update(dict.fromkeys((0, *block.wrappers), _own_length(block)))
    articles = {k for k in held if k < 0 and held[k] >= ARTICLE_SHARE * held[0] > 0}
    around = {k for b in blocks for i, article in enumerate(b.wrappers) if article in articles for k in b.wrappers[:i]}
    for block in blocks:
        inside = False
        for k in block.wrappers:
            if k > 0:
                inside |= held[k] <= WRAPPER_SHARE * held[0] or (bool(articles) and k not in around)
            elif k in articles:
                inside = False
        block.aside |= inside


def label_costs(block: Block) -> tuple[int, int]:
    """(cost of dropping the block, cost of keeping it)."""
    text = block.text
    linked = block.linked / max(1, len(text))
    drop = STRONG * block.main + 8 * (not block.aside and not block.header) + min(12, len(text) // 12) + 4 * bool(re.search(r"[.!?…:;]", text)) + 3 * block.heading
    keep = 3 * STRONG * block.aside + HEADER * block.header + int(24 * linked) + 6 * (len(text) < 25)
    return drop, keep


def minimum_cut(costs: list[tuple[int, int]], links: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay on the source side of the cheapest cut.

    ``costs`` are the capacities from the source to each node and on to the
    sink; ``links`` join two nodes both ways. Each round levels the nodes by
    their distance from those with flow left, then fills all paths that lead
    from level to level.
    """
    n = len(costs)
    ends: list[list[int]] = [[] for _ in range(n)]
    to: list[int] = []
    room: list[int] = []
    for a, b, capacity in links:
        for x, y in ((a, b), (b, a)):
            ends[x].append(len(to))
            to.append(y)
            room.append(capacity)
    surplus = [a - b for a, b in costs]  # what remains after the direct flow source-node-sink
    while True:
        level = [0 if left > 0 else -1 for left in surplus]
        reached = [i for i in range(n) if not level[i]]
        sources, short = len(reached), False
        for x in reached:
            for e in ends[x]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[x] + 1
                    reached.append(to[e])
                    short |= surplus[to[e]] < 0
        if not short:
            return [found >= 0 for found in level]
        untried = [0] * n
        for source in reached[:sources]:
            path: list[int] = []
            while surplus[source] > 0:
                x = to[path[-1]] if path else source
                if surplus[x] < 0:
                    flow = min(surplus[source], -surplus[x], *(room[e] for e in path))
                    surplus[source] -= flow
                    surplus[x] += flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path = path[: next((k for k, e in enumerate(path) if not room[e]), len(path))]
                elif untried[x] < len(ends[x]):
                    e = ends[x][untried[x]]
                    if room[e] and level[to[e]] == level[x] + 1:
                        path.append(e)
                    else:
                        untried[x] += 1
                elif path:
                    untried[to[path.pop() ^ 1]] += 1
                else:
                    break


def block_links(blocks: list[Block]) -> list[tuple[int, int, int]]:
    """Pairs of blocks and the cost of telling them apart: successive ones, and successive ones of a parent."""
    links, latest = [], {}
    for i, block in enumerate(blocks):
        if i:
            links.append((i - 1, i, CLOSE.get(block.steps, DISTANT) if block.aside == blocks[i - 1].aside else DISTANT))
        before = latest.get(block.parent)
        if before is not None and block.aside == blocks[before].aside:
            links.append((before, i, SAME_PARENT))
        latest[block.parent] = i
    return links


def main_text(html: str | None) -> str:
    """The content blocks of one page in page order, one per line; empty if there are none."""
    found = blocks_of(html or "")
    # Ties go to boilerplate. No block is left without a preference, so flow does not travel far.
    costs = [(2 * drop, 2 * keep + 1) for drop, keep in map(label_costs, found)]
    content = minimum_cut(costs, [(a, b, 2 * cost) for a, b, cost in block_links(found)])
    return "\n".join(b.text for b, kept in zip(found, content, strict=True) if kept)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """One row per page: ``text`` and ``rest``, a struct of the page's other columns.

    NULL, empty and text-free pages give an empty text. The whole page is read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(x.as_py()) for x in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), text], ["rest", "text"])

    rows = pages.select(F.struct(*[pages[c] for c in pages.columns if c != html_col]).alias("rest"), pages[html_col].cast("string").alias("html"))
    return rows.mapInArrow(extract, rows.drop("html").schema.add("text", "string"))
