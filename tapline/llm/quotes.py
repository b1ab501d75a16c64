"""Conversations from messages that quote one another.

Quoted lines are told by their leading ">" marks, one per level. The lines of
each level are normalised, hashed as one passage, and linked to the latest
earlier message that wrote the same, if possible in answer to the same
quotation. Passages that nobody wrote as a whole are linked line by line. The
message quoted on the outermost level is the one replied to. Replies are then
followed up to the message that began the thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.store import stored

_MARKS = r"^(?:[ \t]{0,3}>)+"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def _key(line: Column) -> Column:
    """Hash of a line without quote marks, case and spacing."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " "))))


def _own_lines(lines: Column) -> Column:
    """Unquoted lines, without the line ending in a colon that introduces a quotation."""
    quoted_next = lambda i: F.coalesce(_level(F.get(lines, i + 1)) > 0, F.lit(False))
    return F.filter(lines, lambda line, i: (_level(line) == 0) & ~(line.rlike(r":\s*$") & quoted_next(i)))


def _passages(keyed: DataFrame) -> DataFrame:
    """(group, order, level, kind, key) of all texts: answers with what they quote (kind 0), passages (1) and single lines (2)."""
    introduces = lambda line, i, lines: line.rlike(r":\s*$") & F.coalesce(_level(F.get(lines, i + 1)) > _level(line), F.lit(False))
    lines = F.transform("lines", lambda x, i: F.struct(_level(x).alias("level"), _key(x).alias("key"), (
        F.regexp_replace(x, _MARKS, "").rlike(r"\S") & ~introduces(x, i, F.col("lines"))).alias("counts")))
    found = keyed.select("group", "order", F.filter(lines, lambda x: x["counts"]).alias("lines"))
    found = found.select("group", "order", "lines", F.explode(F.array_distinct("lines.level")).alias("level"))
    at = lambda level: F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["key"])
    found = found.select("group", "order", "level", at(F.col("level")).alias("own"), at(F.col("level") + 1).alias("quoted"))
    kind = lambda k, key: F.struct(F.lit(k).alias("kind"), key.alias("key"))
    whole = F.array(kind(1, F.xxhash64(F.lit(1), "own")))
    answer = F.when(F.size("quoted") > 0, F.array(kind(0, F.xxhash64(F.lit(0), "own", F.lit(0), "quoted")))).otherwise(F.slice(whole, 1, 0))
    return found.select("group", "order", "level", F.inline(F.concat(answer, whole, F.transform("own", lambda x: kind(2, x)))))


def _earlier_authors(passages: DataFrame) -> DataFrame:
    """Quoted passages with the ``first`` and ``latest`` earlier message of the group that wrote them.

    Passages are dealt by range, order included, so a common one spreads over
    many tasks; each range then learns what the ranges before it hold.
    """
    key = ["group", "kind", "key"]
    dealt = stored(passages.repartitionByRange(*key, "order").withColumn("range", F.spark_partition_id()), "ranges")
    author = F.when(F.col("level") == 0, F.col("order"))
    before = Window.partitionBy(*key, "range").orderBy("order").rangeBetween(Window.unboundedPreceding, -1)
    near = dealt.select("*", F.min(author).over(before).alias("near_first"), F.max(author).over(before).alias("near_latest")).where("level > 0")
    ranges = Window.partitionBy(*key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    held = dealt.groupBy(*key, "range").agg(F.min(author).alias("low"), F.max(author).alias("high"))
    far = held.select(*key, "range", F.min("low").over(ranges).alias("far_first"), F.max("high").over(ranges).alias("far_latest")).where("far_first is not null")
    return near.join(far, [*key, "range"], "left").select(
        "group", "order", "level", "kind", F.coalesce("far_first", "near_first").alias("first"), F.coalesce("near_latest", "far_latest").alias("latest"))


def link_replies(messages: DataFrame, group_col: str = "conv_id", order_col: str = "turn", text_col: str = "text") -> DataFrame:
    """Messages without quotations, each with the message it replies to.

    One row per input row: ``group``, ``order``, ``text`` (the message's own
    lines), ``parent`` (order of the message it quotes on the outermost level
    that can be found, else NULL), ``root`` (where its thread began),
    ``reply_level`` (replies from there to it) and ``rest``, a struct of the
    other columns. Sorting by group, root, reply_level and order puts every
    message behind the one it answers.

    A quoted passage belongs to the latest earlier message of the group that wrote
    it. If none wrote all of it, each line speaks for the first and the latest
    earlier message with that line; the one with most lines counts, then the
    latest. Rows with the same group and order are one
    message with several texts. A NULL group or order is never linked, a NULL
    text is empty.
    """
    rest = [messages[c] for c in messages.columns if c not in (group_col, order_col, text_col)]
    rows = messages.select(messages[group_col].alias("group"), messages[order_col].cast("long").alias("order"),
                           F.split(F.coalesce(messages[text_col].cast("string"), F.lit("")), "\r?\n").alias("lines"),
                           (F.struct(*rest) if rest else F.lit(None).cast("struct<none:int>")).alias("rest"))
    rows = rows.withColumn("own", _own_lines(F.col("lines")))
    keyed = rows.where(F.col("group").isNotNull() & F.col("order").isNotNull())
    authors = _earlier_authors(stored(_passages(keyed), "passages")).where("latest is not null")
    candidates = F.when(F.col("kind") < 2, F.array("latest")).otherwise(F.array_distinct(F.array("first", "latest")))
    votes = authors.select("group", "order", "level", "kind", F.explode(candidates).alias("author")).groupBy("group", "order", "level", "kind", "author").count()
    parents = votes.groupBy("group", "order").agg(
        F.min(F.struct("level", "kind", (-F.col("count")).alias("fewer"), (-F.col("author")).alias("sooner"))).alias("best"))
    links = parents.select("group", "order", (-F.col("best.sooner")).alias("parent"))
    places = _follow(links).withColumnsRenamed({"group": "g", "order": "o"})
    out = rows.join(places, (F.col("group") == F.col("g")) & (F.col("order") == F.col("o")), "left")
    return out.select("group", "order", F.trim(F.array_join("own", "\n"), F.lit(" \t\r\n")).alias("text"), "parent", F.coalesce("root", "order").alias("root"),
                      F.coalesce("reply_level", F.lit(0)).cast("long").alias("reply_level"), "rest")


def _follow(links: DataFrame) -> DataFrame:
    """Root and distance of every reply; each round doubles the steps taken."""
    up = stored(links.select("group", "order", "parent", F.col("parent").alias("root"), F.lit(1).alias("reply_level")), "replies")
    while True:
        further = up.select(F.col("group").alias("g"), F.col("order").alias("o"), F.col("root").alias("next"), F.col("reply_level").alias("more"))
        joined = up.join(further, (F.col("group") == F.col("g")) & (F.col("root") == F.col("o")), "left")
        after = stored(joined.select("group", "order", "parent", F.coalesce("next", "root").alias("root"),
                                     (F.col("reply_level") + F.coalesce("more", F.lit(0))).alias("reply_level"),
                                     F.col("next").isNotNull().alias("moved")), "replies")
        if after.where("moved").isEmpty():
            return after.drop("moved")
        up = after.drop("moved")
