"""Conversations rebuilt from messages that quote what they answer.

Replies carry the text they answer behind ``>`` signs, a level deeper for every
answer before. Those passages are normalised, hashed and joined to the latest
earlier messages that said them. The links give each message its conversation and its place
in reply order, and the text that remains is the message without its quotes.
DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.llm.common import stored

#: A line that introduces a quote, such as "Ann wrote:", directly before it.
INTRODUCTION = r"^[^>].{0,200}(?:wrote|schrieb|escribió|a écrit) ?:$"

#: How one turn of a chat is written; the marks are replaced by the role and the text.
CHAT_TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"

_MARKS = r"^(?:[ \t]*>)+"


def quote_levels(text: Column) -> Column:
    """The text's lines in order, each with its quote ``level`` (0: the writer's own) and its ``body`` without the marks."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, _MARKS + " ?", "").alias("body")))


def passages_apart(lines: Column, introduction: str = INTRODUCTION) -> Column:
    """The lines without the text of those that introduce a deeper quote.

    A blank line stands before each change of level, so that passages answered
    one by one stay apart.
    """
    return F.transform(lines, lambda line, i: F.struct(line["level"].alias("level"), F.when(
        F.trim(line["body"]).rlike(introduction) & (F.get(lines, i + 1)["level"] > line["level"]), F.lit(None)).when(
        F.get(lines, i - 1)["level"] != line["level"], F.concat(F.lit("\n"), line["body"])).otherwise(line["body"]).alias("body")))


def level_texts(lines: Column) -> Column:
    """The writer's own text, then the text of every quote level that the message has, from the latest to the oldest."""
    levels = F.array_sort(F.array_union(F.array(F.lit(0)), F.transform(lines, lambda line: line["level"])))
    return F.transform(levels, lambda level: F.btrim(F.array_join(F.transform(
        F.filter(lines, lambda line: line["level"] == level), lambda line: line["body"]), "\n"), F.lit(" \t\n\r")))


def normalised(text: Column) -> Column:
    """Lower case, with every run of white space as one space, since mail programs wrap quoted lines anew."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def passage_keys(messages: DataFrame) -> DataFrame:
    """``id``, ``level``, ``rank`` and ``hash`` of all passages in ``texts``, which holds one text for each quote level.

    A passage is known, most telling first, with what it answers, by itself, and
    by paragraph.
    """
    texts = F.col("texts")
    levels = F.transform(texts, lambda text, level: F.struct(
        level.cast("int").alias("level"), text.alias("said"), F.coalesce(F.get(texts, level + 1), F.lit("")).alias("before")))
    rows = messages.select("id", F.explode(levels).alias("at")).select("id", "at.*").filter("said <> ''")
    rows = rows.select("id", "level", "said", normalised(F.col("said")).alias("whole"), normalised(F.col("before")).alias("context"))
    # Quotes are often cut off at some depth, so the end of a deep one does not tell that its passage answered nothing.
    complete = (F.col("level") < 2) | (F.col("context") != "")

    def key(rank: int, *values: Column | str) -> Column:
        return F.struct(F.lit(rank).alias("rank"), F.xxhash64(*values).alias("hash"))

    paragraphs = F.filter(F.transform(F.split("said", r"\n\s*\n"), normalised), lambda p: p != "")
    keys = F.concat(F.array(key(1, "whole")), F.when(complete, F.array(key(0, "whole", "context"))).otherwise(F.array()),
                    F.transform(F.array_distinct(paragraphs), lambda p: key(2, p)))
    return rows.filter("whole <> ''").select("id", "level", F.explode(keys).alias("key")).select("id", "level", "key.*")


def reply_links(messages: DataFrame) -> DataFrame:
    """``id`` and ``parent`` of every message that quotes an earlier one; needs ``id`` and ``texts`` by quote level.

    A passage that several messages said belongs to the latest of them before
    the reply. The shallowest level that finds a message wins, so a reply to a
    missing message is linked with what that one answered. Passages that several
    messages had said in other contexts, such as greetings, count only if no
    level has a better one. Within a level the most telling match wins, then the
    passage that the fewest had said, then the message with more passages, then
    the latest.
    """
    found = latest_before(stored(passage_keys(messages), "passages"))
    sure = (F.col("rank") == 0) | (F.col("times") == 1)
    match = F.struct(sure.alias("sure"), -F.col("level"), -F.col("rank"), -F.col("times"))
    found = found.groupBy("id", "parent").agg(F.max(match).alias("best"), F.count("*").alias("passages"))
    return found.groupBy("id").agg(F.max_by("parent", F.struct("best", "passages", "parent")).alias("parent"))


def latest_before(passages: DataFrame) -> DataFrame:
    """Each quoted passage with ``parent``, the latest smaller id that said it, and ``times``, how many smaller ids did.

    Passages of level 0 are said, the others quoted. They come in parts
    of consecutive ids, so that one which very many messages share is never a
    single task's work. Within a part they are read in order; what earlier parts
    said is one row per passage and part.
    """
    passages = stored(passages.repartitionByRange("id").withColumn("part", F.spark_partition_id()), "passage-parts")
    speaker = F.when(F.col("level") == 0, F.col("id"))
    # A message's quotes come before its own words, which it cannot answer.
    inside = Window.partitionBy("rank", "hash", "part").orderBy("id", F.desc("level")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = passages.select("*", F.max(speaker).over(inside).alias("near"), F.count(speaker).over(inside).alias("near_times")).filter("level > 0")
    earlier = Window.partitionBy("rank", "hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = passages.groupBy("rank", "hash", "part").agg(F.max(speaker).alias("last"), F.count(speaker).alias("said"))
    parts = parts.select("rank", "hash", "part", F.max("last").over(earlier).alias("far"), F.sum("said").over(earlier).alias("far_times"))
    found = near.join(parts.filter("far IS NOT NULL"), ["rank", "hash", "part"], "left")
    return found.withColumns({"parent": F.coalesce("near", "far"), "times": F.col("near_times") + F.coalesce("far_times", F.lit(0))}).filter(
        "parent IS NOT NULL").drop("part", "near", "far", "near_times", "far_times")


def thread_places(links: DataFrame) -> DataFrame:
    """``id``, its conversation's first message ``root`` and the number of replies between them, for each linked message.

    Every step doubles the distance that each message looks back, so a thread of
    n replies takes log n joins. Links lead to smaller ids, so there are no circles.
    """
    places = stored(links.select("id", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth")), "threads")
    while True:
        back = places.select(F.col("id").alias("root"), F.col("root").alias("further"), F.col("depth").alias("more"))
        if places.join(back, "root", "left_semi").isEmpty():
            return places
        places = stored(places.join(back, "root", "left").select(
            "id", F.coalesce("further", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "threads")


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text", role_col: str | None = "role",
                    template: str = CHAT_TURN) -> DataFrame:
    """One row per message: its conversation, its place in reply order, and its text without quotes.

    Columns: the id, ``parent_id`` (the latest known message that is quoted, null if there is none),
    ``conversation_id`` (the id of the first message), ``position`` (replies since
    then), ``role``, ``own_text`` and ``chat_turn``. A conversation in order is
    its rows by ``position`` and id; where several messages answer one, they
    share a position. Ids must grow with time. Null and empty messages, and
    messages without a known quote, start conversations of their own. Rows that
    repeat an id count once; other columns are not read.
    """
    role = F.coalesce(F.col(role_col).cast("string"), F.lit("user")) if role_col else F.lit("user")
    rows = messages.select(F.col(id_col).alias("id"), role.alias("role"), quote_levels(F.col(text_col).cast("string")).alias("lines"))
    rows = rows.filter("id IS NOT NULL").select("id", "role", passages_apart(F.col("lines")).alias("lines"))
    rows = rows.select("id", "role", level_texts(F.col("lines")).alias("texts"))
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("role", "texts")).alias("row")).select("id", "row.*"), "messages")
    links = stored(reply_links(rows), "replies")
    own = F.col("texts")[0]
    turn = F.replace(F.replace(F.lit(template), F.lit("{role}"), F.col("role")), F.lit("{text}"), own)
    return rows.join(links, "id", "left").join(thread_places(links), "id", "left").select(
        F.col("id").alias(id_col), F.col("parent").alias("parent_id"), F.coalesce("root", "id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("position"), "role", own.alias("own_text"), turn.alias("chat_turn"))
