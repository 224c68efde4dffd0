"""Conversations rebuilt from messages that quote each other.

A reply carries what it answers as lines that start with ``>``, and what that
message answered with one more ``>``.  The lines of one level together are the
own text of one earlier message.  Their normalised hash finds that message in an
equi-join; the lowest level that is found is the message replied to.  The result
is every message without its quotes, with its place in the tree of replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.sources.scratch import materialize

_MARKS = r"^(?:[ \t]*>)+"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def at_level(text: Column, level: Column) -> Column:
    """The lines of ``text`` quoted ``level`` times, without their marks and the space behind them."""
    lines = F.filter(F.split(text, r"\r?\n"), lambda line: _level(line) == level)
    return F.array_join(F.transform(lines, lambda line: F.regexp_replace(line, _MARKS + " ?", "")), "\n")


def passage_key(text: Column) -> Column:
    """Hash of a passage in lower case with white space runs as one space; null for an empty one."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain != "", F.sha2(plain, 256))


def _roots(replies: DataFrame) -> DataFrame:
    """First message and number of steps to it for every message, doubling the reach each round."""
    reach = materialize(replies.select("thread", "at", F.coalesce("parent", "at").alias("root"),
                                       F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth")))
    while True:
        further = reach.select("thread", F.col("at").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        reach = materialize(reach.join(further, ["thread", "root"]).select(
            "thread", "at", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("more") > 0).alias("moved")))
        if reach.where("moved").isEmpty():
            return reach.drop("moved")


def _numbered(messages: DataFrame) -> DataFrame:
    """``thread, at, role, whole`` (the text), where ``at`` is the place and a number that tells apart the messages there."""
    keyless = F.col("thread").isNull() | F.col("place").isNull()
    rows = messages.select("thread", "place", "role", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("spread", F.when(keyless, F.xxhash64("text", "role")))  # else they would all go to one task
    nth = F.row_number().over(Window.partitionBy("thread", "place", "spread").orderBy("text", "role")).cast("long") - 1
    return rows.withColumn("nth", nth).select(
        "thread", F.struct("place", F.when(keyless, F.monotonically_increasing_id()).otherwise(F.col("nth")).alias("number")).alias("at"),
        "role", F.col("text").alias("whole"))


def link_replies(messages: DataFrame) -> DataFrame:
    """Every message as ``thread, place, number, role, text, parent, parent_number, root, root_number, depth``.

    ``messages`` has thread, place (the order within a thread), role and text.
    ``text`` comes back without quotes; a null text is an empty one.  ``number``
    counts the messages that share a thread and place from 0, in the order of
    their texts.

    ``parent`` and ``parent_number`` are the place and number of the message
    replied to: the earliest of the thread whose own text is quoted, and only
    one at a place before the reply.  Where the nearest quote is of no known
    message, the next level counts.  A message without a known quote starts a
    conversation: its ``parent`` is null, its ``root`` itself and its ``depth``
    0.  So does every message without thread or place, to which nothing is
    linked; its ``number`` is one that no other such message has.  Ordered by
    thread, root, root_number, depth, place and number, the rows are the
    conversations.
    """
    parsed = materialize(_numbered(messages).select(
        "thread", "at", "role", at_level(F.col("whole"), F.lit(0)).alias("text"),
        F.transform(F.filter(F.array_distinct(F.transform(F.split("whole", r"\r?\n"), _level)), lambda n: n > 0),
                    lambda n: F.struct(n.alias("level"), passage_key(at_level(F.col("whole"), n)).alias("key"))).alias("quotes")))
    placed = parsed.where("thread IS NOT NULL AND at.place IS NOT NULL")
    originals = placed.select("thread", passage_key(F.col("text")).alias("key"), "at").dropna() \
        .groupBy("thread", "key").agg(F.min("at").alias("parent"))
    quotes = placed.select("thread", "at", F.explode("quotes").alias("q")).select("thread", "at", "q.level", "q.key")
    parents = quotes.join(originals, ["thread", "key"]).where("parent.place < at.place").groupBy("thread", "at") \
        .agg(F.min(F.struct("level", "parent")).alias("nearest")).select("thread", "at", "nearest.parent")
    replies = materialize(parsed.drop("quotes").join(parents, ["thread", "at"], "left"))
    roots = _roots(replies.where("thread IS NOT NULL AND at.place IS NOT NULL"))
    root = F.coalesce("root", "at")
    return replies.join(roots, ["thread", "at"], "left").select(
        "thread", "at.place", "at.number", "role", "text",
        F.col("parent.place").alias("parent"), F.col("parent.number").alias("parent_number"),
        root["place"].alias("root"), root["number"].alias("root_number"), F.coalesce("depth", F.lit(0)).alias("depth"))
