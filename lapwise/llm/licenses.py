"""License statements in texts, found by votes of word pairs for diagonals.

Every pair of neighbouring words is hashed and joined to the same pairs of the
known statements. A match at text position p and statement position s votes for
the diagonal p - s: all pairs of one occurrence vote alike. Votes of
neighbouring diagonals, which words put in or left out produce, are merged, and
a span counts if enough of the statement stands in it, counting each place of the
statement once. Much of a notice is common to several licenses, so enough of the
pairs that no other license has must be there too. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.llm.common import table

#: Statements that count only word for word: label and phrase.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

#: Statements of which a part is enough: label and text, in the words of the licenses' own notices.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is "
               "distributed on an as is basis"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    ("cc", "this work is licensed under a creative commons attribution license"),
    ("gpl", "this work is licensed under the gnu general public license version"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("public-domain", "this work is released into the public domain"),
)

#: Share of a notice's word pairs, and of those that only this license has, that must be found, and the largest step between merged diagonals.
ENOUGH, STEP = 0.6, 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SIGNS = "".join(chr(c) for c in range(128) if not chr(c).isdigit() and not "a" <= chr(c) <= "z")


def words_of(text: Column) -> Column:
    """Runs of a-z, 0-9 and all characters beyond ASCII, A-Z lower-cased; null and empty texts have none."""
    plain = F.btrim(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), F.lit(_SIGNS))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))


def pair_hashes(words: Column) -> Column:
    """A hash for each word and its follower; the last word's pair has none, so there are as many pairs as words."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def statement_pairs(spark: SparkSession, phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """One row per word pair of each statement: its hash, place, whether it is ``telling`` (no other label has it), and their numbers.

    Found places are kept as bits of a number, so a statement has at most 64 pairs.
    """
    rows = [(i, label, text, exact) for i, (label, text, exact) in enumerate(
        [(*p, True) for p in phrases] + [(*n, False) for n in notices])]
    found = spark.createDataFrame(rows, "statement int, label string, text string, exact boolean")
    found = found.withColumn("words", words_of(F.col("text"))).withColumn("pairs", F.size("words") - 1)
    found = found.select("statement", "label", "exact", "pairs", F.posexplode(pair_hashes(F.col("words"))).alias("place", "pair"))
    # The statements are a handful of rows.
    same, own = Window.partitionBy("pair"), Window.partitionBy("statement")
    found = found.filter("place < pairs").withColumn("telling", F.min("label").over(same) == F.max("label").over(same))
    return found.withColumn("telling_pairs", F.count_if("telling").over(own))


def license_spans(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", phrases: tuple = PHRASES,
                  notices: tuple = NOTICES) -> DataFrame:
    """Every verified span, and one row with a null ``label`` per document that carries its ``n_words``.

    Columns: the id, ``text_key`` (a hash of the text), ``n_words``, ``label``,
    ``exact``, ``first_word``, ``last_word`` (where the span starts and ends,
    words from 0) and ``share`` of the statement found. Rows that repeat an id
    and its text count once; different texts under one id are documents of their
    own. Other columns are not read. The statements are few, so their pairs are
    broadcast; what is left of a text after the join is its votes and one row for
    its end.
    """
    spark = docs.sparkSession
    end = F.lit(-1).cast("long")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    pairs = F.concat(pair_hashes(words_of(text)), F.array(end))
    placed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), F.posexplode(pairs).alias("at", "pair"))
    known = statement_pairs(spark, phrases, notices).unionByName(
        spark.range(1).select(F.lit(-1).alias("statement"), F.lit(None).cast("string").alias("label"), F.lit(True).alias("exact"),
                              F.lit(1).alias("pairs"), F.lit(0).alias("place"), end.alias("pair"), F.lit(False).alias("telling"),
                              F.lit(0).cast("long").alias("telling_pairs")))
    votes = placed.join(F.broadcast(known), "pair").select("id", "text_key", "statement", "label", "exact", "pairs", "telling_pairs", "at",
                                                           "telling", F.expr("shiftleft(1L, place)").alias("bit"), (F.col("at") - F.col("place")).alias("diagonal"))
    document = ["id", "text_key"]
    statement = [*document, "statement", "label", "exact", "pairs", "telling_pairs"]
    diagonals = votes.groupBy(*statement, "diagonal").agg(
        F.bit_or("bit").alias("found"), F.bit_or(F.when(F.col("telling"), F.col("bit"))).alias("told"), F.min("at").alias("first"), F.max("at").alias("last"))
    # Neighbouring diagonals are one span, unless the statement must stand word for word.
    order = Window.partitionBy(*document, "statement").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > STEP)
    spans = (diagonals.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order))
             .groupBy(*statement, "span").agg(F.bit_or("found").alias("found"), F.bit_or("told").alias("told"), F.min("first").alias("first"), F.max("last").alias("last")))
    share = F.bit_count("found") / F.col("pairs")
    told = F.coalesce(F.bit_count("told"), F.lit(0)) >= ENOUGH * F.col("telling_pairs")
    verified = F.when(F.col("exact"), share == 1).otherwise(
        (share >= ENOUGH) & told & (F.col("last") - F.col("first") < 2 * F.col("pairs")))
    is_end = F.col("statement") == -1
    return spans.filter(verified).select(
        F.col("id").alias(id_col), "text_key", F.when(is_end, F.col("first")).cast("long").alias("n_words"), "label",
        "exact", F.when(~is_end, F.col("first")).cast("long").alias("first_word"),
        F.when(~is_end, F.col("last") + 1).cast("long").alias("last_word"), share.alias("share"))


def scan_licenses(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", phrases: tuple = PHRASES,
                  notices: tuple = NOTICES) -> DataFrame:
    """One row per document: its word count, where phrases stand, and the labels found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases that stand word for word; ``labels`` adds the notices', and ``score``
    is the largest share of a statement found, 0 if there is none. Null and
    empty texts have no words and no labels. Rows that repeat an id and its text
    give one row.
    """
    base = F.col("exact") & F.col("label").isNotNull()
    return license_spans(docs, text_col, id_col, phrases, notices).groupBy(id_col, "text_key").agg(
        F.coalesce(F.max("n_words"), F.lit(0)).cast("long").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"), F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score")).drop("text_key")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license statements of every document."""
    return scan_licenses(table(spark, root, "documents"))
