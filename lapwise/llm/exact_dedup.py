"""Exact deduplication that treats frequent texts apart.

A text is known by the digest of its characters without white space. Misra-Gries
counters find every digest that may hold a sizeable share of the rows; their
groups are counted exactly with map-side sums, and the few winners are broadcast
so that their copies are marked where they lie. Only the other digests, none of
them frequent, are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.llm.common import stored, table

#: A digest with at least this share of the rows is frequent; tasks keep four counters for each possible one.
FREQUENT_SHARE = 1 / 4096

_SPACE = b" \t\n\x0b\x0c\r"


def text_digests(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id``, ``digest`` and ``length`` of every text; a null text counts as empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            digests = [hashlib.sha256(t.encode("utf-8", "surrogatepass").translate(None, _SPACE)).digest() for t in texts]
            yield pd.DataFrame({"id": batch["id"], "digest": digests, "length": [len(t) for t in texts]})

    return rows.mapInPandas(run, f"id {rows.schema['id'].dataType.simpleString()}, digest binary, length long")


def frequent_candidates(digests: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Every digest with at least ``share`` of the rows, and at most ``4 / 3 / share`` digests in all.

    Each task keeps Misra-Gries counters, which undercount a digest by at most
    ``share / 4`` of the task's rows. A frequent digest's counts therefore add
    up to three quarters of the share or more, and few digests can reach that.
    """
    size = int(4 / share)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            held = held.add(batch["digest"].value_counts(), fill_value=0)
            if len(held) > size:
                held = held - held.nlargest(size + 1).iloc[-1]
                held = held[held > 0]
        if len(held):
            yield pd.DataFrame({"digest": held.index, "count": held.to_numpy().astype("int64")})

    least = max(2.0, 0.75 * share * digests.count())
    counters = digests.select("digest").mapInPandas(count, "digest binary, count long")
    return counters.groupBy("digest").agg(F.sum("count").alias("count")).filter(F.col("count") >= least).select("digest")


def mark_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document: ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of texts that are equal without white space, the longest original stays,
    then the smallest id. Null and empty texts are equal. Rows that repeat an id
    count in the group's size and are marked alike. Other columns are not read.
    """
    rows = stored(text_digests(docs, text_col, id_col), "digests")
    order = F.struct(-F.col("length"), F.col("id"))
    few = F.broadcast(frequent_candidates(rows, share))
    winners = (rows.join(few, "digest", "left_semi").groupBy("digest")
               .agg(F.min_by("id", order).alias("keep_id"), F.count("*").alias("group_size")))
    winners = stored(winners, "frequent-digests")
    frequent = rows.join(F.broadcast(winners), "digest")
    others = rows.join(F.broadcast(winners), "digest", "left_anti")
    group = Window.partitionBy("digest")
    others = others.select("*", F.min_by("id", order).over(group).alias("keep_id"), F.count("*").over(group).alias("group_size"))
    return frequent.unionByName(others).select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return mark_duplicates(table(spark, root, "documents"))
