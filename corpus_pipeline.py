"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as written to
Parquet, and returns them with the same columns; the last returns the packed
pieces. ``run`` applies all stages to the documents table.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.functions.sizing import broadcast_if_small
from lapwise.llm import exact_dedup, language, near_dedup, packing, quality
from lapwise.llm.common import held_out, stored, table

NEAR_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a letter and texts about equally near to two languages.

    Without labelled texts to learn from, languages are not told apart and every text with a letter stays.
    """
    model = language.fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    if model is None:
        return docs.filter(F.col("text").cast("string").rlike(r"\p{L}"))
    found = language.language_of(model, F.col("text").cast("string"))
    return docs.filter((found["lang_pred"] != language.UNDETERMINED) & ~found["ambiguous"])


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that the quality model scores as poor."""
    model = quality.fit_quality(docs, table(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id"))))
    return docs.filter(quality.quality_of(model, F.col("text").cast("string")) >= quality.KEEP_FROM)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of those with equal texts."""
    return _kept(docs, exact_dedup.mark_duplicates, "copies")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, which share :data:`NEAR_PERCENT` of their word shingles or more.

    That is less than the operator asks for by itself: a corpus loses little by a close version too few.
    """
    return _kept(docs, partial(near_dedup.near_duplicates, percent=NEAR_PERCENT), "near-copies")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of full training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack_texts(docs, path, with_ids=False)


def _kept(docs: DataFrame, mark: Callable[..., DataFrame], name: str) -> DataFrame:
    """The documents that ``mark`` keeps; if ids repeat or are missing, rows are told apart by numbers of their own."""
    rows, key = docs, "doc_id"
    if not docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        key = "row_number"
        while key in docs.columns:
            key += "_"
        rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "numbered")
    marks = stored(mark(rows, id_col=key).select(key, "kept"), name)
    return rows.join(broadcast_if_small(marks.filter("NOT kept").select(key)), key, "left_anti").select(docs.columns)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
