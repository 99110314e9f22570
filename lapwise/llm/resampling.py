"""Drawing documents whose words are like those of a target collection.

Words fall into buckets by their checksum. How much more often a bucket occurs
in the target than in the documents is its gain, and the mean gain of a
document's words its weight. Weight plus fixed noise (Gumbel noise from a hash of
the id) is the score; the highest scores are drawn, which is sampling without
replacement with the weights as log odds. The lowest drawn score is found by
halving the range of scores, each time with an exact count of the stored rows, so
the table is never sorted as a whole.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.llm.common import stored, table

#: Longest word run that counts as a feature, buckets, percent of the documents to draw, words that a
#: document needs to be drawn, and the seed of the noise.
RUN_WORDS, BUCKETS, PERCENT, LEAST_WORDS, SEED = 1, 10_000, 10, 20, 2024

#: One counting job tries the thresholds of so many halvings at once.
HALVINGS = 4

#: ASCII letters in lower case and digits stay, other ASCII characters separate words, all other bytes stay.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def text_buckets(text: str | None, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``run_words`` words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    runs = list(words)
    for size in range(2, run_words + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(size))))
    return len(words), np.fromiter(map(zlib.crc32, runs), dtype=np.int64, count=len(runs)) % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; one sum per bucket reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(text_buckets(text, run_words, buckets)[1], minlength=buckets)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    rows = texts.select(F.col(text_col).cast("string").alias("text")).mapInPandas(count, "bucket long, n long")
    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, one added to every count."""
    size = len(documents)
    s, t, all_s, all_t = documents.astype(float), target.astype(float), float(documents.sum()), float(target.sum())
    ratio = (t + 1) * (all_s + size) / ((s + 1) * (all_t + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)


def noise(doc_id: object, seed: int = SEED) -> int:
    """A thousand times Gumbel noise that only depends on the seed and the id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def lowest_of_highest(rows: DataFrame, value: str | Column, wanted: int) -> int:
    """The largest whole number that at least ``wanted`` of the rows reach, found by bisection.

    ``rows`` are at least ``wanted`` stored rows with a whole ``value``, and each
    step counts them anew.
    """
    column = F.col(value) if isinstance(value, str) else value
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        parts = 1 << HALVINGS
        marks = sorted({low + -(-(high - low) * i // parts) for i in range(1, parts + 1)})
        counts = rows.agg(*(F.count_if(column >= F.lit(m)) for m in marks)).first()
        reached = sum(n >= wanted for n in counts)
        low, high = marks[reached - 1] if reached else low, marks[reached] - 1 if reached < len(marks) else high
    return low


def draw_like(docs: DataFrame, target: DataFrame, text_col: str = "text", id_col: str = "doc_id", percent: int = PERCENT,
              least_words: int = LEAST_WORDS, run_words: int = RUN_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every document's ``n_features``, ``weight`` and ``score``, and the ``rank`` of those drawn.

    Drawn are the ``percent`` of the documents with ``least_words`` words or more
    that score highest, ties to the smaller id; the others' rank is null. Ids are
    whole numbers; a row without one comes last among ties. A null or empty text
    has no features and weight 0. Repeated rows each count and may be drawn each;
    other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, run_words, buckets), bucket_counts(target, text_col, run_words, buckets))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["id"].astype(object), batch["text"], strict=True):
                words, found = text_buckets(text, run_words, buckets)
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                out.append((doc_id, words, len(found), weight, weight + noise(doc_id, seed)))
            yield pd.DataFrame(out, columns=["id", "words", "n_features", "weight", "score"]).astype({"id": "Int64"})

    scored = stored(rows.mapInPandas(weigh, "id long, words long, n_features long, weight long, score long"), "weights")
    candidates = scored.filter(F.col("words") >= least_words)
    wanted = candidates.count() * percent // 100
    place = F.coalesce("id", F.lit((1 << 63) - 1))
    drawn = F.lit(False)
    if wanted:
        score = lowest_of_highest(candidates, "score", wanted)
        above = candidates.filter(F.col("score") > score).count()
        # Of the rows with the lowest drawn score, those with the smallest ids: ~id is larger for a smaller id.
        last = ~lowest_of_highest(candidates.filter(F.col("score") == score), F.bitwise_not(place), wanted - above)
        drawn = (F.col("words") >= least_words) & ((F.col("score") > score) | ((F.col("score") == score) & (place <= last)))
    ranked = _ranked(scored.filter(drawn), [F.desc("score"), place, F.col("n_features")])
    # Rows that share the last drawn id are counted out one by one.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    both = ranked.unionByName(scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long")))
    return both.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def _ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in ``order``: sorted in ranges, each numbered from where the last one ends."""
    ranges = stored(rows.orderBy(*order).withColumn("range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    # One row for each shuffle partition is few enough to broadcast.
    return ranges.withColumn("number", number).join(F.broadcast(starts), "range").withColumn(
        "rank", F.col("start") + F.col("number")).drop("range", "start", "number")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to read like the benchmark texts."""
    return draw_like(table(spark, root, "documents"), table(spark, root, "benchmark"))
