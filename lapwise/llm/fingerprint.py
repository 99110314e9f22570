"""I-Match fingerprints over randomised lexicons.

Only terms within a band of inverse document frequency count: neither words that
many documents have, nor rare ones such as typing errors. Each part of a
fingerprint looks at the text through its own random lexicon, thinned out until
it holds few of the text's terms, and hashes those terms in sorted order. An
edit changes the parts whose few terms it touches and leaves the others equal,
so the share of equal parts tells how alike two texts are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapwise.llm.common import mix, table, word_hashes

#: The band: terms in at least one of 2,000 documents and at most one of 20.
RAREST, COMMONEST = 1 / 2000, 1 / 20

#: Random lexicons, that is parts of a fingerprint, each of four hexadecimal digits.
LEXICONS = 32

#: Documents in order that are worth a task of their own; larger tables give every task more.
ROWS_IN_ORDER = 5000

_SEEDS = mix(np.arange(1, LEXICONS + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_COUNTED = 1_500_000


def document_frequencies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``term`` (a hash) and the number of documents that have it, over whole texts; tasks add up what they read."""
    rows = docs.select(F.col(text_col).cast("string").alias("text")).filter("text IS NOT NULL")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(np.unique(word_hashes(text, signs=True)))
                size += len(held[-1])
                if size > _COUNTED:
                    yield _summed(held)
                    held, size = [], 0
        if size:
            yield _summed(held)

    return rows.mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _summed(terms: list[np.ndarray]) -> pd.DataFrame:
    term, n = np.unique(np.concatenate(terms), return_counts=True)
    return pd.DataFrame({"term": term.view(np.int64), "n": n.astype(np.int64)})


def band_lexicon(docs: DataFrame, text_col: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """The sorted hashes of all terms whose share of documents lies in the band.

    A text with d different terms adds d to the frequencies' sum, so at most
    ``mean d / rarest`` terms can reach the band, however many documents there are.
    """
    count = docs.count()
    found = document_frequencies(docs, text_col).filter(F.col("n").between(math.ceil(rarest * count), max(1, int(commonest * count))))
    return np.sort(found.select("term").toPandas()["term"].to_numpy(dtype=np.int64).view(np.uint64))


def fingerprint(text: str, lexicon: np.ndarray) -> str:
    """The text's fingerprint: equal for texts with the same terms.

    A text without a term in the band is known by all its terms, and one without
    terms by zeros.
    """
    terms = np.unique(word_hashes(text, signs=True))
    if len(lexicon) and len(terms):
        at = np.searchsorted(lexicon, terms)
        inside = terms[lexicon[np.minimum(at, len(lexicon) - 1)] == terms]
        terms = inside if len(inside) else terms
    if not len(terms):
        return "0" * 4 * LEXICONS
    drawn = mix(terms[None] ^ _SEEDS[:, None])
    # A lexicon of density 2^-k holds the terms drawn under 2^(64-k); the thinnest one that holds any is used.
    least = drawn.min(axis=1, keepdims=True)
    bound = np.exp2(np.floor(np.log2(least.astype(np.float64) + 1)) + 1)
    parts = np.where(drawn < bound, mix(terms)[None], np.uint64(0)).sum(axis=1, dtype=np.uint64)
    return (mix(parts) >> np.uint64(48)).astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The share of equal parts of two fingerprints."""
    return sum(a[i:i + 4] == b[i:i + 4] for i in range(0, len(a), 4)) / LEXICONS


def fingerprint_texts(docs: DataFrame, lexicon: np.ndarray, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Each document's ``fingerprint``; a null text counts as empty, and other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t or "", shared.value) for t in batch], dtype=object)

    return docs.select(F.col(id_col), find(F.col(text_col).cast("string")).alias("fingerprint"))


def with_followers(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """All texts in parts of consecutive ids, each part ending with a copy of the text that follows it.

    Columns: ``part``, ``id`` (0 or an empty text where it is null), ``known`` (false
    for those), ``text`` and ``follows`` (true for the copies).
    The last text is followed by the first. The whole texts move once. There are at
    most as many parts as the session has shuffle partitions, so what the driver
    holds of them follows the cluster, not the table.
    """
    kind = docs.schema[id_col].dataType
    textual = isinstance(kind, T.StringType)
    rows = docs.select(F.coalesce(F.col(id_col), F.lit("" if textual else 0).cast(kind)).alias("id"), F.col(id_col).isNotNull().alias("known"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # Text ids go by their first six bytes read as a number, which keeps their order.
    digits = F.rpad(F.hex(F.substring(F.col("id").cast("binary"), 1, 6)), 12, "0") if textual else None
    place = (F.conv(digits, 16, 10) if textual else F.col("id")).cast("double").alias("place")
    ids = rows.select(place)
    most = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(most, math.ceil(ids.count() / ROWS_IN_ORDER)))
    inner = ids.approxQuantile("place", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    bounds = [-math.inf, *(sorted(set(inner)) or [0.0]), math.inf]
    deal = Bucketizer(splits=bounds, inputCol="place", outputCol="part")
    firsts = deal.transform(rows.select("id", place)).groupBy("part").agg(F.min("id")).collect()
    firsts = sorted((int(part), first) for part, first in firsts)
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    follows = rows.sparkSession.createDataFrame(list(before.items()), f"id {rows.schema['id'].dataType.simpleString()}, before int")
    dealt = deal.transform(rows.select("*", place)).join(F.broadcast(follows), "id", "left")
    own = F.struct(F.col("part").cast("int").alias("part"), F.lit(False).alias("follows"))
    copy = F.struct(F.col("before").alias("part"), F.lit(True).alias("follows"))
    places = F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy)))
    return (dealt.select("id", "known", "text", places.alias("to")).select("to.part", "id", "known", "text", "to.follows")
            .repartitionById(len(bounds) - 1, F.col("part")).sortWithinPartitions("part", "follows", "id"))


def compare_edited(docs: DataFrame, lexicon: np.ndarray, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """How well fingerprints stand an edit: each text against itself with its last quarter replaced, and against the next.

    The replacement is the start of the next document by ascending id, a number or text.
    A null text counts as empty, and a null id has the place of 0 or of an empty
    text. Repeated rows follow each other.
    """
    rows = with_followers(docs, text_col, id_col)
    shared: Broadcast = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            out = []
            for part, *key, text, follows in zip(*(batch[c] for c in batch), strict=True):
                own = fingerprint(text, shared.value)
                if last is not None and last[0] == part and not last[4]:
                    _, before, old, found, _ = last
                    quarter = len(old) // 4
                    edited = old[:len(old) - quarter] + text[:quarter]
                    changed = fingerprint(edited, shared.value)
                    out.append((*before, len(old), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                                found, changed, likeness(found, changed), likeness(found, own)))
                last = (part, key, text, own, follows)
            yield pd.DataFrame(out, columns=columns)

    measures = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    columns = ["id", "known", *measures]
    compared = rows.mapInPandas(run, f"id {rows.schema['id'].dataType.simpleString()}, known boolean, n_chars long, edited_sha256 string, "
                                     "fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    return compared.select(F.when(F.col("known"), F.col("id")).alias(id_col), *measures)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, with its likeness to an edited copy and to the next document."""
    docs = table(spark, root, "documents")
    return compare_edited(docs, band_lexicon(docs))
