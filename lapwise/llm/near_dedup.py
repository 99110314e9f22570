"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

1. Each text's set of word shingles gives a signature of minimum hashes. Texts
   with equal sets are one class from here on.
2. Each class is posted under its coordinate-value pairs. Two similar sets agree
   in at least ``needed`` coordinates, so with all pairs ordered from rare to
   frequent they share one among the first ``coordinates - needed + 1``. Only
   these prefixes are kept, and classes that share too few values drop out.
3. Classes that meet in a prefix form a cluster. Its classes come together with
   their whole shingle sets, in bounded blocks; there collisions are counted,
   pairs whose classes are linked already are skipped, and every remaining pair
   above the match threshold is confirmed on the whole sets.
4. The links' connected components are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.functions.sizing import broadcast_if_small
from lapwise.llm.common import mix, shingle_set, stored, table
from lapwise.llm.components import connected_components

SHINGLE_WORDS, PERCENT, COORDINATES = 5, 85, 64

#: Probability of missing a pair that is just similar enough.
MISS = 1e-4

#: Shingles that one task's block of a cluster should hold.
BLOCK_SHINGLES = 2_000_000

_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


def needed_matches(percent: int, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """The most coordinates that may be asked for while a pair at the threshold is missed with probability ``miss``."""
    p, tail = percent / 100, 0.0
    for k in range(coordinates + 1):
        tail += comb(coordinates, k) * p ** k * (1 - p) ** (coordinates - k)
        if tail > miss:
            return max(1, k)
    return coordinates


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles' hashes under each of :data:`COORDINATES` hash functions, as 32-bit values."""
    out = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    flip, factor = _SEEDS[:COORDINATES, None], _SEEDS[COORDINATES:, None] | np.uint64(1)
    for at in range(0, len(shingles), 4096):
        np.minimum(out, ((shingles[None, at:at + 4096] ^ flip) * factor).min(axis=1), out=out)
    # Minima of long texts begin with zeros; mixed, all 32 bits tell them apart.
    return (mix(out) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def text_signatures(docs: DataFrame, text_col: str, id_col: str, words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``set_id`` (equal for equal sets) and ``signature`` of every text."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                s = shingle_set(text or "", words)
                out.append((key, len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None,
                            signature(s) if len(s) else None))
            yield pd.DataFrame(out, columns=["id", "n_shingles", "set_id", "signature"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, n_shingles long, set_id binary, signature array<int>")


def prefix_postings(classes: DataFrame, needed: int) -> DataFrame:
    """``id`` and ``pair`` for each class and each shared coordinate-value pair in its prefix, rare pairs first."""
    posted = classes.select("id", F.posexplode("signature").alias("at", "value"))
    posted = posted.select("id", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value").cast("long")).alias("pair"))
    shared = posted.groupBy("pair").count().filter("count > 1")
    ranked = (posted.join(shared, "pair").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("count", "pair"))).alias("pairs")))
    # Pairs that no other class has come first in the order, so a class with many of them has a short prefix here.
    rest = F.size("pairs") - needed + 1
    return ranked.filter(rest > 0).select("id", F.explode(F.slice("pairs", F.lit(1), rest)).alias("found")).select("id", "found.pair")


def link_block(ids: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], needed: int, percent: int) -> np.ndarray:
    """For each class of one cluster, the position of the first class that it is linked with, directly or through others."""
    n, sizes = len(ids), np.array([len(s) for s in sets])
    _, terms = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(terms, np.cumsum(sizes)[:-1])
    marked, group = np.zeros(int(terms.max()) + 1, dtype=bool), np.arange(n)
    postings: dict[tuple[int, int], list[int]] = {}
    prefix = range(signatures.shape[1] - needed + 1)
    for i in range(n):
        met = [postings.setdefault((c, int(signatures[i, c])), []) for c in prefix]
        others = np.unique(np.fromiter((j for found in met for j in found), dtype=np.int64))
        for found in met:
            found.append(i)
        if not len(others):
            continue
        others = others[group[others] != group[i]]
        matches = (signatures[others] == signatures[i]).sum(axis=1)
        enough = (matches >= needed) & (np.minimum(sizes[others], sizes[i]) * 100 >= percent * np.maximum(sizes[others], sizes[i]))
        others = others[enough][np.argsort(-matches[enough], kind="stable")]
        marked[parts[i]] = True
        for j in others:
            if group[j] != group[i]:
                both = int(np.count_nonzero(marked[parts[j]]))
                if 100 * both >= percent * (int(sizes[i]) + int(sizes[j]) - both):
                    low, high = sorted((group[i], group[j]))
                    group[group == high] = low
        marked[parts[i]] = False
    return group


def confirmed_links(docs: DataFrame, clusters: DataFrame, text_col: str, id_col: str, words: int, needed: int,
                    percent: int) -> DataFrame:
    """Links ``a``-``b`` that connect just what true links within each of ``clusters`` (``id``, ``root``, ``n_shingles``) connect.

    A cluster with more shingles than a block holds is dealt over several
    blocks, and every two of its blocks meet in one task.
    """
    sizes = clusters.groupBy("root").agg(F.sum("n_shingles").alias("total"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int"))
    whole = sizes.agg(F.sum("total")).first()[0] or 0
    buckets = max(1, ceil(whole / BLOCK_SHINGLES * 4))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(other, block), F.greatest(other, block)))
    alone = F.array(F.struct(F.lit(0), F.lit(0)))
    placed = clusters.join(sizes, "root").select(
        "id", "root", F.when(F.col("blocks") > 1, F.col("root").cast("string")).otherwise(
            F.pmod(F.xxhash64("root"), F.lit(buckets)).cast("string")).alias("part"), (F.col("blocks") > 1).alias("large"),
        F.explode(F.when(F.col("blocks") > 1, meets).otherwise(alone)).alias("meeting"))
    members = broadcast_if_small(stored(placed.groupBy("id", "root", "part", "large").agg(F.collect_list("meeting").alias("meetings")), "members"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(members, "id")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(t or "", words) for t in batch.pop("text")]
            yield batch.assign(signature=[signature(s).tobytes() for s in found], shingles=[s.tobytes() for s in found])

    kind = docs.schema[id_col].dataType.simpleString()
    fields = f"id {kind}, root {kind}, part string, large boolean, meetings array<struct<x:int,y:int>>"
    texts = texts.select("id", "root", "part", "large", "meetings", "text").mapInPandas(read, f"{fields}, signature binary, shingles binary")
    texts = texts.select("id", "root", "part", "large", F.explode("meetings").alias("meeting"), "signature", "shingles")

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, own in pdf.groupby("root", sort=False):
            own = own.drop_duplicates("id").sort_values("id")
            ids = own["id"].to_numpy()
            found = link_block(ids, np.array([np.frombuffer(s, dtype=np.int32) for s in own["signature"]]),
                               [np.frombuffer(s, dtype=np.uint64) for s in own["shingles"]], needed, percent)
            linked = found != np.arange(len(ids))
            out.append(pd.DataFrame({"a": ids[linked], "b": ids[found[linked]]}))
        return pd.concat(out).astype(object)

    return texts.groupBy("part", "large", "meeting").applyInPandas(link, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", percent: int = PERCENT,
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their shingle sets share at least ``percent`` of
    their union; a component is named by its smallest id, which is kept. A text
    with fewer words than a shingle has its whole word sequence as one. Null
    texts and texts without words are linked with nothing. Rows that repeat an
    id are marked alike. Other columns are not read.
    """
    needed = needed_matches(percent)
    rows = stored(text_signatures(docs, text_col, id_col, words), "signatures")
    filled = rows.filter("set_id IS NOT NULL")
    classes = filled.groupBy("set_id").agg(F.min("id").alias("id"))
    members = filled.select("id", "set_id").join(classes.withColumnRenamed("id", "class_id"), "set_id").select("id", "class_id")
    firsts = filled.join(members.filter("id = class_id").select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    postings = stored(prefix_postings(firsts, needed), "postings")
    meeting = postings.join(postings.groupBy("pair").agg(F.min("id").alias("first")), "pair").select(F.col("id").alias("a"), F.col("first").alias("b"))
    clusters = connected_components(meeting)
    clusters = clusters.union(clusters.select(F.col("root").alias("node"), "root").distinct()).withColumnRenamed("node", "id")
    clusters = clusters.join(rows.select("id", "n_shingles").dropDuplicates(["id"]), "id")
    links = connected_components(confirmed_links(docs, clusters, text_col, id_col, words, needed, percent))
    copies = members.filter("id <> class_id").distinct()
    named = (copies.join(links, F.col("class_id") == F.col("node"), "left").select("id", F.coalesce("root", "class_id").alias("found"))
             .union(links.select("node", "root")))
    return rows.join(named, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("found", "id").alias("component_id"),
        (F.coalesce("found", "id") == F.col("id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the group of near copies that it belongs to."""
    return near_duplicates(table(spark, root, "documents"))
