"""The trie of conversations that begin alike, and what storing shared turns once would save.

A node is a distinct sequence of first turns. Nodes get their names by cutting
depths in halves, again and again: the name of the prefix at the cut carries over
to everything below it, so upper and lower halves are named at the same time and
a conversation of n turns needs log2(n) steps. Totals of subtrees go the other
way: at each step, the totals of the tries below a cut are grafted onto the nodes
above it, until the blocks reach the root.

No step gathers a conversation or a node's members in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.llm.common import stored
from lapwise.operators.ordering import ordered_index

#: Words are separated by spaces and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

NAME, PARENT = ["a", "b"], ["parent_a", "parent_b"]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per node, the root (depth 0, without text) included.

    ``conv_id`` is the node's smallest member and, with ``depth``, names the node;
    ``parent_conv_id`` that of its parent (null for the root). ``n_convs`` counts
    members, ``n_children`` child nodes, ``n_leaves`` the childless nodes of the
    subtree. ``saved_tokens`` sums, over the subtree, the words of each node's last
    text times its members less one. ``ends_sha256`` is the SHA-256 of the ids of
    the conversations that end at the node, ascending and joined by commas.

    Ids are whole numbers; rows without one belong to no conversation. Turns go by
    ``turn_col``, null first; turns with the same number, repeated rows among
    them, follow each other in a fixed order. A null role or text is an empty one.
    ``conversations`` lists all ids, if some have no turns. Without any
    conversation there are no nodes. Other columns are not read.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    # The length tells where the role ends, so that no two turns give the same content.
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    rows = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), content.alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = ordered_index(rows, ["conv"], [F.asc_nulls_first("turn"), "content"], "depth")
    own = [F.xxhash64(F.lit(part), "depth", "content").alias(part) for part in NAME]
    rows = stored(rows.select("conv", (F.col("depth") - 1).alias("at"), "words", *own), "turns")
    ids = rows.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.filter(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long")))
    paths = stored(prefix_names(rows).select(
        "conv", (F.col("at") + 1).alias("depth"), "words", *(F.col(f"before_{n}").alias(f"parent_{n}") for n in NAME),
        *(F.col(f"before_{n}").bitwiseXOR(F.col(n)).alias(n) for n in NAME)), "paths")
    nodes = stored(_nodes(paths, ids.distinct()), "nodes")
    totals = _with_root(subtree_totals(nodes.filter("depth > 0"), paths), nodes)
    parents = nodes.select(*(F.col(n).alias(f"parent_{n}") for n in NAME), F.col("conv").alias("parent_conv_id"))
    ends = _digests(_ends(paths, ids))
    found = totals.join(ends, NAME, "left").join(parents, PARENT, "left")
    return found.select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def prefix_names(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the name of all that comes before each in its conversation: ``before_a`` and ``before_b``.

    Blocks are numbered from 0 by ``at``, and ``a`` and ``b`` name their content.
    Two neighbours make a block of the next step, which has half as many.
    """
    half, zero = F.shiftright("at", 1), F.lit(0).cast("long")
    if blocks.filter("at > 0").isEmpty():
        return blocks.select("*", *(zero.alias(f"before_{n}") for n in NAME))
    upper = F.col("at") % 2 == 0
    pairs = blocks.groupBy("conv", half.alias("at")).agg(
        *(F.bit_xor(n).alias(n) for n in NAME), *(F.bit_xor(F.when(upper, F.col(n))).alias(f"upper_{n}") for n in NAME),
        F.count(F.lit(1)).alias("size"))
    # A conversation of one block has nothing before it and needs no further step.
    pairs = prefix_names(stored(pairs.filter("at > 0 OR size = 2").drop("size"), "blocks")).select(
        "conv", F.col("at").alias("half"), *(F.col(f"{k}_{n}").alias(f"pair_{k}_{n}") for k in ("before", "upper") for n in NAME))
    joined = blocks.withColumn("half", half).join(pairs, ["conv", "half"], "left")
    before = [F.coalesce(F.when(upper, F.col(f"pair_before_{n}")).otherwise(F.col(f"pair_before_{n}").bitwiseXOR(F.col(f"pair_upper_{n}"))), zero)
              for n in NAME]
    return joined.select(*blocks.columns, *(b.alias(f"before_{n}") for b, n in zip(before, NAME, strict=True)))


def _nodes(paths: DataFrame, ids: DataFrame) -> DataFrame:
    """Every node with its smallest member, its parent's name and the counts of members and children."""
    nodes = paths.groupBy(*NAME).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv"), F.first("depth").alias("depth"),
        F.first("words").alias("words"), *(F.first(p).alias(p) for p in PARENT))
    zero = F.lit(0).cast("long")
    root = ids.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("conv")).filter("n_convs > 0").select(
        "*", F.lit(0).alias("depth"), zero.alias("words"), *(zero.alias(n) for n in NAME),
        *(F.lit(None).cast("long").alias(p) for p in PARENT))
    nodes = nodes.unionByName(root)
    children = nodes.filter("depth > 0").groupBy(*(F.col(f"parent_{n}").alias(n) for n in NAME)).agg(F.count(F.lit(1)).alias("n_children"))
    return nodes.join(children, NAME, "left").withColumn("n_children", F.coalesce("n_children", zero))


def subtree_totals(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Adds ``n_leaves`` and ``saved_tokens`` of each node's subtree.

    At first every node is a block of its own. Each step joins blocks of ``half``
    depths to blocks twice as deep: the totals of all tries that hang on a node at
    the cut go to that node and to those above it in its block, which are found on
    the path of any conversation through it.
    """
    sums = ["n_leaves", "saved_tokens"]
    totals = nodes.select("*", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    deepest, half = nodes.agg(F.max("depth")).first()[0] or 0, 1
    while half < deepest:
        below = totals.filter((F.col("depth") - 1) % (2 * half) == half)
        cut = below.groupBy(*PARENT).agg(F.min("conv").alias("conv"), (F.first("depth") - 1).alias("cut"), *(F.sum(s).alias(s) for s in sums))
        above = cut.select("conv", F.explode(F.sequence(F.col("cut") - half + 1, "cut")).alias("depth"), *sums)
        grafts = above.join(paths.select("conv", "depth", *NAME), ["conv", "depth"]).groupBy(*NAME).agg(*(F.sum(s).alias(f"more_{s}") for s in sums))
        totals = totals.join(grafts, NAME, "left").select(
            *nodes.columns, *((F.col(s) + F.coalesce(f"more_{s}", F.lit(0))).alias(s) for s in sums))
        totals, half = stored(totals, "totals"), 2 * half
    return totals


def _with_root(totals: DataFrame, nodes: DataFrame) -> DataFrame:
    """The totals of all nodes; the root's are those of its children."""
    leaves, saved = totals.filter("depth = 1").agg(F.sum("n_leaves"), F.sum("saved_tokens")).first()
    root = nodes.filter("depth = 0").select("*", F.lit(leaves or 1).cast("long").alias("n_leaves"), F.lit(saved or 0).cast("long").alias("saved_tokens"))
    return totals.unionByName(root)


def _ends(paths: DataFrame, ids: DataFrame) -> DataFrame:
    """Every conversation with the name of the node where it ends; those without turns end at the root."""
    last = paths.groupBy("conv").agg(F.max("depth").alias("depth"))
    ended = paths.join(last, ["conv", "depth"], "left_semi").select("conv", *NAME)
    return ended.unionByName(ids.distinct().join(last, "conv", "left_anti").select("conv", *(F.lit(0).cast("long").alias(n) for n in NAME)))


def _digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node where conversations end.

    The ids are sorted and joined in ranges first, so that a node where very many
    conversations end comes to its last task as a few long strings.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {}
            for a, b, conv in zip(batch["a"], batch["b"], batch["conv"], strict=True):
                found.setdefault((a, b), []).append(conv)
            yield pd.DataFrame([(*name, convs[0], ",".join(map(str, convs))) for name, convs in found.items()],
                               columns=[*NAME, "first", "ids"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, state = None, None
        for batch in batches:
            found = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"], strict=True):
                if (a, b) == name:
                    state.update(b",")
                else:
                    found += [(*name, state.hexdigest())] if name else []
                    name, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(found, columns=[*NAME, "ends_sha256"])
        if name:
            yield pd.DataFrame([(*name, state.hexdigest())], columns=[*NAME, "ends_sha256"])

    order: list[Column | str] = [*NAME, "conv"]
    pieces = ends.repartitionByRange(*order).sortWithinPartitions(*order).select(*order).mapInPandas(
        join, "a long, b long, first long, ids string")
    return pieces.repartition(*NAME).sortWithinPartitions(*NAME, "first").mapInPandas(digest, "a long, b long, ends_sha256 string")
