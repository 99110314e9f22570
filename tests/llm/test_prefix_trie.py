"""The trie of conversations that begin alike. All chat turns here are made up for the tests."""

import hashlib
import random
import re

from lapwise.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, parent_conv_id string, a string"


def brute_force(sequences):
    nodes = {}
    for conv, turns in sequences.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    out = {}
    for node, members in nodes.items():
        under = [n for n in nodes if n[:len(node)] == node]
        parents = {n[:-1] for n in nodes if n}
        saved = sum((len(nodes[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in under if n)
        ends = ",".join(map(str, sorted(c for c in members if len(sequences[c]) == len(node))))
        out[min(members), len(node)] = (
            min(nodes[node[:-1]]) if node else None, len(members), sum(n[:-1] == node for n in nodes if n),
            sum(n not in parents for n in under), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


def found_nodes(df):
    rows = df.collect()
    out = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_nodes_equal_brute_force(spark):
    rng = random.Random(6)
    sequences = {c: [(rng.choice(["user", ""]), rng.choice(["Hi there", "", "a\tb c"])) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for c in range(90)}
    sequences |= {c: [("user", "same words here")] * 3 for c in range(100, 160)}
    sequences |= {200: [("user", f"turn {i}") for i in range(45)], 201: [("user", f"turn {i}") for i in range(38)] + [("", "other")]}
    rows = [(c, 3 * i, *t, "x", "y", "z") for c, turns in sequences.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    assert found_nodes(conversation_trie(spark.createDataFrame(rows, SCHEMA), ids)) == brute_force(sequences)


def test_nulls_repeated_turns_and_empty_tables(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 5, "user", "b"), (2, 5, "user", "b"), (None, 1, "user", "x"), (3, 1, "user", None)]
    df = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    expected = brute_force({1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "b"), ("user", "b")], 3: [("user", "")]})
    assert found_nodes(conversation_trie(df)) == expected
    assert conversation_trie(df.limit(0)).count() == 0
    assert found_nodes(conversation_trie(df.limit(0), spark.createDataFrame([(8,), (7,), (8,)], "conv_id long"))) == brute_force({7: [], 8: []})
