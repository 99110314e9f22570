"""Operators that compare texts with each other. All texts here are made up for the tests."""

import random

import numpy as np
import pytest

from lapwise.llm import exact_dedup, near_dedup, quotations
from lapwise.llm.components import connected_components

SCHEMA = "doc_id long, text string, kept string, component_id string"


def documents(spark, texts):
    """Rows with ids from 0 and two columns whose names clash with those of the results."""
    return spark.createDataFrame([(i, t, "k", "c") for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("share", [1 / 4096, 1 / 8])
def test_exact_copies(spark, share):
    texts = ["a b", "ab", None, "", " \t", "a  b", "c", "ab ", *["often"] * 40, "of ten", *(f"t{i}" for i in range(30))]
    docs = documents(spark, texts).repartition(4)
    found = {r["doc_id"]: r for r in exact_dedup.mark_duplicates(docs, share=share).collect()}
    assert len(found) == len(texts)
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"}), []).append(i)
    for members in groups.values():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        assert all(found[i]["keep_id"] == keep and found[i]["group_size"] == len(members) and found[i]["kept"] == (i == keep) for i in members)
    assert exact_dedup.mark_duplicates(docs.limit(0)).count() == 0


def test_frequent_digests_are_all_found(spark):
    rows = [("hot",)] * 300 + [("warm",)] * 150 + [(f"r{i}",) for i in range(550)]
    random.Random(1).shuffle(rows)
    digests = spark.createDataFrame(rows, "digest string").selectExpr("cast(digest as binary) digest").repartition(7)
    found = {bytes(r[0]) for r in exact_dedup.frequent_candidates(digests, 0.1).collect()}
    assert {b"hot", b"warm"} == found


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts, percent):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 2000])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    rng = random.Random(19)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", " ", "one two", "ONE  two", "one two three", "É a b c d", "é a b c d"]
    for size in (60, 200, 400):
        base = [rng.choice(words) for _ in range(size)]
        for edits in range(30):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + edits // 6)):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy))
    passage = [rng.choice(words) for _ in range(60)]
    texts += [" ".join(passage + [rng.choice(words) for _ in range(rng.randint(5, 80))]) for _ in range(30)]
    rng.shuffle(texts)
    docs = documents(spark, texts).repartition(3)
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs).collect()}
    expected = brute_force(texts, 85)
    assert [found[i]["component_id"] for i in range(len(texts))] == expected
    assert all(found[i]["n_shingles"] == len(shingles(t)) and found[i]["kept"] == (expected[i] == i) for i, t in enumerate(texts))


def test_signatures_of_unrelated_long_texts_differ():
    rng = np.random.default_rng(29)
    found = np.concatenate([near_dedup.signature(rng.integers(0, 2**64, 100_000, dtype=np.uint64)) for _ in range(40)])
    assert len(np.unique(found)) == len(found)


def test_near_copies_of_nothing(spark):
    assert near_dedup.near_duplicates(documents(spark, [])).count() == 0
    assert [r["kept"] for r in near_dedup.near_duplicates(documents(spark, [None, "", None])).collect()] == [True] * 3


def test_components_of_a_long_chain(spark):
    ids = random.Random(23).sample(range(1000), 60)
    edges = spark.createDataFrame([*zip(ids, ids[1:], strict=False), (2000, 2001), (2001, 2000), (3000, 3000)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert found == {i: min(ids) for i in ids if i != min(ids)} | {2001: 2000}


# Made-up messages: 1 <- 2 <- 4 and 1 <- 3; 5 wraps its quote anew; 6 quotes a part; 7 repeats 1; 8 quotes nobody known.
MESSAGES = [
    (1, "user", "How do I mend a net?\n\nMine has a hole."),
    (2, "assistant", "With twine.\n\nAnn wrote:\n> How do I mend a net?\n>\n> Mine has a hole."),
    (3, "assistant", "Buy one.\n> how do I  mend a net?\n> \n> Mine has a hole."),
    (4, "user", "Thanks!\n> With twine.\n>\n> Ann wrote:\n>> How do I mend a net?\n>>\n>> Mine has a hole."),
    (5, None, "Good.\n\nBob wrote:\n> Thanks!\n>> With\n> > twine."),
    (6, "user", "> Mine has a hole.\nSew it."),
    (7, "user", "How do I mend a net?\n\nMine has a hole."),
    (8, "user", "Hm.\n> never said"),
    (9, "user", None), (10, "user", ""), (10, "user", ""),
]


def test_conversations_from_quotes(spark):
    rows = spark.createDataFrame([(*m, "x") for m in MESSAGES], "message_id long, role string, text string, position string")
    found = {r["message_id"]: r for r in quotations.link_quotations(rows).collect()}
    assert {i: r["parent_id"] for i, r in found.items()} == {1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 1, 7: None, 8: None, 9: None, 10: None}
    assert [(found[i]["conversation_id"], found[i]["position"]) for i in range(1, 11)] == [
        (1, 0), (1, 1), (1, 1), (1, 2), (1, 3), (1, 1), (7, 0), (8, 0), (9, 0), (10, 0)]
    assert [found[i]["own_text"] for i in (2, 4, 5, 6, 9)] == ["With twine.", "Thanks!", "Good.", "Sew it.", ""]
    assert found[5]["chat_turn"] == "<|im_start|>user\nGood.<|im_end|>\n"
    assert quotations.link_quotations(rows.limit(0)).count() == 0


def parents(spark, texts):
    rows = spark.createDataFrame(list(texts.items()), "message_id long, text string")
    return {r["message_id"]: r["parent_id"] for r in quotations.link_quotations(rows, role_col=None).collect()}


@pytest.mark.parametrize("partitions", [1, 8])
def test_replies_join_the_latest_of_equal_openings(spark, partitions):
    # Made-up messages: forty conversations that all open with the same words.
    texts = {}
    for i in range(0, 120, 3):
        texts |= {i: "Hello!", i + 1: f"Number {i}?\n> Hello!", i + 2: f"Yes.\n> Number {i}?\n>> Hello!"}
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert parents(spark, texts) == {i: i - 1 if i % 3 else None for i in texts}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_replies_between_quoted_passages(spark):
    # Made-up messages: 3 answers two paragraphs of 1 in turn, 4 answers one of those answers, 5 shares a greeting with 2.
    texts = {1: "Hi all,\n\nWho has twine?\n\nIt rains.\n\nWho has a boat?", 2: "Hi all,\n\nthe harbour is shut.",
             3: "> Who has twine?\nI have.\n> Who has a boat?\nAnn has.", 4: "> Ann has.\nNo more.",
             5: "> Hi all,\nHello.\n> Who has a boat?\nNot me."}
    assert parents(spark, texts) == {1: None, 2: None, 3: 1, 4: 3, 5: 1}


def test_replies_to_missing_messages(spark):
    # Made-up messages: 2, 5 and 9 are missing, 6 is empty; 8 and 10 share their greeting with 9.
    texts = {1: "Is the ferry late?", 3: "When?\n> It is.\n>> Is the ferry late?", 4: "At noon.\n> When?\n>> It is.\n>>> Is the ferry late?",
             6: "", 7: "Good.\n> \n>> Sure?\n>>> At noon.\n>>>> When?", 8: "Dear all,\n\nlunch is ready.", 10: "Dear all,\n\nlunch is over.",
             11: "So be it.\n> Dear all,\n>\n> no ferry.\n>> At noon."}
    assert parents(spark, texts) == {1: None, 3: 1, 4: 3, 6: None, 7: 4, 8: None, 10: None, 11: 4}
