"""Drawing documents by the words of a target. All texts here are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from lapwise.llm import resampling

SCHEMA = "doc_id long, text string, rank string, score string, id string, range string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, runs):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return [" ".join(words[i:i + n]) for n in range(1, runs + 1) for i in range(len(words) - n + 1)], len(words)


def brute_force(docs, target, percent, least, runs, size):
    def bucket(f):
        return zlib.crc32(f.encode()) % size

    s = Counter(bucket(f) for _, t in docs for f in features(t, runs)[0])
    t = Counter(bucket(f) for x in target for f in features(x, runs)[0])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size)))) for b in range(size)]
    out = {}
    for i, text in docs:
        found, words = features(text, runs)
        weight = math.floor(sum(gain[bucket(f)] for f in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, words]
    able = sorted((i for i in out if out[i][4] >= least), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:len(able) * percent // 100], 1):
        out[i][3] = rank
    return {i: tuple(row[:4]) for i, row in out.items()}


@pytest.mark.parametrize(("percent", "runs", "size"), [(10, 1, 10_000), (35, 3, 50), (100, 1, 7)])
def test_drawn_documents_equal_brute_force(spark, percent, runs, size):
    rng = random.Random(percent)
    vocabulary = ["Boat", "boat", "sea", "port", "é", "ÉTÉ", "x9", "9", "a_b", "wind"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 12))) for _ in range(400)] + [None, "", "-- ..", "sea " * 30_000]
    docs, target = list(enumerate(texts)), ["Boat sea sea port", None, "wind"]
    found = resampling.draw_like(spark.createDataFrame([(*d, "a", "b", "c", "d") for d in docs], SCHEMA).repartition(5),
                                 spark.createDataFrame([(t,) for t in target], "text string"),
                                 percent=percent, least_words=5, run_words=runs, buckets=size)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == brute_force(docs, target, percent, 5, runs, size)


def test_repeated_and_missing_ids_are_drawn_one_by_one(spark):
    rows = [(7, "one two three")] * 10 + [(None, "one two three")] * 3 + [(8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = resampling.draw_like(docs, docs, percent=50, least_words=2).collect()
    assert len(found) == 14 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 7))
    assert resampling.draw_like(docs.limit(0), docs).count() == 0
    assert all(r["rank"] is None for r in resampling.draw_like(docs, docs.limit(0), percent=1).collect())


def test_bisection_finds_the_threshold(spark):
    rng = random.Random(4)
    for values in ([5], [3, 3, 3], [rng.randint(-10**15, 10**15) for _ in range(60)], [rng.randint(-4, 4) for _ in range(60)]):
        rows = spark.createDataFrame([(v,) for v in values], "v long")
        for wanted in {1, len(values) // 2 + 1, len(values)}:
            assert resampling.lowest_of_highest(rows, "v", wanted) == sorted(values, reverse=True)[wanted - 1]
