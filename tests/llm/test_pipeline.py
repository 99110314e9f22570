"""Stages of the corpus pipeline on unusual tables. All texts here are made up for the tests."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_texts_stay_without_language_labels(spark):
    docs = spark.createDataFrame([(1, "A boat.", None), (2, "Été", None), (3, "12 - 3", None), (4, "", None), (5, None, None)], SCHEMA)
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]


def test_only_copies_go_where_ids_repeat(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(1, "one"), (1, "two"), (1, "two"), (2, "one"), (None, "three"), (None, "four"), (None, "one"), (3, long), (3, "five"), (4, f"{long} end")]
    docs = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    found = corpus_pipeline.without_copies(spark, docs, "")
    assert sorted(r["text"] for r in found.collect()) == sorted({t for _, t in rows})
    found = [r["text"] for r in corpus_pipeline.without_near_copies(spark, found, "").collect()]
    assert len(found) == 6 and {"one", "two", "three", "four", "five"} < set(found)
