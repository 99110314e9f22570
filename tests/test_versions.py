"""Stores in versions: whole, readable later, and loaded once; models scored from their store."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from lapwise.operators import models as M
from lapwise.operators.stored_models import ModelStore, score_with_earlier_season
from lapwise.sources.tables import LAP_TIMING
from tests.test_models_and_plans import FEATURE_SCHEMA, _feature_rows


def received(spark, rows):
    """Made-up lap rows from (lap number, day of receipt, seconds)."""
    full = [{**dict.fromkeys(LAP_TIMING.fieldNames()), "series_id": 1, "season": 2024, "round_number": 3, "driver": "ABC", "lap_number": lap,
             "received_at": dt.datetime(2024, 1, day), "lap_time_ns": None if s is None else s * 10**9} for lap, day, s in rows]
    return spark.createDataFrame([tuple(r.values()) for r in full], LAP_TIMING)


def held(store, version=None):
    return {r["lap_number"]: r["lap_time_ns"] and r["lap_time_ns"] // 10**9 for r in store.read(version).collect()}


def test_models_score_later_seasons_from_their_store(spark, scratch):
    first = spark.createDataFrame(_feature_rows(), FEATURE_SCHEMA)
    train = M.training_laps(first)
    path = os.path.join(scratch, "model_store")
    assert ModelStore(spark, path).save(M.fit_ridge(train.filter("driver = 'AAA'")), train.filter("driver = 'AAA'"), "one driver") == 1
    assert ModelStore(spark, path).save(M.fit_ridge(train), train, "all") == 2
    store = ModelStore(spark, path)
    assert [(r["laps"], r["rounds"]) for r in store.training().collect()] == [(train.count(), [1, 2, 3])]
    assert store.training(1).first()["laps"] < train.count()
    # Two seasons later the same laps get what the first season's model gives them; a season without an earlier one gets nothing.
    later = first.withColumn("season", F.lit(2026))
    key = ["round_number", "driver", "lap_number"]
    found = score_with_earlier_season(store.load(), later.unionByName(first))
    assert {(r["season"], r["model_season"]) for r in found.collect()} == {(2026, 2024)}
    direct = M.predict(M.fit_ridge(train), first).select(*key, F.col("pred").alias("direct"))
    assert found.join(direct, key).filter("abs(pred - direct) < 1e-8").count() == first.count()
    unseen = score_with_earlier_season(store.load(), later.withColumn("driver", F.lit("new"))).count()
    assert unseen == first.count()
