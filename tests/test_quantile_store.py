"""Season quantiles from merged race sketches against sorted values."""

import os

import numpy as np
import pytest

from lapwise import queries
from lapwise.operators import quantile_store as qs
from lapwise.operators.quantile_store import QuantileStore

SCHEMA = "series_id long, season int, round_number int, a double, b double"


def race(spark, number, values, season=2024):
    return spark.createDataFrame([(1, season, number, float(v), None) for v in values], SCHEMA)


def rank_distance(values, found, share):
    """How far the value's ranks are from the asked one, as a share of the count."""
    low, high = np.mean(values < found), np.mean(values <= found)
    return max(low - share, share - high, 0.0)


def test_new_races_update_the_season(spark, scratch):
    rng = np.random.default_rng(5)
    races = {r: rng.normal(90 + r, 3, 30_000).round(2) for r in (1, 2, 3)}
    store = QuantileStore(spark, os.path.join(scratch, "quantiles"), ["a", "b"], rank_error=0.01)
    store.add(race(spark, 1, races[1]).union(race(spark, 2, races[1][:100])), "first")
    store.add(race(spark, 2, races[2]), "corrected")  # replaces the race's hundred laps
    store.add(race(spark, 3, races[3]).union(race(spark, 1, [1.0, 2.0, 9.0], season=2025)), "third")
    shares = (0.01, 0.5, 0.99)
    found = {(r["season"], r["input"]): r for r in store.quantiles(shares=shares).collect()}
    everything = np.concatenate(list(races.values()))
    assert found[2024, "a"]["values"] == len(everything)
    assert all(rank_distance(everything, v, s) <= 0.01 for v, s in zip(found[2024, "a"]["quantiles"], shares, strict=True))
    assert found[2025, "a"]["quantiles"][1] == 2.0 and (found[2024, "b"]["values"], found[2024, "b"]["quantiles"]) == (0, None)
    assert {r["values"] for r in store.quantiles(version=1).filter("input = 'a'").collect()} == {30_100}
    by_round = {r["round_number"]: r for r in store.quantiles_by_round().filter("season = 2024 AND input = 'a'").collect()}
    for last in races:
        so_far = np.concatenate([races[r] for r in range(1, last + 1)])
        assert by_round[last]["values"] == len(so_far) and rank_distance(so_far, by_round[last]["quantiles"][0], 0.5) <= 0.01


def test_parts_stay_few(spark, scratch, monkeypatch):
    monkeypatch.setattr(qs, "MOST_PARTS", 2)
    store = QuantileStore(spark, os.path.join(scratch, "many_loads"), ["a"])
    for number in range(1, 5):
        store.add(race(spark, number, [number]), str(number))
    assert [len(e["parts"]) for e in store.log.entries()] == [1, 2, 1, 2]
    assert store.quantiles().first()["values"] == 4


def test_fill_values_by_round(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = queries.fill_values_by_round(spark, root).toPandas()
    assert len(found) and not found.duplicated(["series_id", "season", "round_number", "input"]).any()
    last = found.sort_values("round_number").groupby(["series_id", "season", "input"]).last()["numeric_fill"]
    exact = queries.fill_values(spark, root).toPandas().query("text_fill.isna() and numeric_fill.notna()")
    whole = exact[exact["input"].isin(["lap_number", "stint", "round_number"])]
    for r in whole.itertuples():
        assert last[r.series_id, r.season, r.input] == pytest.approx(r.numeric_fill, abs=1)
