"""Ingestion, features, stop costs and summaries against DuckDB statements of the same rules."""

import pytest
from lapwise.operators import features, ingest, running_order, summaries
from lapwise.sources.tables import LAP_TIMING, RACE_CALENDAR, WEATHER_SAMPLES


def test_laps_of_a_race_are_shuffled_once(spark, capsys):
    """Latest versions and weather samples are found in the task that a race's laps were dealt to."""
    tables = [spark.createDataFrame([], schema) for schema in (LAP_TIMING, RACE_CALENDAR, WEATHER_SAMPLES)]
    ingest.ingest_race_laps(*tables).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Union" in plan
    assert "Exchange" not in plan.split("Union")[0].split("Window")[-1]
