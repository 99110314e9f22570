"""Weather and tyre-age effects: laps worked out by hand, and DuckDB statements over whole tables."""

import pytest

from lapwise import queries
from lapwise.operators import effects
from tests.compare import assert_same, duck

RACE = ["series_id", "season", "round_number"]


def test_weather_effect_by_hand(spark):
    rows = [(90.0, 30.0, False, "1"), (92.0, 31.0, False, "1"), (94.0, 32.0, True, "1"), (97.0, float("nan"), True, "1"),
            (91.0, None, None, "1"), (150.0, 40.0, True, "4")]
    laps = [(1, 2024, 1, int(t * 1e9), False, None, None, status, temp, rain) for t, temp, rain, status in rows]
    laps += [(1, 2024, 2, int(80e9), False, None, None, "1", 25.0, False)] * 2 + [(1, 2024, 3, int(80e9), False, 5, None, "1", None, None)]
    ingested = spark.createDataFrame(laps, "series_id long, season int, round_number int, lap_time_ns long, deleted boolean, "
                                     "pit_in_time_ns long, pit_out_time_ns long, track_status string, track_temp double, rainfall boolean")
    found = {r["round_number"]: tuple(r)[3:] for r in effects.weather_pace_effect(ingested).collect()}
    assert found[1] == pytest.approx((5, 3, 2.0, 2, 2, -1.0, 3.5, 4.5))
    assert found[2] == (2, 2, None, 2, 0, 0.0, None, None)
    assert found[3] == (0, 0, None, 0, 0, None, None, None)


def test_tyre_degradation_by_hand(spark):
    stints = {("ABC", 1, "SOFT"): [(2, 0.0), (3, 0.2), (4, 0.4)], ("XYZ", 1, "SOFT"): [(7, 5.0), (8, 5.1)], ("XYZ", 2, "HARD"): [(1, 1.0)]}
    laps = [(1, 2024, 1, d, 10 + age, s, c, age, delta, False, False) for (d, s, c), own in stints.items() for age, delta in own]
    laps += [(1, 2024, 1, "ABC", 1, 1, "SOFT", 1, 9.0, False, False), (1, 2024, 1, "ABC", 20, 1, "SOFT", 9, 30.0, True, False)]
    features = spark.createDataFrame(laps, "series_id long, season int, round_number int, driver string, lap_number int, stint int, "
                                     "compound string, tyre_life int, lap_delta_s double, is_pit_lap boolean, is_safety_car boolean")
    found = {r["compound"]: tuple(r)[4:] for r in effects.tyre_degradation(features).collect()}
    assert found["SOFT"] == pytest.approx((5, 2, (0.4 + 0.05) / 2.5)) and found["HARD"] == (1, 1, None)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_effects_equal_their_statements(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    assert_same(queries.weather_pace_effect(spark, root), duck(root, effects.WEATHER_PACE_EFFECT_SQL), RACE)
    assert_same(queries.tyre_degradation(spark, root), duck(root, effects.TYRE_DEGRADATION_SQL), [*RACE, "compound"])
