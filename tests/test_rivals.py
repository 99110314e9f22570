"""Stops measured against rivals: races worked out by hand, and DuckDB statements over whole tables."""

import pytest

from lapwise import queries
from lapwise.operators import rivals
from tests.compare import assert_same, duck

RACE = ["series_id", "season", "round_number"]


def laps(spark, times, stops, slow=()):
    """Made-up laps of one race: lap times by driver, in-laps by driver, and laps behind the safety car."""
    rows = []
    for driver, own in times.items():
        end = 0.0
        for lap, seconds in enumerate(own, 1):
            end += seconds or 0.0
            into = 5 if lap in stops.get(driver, ()) else None
            out = 5 if lap - 1 in stops.get(driver, ()) else None
            rows.append((1, 2024, 1, driver, lap, None if seconds is None else int(seconds * 1e9), into, out, "4" if lap in slow else "1", end))
    return spark.createDataFrame(rows, "series_id long, season int, round_number int, driver string, lap_number int, lap_time_ns long, "
                                       "pit_in_time_ns long, pit_out_time_ns long, track_status string, lap_end_s double")


def test_saving_by_hand(spark):
    times = {"AAA": [90, 100, 110, 90, 90, 90], "BBB": [90, 90, 90, 90, 130, 141], "CCC": [90, 90, 90, 90, 130, 131], "DDD": [90, 92, 90, 90, None, 90]}
    stops = {"AAA": [2], "BBB": [5]}
    found = rivals.stop_cost_under_safety_car(laps(spark, times, stops, slow=(5, 6))).first()
    assert tuple(found)[3:] == pytest.approx((1, 1, 210 - 180, 271 - (180 + 261) / 2, 30 - 50.5))
    slower = {d: [t and t + 40 * (lap == 5) for lap, t in enumerate(own)] for d, own in times.items()}
    assert tuple(rivals.stop_cost_under_safety_car(laps(spark, slower, stops, slow=(5, 6))).first()) == pytest.approx(tuple(found))
    alone = laps(spark, {"AAA": times["AAA"]}, stops)
    assert rivals.stop_cost_under_safety_car(alone).isEmpty()


def test_undercut_by_hand(spark):
    ahead, behind = [90, 90, 90, 105, 100, 90, 90], [91, 90, 104, 95, 88, 90, 90]
    found = rivals.undercut_outcomes(laps(spark, {"AAA": ahead, "BBB": behind}, {"AAA": [4], "BBB": [3]})).collect()
    assert [tuple(r)[3:] for r in found] == [("BBB", 3, "AAA", 4, 1.0, -7.0, 8.0, True)]
    for stops in ({"AAA": [3], "BBB": [3]}, {"BBB": [3]}, {"AAA": [1, 4], "BBB": [3]}, {"AAA": [4], "BBB": [3, 5]}, {"AAA": [4, 5], "BBB": [3]},
                  {"AAA": [7], "BBB": [3]}):
        assert not [r for r in rivals.undercut_outcomes(laps(spark, {"AAA": ahead, "BBB": behind}, stops)).collect() if r["in_lap"] == 3], stops


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_rivals_equal_their_statements(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    assert_same(queries.stop_cost_under_safety_car(spark, root), duck(root, rivals.STOP_COST_UNDER_SAFETY_CAR_SQL), RACE)
    assert_same(queries.undercut_outcomes(spark, root), duck(root, rivals.UNDERCUT_OUTCOMES_SQL), [*RACE, "driver", "in_lap"])
