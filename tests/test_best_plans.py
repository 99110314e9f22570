"""The fastest tyre plans, against all plans written out."""

from itertools import product
from types import SimpleNamespace

import numpy as np
import pytest
from lapwise.plans import optimal
from lapwise.plans import scoring


def seconds(run, plan):
    """The plan's time, lap by lap."""
    total, at = (len(plan) - 1) * run.pit_loss_s, 0
    for k, (compound, laps) in enumerate(plan, 1):
        for age in range(1, laps + 1):
            if at < len(run.lap_s):
                total += run.lap_s[at] + k * run.stint_s + age * run.age_s + run.compound_s[run.compounds.index(compound)]
            at += 1
    return total


def all_plans(run, stops, step):
    lengths = [p for p in product(range(8, run.total_laps, step), repeat=stops) if 8 <= run.total_laps - sum(p) <= 35]
    for laps, compounds in product(lengths, product(run.compounds, repeat=stops + 1)):
        if len(set(compounds)) > 1:
            yield tuple(zip(compounds, (*laps, run.total_laps - sum(laps)), strict=True))


@pytest.mark.parametrize(("laps", "rows", "step", "n", "terms"), [
    (30, 30, 2, 10, [0.3, -0.2, 0.1]), (33, 29, 2, 4, [0.0, 0.0, 0.5]), (34, 34, 1, 1, [0.0, 0.0]), (45, 45, 3, 3, [0.1, 0.2]),
    (16, 10, 2, 10, [0.0, 0.0]), (15, 15, 2, 3, [0.1, 0.2]), (40, 40, 2, 5, [0.4]), (40, 40, 2, 5, []), (60, 3, 9, 2, [0.0, 1.0])])
def test_fastest_plans_equal_enumeration(laps, rows, step, n, terms):
    rng = np.random.default_rng(laps)
    run = SimpleNamespace(total_laps=laps, lap_s=rng.normal(90, 1, rows), compounds=["HARD", "MEDIUM", "SOFT"][:len(terms)],
                          compound_s=terms, stint_s=0.3, age_s=0.05, pit_loss_s=2.0)
    found = {}
    for total, compounds, lengths in optimal.run_plans(run, n, step, 3):
        found.setdefault(len(lengths) - 1, {})[tuple(zip(compounds, lengths, strict=True))] = total
    for stops in (1, 2, 3):
        every = {p: seconds(run, p) for p in all_plans(run, stops, step)}
        limit = sorted(every.values())[:n]
        own = found.get(stops, {})
        assert len(own) >= len(limit) and all(abs(every[p] - s) < 1e-6 for p, s in own.items())
        # Nothing that could be among the n fastest is missing, plans that tie with the last included.
        assert {p for p, s in every.items() if s <= limit[-1] + 1e-6} <= set(own) if limit else not own


def test_plans_laid_over_laps(spark):
    """Made-up plans over a run of nine laps: one that ends early, one with stints of no or negative laps, one longer than the run, an empty one."""
    features = spark.createDataFrame([(1, 2024, 3, "AAA", 2 * i, "WET", 7, 20 + i) for i in range(1, 10)],
                                     "series_id long, season int, round_number int, driver string, lap_number int, compound string, stint int, tyre_life int")
    plans = [[("SOFT", 3), ("HARD", 4)], [("SOFT", 0), ("HARD", -2), ("SOFT", 2), ("HARD", 6)], [("HARD", 5), ("SOFT", 40)], []]
    laid = scoring.plan_laps(spark.createDataFrame([(1, 2024, 3, "AAA", p) for p in plans],
                             "series_id long, season int, round_number int, driver string, stints array<struct<compound:string,laps:int>>"), features)
    expected = set()
    for plan in plans:
        states = [(compound, k, age, True) for k, (compound, n) in enumerate(plan, 1) for age in range(1, n + 1)]
        for i in range(1, 10):
            expected.add((str(plan), i, 2 * i, *(states[i - 1] if i <= len(states) else ("WET", 7, 20 + i, False))))
    found = [(str([tuple(s) for s in r["stints"]]), *r[5:]) for r in laid.collect()]
    assert len(found) == len(expected) and set(found) == expected
    # No work on arrays is left for each lap: it is done before the laps are taken apart.
    assert "lambda" not in laid._jdf.queryExecution().optimizedPlan().toString().split("Generate explode(slice")[0]
