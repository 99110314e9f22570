"""Models against closed forms; plans, totals and draws against brute-force forms on small built inputs."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapwise import queries
from lapwise.keys import RACE, RUN
from lapwise.operators import models as M
from lapwise.plans import candidates as cand
from lapwise.plans import scoring

FEATURE_SCHEMA = T.StructType(
    [T.StructField("series_id", T.LongType()), T.StructField("season", T.IntegerType()),
     T.StructField("round_number", T.IntegerType()), T.StructField("driver", T.StringType()),
     T.StructField("lap_number", T.IntegerType()), T.StructField("stint", T.IntegerType()),
     T.StructField("tyre_life", T.IntegerType()), T.StructField("compound", T.StringType()),
     T.StructField("team", T.StringType()), T.StructField("track_status", T.StringType()),
     T.StructField("event_name", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ["air_temp", "track_temp", "humidity", "wind_speed",
                                                  "wind_direction", "lap_time_s", "race_median_s", "lap_delta_s"]]
    + [T.StructField("is_pit_lap", T.BooleanType()), T.StructField("is_safety_car", T.BooleanType())]
)


def _feature_rows(seed=7, n=80, drivers=("AAA", "BBB", "CCC"), rounds=(1, 2, 3, 17)):
    """Made-up feature laps with nulls in inputs, for model and plan checks."""
    rng = np.random.default_rng(seed)
    rows = []
    for d, r in itertools.product(drivers, rounds):
        for lap in range(1, n // len(rounds) + 1):
            comp = ["SOFT", "MEDIUM", "HARD"][(lap // 8) % 3]
            delta = float(rng.normal(0, 1)) + (0.5 if comp == "HARD" else 0.0) + 0.02 * lap
            rows.append((
                1, 2024, r, d, lap, lap // 8 + 1, lap % 8 + 1,
                None if lap == 5 else comp, "T" + d[0], "1" if lap % 7 else None, f"Race {r}",
                None if lap == 3 else 20.0 + lap % 5, 30.0 + r, 50.0, 2.0 + (lap % 3), None,
                90.0 + delta, 90.0, delta, False, False,
            ))
    return rows


@pytest.fixture(scope="module")
def feats(spark):
    return spark.createDataFrame(_feature_rows(), FEATURE_SCHEMA)


def _closed_form(train_pdf, alpha=1.0):
    """Ridge by the normal equations in NumPy: median/mode fills, one indicator per level, free intercept."""
    cols = {}
    for c in M.NUMERIC_INPUTS:
        v = train_pdf[c].astype(float)
        fill = v.median() if v.notna().any() else 0.0
        cols[c] = v.fillna(fill).to_numpy()
    for c in M.CATEGORICAL_INPUTS:
        v = train_pdf[c]
        counts = v.dropna().value_counts()
        mode = sorted(counts[counts == counts.max()].index)[0] if len(counts) else None
        v = v.fillna(mode)
        for level in sorted(v.dropna().unique()):
            cols[f"{c}={level}"] = (v == level).astype(float).to_numpy()
    names = list(cols)
    x = np.column_stack([cols[n] for n in names] + [np.ones(len(train_pdf))])
    y = train_pdf[M.TARGET].to_numpy()
    pen = np.diag([alpha] * len(names) + [0.0])
    w = np.linalg.solve(x.T @ x + pen, x.T @ y)
    return dict(zip(names + [M.INTERCEPT], w))


def test_ridge_matches_closed_form(feats):
    train = M.training_laps(feats)
    got = {r.feature: r.weight for r in M.fit_ridge(train).weights.collect()}
    want = _closed_form(train.toPandas())
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-8), k


def test_iterative_solver_matches_direct(feats):
    train = M.training_laps(feats)
    direct = {r.feature: r.weight for r in M.fit_ridge(train).weights.collect()}
    iterative = {r.feature: r.weight for r in M.fit_ridge(train, iterative=True).weights.collect()}
    for k in direct:
        assert iterative[k] == pytest.approx(direct[k], abs=1e-7), k


def test_unseen_levels_score_as_zero(spark, feats):
    model = M.fit_ridge(M.training_laps(feats))
    test = M.test_laps(feats).withColumn("driver", F.lit("ZZZ"))
    w = {r.feature: r.weight for r in model.weights.collect()}
    assert not any(k.startswith("driver=ZZZ") for k in w)
    scored = model.score(test).select("pred_delta").collect()
    assert all(r.pred_delta is not None and math.isfinite(r.pred_delta) for r in scored)


def _brute_plans(total, compounds, stops, min_stint=8, max_stint=35, step=2):
    out = set()
    for k in range(1, stops + 1):
        for comps in itertools.product(compounds, repeat=k + 1):
            if len(set(comps)) < 2:
                continue
            for lead in itertools.product(range(min_stint, total + 1, step), repeat=k):
                last = total - sum(lead)
                if min_stint <= last <= max_stint:
                    out.add(tuple(zip(comps, list(lead) + [last])))
    return out


@pytest.mark.parametrize("total,compounds,stops", [(44, ["HARD", "MEDIUM"], 2), (57, ["HARD", "MEDIUM", "SOFT"], 2),
                                                   (20, ["SOFT", "HARD"], 1), (15, ["SOFT", "HARD"], 0)])
def test_candidate_plans_match_enumeration(spark, total, compounds, stops):
    runs = spark.createDataFrame([(1, 2024, 1, "AAA", total, stops, compounds)],
                                 "series_id long, season int, round_number int, driver string, total_laps int, "
                                 "stops int, compounds array<string>")
    got = {tuple((s.compound, s.laps) for s in r.stints) for r in cand.candidate_plans(runs).collect()}
    assert got == _brute_plans(total, compounds, stops)
    assert all(sum(laps for _, laps in p) == total for p in got)


def test_plan_text_parsing(spark):
    # Made-up requests, including malformed ones.
    reqs = spark.createDataFrame(
        [(1, " soft: 18, medium :22"), (2, "hard-10"), (3, "x12"), (4, "SOFT:10,"), (5, ""), (6, "M:+5, h:-3"),
         (7, None)], "request_id long, plan_text string",
    ).select("request_id", F.lit(1).cast("long").alias("series_id"), F.lit(2024).alias("season"),
             F.lit(1).alias("round_number"), F.lit("AAA").alias("driver"), "plan_text")
    got = {r.request_id: r for r in cand.custom_plans(reqs).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6}
    assert [(s.compound, s.laps) for s in got[1].stints] == [("SOFT", 18), ("MEDIUM", 22)]
    assert [(s.compound, s.laps) for s in got[6].stints] == [("M", 5), ("H", -3)]
    for bad in (2, 3, 4, 5):
        assert got[bad].valid is False and got[bad].stints is None


def _formula(df):
    """A fixed lap scorer: base pace plus tyre wear and a compound offset."""
    offset = F.when(F.col("compound") == "SOFT", 0.0).when(F.col("compound") == "MEDIUM", 0.4).otherwise(0.9)
    return df.withColumn("pred_s", F.lit(90.0) + 0.05 * F.col("tyre_life") + offset + 0.001 * F.col("lap_number"))


def test_segment_totals_equal_laid_out_plans(spark, feats):
    # One run misses lap 6, so the plan's end is cut while every stop is still charged.
    laps = feats.filter(~((F.col("driver") == "BBB") & (F.col("lap_number") == 6)))
    plans = spark.createDataFrame(
        [(1, 2024, 1, "AAA", [("SOFT", 8), ("HARD", 12)]), (1, 2024, 1, "BBB", [("MEDIUM", 10), ("SOFT", 10)]),
         (1, 2024, 2, "CCC", [("HARD", 4), ("SOFT", 4), ("MEDIUM", 4)]), (1, 2024, 3, "AAA", [("SOFT", 30)])],
        "series_id long, season int, round_number int, driver string, stints array<struct<compound:string,laps:int>>",
    )
    costs = spark.createDataFrame([(1, 2024, r, 20.0) for r in (1, 2, 3, 17)],
                                  "series_id long, season int, round_number int, centre_s double")
    totals = {tuple(r[c] for c in RUN): r.total_time_s
              for r in scoring.plan_totals(plans, laps, _formula, costs).collect()}
    laid = scoring.plan_laps(plans, laps)
    other = laps.drop("compound", "stint", "tyre_life")
    brute = _formula(laid.join(other, RUN + ["lap_number"], "inner")).groupBy(*RUN, "stints").agg(
        F.sum("pred_s").alias("s"), (F.size(F.first("stints")) - 1).alias("stops")).collect()
    assert len(brute) == len(totals) == 4
    for r in brute:
        assert totals[tuple(r[c] for c in RUN)] == pytest.approx(r.s + 20.0 * r.stops, abs=1e-9)


def test_segments_end_with_the_longest_stint_that_needs_them(spark, feats):
    run = feats.select(*RUN).distinct().orderBy(*RUN).limit(1)
    stints = [("SOFT", 6), ("HARD", 8)]
    plans = run.select(*RUN, F.array(*[F.struct(F.lit(c).alias("compound"), F.lit(n).alias("laps")) for c, n in stints]).alias("stints"))
    laps = scoring.positioned_laps(feats)
    rows = scoring.plan_stint_rows(plans, laps.select(*RUN, "run_rows").distinct(), ["stints"])
    sums = scoring.segment_sums(rows, laps.drop("run_rows"), lambda df: df.withColumn("pred_s", F.lit(1.0)))
    found = {tuple(r) for r in sums.select("k", "compound", "start", "length", "segment_s").collect()}
    assert found == {(1, "SOFT", 1, n, float(n)) for n in range(1, 7)} | {(2, "HARD", 7, n, float(n)) for n in range(1, 9)}


def test_ordered_index_matches_row_number(spark):
    from pyspark.sql import Window

    from lapwise.operators.ordering import ordered_index

    # One large group and several small ones, with repeated values broken by a second column.
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("big")).otherwise((F.col("id") % 10).cast("string")).alias("g"),
        (F.col("id") % 97).cast("double").alias("v"), F.col("id").alias("tie")).repartition(7)
    got = ordered_index(df, ["g"], ["v", "tie"])
    want = df.withColumn("idx", F.row_number().over(Window.partitionBy("g").orderBy("v", "tie")))
    a = sorted(tuple(r) for r in got.select("g", "v", "tie", "idx").collect())
    b = sorted(tuple(r) for r in want.select("g", "v", "tie", "idx").collect())
    assert a == b

