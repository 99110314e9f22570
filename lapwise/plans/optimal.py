"""The fastest tyre plans of a run without listing all of them.

With a linear lap model, a stint's time is the laps' own time plus terms for
compound, stint number and tyre age, so it follows from a few numbers per run.
With boosted trees it comes from a table of all stints that the run can have.
Plans grow stint by stint. Of the beginnings that cover the same laps and leave
the same choice of compounds, only the fastest can become one of the fastest
plans; all others go before the next stint is added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.keys import LAP, RACE, RUN, SEASON
from lapwise.operators import models as M
from lapwise.operators.boosted import INPUTS, BoostedModel, Forest
from lapwise.operators.models import RidgeModel
from lapwise.plans.candidates import PLAN_TYPE, plan_name
from lapwise.plans.scoring import LAP_STATE, positioned_laps

MIN_STINT, MAX_LAST_STINT = 8, 35

#: Plans this close in seconds count as equally fast here; the caller ranks them by name.
TIE_S = 2e-6


def run_terms(runs: DataFrame, features: DataFrame, model: RidgeModel, stop_costs: DataFrame) -> DataFrame:
    """One row per run with all that its plans' times depend on; runs without a model drop out.

    ``lap_s`` holds the predicted time of each of its laps, in order, without the
    terms of compound, stint and tyre age, and ``compound_s`` the term of each of its
    compounds. The laps of a run are bounded by the race distance.
    """
    # A compound that no model knows, stint 0 and age 0 add nothing to the prediction.
    bare = positioned_laps(features).withColumn("compound", F.lit("none")).withColumn("stint", F.lit(0)).withColumn("tyre_life", F.lit(0))
    table = model.table
    lap_s = (model.score(bare, table).select(*RUN, F.struct("position", (F.col("pred_delta") + F.col("race_median_s")).alias("s")).alias("lap"))
             .groupBy(*RUN).agg(F.transform(F.array_sort(F.collect_list("lap")), lambda x: x["s"]).alias("lap_s")))
    terms = table.select(*SEASON, F.col("w_stint").alias("stint_s"), F.col("w_tyre_life").alias("age_s"), "m_compound")
    return (
        runs.select(*RUN, "total_laps", "stops", "compounds").join(lap_s, RUN).join(terms, SEASON)
        .join(stop_costs.select(*RACE, F.col("centre_s").alias("pit_loss_s")), RACE)
        .withColumn("compound_s", F.transform("compounds", lambda c: F.coalesce(F.try_element_at("m_compound", c), F.lit(0.0))))
        .drop("m_compound")
    )


def _fastest(seconds: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """Where the ``n`` fastest of each group are, and all that tie with the last of them."""
    if not len(seconds):
        return np.empty(0, dtype=int)
    order = np.lexsort((seconds, group))
    seconds, group = seconds[order], group[order]
    first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    size = np.diff(np.append(first, len(group)))
    limit = seconds[first + np.minimum(n, size) - 1] + TIE_S
    return order[seconds <= np.repeat(limit, size)]


#: Seconds of stints on each compound of a run: from their number, the laps driven before them and their own laps.
StintTimes = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def linear_stints(run) -> StintTimes:
    """Stint times from the terms of :func:`run_terms`; laps beyond the run's last row take no time."""
    rows = len(run.lap_s)
    sums, term = np.concatenate(([0.0], np.cumsum(run.lap_s))), np.asarray(run.compound_s, dtype=float)

    def seconds(k: int, used: np.ndarray, laps: np.ndarray) -> np.ndarray:
        a, b = np.minimum(used, rows), np.minimum(used + laps, rows)
        driven = (b - a).astype(float)
        stint = sums[b] - sums[a] + driven * k * run.stint_s + run.age_s * driven * (driven + 1) / 2
        return stint[:, None] + driven[:, None] * term

    return seconds


def tabled_stints(lap_s: np.ndarray) -> StintTimes:
    """Stint times from the time of each lap (by position) at each tyre age, compound and stint; ages go up to the laps."""
    rows = len(lap_s)
    lap, age = np.arange(rows)[:, None] + np.arange(rows), np.arange(rows)
    driven = np.where((lap < rows)[:, :, None, None], lap_s[np.minimum(lap, rows - 1), age], 0.0)
    sums = np.zeros((rows + 1, rows + 1, *lap_s.shape[2:]))
    sums[:-1, 1:] = driven.cumsum(axis=1)
    return lambda k, used, laps: sums[np.minimum(used, rows), np.minimum(laps, rows), :, k - 1]


def plans_by_stops(run, n: int | None, step: int, most_stops: int, stint_times: StintTimes | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For 1, 2, ... stops, the run's ``n`` fastest plans and all that tie with the last: seconds, compounds (by number) and laps.

    Without ``n`` it is all plans. A plan has at least one stop and two compounds. Every stint has
    :data:`MIN_STINT` laps or more, all but the last in steps of ``step``, and the
    last, which takes what is left, :data:`MAX_LAST_STINT` at most. Without
    ``stint_times`` they are those of the linear model.
    """
    total, kinds, stint_times = int(run.total_laps), len(run.compounds), stint_times or linear_stints(run)

    def longer(begun: tuple, at: np.ndarray, laps: np.ndarray, k: int) -> tuple:
        """The beginnings ``at``, each followed by a stint of ``laps`` on every compound."""
        seconds, used, only, chosen, lengths = (x[at] for x in begun)
        seconds = seconds[:, None] + stint_times(k, used, laps)
        c = np.tile(np.arange(kinds), len(at))
        used, only, laps, chosen, lengths = (np.repeat(x, kinds, axis=0) for x in (used + laps, only, laps, chosen, lengths))
        return seconds.ravel(), used, c if k == 1 else np.where(only == c, c, -1), \
            np.column_stack((chosen, c)), np.column_stack((lengths, laps))

    # Seconds, laps used, the compound used so far (-1 after a change), and the stints' compounds and laps.
    nothing = np.zeros((1, 0), dtype=int)
    begun = np.zeros(1), np.zeros(1, dtype=int), np.zeros(1, dtype=int), nothing, nothing
    grid = np.arange(MIN_STINT, max(total, MIN_STINT), step)
    for k in range(1, most_stops + 2):
        left = total - begun[1]
        if k > 1:
            last = np.flatnonzero((left >= MIN_STINT) & (left <= MAX_LAST_STINT))
            seconds, _, only, chosen, lengths = longer(begun, last, left[last], k)
            changed = np.flatnonzero(only < 0)
            best = changed if n is None else changed[_fastest(seconds[changed], only[changed], n)]
            yield seconds[best] + (k - 1) * run.pit_loss_s, chosen[best], lengths[best]
        at, length = np.nonzero(grid[None] <= left[:, None] - MIN_STINT)
        begun = longer(begun, at, grid[length], k)
        if n is not None:
            kept = _fastest(begun[0], begun[1] * (kinds + 1) + begun[2], n)
            begun = tuple(x[kept] for x in begun)


def run_plans(run, n: int, step: int, most_stops: int, stint_times: StintTimes | None = None) -> list[tuple]:
    """The plans of :func:`plans_by_stops` in one list of ``(seconds, compounds, laps)``."""
    return [(s, [run.compounds[i] for i in c], laps) for found in plans_by_stops(run, n, step, most_stops, stint_times)
            for s, c, laps in zip(*(x.tolist() for x in found), strict=True)]


def fastest_plans(terms: DataFrame, n: int = 10, step: int = 2, most_stops: int | None = None) -> DataFrame:
    """The ``n`` fastest plans of every run for each number of stops; plans that tie with the last are there too.

    ``terms`` comes from :func:`run_terms`. Stops go up to those of the run, or to
    ``most_stops`` (0: as many as fit). Every run is a row of its own, so nothing is shuffled.
    """
    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for run in batch.itertuples(index=False):
                fit = max(0, int(run.total_laps) // MIN_STINT - 1)
                stops = int(run.stops) if most_stops is None else min(fit, most_stops or fit)
                out += [(*(getattr(run, c) for c in RUN), c, laps, s) for s, c, laps in run_plans(run, n, step, stops)]
            yield pd.DataFrame(out, columns=[*RUN, "compounds", "laps", "total_time_s"])

    return _named(terms.mapInPandas(plan, FOUND_FIELDS))


FOUND_FIELDS = "series_id bigint, season int, round_number int, driver string, compounds array<string>, laps array<int>, total_time_s double"


def _named(found: DataFrame) -> DataFrame:
    """Found plans with their stints as one array, their name and number of stops."""
    stints = F.zip_with("compounds", "laps", lambda c, laps: F.struct(c.alias("compound"), laps.alias("laps")))
    return found.select(*RUN, stints.alias("stints"), "total_time_s").select(
        *RUN, "stints", plan_name(F.col("stints")).alias("strategy"), (F.size("stints") - 1).alias("stops"), "total_time_s")


def lap_times(laps: pa.Table, forest: Forest) -> Iterator[tuple[SimpleNamespace, np.ndarray]]:
    """Each run of a season, and its laps' times at every tyre age, compound and stint that a plan can give them.

    A plan changes three inputs of a lap. The leaves that its other inputs can reach, times those
    that the three can reach, give all times of a run as one product of matrices. Leaves that the
    same values of the three can reach are added up first.
    """
    laps = laps.sort_by([(c, "ascending") for c in LAP[2:]])
    race, driver = laps["round_number"].to_numpy(), laps["driver"].combine_chunks().dictionary_encode().indices.to_numpy()
    first = np.flatnonzero(np.concatenate(([True], (race[1:] != race[:-1]) | (driver[1:] != driver[:-1]))))
    ends = np.append(first[1:], len(laps))
    runs = [SimpleNamespace(**r) for r in laps.select([*RUN, "total_laps", "stops", "compounds", "pit_loss_s", "race_median_s"]).take(first).to_pylist()]
    kinds = sorted({c for run in runs for c in run.compounds})
    ages, stints = int((ends - first).max()), max(run.stops for run in runs) + 1
    age, kind, stint = (x.ravel() for x in np.indices((ages, len(kinds), stints)))
    states = pa.table({"x_tyre_life": age + 1.0, "x_compound": pa.array(kinds, pa.string()).take(pa.array(kind)), "x_stint": stint + 1.0})
    alike, group = np.unique(np.packbits(forest.reachable(states), axis=1), axis=0, return_inverse=True)
    alike = np.unpackbits(alike, axis=1, count=len(age)).astype(float).reshape(-1, ages, len(kinds), stints)
    order = np.argsort(group.ravel(), kind="stable")
    begins, value = np.searchsorted(group.ravel()[order], np.arange(len(alike))), forest.value[forest.leaf][order, None]
    chosen = {}
    for run, a, b in zip(runs, first, ends, strict=True):
        key = (*run.compounds, run.stops)
        if key not in chosen:
            chosen[key] = np.ascontiguousarray(alike[:, :, [kinds.index(c) for c in run.compounds], :run.stops + 1])
        own = chosen[key]
        added = np.add.reduceat(forest.reachable(laps.slice(a, b - a))[order] * value, begins, axis=0)
        times = added.T @ own.reshape(len(own), -1)[:, :(b - a) * own.shape[2] * own.shape[3]]
        yield run, times.reshape(b - a, b - a, *own.shape[2:]) + run.race_median_s


def fastest_boosted_plans(runs: DataFrame, features: DataFrame, model: BoostedModel, stop_costs: DataFrame, n: int = 10, step: int = 2) -> DataFrame:
    """As :func:`fastest_plans`, with lap times from boosted trees: plans are timed where their season's laps and trees are."""
    costs = stop_costs.select(*RACE, F.col("centre_s").alias("pit_loss_s"))
    able = runs.filter("stops > 0").select(*RUN, "total_laps", "stops", "compounds").join(costs, RACE)
    inputs = [f"x_{c}" for c in INPUTS if c not in LAP_STATE]
    laps = M.filled(features, model.fills, SEASON).select(*LAP, "race_median_s", *inputs).join(able, RUN)

    def plan(own: pa.Table, trees: pa.Table) -> pa.Table:
        out = []
        if len(own) and len(trees):
            for run, lap_s in lap_times(own, Forest(trees)):
                out += [(*(getattr(run, c) for c in RUN), c, laps, s)
                        for s, c, laps in run_plans(run, n, step, run.stops, tabled_stints(lap_s))]
        types = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.float64()]
        columns = zip(*out, strict=True) if out else [()] * len(types)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*RUN, "compounds", "laps", "total_time_s"])

    # As many tasks as the session asks for: a season's laps are few bytes, but take long to plan.
    spread = laps.repartition(int(laps.sparkSession.conf.get("spark.sql.shuffle.partitions")), *SEASON)
    return _named(spread.groupBy(*SEASON).cogroup(model.kept.groupBy(*SEASON)).applyInArrow(plan, FOUND_FIELDS))


def plan_table(run, chosen: np.ndarray, lengths: np.ndarray, values: dict[str, np.ndarray]) -> pa.Table:
    """Plans of one run as rows: its key, their stints and ``values``. All plans have equally many stints."""
    compounds = pa.array(list(run.compounds), pa.string()).take(pa.array(chosen.ravel()))
    stints = pa.StructArray.from_arrays([compounds, pa.array(lengths.ravel(), pa.int32())], ["compound", "laps"])
    starts = pa.array(np.arange(len(chosen) + 1) * chosen.shape[1], pa.int32())
    types = (pa.int64(), pa.int32(), pa.int32(), pa.string())
    key = {c: pa.repeat(pa.scalar(getattr(run, c), t), len(chosen)) for c, t in zip(RUN, types, strict=True)}
    return pa.table(key | {"stints": pa.ListArray.from_arrays(starts, stints)} | {c: pa.array(v) for c, v in values.items()})


PLAN_FIELDS = f"series_id bigint, season int, round_number int, driver string, stints {PLAN_TYPE.simpleString()}"


def candidate_totals(terms: DataFrame, step: int = 2) -> DataFrame:
    """Every candidate plan of every run with its predicted total.

    Plans are listed and timed where their run's row is, so that runs are
    shuffled, but never their plans, of which there are thousands a run.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pandas().itertuples(index=False):
                for seconds, chosen, lengths in plans_by_stops(run, None, step, int(run.stops)):
                    same = {"pit_loss_s": float(run.pit_loss_s), "laps_scored": len(run.lap_s)}
                    yield from plan_table(run, chosen, lengths, {"total_time_s": seconds} | {
                        c: np.full(len(seconds), v) for c, v in same.items()}).to_batches()

    found = terms.mapInArrow(listed, f"{PLAN_FIELDS}, total_time_s double, pit_loss_s double, laps_scored bigint")
    return found.select(*RUN, "stints", plan_name(F.col("stints")).alias("strategy"), "total_time_s", "pit_loss_s",
                        (F.size("stints") - 1).alias("stops"), "laps_scored")


def optimal_plans(terms: DataFrame) -> DataFrame:
    """Per run and number of stops, the fastest plan over every possible stop lap, and its gap to the run's fastest."""
    plans = fastest_plans(terms, n=1, step=1, most_stops=0)
    first = Window.partitionBy(*RUN, "stops").orderBy("total_time_s", "strategy", F.to_json("stints"))
    best = plans.withColumn("place", F.row_number().over(first)).filter("place = 1")
    return best.select(*RUN, "stops", "stints", "total_time_s",
                       (F.col("total_time_s") - F.min("total_time_s").over(Window.partitionBy(*RUN))).alias("gap_s"))


def rate_plans(driven: DataFrame, terms: DataFrame, step: int = 2, margin_s: float = 0.001) -> DataFrame:
    """How each run's driven plan, with its ``driven_total_s``, compares with the run's candidate plans.

    Adds ``candidates``, their ``best_total_s`` (null if there are none) and
    ``faster_candidates``, those more than ``margin_s`` below the driven total. A run's
    candidates are counted where its row is; none of them becomes a row.
    """
    key = [terms.schema[c] for c in RUN]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in key), "candidates bigint, best_total_s double, faster_candidates bigint"])

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for run in batch.itertuples(index=False):
                seconds = np.concatenate([np.empty(0), *(found[0] for found in plans_by_stops(run, None, step, int(run.stops)))])
                out.append((*(getattr(run, c) for c in RUN), len(seconds), seconds.min() if len(seconds) else None,
                            int((seconds < run.driven_total_s - margin_s).sum())))
            yield pd.DataFrame(out, columns=[*RUN, "candidates", "best_total_s", "faster_candidates"])

    return driven.join(terms.join(driven.select(*RUN, "driven_total_s"), RUN).mapInPandas(rate, schema), RUN)
