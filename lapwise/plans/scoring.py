"""Laying plans over a run's laps and predicting their total race time.

A plan changes only compound, stint and tyre life of the laps it covers. A
stint that starts at position s on compound c makes the same lap states for
every plan sharing that start, so totals are built from scored *segments*
instead of scoring every plan lap: each distinct (run, stint index, compound,
start) is scored once per position that a plan needs, a running sum per segment gives
the total of any length, and a plan's total is one equi-join per stint. This
scores tens of times fewer rows than laying out every plan, with the same sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.keys import RACE, RUN

LAP_STATE = ["compound", "stint", "tyre_life"]


def positioned_laps(features: DataFrame) -> DataFrame:
    """Feature laps with a gap-free position per run in lap order, and the run's row count."""
    w = Window.partitionBy(*RUN).orderBy("lap_number")
    return features.withColumn("position", F.row_number().over(w)).withColumn(
        "run_rows", F.count(F.lit(1)).over(Window.partitionBy(*RUN)))


def stint_ends(stints: Column) -> Column:
    """Cumulative covered positions after each stint (negative lengths cover nothing)."""
    eff = F.transform(stints, lambda s: F.greatest(s["laps"], F.lit(0)))
    return F.transform(eff, lambda _, i: F.aggregate(F.slice(eff, 1, i + 1), F.lit(0), lambda a, x: a + x))


def plan_stint_rows(plans: DataFrame, run_rows: DataFrame, key: list[str]) -> DataFrame:
    """One row per stint of each plan: index k, compound, start position and scored length.

    Plans are identified within their run by ``key``; the stint array itself is
    not carried, so the shuffles that follow move only small columns.
    """
    with_ends = plans.join(run_rows, RUN, "inner").withColumn("_ends", stint_ends(F.col("stints")))
    ex = with_ends.select(*RUN, *key, "run_rows", "_ends", F.posexplode("stints").alias("_pos", "_s"))
    start = F.when(F.col("_pos") == 0, F.lit(0)).otherwise(F.element_at("_ends", F.col("_pos"))) + 1
    eff = F.greatest(F.col("_s.laps"), F.lit(0))
    length = F.least(eff, F.greatest(F.col("run_rows") - start + 1, F.lit(0)))
    return ex.select(
        *RUN, *key, "run_rows",
        (F.col("_pos") + 1).alias("k"), F.col("_s.compound").alias("compound"),
        start.alias("start"), length.alias("length"),
        F.element_at("_ends", -1).alias("covered_to"),
    )


def segment_sums(stint_rows: DataFrame, laps: DataFrame, score) -> DataFrame:
    """Running sums of predicted lap time for every distinct stint segment.

    ``score`` maps a DataFrame of laps to the same rows with ``pred_s`` added.
    Output: run, k, compound, start, length and the sum over the first
    ``length`` positions of the segment, up to the longest stint that needs it.
    """
    heads = stint_rows.filter(F.col("length") > 0).groupBy(*RUN, "k", F.col("compound").alias("_plan_compound"), "start").agg(
        F.max("length").alias("_longest"))
    lap_cols = [c for c in laps.columns if c not in LAP_STATE and c not in ("run_rows",)]
    # Joined by run, so that a lap is shuffled once and not once per segment.
    joined = laps.select(*lap_cols).join(heads, RUN, "inner").filter(
        F.col("position").between(F.col("start"), F.col("start") + F.col("_longest") - 1))
    planned = joined.select(
        *[c for c in lap_cols], "k", "start",
        F.col("_plan_compound").alias("compound"),
        F.col("k").cast("int").alias("stint"),
        (F.col("position") - F.col("start") + 1).cast("int").alias("tyre_life"),
    )
    scored = score(planned)
    w = Window.partitionBy(*RUN, "k", "compound", "start").orderBy("position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return scored.select(*RUN, "k", "compound", "start", F.col("tyre_life").alias("length"),
                         F.sum("pred_s").over(w).alias("segment_s"))


def tail_sums(laps: DataFrame, score) -> DataFrame:
    """Predicted time of each run's observed laps from a position to the end."""
    scored = score(laps)
    w = Window.partitionBy(*RUN).orderBy(F.col("position").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return scored.select(*RUN, F.col("position").alias("from_position"), F.sum("pred_s").over(w).alias("tail_s"))


def plan_totals(
    plans: DataFrame,
    features: DataFrame,
    score,
    stop_costs: DataFrame,
    carry: list[str] | None = None,
    key: list[str] | None = None,
) -> DataFrame:
    """Predicted total per plan: laps under the plan, observed laps beyond it, plus stops x cost.

    ``plans`` has the run key, ``stints`` and ``carry`` columns; ``key`` names
    the columns telling a run's plans apart (by default the carried columns
    and the stints). ``stop_costs`` has ``centre_s`` per race. ``laps_scored`` counts
    the run's laps. Runs with no scored lap (no model) give no rows.
    """
    carry = list(carry or [])
    key = list(key or carry + ["stints"])
    laps = positioned_laps(features)
    run_rows = laps.select(*RUN, "run_rows").distinct()
    rows = plan_stint_rows(plans, run_rows, key)
    segs = segment_sums(rows, laps.drop("run_rows"), score)
    keyed = rows.join(segs, RUN + ["k", "compound", "start", "length"], "left")
    per_plan = keyed.groupBy(*RUN, *key).agg(
        F.sum(F.when(F.col("length") > 0, F.col("segment_s")).otherwise(F.lit(0.0))).alias("_plan_s"),
        F.bool_and((F.col("length") <= 0) | F.col("segment_s").isNotNull()).alias("_complete"),
        F.first("covered_to").alias("covered_to"),
        F.first("run_rows").alias("run_rows"),
    ).filter("_complete")
    tails = tail_sums(laps.drop("run_rows"), score)
    with_tail = per_plan.join(
        tails, (per_plan.series_id == tails.series_id) & (per_plan.season == tails.season)
        & (per_plan.round_number == tails.round_number) & (per_plan.driver == tails.driver)
        & (tails.from_position == per_plan.covered_to + 1), "left",
    ).select(per_plan["*"], tails["tail_s"])
    scored_runs = tails.select(*RUN).distinct()
    costs = stop_costs.select(*RACE, F.col("centre_s").alias("pit_loss_s"))
    stops = (F.size("stints") - 1).cast("int")
    total = F.col("_plan_s") + F.coalesce(F.col("tail_s"), F.lit(0.0)) + stops * F.col("pit_loss_s")
    described = plans.select(*RUN, *key, *[c for c in carry + ["stints"] if c not in key])
    return (
        with_tail.join(scored_runs, RUN, "left_semi").join(described, RUN + key, "inner").join(costs, RACE, "left")
        .select(*RUN, *carry, "stints", total.alias("total_time_s"), "pit_loss_s", stops.alias("stops"),
                F.col("run_rows").cast("bigint").alias("laps_scored"))
    )


def plan_laps(plans: DataFrame, features: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every plan laid over its run's laps by position.

    Covered positions take the plan's compound, stint index and tyre life from
    1 within each stint; later positions keep observed values (covered false);
    positions the plan reaches beyond the run's rows are absent. The run's laps
    travel as one array per run (bounded by race distance), so each plan row
    expands in place without a join on plan laps.
    """
    carry = list(carry or [])
    laps = positioned_laps(features)
    arrays = laps.groupBy(*RUN).agg(F.array_sort(F.collect_list(
        F.struct("position", "lap_number", *LAP_STATE))).alias("_laps"))
    j = plans.join(arrays, RUN, "inner").withColumn("_ends", stint_ends(F.col("stints")))

    def part(k: Column | None, compound: Column, after: Column, to: Column) -> Column:
        """Laps after one position up to another, which are in stint ``k`` of the plan or beyond it."""
        return F.struct((F.lit(None) if k is None else k).cast("int").alias("k"), compound.alias("compound"), after.alias("after"),
                        F.greatest(to - after, F.lit(0)).alias("laps"))

    def after(i: Column) -> Column:
        """The last position before stint ``i``, counted from 0."""
        return F.when(i == 0, F.lit(0)).otherwise(F.get("_ends", i - 1))

    stints = F.transform("_ends", lambda end, i: part(i + 1, F.get("stints", i)["compound"], after(i), end))
    beyond = part(None, F.lit(None).cast("string"), after(F.size("_ends")), F.size("_laps"))
    # Stints are taken apart first, so that what is left to do for each lap needs no search in arrays.
    ex = j.select(*RUN, *carry, "stints", "_laps", F.explode(F.concat(stints, F.array(beyond))).alias("_s")).filter("_s.laps > 0")
    ex = ex.select(*RUN, *carry, "stints", "_s", F.explode(F.slice("_laps", F.col("_s.after") + 1, F.col("_s.laps"))).alias("_l"))
    covered = F.col("_s.k").isNotNull()
    return ex.select(
        *RUN, *carry, "stints", "_l.position", "_l.lap_number",
        F.when(covered, F.col("_s.compound")).otherwise(F.col("_l.compound")).alias("compound"),
        F.coalesce("_s.k", "_l.stint").cast("int").alias("stint"),
        F.when(covered, F.col("_l.position") - F.col("_s.after")).otherwise(F.col("_l.tyre_life")).cast("int").alias("tyre_life"),
        covered.alias("covered"))
