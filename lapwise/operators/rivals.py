"""Pit stops measured against rivals on track: what the safety car saves, and whether an early stop wins the place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.columns import is_safety_car, lap_seconds
from lapwise.keys import LAP, RACE, RUN
from lapwise.operators.ingest import INGESTED_SQL


def stop_costs_against_field(ingested: DataFrame) -> DataFrame:
    """Each pit stop's time over its two laps, less the median of the drivers who stayed out on the same two.

    A slow lap that everybody shares, such as one behind the safety car, thus adds
    nothing to the cost. ``under_safety_car`` tells whether either lap had one.
    Stops on laps where nobody stayed out have no row; deleted laps count.
    """
    own = Window.partitionBy(*RUN).orderBy("lap_number")
    field = Window.partitionBy(*RACE, "lap_number")
    into, out = F.col("pit_in_time_ns").isNotNull(), F.col("pit_out_time_ns").isNotNull()
    # Laid out by race once, all later steps find their rows together; a race's laps are bounded.
    laps = ingested.select(*LAP, lap_seconds().alias("t"), into.alias("into"), out.alias("out"), is_safety_car().alias("slow")).repartition(*RACE)
    following = F.lead(F.struct("lap_number", "t", "into", "out", "slow")).over(own)
    pairs = laps.withColumn("then", following).filter("then.lap_number = lap_number + 1").select(
        *LAP, (F.col("t") + F.col("then.t")).alias("both_s"), (F.col("into") & F.col("then.out")).alias("stop"),
        (~F.col("into") & ~F.col("out") & ~F.col("then.into") & ~F.col("then.out")).alias("stayed"),
        (F.col("slow") | F.col("then.slow")).alias("under_safety_car"))
    cost = F.col("both_s") - F.median(F.when(F.col("stayed"), F.col("both_s"))).over(field)
    return pairs.withColumn("cost_s", cost).filter("stop AND cost_s IS NOT NULL").select(
        *RUN, F.col("lap_number").alias("in_lap"), "under_safety_car", "cost_s")


def stop_cost_under_safety_car(ingested: DataFrame) -> DataFrame:
    """Per race, the median cost of stops under green and behind the safety car, and what the latter saves."""
    slow = F.col("under_safety_car")
    green_cost, slow_cost = (F.median(F.when(kind, F.col("cost_s"))) for kind in (~slow, slow))
    return stop_costs_against_field(ingested).groupBy(*RACE).agg(
        F.count_if(~slow).alias("green_stops"), F.count_if(slow).alias("safety_car_stops"), green_cost.alias("green_cost_s"),
        slow_cost.alias("safety_car_cost_s"), (green_cost - slow_cost).alias("saving_s"))


def undercut_outcomes(ingested: DataFrame) -> DataFrame:
    """Stops made before the rival directly ahead stopped: the time they gained, and whether they won the place.

    The rival is the car ahead at the end of the lap before the stop. The gap then is
    compared with the gap after the rival's out-lap, when each of the two has
    stopped once more. A stop has no row if the two had made unequally many stops
    before, if the rival stops in the same lap or never, or if either stops again
    in between.
    """
    run = Window.partitionBy(*RUN)
    own = run.orderBy("lap_number")
    laps = ingested.select(*LAP, "lap_end_s", F.col("pit_in_time_ns").isNotNull().alias("into")).repartition(*RACE)
    after = F.when(F.lead("lap_number").over(own) == F.col("lap_number") + 1, F.lead("lap_end_s").over(own))
    stop = F.struct(F.col("lap_number").alias("lap"), F.col("after").alias("after_s"))
    # A run makes few stops, so every lap carries those made so far and those still to come.
    laps = laps.withColumn("after", after).withColumn("stops", F.sort_array(F.collect_list(F.when(F.col("into"), stop)).over(run)))
    state = laps.filter(~F.isnan("lap_end_s")).select(
        *LAP, "lap_end_s", F.filter("stops", lambda s: s["lap"] > F.col("lap_number")).alias("ahead"),
        F.count_if("into").over(own).alias("made"))
    field = Window.partitionBy(*RACE, "lap_number").orderBy("lap_end_s", "driver")
    rival = F.lag(F.struct("driver", "lap_end_s", "ahead", "made")).over(field)
    first, again = (F.get(F.col("rival.ahead"), F.lit(i)) for i in (0, 1))
    mine, more = (F.get(F.col("ahead"), F.lit(i))["lap"] for i in (0, 1))
    end = first["lap"] + 1
    duels = state.withColumn("rival", rival).filter(
        (mine == F.col("lap_number") + 1) & (F.col("rival.made") == F.col("made")) & (first["lap"] > mine) & first["after_s"].isNotNull()
        & (F.coalesce(more, end + 1) > end) & (F.coalesce(again["lap"], end + 1) > end)
    ).select(*RUN, mine.alias("in_lap"), F.col("rival.driver").alias("rival"), first["lap"].alias("rival_in_lap"), end.alias("lap_number"),
             (F.col("lap_end_s") - F.col("rival.lap_end_s")).alias("gap_before_s"), first["after_s"].alias("rival_end_s"))
    gap = F.col("lap_end_s") - F.col("rival_end_s")
    return duels.join(ingested.select(*LAP, "lap_end_s"), LAP).select(
        *RUN, "in_lap", "rival", "rival_in_lap", "gap_before_s", gap.alias("gap_after_s"),
        (F.col("gap_before_s") - gap).alias("gained_s"), (gap < 0).alias("passed"))


# The same results stated for DuckDB with plain joins and counts.

STOP_COST_UNDER_SAFETY_CAR_SQL = "WITH " + INGESTED_SQL + """,
pairs AS (
    SELECT a.series_id, a.season, a.round_number, a.driver, a.lap_number, (a.lap_time_ns + b.lap_time_ns) / 1e9 AS both_s,
        a.pit_in_time_ns IS NOT NULL AND b.pit_out_time_ns IS NOT NULL AS stop,
        coalesce(a.pit_in_time_ns, a.pit_out_time_ns, b.pit_in_time_ns, b.pit_out_time_ns) IS NULL AS stayed,
        regexp_matches(concat(a.track_status, b.track_status), '[45]') AS slow
    FROM ingested a JOIN ingested b ON a.series_id = b.series_id AND a.season = b.season AND a.round_number = b.round_number
        AND a.driver = b.driver AND b.lap_number = a.lap_number + 1
    WHERE both_s IS NOT NULL
),
costs AS (
    SELECT s.series_id, s.season, s.round_number, s.slow, s.both_s - median(f.both_s) AS cost
    FROM pairs s JOIN pairs f ON s.series_id = f.series_id AND s.season = f.season AND s.round_number = f.round_number
        AND s.lap_number = f.lap_number AND f.stayed
    WHERE s.stop
    GROUP BY s.series_id, s.season, s.round_number, s.driver, s.lap_number, s.slow, s.both_s
)
SELECT series_id, season, round_number, count(*) FILTER (WHERE NOT slow) AS green_stops, count(*) FILTER (WHERE slow) AS safety_car_stops,
    median(cost) FILTER (WHERE NOT slow) AS green_cost_s, median(cost) FILTER (WHERE slow) AS safety_car_cost_s,
    green_cost_s - safety_car_cost_s AS saving_s
FROM costs GROUP BY ALL"""

UNDERCUT_OUTCOMES_SQL = "WITH " + INGESTED_SQL + """,
laps AS (
    SELECT {'series': series_id, 'season': season, 'round': round_number} AS race, driver, lap_number AS lap, lap_end_s AS t,
        pit_in_time_ns IS NOT NULL AS pits
    FROM ingested
),
ins AS (SELECT race, driver, lap FROM laps WHERE pits),
-- The car ahead at the end of the lap before each stop.
chased AS (
    SELECT i.race, i.driver, i.lap AS in_lap, arg_max(r.driver, (r.t, r.driver)) AS rival, any_value(d.t) - max(r.t) AS gap_before_s
    FROM ins i JOIN laps d ON d.race = i.race AND d.driver = i.driver AND d.lap = i.lap - 1
    JOIN laps r ON r.race = i.race AND r.lap = i.lap - 1 AND (r.t, r.driver) < (d.t, d.driver)
    GROUP BY ALL
),
answered AS (
    SELECT c.*, min(i.lap) AS rival_in_lap FROM chased c JOIN ins i ON i.race = c.race AND i.driver = c.rival AND i.lap >= c.in_lap GROUP BY ALL
),
counted AS (
    SELECT a.*, count(*) FILTER (WHERE i.driver = a.driver AND i.lap < in_lap) AS own_before,
        count(*) FILTER (WHERE i.driver = a.rival AND i.lap < in_lap) AS rival_before,
        count(*) FILTER (WHERE i.lap BETWEEN in_lap AND rival_in_lap + 1) AS stops_between
    FROM answered a JOIN ins i ON i.race = a.race AND i.driver IN (a.driver, a.rival)
    GROUP BY ALL
)
SELECT c.race.series AS series_id, c.race.season AS season, c.race.round AS round_number, c.driver, in_lap, rival, rival_in_lap,
    gap_before_s, d.t - r.t AS gap_after_s, gap_before_s - gap_after_s AS gained_s, gap_after_s < 0 AS passed
FROM counted c JOIN laps d ON d.race = c.race AND d.driver = c.driver AND d.lap = rival_in_lap + 1
JOIN laps r ON r.race = c.race AND r.driver = c.rival AND r.lap = rival_in_lap + 1
WHERE own_before = rival_before AND rival_in_lap > in_lap AND stops_between = 2"""
