"""Who runs where at the end of each lap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.keys import LAP, RACE, RUN
from lapwise.operators.ingest import INGESTED_SQL


def running_order(ingested: DataFrame) -> DataFrame:
    """Each driver's position at the end of every lap, with the gaps in seconds to the leader and to the car ahead.

    Cars are compared at equal lap numbers, so a retirement also gains places for
    those behind. ``places_gained`` is null without a row for the lap before. Laps
    whose end is not a number take no part. A lap of a race has one row per driver,
    so both windows stay small however large the table is.
    """
    laps = ingested.filter(~F.isnan("lap_end_s")).select(*LAP, "lap_end_s")
    field = Window.partitionBy(*RACE, "lap_number").orderBy("lap_end_s", "driver")
    own = Window.partitionBy(*RUN).orderBy("lap_number")
    placed = laps.select(
        *LAP, F.row_number().over(field).alias("position"), F.lag("driver").over(field).alias("ahead"),
        (F.col("lap_end_s") - F.lag("lap_end_s").over(field)).alias("gap_ahead_s"),
        (F.col("lap_end_s") - F.first("lap_end_s").over(field)).alias("gap_leader_s"))
    follows = F.lag("lap_number").over(own) == F.col("lap_number") - 1
    return placed.withColumn("places_gained", F.when(follows, F.lag("position").over(own) - F.col("position")))


# The same result stated for DuckDB, counting cars instead of numbering them.
RACE_RUNNING_ORDER_SQL = "WITH " + INGESTED_SQL + """,
laps AS (
    SELECT series_id, season, round_number, driver, lap_number, lap_end_s FROM ingested WHERE NOT isnan(lap_end_s)
),
placed AS (
    SELECT a.series_id, a.season, a.round_number, a.driver, a.lap_number, a.lap_end_s,
        CAST(count(b.driver) + 1 AS INTEGER) AS position, arg_max(b.driver, (b.lap_end_s, b.driver)) AS ahead,
        a.lap_end_s - max(b.lap_end_s) AS gap_ahead_s, a.lap_end_s - coalesce(min(b.lap_end_s), a.lap_end_s) AS gap_leader_s
    FROM laps a LEFT JOIN laps b ON a.series_id = b.series_id AND a.season = b.season AND a.round_number = b.round_number
        AND a.lap_number = b.lap_number AND (b.lap_end_s, b.driver) < (a.lap_end_s, a.driver)
    GROUP BY a.series_id, a.season, a.round_number, a.driver, a.lap_number, a.lap_end_s
)
SELECT n.* EXCLUDE (lap_end_s), p.position - n.position AS places_gained
FROM placed n LEFT JOIN placed p ON n.series_id = p.series_id AND n.season = p.season AND n.round_number = p.round_number
    AND n.driver = p.driver AND n.lap_number = p.lap_number + 1"""
