"""Per-run and per-season summaries of the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.functions.columns import DRY_COMPOUNDS
from lapwise.keys import RACE, RUN, SEASON
from lapwise.operators.features import FEATURES_SQL


def stint_summary(features: DataFrame) -> DataFrame:
    """Actual stints per run: commonest compound (ties to the smallest), laps, first and last lap."""
    return (
        features.filter(F.col("stint").isNotNull())
        .groupBy(*RUN, "stint")
        .agg(
            F.coalesce(F.mode("compound", True), F.lit("UNKNOWN")).alias("compound"),
            F.count(F.lit(1)).alias("laps"),
            F.min("lap_number").alias("lap_start"),
            F.max("lap_number").alias("lap_end"),
        )
    )


def stop_count_distribution(stints: DataFrame) -> DataFrame:
    """How many runs of each race made 0, 1, 2 or more stops (stints less one)."""
    per_run = stints.groupBy(*RUN).agg((F.count(F.lit(1)) - 1).cast("int").alias("stops"))
    return per_run.groupBy(*RACE, "stops").agg(F.count(F.lit(1)).alias("runs"))


def season_summary(features: DataFrame) -> DataFrame:
    """Distinct races, drivers and teams, and the feature-lap count per series-season."""
    return features.groupBy(*SEASON).agg(
        F.countDistinct("round_number").alias("races"),
        F.countDistinct("driver").alias("drivers"),
        F.countDistinct("team").alias("teams"),
        F.count(F.lit(1)).alias("laps"),
    )


def run_catalog(features: DataFrame, min_stint: int = 8, max_stops: int = 2) -> DataFrame:
    """Per run: event, total laps (highest lap number), rows, feasible and capped stop counts."""
    runs = features.groupBy(*RUN).agg(
        F.first("event_name").alias("event_name"),
        F.max("lap_number").alias("total_laps"),
        F.count(F.lit(1)).alias("laps"),
    )
    feasible = F.greatest(F.lit(0), F.floor(F.col("total_laps") / F.lit(min_stint)).cast("int") - 1)
    return runs.select(
        *RUN, "event_name", "total_laps", "laps",
        feasible.alias("feasible_stops"),
        F.least(F.lit(max_stops), feasible).alias("stops"),
    )


def available_compounds(features: DataFrame, include_wet: bool = False) -> DataFrame:
    """Sorted compounds a plan may use per run.

    Dry compounds the driver used, or everything used when none is dry; with
    ``include_wet`` the dry ones come first and the others after them.
    """
    used = features.groupBy(*RUN).agg(F.array_sort(F.collect_set("compound")).alias("_used"))
    dry_list = F.array(*[F.lit(c) for c in DRY_COMPOUNDS])
    dry = F.filter("_used", lambda c: F.array_contains(dry_list, c))
    other = F.filter("_used", lambda c: ~F.array_contains(dry_list, c))
    if include_wet:
        chosen = F.concat(dry, other)
    else:
        chosen = F.when(F.size(dry) > 0, dry).otherwise(F.col("_used"))
    return used.select(*RUN, chosen.alias("compounds"))


# DuckDB statements stating the same results, used as independent checks.

STINT_SUMMARY_SQL = "WITH " + FEATURES_SQL + """,
counts AS (
    SELECT series_id, season, round_number, driver, stint, compound, count(*) AS c
    FROM features WHERE stint IS NOT NULL AND compound IS NOT NULL GROUP BY ALL
),
modes AS (
    SELECT series_id, season, round_number, driver, stint, arg_min(compound, (-c, compound)) AS compound
    FROM counts GROUP BY ALL
)
SELECT f.series_id, f.season, f.round_number, f.driver, f.stint, coalesce(any_value(m.compound), 'UNKNOWN') AS compound,
    count(*) AS laps, min(f.lap_number) AS lap_start, max(f.lap_number) AS lap_end
FROM features f LEFT JOIN modes m USING (series_id, season, round_number, driver, stint)
WHERE f.stint IS NOT NULL
GROUP BY f.series_id, f.season, f.round_number, f.driver, f.stint"""

STOP_COUNT_DISTRIBUTION_SQL = "WITH " + FEATURES_SQL + """,
per_run AS (
    SELECT series_id, season, round_number, driver, CAST(count(DISTINCT stint) - 1 AS INTEGER) AS stops
    FROM features WHERE stint IS NOT NULL GROUP BY ALL
)
SELECT series_id, season, round_number, stops, count(*) AS runs FROM per_run GROUP BY ALL"""

SEASON_SUMMARY_SQL = "WITH " + FEATURES_SQL + """
SELECT series_id, season, count(DISTINCT round_number) AS races, count(DISTINCT driver) AS drivers,
    count(DISTINCT team) AS teams, count(*) AS laps
FROM features GROUP BY ALL"""

RUN_CATALOG_SQL = "WITH " + FEATURES_SQL + """
SELECT series_id, season, round_number, driver, any_value(event_name) AS event_name,
    max(lap_number) AS total_laps, count(*) AS laps,
    CAST(greatest(0, floor(max(lap_number) / 8) - 1) AS INTEGER) AS feasible_stops,
    CAST(least(2, greatest(0, floor(max(lap_number) / 8) - 1)) AS INTEGER) AS stops
FROM features GROUP BY series_id, season, round_number, driver"""

AVAILABLE_COMPOUNDS_SQL = "WITH " + FEATURES_SQL + """,
used AS (
    SELECT series_id, season, round_number, driver,
        list_sort(coalesce(list(DISTINCT compound) FILTER (WHERE compound IS NOT NULL), [])) AS used
    FROM features GROUP BY ALL
)
SELECT series_id, season, round_number, driver,
    CASE WHEN len(list_filter(used, lambda c: c IN ('SOFT', 'MEDIUM', 'HARD'))) > 0
         THEN list_filter(used, lambda c: c IN ('SOFT', 'MEDIUM', 'HARD')) ELSE used END AS compounds
FROM used"""
