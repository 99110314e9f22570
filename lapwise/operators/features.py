"""The feature table: valid laps in seconds, pit and safety-car flags, race medians and deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.columns import (
    is_pit_lap,
    is_safety_car,
    is_valid_lap,
    lap_seconds,
    normalise_compound,
)
from lapwise.keys import LAP, RACE, RUN, SEASON
from lapwise.operators.ingest import INGESTED_SQL

FEATURE_COLUMNS = [
    "series_id", "season", "round_number", "event_name", "session_name", "driver", "team",
    "lap_number", "stint", "tyre_life", "compound", "track_status", "air_temp", "track_temp",
    "humidity", "wind_speed", "wind_direction", "lap_time_s", "race_median_s", "lap_delta_s",
    "is_pit_lap", "is_safety_car",
]


def lap_flags(ingested: DataFrame) -> DataFrame:
    """Pit, safety-car, in-lap and out-lap flags for every ingested lap."""
    return ingested.select(
        *LAP,
        is_pit_lap().alias("is_pit_lap"),
        is_safety_car().alias("is_safety_car"),
        F.col("pit_in_time_ns").isNotNull().alias("is_in_lap"),
        F.col("pit_out_time_ns").isNotNull().alias("is_out_lap"),
    )


def valid_laps(ingested: DataFrame) -> DataFrame:
    """Timed laps the stewards did not delete, with the time in seconds and both flags."""
    return (
        ingested.filter(is_valid_lap())
        .withColumn("lap_time_s", lap_seconds("lap_time_ns"))
        .withColumn("is_pit_lap", is_pit_lap())
        .withColumn("is_safety_car", is_safety_car())
    )


def race_medians(valid: DataFrame) -> DataFrame:
    """Median clean lap time per race, with the season fallbacks.

    A race with no clean lap takes the median of its series-season's clean laps,
    else of all that season's valid laps. ``median`` is exact; it keeps a count
    per distinct value, so memory follows distinct lap times, not rows, and the
    partial aggregate combines map-side before the shuffle.
    """
    clean = ~F.col("is_pit_lap") & ~F.col("is_safety_car")
    per_race = valid.groupBy(*RACE).agg(
        F.count_if(clean).alias("clean_laps"),
        F.median(F.when(clean, F.col("lap_time_s"))).alias("_race_clean"),
    )
    per_season = valid.groupBy(*SEASON).agg(
        F.median(F.when(clean, F.col("lap_time_s"))).alias("_season_clean"),
        F.median("lap_time_s").alias("_season_all"),
    )
    joined = per_race.join(per_season, SEASON, "left")
    return joined.select(
        *RACE,
        "clean_laps",
        F.coalesce("_race_clean", "_season_clean", "_season_all").alias("race_median_s"),
        F.when(F.col("_race_clean").isNotNull(), "race")
        .when(F.col("_season_clean").isNotNull(), "season_clean")
        .otherwise("season_all")
        .alias("source"),
    )


def build_lap_features(ingested: DataFrame) -> DataFrame:
    """Valid laps with seconds, flags, the race clean median and the delta to it.

    Pit and safety-car laps stay in the table; ``clean_laps`` removes them.
    """
    valid = valid_laps(ingested).withColumn("compound", normalise_compound("compound"))
    medians = race_medians(valid).select(*RACE, "race_median_s")
    return (
        valid.join(medians, RACE, "inner")
        .withColumn("lap_delta_s", F.col("lap_time_s") - F.col("race_median_s"))
        .select(*FEATURE_COLUMNS)
    )


def clean_laps(features: DataFrame, include_pit: bool = False, include_sc: bool = False) -> DataFrame:
    """The modelling set: feature laps without pit laps and safety-car laps, each switchable."""
    cond = F.lit(True)
    if not include_pit:
        cond = cond & ~F.col("is_pit_lap")
    if not include_sc:
        cond = cond & ~F.col("is_safety_car")
    return features.filter(cond)


def split_by_rounds(laps: DataFrame, train_rounds=range(1, 17), test_rounds=range(17, 25)) -> DataFrame:
    """Label laps 'train' or 'test' by round; a round in both lists gives one row per split."""
    train = laps.filter(F.col("round_number").isin(list(train_rounds))).withColumn("split", F.lit("train"))
    test = laps.filter(F.col("round_number").isin(list(test_rounds))).withColumn("split", F.lit("test"))
    return train.unionByName(test)


def select_runs(features: DataFrame, runs: DataFrame) -> DataFrame:
    """Laps of the requested runs with a gap-free position in lap order."""
    wanted = runs.select(*RUN).distinct()
    chosen = features.join(wanted, RUN, "left_semi")
    w = Window.partitionBy(*RUN).orderBy("lap_number")
    return chosen.withColumn("position", F.row_number().over(w))


def approx_race_median(features: DataFrame, relative_rank_error: float = 0.01) -> DataFrame:
    """Approximate clean median per race for very large inputs.

    ``percentile_approx`` with accuracy A keeps the rank error within 1/A of the
    count; A = 2 / relative_rank_error leaves a factor two of headroom.
    """
    accuracy = int(round(2.0 / relative_rank_error))
    clean = features.filter(~F.col("is_pit_lap") & ~F.col("is_safety_car"))
    return clean.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("clean_laps"),
        F.percentile_approx("lap_time_s", 0.5, accuracy).alias("race_median_s"),
    )


def driver_relative_pace(features: DataFrame) -> DataFrame:
    """Each driver's median delta to race clean medians per series-season, ranked fastest first."""
    clean = features.filter(~F.col("is_pit_lap") & ~F.col("is_safety_car"))
    per_driver = clean.groupBy(*SEASON, "driver").agg(
        F.count(F.lit(1)).alias("clean_laps"),
        F.median("lap_delta_s").alias("median_delta_s"),
        F.countDistinct("round_number").alias("races"),
    )
    w = Window.partitionBy(*SEASON).orderBy("median_delta_s")
    return per_driver.withColumn("rank", F.rank().over(w))


# DuckDB statements stating the same results, used as independent checks.

FEATURES_SQL = INGESTED_SQL + """,
valid AS (
    SELECT *, lap_time_ns / 1e9 AS lap_time_s,
        (pit_in_time_ns IS NOT NULL OR pit_out_time_ns IS NOT NULL) AS is_pit_lap,
        coalesce(regexp_matches(track_status, '[45]'), false) AS is_safety_car
    FROM ingested WHERE lap_time_ns IS NOT NULL AND deleted = false
),
race_med AS (
    SELECT series_id, season, round_number,
        count(*) FILTER (WHERE NOT is_pit_lap AND NOT is_safety_car) AS clean_laps,
        median(lap_time_s) FILTER (WHERE NOT is_pit_lap AND NOT is_safety_car) AS race_clean
    FROM valid GROUP BY ALL
),
season_med AS (
    SELECT series_id, season,
        median(lap_time_s) FILTER (WHERE NOT is_pit_lap AND NOT is_safety_car) AS season_clean,
        median(lap_time_s) AS season_all
    FROM valid GROUP BY ALL
),
medians AS (
    SELECT r.series_id, r.season, r.round_number, r.clean_laps,
        coalesce(r.race_clean, s.season_clean, s.season_all) AS race_median_s,
        CASE WHEN r.race_clean IS NOT NULL THEN 'race' WHEN s.season_clean IS NOT NULL THEN 'season_clean'
             ELSE 'season_all' END AS source
    FROM race_med r JOIN season_med s USING (series_id, season)
),
features AS (
    SELECT v.series_id, v.season, v.round_number, v.event_name, v.session_name, v.driver, v.team,
        v.lap_number, v.stint, v.tyre_life, upper(trim(v.compound)) AS compound, v.track_status,
        v.air_temp, v.track_temp, v.humidity, v.wind_speed, v.wind_direction, v.lap_time_s,
        m.race_median_s, v.lap_time_s - m.race_median_s AS lap_delta_s, v.is_pit_lap, v.is_safety_car
    FROM valid v JOIN medians m USING (series_id, season, round_number)
)"""

BUILD_LAP_FEATURES_SQL = "WITH " + FEATURES_SQL + "\nSELECT * FROM features"

RACE_MEDIAN_SQL = "WITH " + FEATURES_SQL + "\nSELECT * FROM medians"

CLEAN_LAPS_SQL = "WITH " + FEATURES_SQL + """
SELECT series_id, season, round_number, driver, lap_number, lap_time_s, lap_delta_s
FROM features WHERE NOT is_pit_lap AND NOT is_safety_car"""

DRIVER_RELATIVE_PACE_SQL = "WITH " + FEATURES_SQL + """
, per AS (
    SELECT series_id, season, driver, count(*) AS clean_laps, median(lap_delta_s) AS median_delta_s,
        count(DISTINCT round_number) AS races
    FROM features WHERE NOT is_pit_lap AND NOT is_safety_car GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY series_id, season ORDER BY median_delta_s) AS INTEGER) AS rank FROM per"""
