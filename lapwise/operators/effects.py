"""What moves lap times besides the driver: weather and tyre age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.keys import RACE, RUN
from lapwise.operators.features import FEATURES_SQL, clean_laps, valid_laps


def weather_pace_effect(ingested: DataFrame) -> DataFrame:
    """Per race, how clean laps' deltas go with track temperature and rainfall.

    A race's deltas are its lap times less one constant, the median clean lap,
    so slopes and medians come from the lap times in one aggregation. The slope
    is null with fewer than two different temperatures. Fuel and other
    influences are not removed. A NaN temperature counts as unknown.
    """
    clean = ~F.col("is_pit_lap") & ~F.col("is_safety_car")
    time = F.when(clean, F.col("lap_time_s"))
    temp = F.when(clean & ~F.isnan("track_temp"), F.col("track_temp"))
    dry, rain = (F.when(F.col("rainfall") == wet, time) for wet in (False, True))
    per_race = valid_laps(ingested).groupBy(*RACE).agg(
        F.count(time).alias("clean_laps"), F.count(temp).alias("temp_laps"),
        F.when(F.min(temp) < F.max(temp), F.regr_slope(time, temp)).alias("track_temp_slope"),
        F.count(dry).alias("dry_laps"), F.count(rain).alias("rain_laps"),
        F.median(time).alias("pace"), F.median(dry).alias("dry"), F.median(rain).alias("rain"))
    return per_race.select(
        *RACE, "clean_laps", "temp_laps", "track_temp_slope", "dry_laps", "rain_laps", (F.col("dry") - F.col("pace")).alias("dry_delta_s"),
        (F.col("rain") - F.col("pace")).alias("rain_delta_s"), (F.col("rain") - F.col("dry")).alias("rain_effect_s"))


def tyre_degradation(features: DataFrame) -> DataFrame:
    """Per race and compound, the seconds that each lap of tyre age costs.

    Laps are compared only within one stint of one driver: every stint adds its
    own centred sums, so differences between drivers don't count. The standing
    start is left out; fuel burn is not removed. Null where no stint has laps of
    different tyre age.
    """
    laps = clean_laps(features).filter("lap_number > 1 AND compound IS NOT NULL AND stint IS NOT NULL AND tyre_life IS NOT NULL")
    stints = laps.groupBy(*RUN, "stint", "compound").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("tyre_life", "lap_delta_s").alias("together"), F.var_pop("tyre_life").alias("spread"))
    return stints.groupBy(*RACE, "compound").agg(
        F.sum("n").alias("laps"), F.count(F.lit(1)).alias("stints"),
        F.try_divide(F.sum(F.col("n") * F.col("together")), F.sum(F.col("n") * F.col("spread"))).alias("loss_s_per_lap"))


# DuckDB statements stating the same results, used as independent checks.

WEATHER_PACE_EFFECT_SQL = "WITH " + FEATURES_SQL + """,
laps AS (
    SELECT v.series_id, v.season, v.round_number, v.lap_time_s - m.race_median_s AS delta, v.rainfall,
        CASE WHEN NOT isnan(v.track_temp) THEN v.track_temp END AS temp, NOT v.is_pit_lap AND NOT v.is_safety_car AS clean
    FROM valid v JOIN medians m USING (series_id, season, round_number)
)
SELECT series_id, season, round_number, count(*) FILTER (WHERE clean) AS clean_laps, count(temp) FILTER (WHERE clean) AS temp_laps,
    CASE WHEN count(DISTINCT temp) FILTER (WHERE clean) > 1 THEN regr_slope(delta, temp) FILTER (WHERE clean) END AS track_temp_slope,
    count(*) FILTER (WHERE clean AND NOT rainfall) AS dry_laps, count(*) FILTER (WHERE clean AND rainfall) AS rain_laps,
    median(delta) FILTER (WHERE clean AND NOT rainfall) AS dry_delta_s, median(delta) FILTER (WHERE clean AND rainfall) AS rain_delta_s,
    rain_delta_s - dry_delta_s AS rain_effect_s
FROM laps GROUP BY ALL"""

TYRE_DEGRADATION_SQL = "WITH " + FEATURES_SQL + """,
laps AS (
    SELECT series_id, season, round_number, compound, driver, stint,
        tyre_life - avg(tyre_life) OVER own AS a, lap_delta_s - avg(lap_delta_s) OVER own AS d
    FROM features
    WHERE NOT is_pit_lap AND NOT is_safety_car AND lap_number > 1 AND compound IS NOT NULL AND stint IS NOT NULL AND tyre_life IS NOT NULL
    WINDOW own AS (PARTITION BY series_id, season, round_number, driver, stint, compound)
)
SELECT series_id, season, round_number, compound, count(*) AS laps, count(DISTINCT (driver, stint)) AS stints,
    CASE WHEN max(abs(a)) > 0 THEN sum(a * d) / sum(a * a) END AS loss_s_per_lap
FROM laps GROUP BY ALL"""
