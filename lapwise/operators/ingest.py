"""Ingestion: calendar races, latest lap versions, weather alignment and labels.

Received lap rows are matched to named calendar races, re-sent versions of a lap
collapse to the latest, and each lap takes one weather sample of its race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapwise.functions.columns import race_label
from lapwise.keys import LAP, RACE
from lapwise.sources.tables import LAP_TIMING, WEATHER_COLUMNS

LAP_COLUMNS = [f.name for f in LAP_TIMING.fields]
# Lap columns kept by ingestion, in stored order (received_at is dropped).
INGEST_COLUMNS = [
    "series_id", "season", "round_number", "event_name", "session_name", "race_label",
    "driver", "team", "lap_number", "stint", "tyre_life", "compound", "lap_time_ns",
    "pit_in_time_ns", "pit_out_time_ns", "track_status", "deleted", "lap_start_s", "lap_end_s",
] + WEATHER_COLUMNS


def calendar_races(calendar: DataFrame, min_round: int = 1) -> DataFrame:
    """One row per named race of the calendar; testing rounds and unnamed entries drop out.

    Repeated calendar rows are exact copies, so any one of them stands for the race.
    """
    named = (
        calendar.filter(
            (F.col("round_number") >= min_round)
            & F.col("event_name").isNotNull()
            & (F.trim("event_name") != "")
        )
        .select(*RACE, "event_name", "session_name")
        .dropDuplicates(RACE)
    )
    return named.withColumn("race_label", race_label())


def race_labels(calendar: DataFrame) -> DataFrame:
    return calendar_races(calendar).select(*RACE, "race_label")


def version_order(laps: DataFrame, key: list[str] = LAP, order_col: str = "received_at") -> F.Column:
    """Order of a lap's versions: receive time, then the row's own values.

    Differing rows received at the same instant are not expected; should they
    occur, comparing the remaining values (nulls lowest) still picks one
    version the same way on every run and every partitioning.
    """
    payload = [c for c in laps.columns if c not in key and c != order_col]
    return F.struct(F.col(order_col), *[F.col(c) for c in payload])


def latest_versions(laps: DataFrame, key: list[str] = LAP, order_col: str = "received_at") -> DataFrame:
    """The latest received row per lap key.

    The greatest version struct holds the whole row, so rows travel once and not
    beside a second copy of themselves.
    """
    latest = laps.groupBy(*key).agg(F.max(version_order(laps, key, order_col)).alias("_v"))
    return latest.select(*key, "_v.*").select(*laps.columns)


def by_race(df: DataFrame) -> DataFrame:
    """The rows dealt to tasks by race, where all steps of a race then find them without another shuffle.

    The number of tasks is fixed, so that laps and weather samples of a race meet in the same one.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *RACE)


def _weather_struct_type(weather: DataFrame) -> T.StructType:
    fields = [T.StructField("time_s", T.DoubleType())]
    fields += [weather.schema[c] for c in WEATHER_COLUMNS]
    return T.StructType(fields)


def align_weather(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Give each lap one weather sample of its race.

    The rule: the earliest sample with lap_start_s <= time_s <= lap_end_s, else
    the latest sample before lap_start_s, else none. Laps and samples are merged
    into one time line per race; a forward ``first`` and a backward ``last``
    (both ignoring nulls) find the neighbouring samples in one sort. Adds
    ``weather_source`` ('inside', 'before' or 'none') and the weather columns.
    """
    sample_type = _weather_struct_type(weather)
    lap_type = T.StructType([laps.schema[c] for c in laps.columns if c not in RACE])
    samples = by_race(weather).dropDuplicates(RACE + ["time_s"])

    lap_side = laps.select(
        *RACE,
        F.col("lap_start_s").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(*[c for c in laps.columns if c not in RACE]).alias("_lap"),
        F.lit(None).cast(sample_type).alias("_sample"),
    )
    sample_side = samples.select(
        *RACE,
        F.col("time_s").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(lap_type).alias("_lap"),
        F.struct("time_s", *WEATHER_COLUMNS).alias("_sample"),
    )
    timeline = lap_side.unionByName(sample_side)
    # Both neighbours come from running frames (start of the partition to the
    # current row), which Spark evaluates in one pass; a frame running to the
    # end of the partition would be re-aggregated for every row. A sample at
    # the same time as a lap start sorts after the lap going forward and
    # before it going backward, so it counts as inside the lap.
    running = (Window.unboundedPreceding, Window.currentRow)
    forward = Window.partitionBy(*RACE).orderBy("_t", "_kind").rowsBetween(*running)
    backward = Window.partitionBy(*RACE).orderBy(F.col("_t").desc(), F.col("_kind").desc()).rowsBetween(*running)
    ahead = F.last("_sample", ignorenulls=True).over(backward)
    behind = F.last("_sample", ignorenulls=True).over(forward)
    marked = timeline.select("*", ahead.alias("_ahead"), behind.alias("_behind")).filter(F.col("_kind") == 0)

    inside = F.col("_ahead").isNotNull() & (F.col("_ahead.time_s") <= F.col("_lap.lap_end_s"))
    chosen = F.when(inside, F.col("_ahead")).otherwise(F.col("_behind"))
    source = F.when(inside, "inside").when(F.col("_behind").isNotNull(), "before").otherwise("none")
    out = marked.select(*RACE, "_lap.*", chosen.alias("_w"), source.alias("weather_source"))
    return out.select(*laps.columns, *[F.col(f"_w.{c}").alias(c) for c in WEATHER_COLUMNS], "weather_source")


def race_laps(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Latest version of every lap of a named calendar race, tagged with its race."""
    races = calendar_races(calendar)
    kept = laps.join(races.select(*RACE), RACE, "left_semi")
    latest = latest_versions(by_race(kept))
    return latest.join(races, RACE, "inner")


def ingest_race_laps(laps: DataFrame, calendar: DataFrame, weather: DataFrame, keep_source: bool = False) -> DataFrame:
    """Laps of named races, latest version each, with race tags and one weather sample."""
    races = calendar_races(calendar)
    kept = laps.join(races.select(*RACE), RACE, "left_semi")
    latest = latest_versions(by_race(kept)).drop("received_at")
    aligned = align_weather(latest, weather)
    tagged = aligned.join(races, RACE, "inner")
    cols = INGEST_COLUMNS + (["weather_source"] if keep_source else [])
    return tagged.select(*cols)


def ingest_without_weather(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Ingested laps for jobs that use no weather: same rows, no weather columns."""
    tagged = race_laps(laps, calendar).drop("received_at")
    return tagged.select(*[c for c in INGEST_COLUMNS if c not in WEATHER_COLUMNS])


def weather_coverage(laps: DataFrame, calendar: DataFrame, weather: DataFrame) -> DataFrame:
    """Per ingested race: laps, how each got its weather, and distinct samples."""
    ingested = ingest_race_laps(laps, calendar, weather, keep_source=True)
    per_race = ingested.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("laps"),
        F.count_if(F.col("weather_source") == "inside").alias("inside"),
        F.count_if(F.col("weather_source") == "before").alias("before"),
        F.count_if(F.col("weather_source") == "none").alias("none"),
    )
    samples = weather.dropDuplicates(RACE + ["time_s"]).groupBy(*RACE).agg(F.count(F.lit(1)).alias("samples"))
    return (
        per_race.join(samples, RACE, "left")
        .select(*RACE, "laps", "inside", "before", "none", F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"))
    )


def lap_corrections(laps: DataFrame) -> DataFrame:
    """Laps received more than once with differing content, first and final time."""
    # One shuffle on the lap key serves both the de-duplication and the grouping,
    # because a hash partitioning on the lap key also clusters whole equal rows.
    distinct_rows = laps.repartition(*LAP).dropDuplicates()
    return (
        distinct_rows.groupBy(*LAP)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by("lap_time_ns", version_order(laps)).alias("first_lap_time_ns"),
            F.max_by("lap_time_ns", version_order(laps)).alias("final_lap_time_ns"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("final_received"),
        )
        .filter(F.col("versions") > 1)
    )


def quarantine_reason() -> F.Column:
    return (
        F.when(F.col("lap_time_ns").isNull(), "no_time")
        .when(F.col("deleted") == F.lit(True), "deleted")
        .when(F.col("deleted").isNull(), "deleted_unknown")
    )


def quarantine_invalid_laps(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Received laps that cannot enter the feature table, each with the first failing reason.

    Laps of races outside the named calendar are listed as 'no_race', using the
    latest version of each lap key.
    """
    races = calendar_races(calendar).select(*RACE)
    latest = latest_versions(laps)
    in_race = latest.join(races, RACE, "left_semi")
    failing = in_race.select(*LAP, quarantine_reason().alias("reason")).filter(F.col("reason").isNotNull())
    no_race = latest.join(races, RACE, "left_anti").select(*LAP, F.lit("no_race").alias("reason"))
    return failing.unionByName(no_race)


# DuckDB statements stating the same results over the input tables, used as
# independent checks of the jobs above.

NAMED_RACES_SQL = """
named_races AS (
    SELECT DISTINCT series_id, season, round_number, event_name, session_name,
        'round_' || printf('%02d', round_number) || '_' ||
        regexp_replace(regexp_replace(lower(trim(event_name)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')
            AS race_label
    FROM race_calendar
    WHERE round_number >= 1 AND event_name IS NOT NULL AND trim(event_name) <> ''
)"""

_VERSION_COLUMNS = ["received_at", "team", "stint", "tyre_life", "compound", "lap_time_ns", "pit_in_time_ns",
                    "pit_out_time_ns", "track_status", "deleted", "lap_start_s", "lap_end_s"]
LATEST_FIRST_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in _VERSION_COLUMNS)
EARLIEST_FIRST_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in _VERSION_COLUMNS)

LATEST_LAPS_SQL = """
latest_laps AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT l.*, row_number() OVER (
            PARTITION BY series_id, season, round_number, driver, lap_number ORDER BY """ + LATEST_FIRST_SQL + """) AS rn
        FROM lap_timing l
    ) WHERE rn = 1
)"""

RACE_LAPS_SQL = NAMED_RACES_SQL + "," + LATEST_LAPS_SQL + """,
race_laps AS (
    SELECT r.event_name, r.session_name, r.race_label, l.*
    FROM latest_laps l JOIN named_races r USING (series_id, season, round_number)
)"""

INGESTED_SQL = RACE_LAPS_SQL + """,
samples AS (SELECT DISTINCT * FROM weather_samples),
lap_sample AS (
    SELECT l.series_id, l.season, l.round_number, l.driver, l.lap_number,
        min(s.time_s) FILTER (WHERE s.time_s >= l.lap_start_s) AS t_inside,
        max(s.time_s) FILTER (WHERE s.time_s < l.lap_start_s) AS t_before
    FROM race_laps l JOIN samples s
      ON s.series_id = l.series_id AND s.season = l.season AND s.round_number = l.round_number
     AND s.time_s <= l.lap_end_s
    GROUP BY ALL
),
ingested AS (
    SELECT l.series_id, l.season, l.round_number, l.event_name, l.session_name, l.race_label,
        l.driver, l.team, l.lap_number, l.stint, l.tyre_life, l.compound, l.lap_time_ns,
        l.pit_in_time_ns, l.pit_out_time_ns, l.track_status, l.deleted, l.lap_start_s, l.lap_end_s,
        s.air_temp, s.track_temp, s.humidity, s.wind_speed, s.wind_direction, s.rainfall,
        CASE WHEN ls.t_inside IS NOT NULL THEN 'inside' WHEN ls.t_before IS NOT NULL THEN 'before'
             ELSE 'none' END AS weather_source
    FROM race_laps l
    LEFT JOIN lap_sample ls USING (series_id, season, round_number, driver, lap_number)
    LEFT JOIN samples s ON s.series_id = l.series_id AND s.season = l.season
        AND s.round_number = l.round_number AND s.time_s = coalesce(ls.t_inside, ls.t_before)
)"""

INGEST_RACE_LAPS_SQL = "WITH " + INGESTED_SQL + """
SELECT * EXCLUDE (weather_source) FROM ingested"""

RACE_LABELS_SQL = "WITH " + NAMED_RACES_SQL + """
SELECT series_id, season, round_number, race_label FROM named_races"""

WEATHER_COVERAGE_SQL = "WITH " + INGESTED_SQL + """
SELECT series_id, season, round_number, count(*) AS laps,
    count(*) FILTER (WHERE weather_source = 'inside') AS inside,
    count(*) FILTER (WHERE weather_source = 'before') AS before,
    count(*) FILTER (WHERE weather_source = 'none') AS none,
    coalesce(max(n.samples), 0) AS samples
FROM ingested
LEFT JOIN (SELECT series_id, season, round_number, count(*) AS samples FROM samples GROUP BY ALL) n
    USING (series_id, season, round_number)
GROUP BY series_id, season, round_number"""

LAP_CORRECTIONS_SQL = """
WITH d AS (
    SELECT *,
        row_number() OVER (PARTITION BY series_id, season, round_number, driver, lap_number
            ORDER BY """ + EARLIEST_FIRST_SQL + """) AS first_rank,
        row_number() OVER (PARTITION BY series_id, season, round_number, driver, lap_number
            ORDER BY """ + LATEST_FIRST_SQL + """) AS last_rank
    FROM (SELECT DISTINCT * FROM lap_timing)
)
SELECT series_id, season, round_number, driver, lap_number, count(*) AS versions,
    max(lap_time_ns) FILTER (WHERE first_rank = 1) AS first_lap_time_ns,
    max(lap_time_ns) FILTER (WHERE last_rank = 1) AS final_lap_time_ns,
    min(received_at) AS first_received, max(received_at) AS final_received
FROM d GROUP BY series_id, season, round_number, driver, lap_number HAVING count(*) > 1"""

QUARANTINE_INVALID_LAPS_SQL = "WITH " + NAMED_RACES_SQL + "," + LATEST_LAPS_SQL + """
SELECT l.series_id, l.season, l.round_number, l.driver, l.lap_number,
    CASE WHEN r.series_id IS NULL THEN 'no_race'
         WHEN l.lap_time_ns IS NULL THEN 'no_time'
         WHEN l.deleted THEN 'deleted'
         WHEN l.deleted IS NULL THEN 'deleted_unknown' END AS reason
FROM latest_laps l LEFT JOIN named_races r USING (series_id, season, round_number)
WHERE r.series_id IS NULL OR l.lap_time_ns IS NULL OR l.deleted IS NULL OR l.deleted"""
