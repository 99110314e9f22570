"""What a pit stop costs: driver baselines, paired stops, robust trim and per-race statistics.

A stop's loss is the in-lap plus the out-lap less twice the driver's clean pace.
Per race the positive losses are trimmed to central quantiles within 5-60 s
before the summary statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.functions.columns import is_base_lap, lap_seconds
from lapwise.keys import LAP, RACE, RUN, SEASON
from lapwise.operators.ingest import INGESTED_SQL

DEFAULT_STOP_COST_S = 20.0
DEFAULT_SIGMA_S = 2.0
# (p90 - p10) of a normal distribution in units of sigma.
P10_P90_SIGMAS = 2.563
# What stop costs need of the ingested laps.
STOP_COLUMNS = [*LAP, "event_name", "lap_time_ns", "deleted", "pit_in_time_ns", "pit_out_time_ns", "track_status"]
TRIM_MIN_LOSSES = 5
TRIM_MIN_KEPT = 3
TRIM_QUANTILES = (0.05, 0.95)
TRIM_BOUNDS_S = (5.0, 60.0)


def _timed(ingested: DataFrame) -> DataFrame:
    return ingested.select(
        *LAP,
        lap_seconds("lap_time_ns").alias("t"),
        is_base_lap().alias("is_base"),
        F.col("pit_in_time_ns").isNotNull().alias("is_in"),
        F.col("pit_out_time_ns").isNotNull().alias("is_out"),
    )


def race_base(ingested: DataFrame) -> DataFrame:
    """Per race: whether it has base laps, and the median of the laps it uses.

    Base laps are timed, undeleted, with no pit time and no safety car; a race
    with none uses all its timed laps instead (``fallback``).
    """
    timed = _timed(ingested)
    agg = timed.groupBy(*RACE).agg(
        F.bool_or("is_base").alias("has_base"),
        F.median(F.when(F.col("is_base"), F.col("t"))).alias("_base_median"),
        F.median("t").alias("_all_median"),
    )
    return agg.select(
        *RACE,
        "has_base",
        (~F.col("has_base")).alias("fallback"),
        F.when(F.col("has_base"), F.col("_base_median")).otherwise(F.col("_all_median")).alias("base_lap_median"),
        F.col("_base_median").alias("strict_base_median"),
    )


def driver_baseline(ingested: DataFrame, races: DataFrame | None = None) -> DataFrame:
    """Per run, the median time of its base laps (race fallback: all timed laps).

    One pass aggregates both candidate medians per run; the small per-race flag
    then picks one, so no lap is read twice for the choice.
    """
    if races is None:
        races = race_base(ingested)
    timed = _timed(ingested)
    per_run = timed.groupBy(*RUN).agg(
        F.median(F.when(F.col("is_base"), F.col("t"))).alias("_base_median"),
        F.count_if(F.col("is_base")).alias("_base_n"),
        F.median("t").alias("_all_median"),
        F.count("t").alias("_all_n"),
    )
    joined = per_run.join(races.select(*RACE, "has_base", "fallback"), RACE, "inner")
    out = joined.select(
        *RUN,
        F.when(F.col("has_base"), F.col("_base_median")).otherwise(F.col("_all_median")).alias("baseline_s"),
        F.when(F.col("has_base"), F.col("_base_n")).otherwise(F.col("_all_n")).cast("bigint").alias("base_laps"),
        "fallback",
    )
    return out.filter(F.col("base_laps") > 0)


def pit_stop_pairs(ingested: DataFrame, baselines: DataFrame | None = None) -> DataFrame:
    """Each in-lap paired with the same driver's next lap when that lap is an out-lap.

    Only in-laps and out-laps enter the equi-join on (run, lap number), so it
    shuffles a small fraction of the laps.
    """
    if baselines is None:
        baselines = driver_baseline(ingested)
    timed = _timed(ingested)
    ins = timed.filter("is_in").select(*RUN, F.col("lap_number").alias("in_lap"), F.col("t").alias("t_in"))
    outs = timed.filter("is_out").select(*RUN, (F.col("lap_number") - 1).alias("in_lap"), F.col("t").alias("t_out"))
    pairs = ins.join(outs, RUN + ["in_lap"], "inner").join(baselines.select(*RUN, "baseline_s"), RUN, "inner")
    loss = F.col("t_in") + F.col("t_out") - F.lit(2.0) * F.col("baseline_s")
    return pairs.select(*RUN, "in_lap", loss.alias("loss_s")).filter(F.col("loss_s").isNotNull())


def trim_losses(pairs: DataFrame, group: list[str] = RACE) -> DataFrame:
    """Robust trim of stop losses per race.

    Positive losses only; with 5 or more, keep those within [max(q05, 5),
    min(q95, 60)] unless fewer than 3 would remain, in which case all positives
    stay. ``trimmed`` tells whether the bounds applied; ``low`` and ``high`` are
    null otherwise.
    """
    positive = pairs.filter(F.col("loss_s") > 0)
    q_lo, q_hi = TRIM_QUANTILES
    lo_cap, hi_cap = TRIM_BOUNDS_S
    bounds = positive.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile("loss_s", F.array(F.lit(q_lo), F.lit(q_hi))).alias("_q"),
    ).select(
        *group,
        "_n",
        F.when(F.col("_n") >= TRIM_MIN_LOSSES, F.greatest(F.col("_q")[0], F.lit(lo_cap))).alias("_low"),
        F.when(F.col("_n") >= TRIM_MIN_LOSSES, F.least(F.col("_q")[1], F.lit(hi_cap))).alias("_high"),
    )
    marked = positive.join(bounds, group, "inner").withColumn(
        "_in", F.col("_low").isNotNull() & F.col("loss_s").between(F.col("_low"), F.col("_high"))
    )
    kept_n = marked.groupBy(*group).agg(F.count_if("_in").alias("_kept"))
    final = marked.join(kept_n, group, "inner")
    applies = F.col("_low").isNotNull() & (F.col("_kept") >= TRIM_MIN_KEPT)
    return (
        final.filter(~applies | F.col("_in"))
        .select(
            *[c for c in pairs.columns],
            applies.alias("trimmed"),
            F.when(applies, F.col("_low")).alias("low"),
            F.when(applies, F.col("_high")).alias("high"),
        )
    )


def trimmed_pit_losses(ingested: DataFrame) -> DataFrame:
    return trim_losses(pit_stop_pairs(ingested))


def loss_by_compound_change(ingested: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Per race and compound change at the stop, the number of kept stops and their median and mean loss.

    Stops that keep the compound count as a change to the same one; an unknown
    compound is a value of its own.
    """
    kept = trimmed_pit_losses(ingested) if kept is None else kept
    compound = F.upper(F.trim("compound"))
    before = ingested.select(*RUN, F.col("lap_number").alias("in_lap"), compound.alias("from_compound"))
    after = ingested.select(*RUN, (F.col("lap_number") - 1).alias("in_lap"), compound.alias("to_compound"))
    stops = kept.join(before, RUN + ["in_lap"], "inner").join(after, RUN + ["in_lap"], "inner")
    return stops.groupBy(*RACE, "from_compound", "to_compound").agg(
        F.count(F.lit(1)).alias("n_events"), F.median("loss_s").alias("pit_loss_median"), F.avg("loss_s").alias("pit_loss_mean"))


def loss_statistics(kept: DataFrame, group: list[str] = RACE) -> DataFrame:
    """Median, mean, sample std (0 for one stop), p10, p90 and count of kept losses."""
    return kept.groupBy(*group).agg(
        F.median("loss_s").alias("pit_loss_median"),
        F.avg("loss_s").alias("pit_loss_mean"),
        F.coalesce(F.stddev_samp("loss_s"), F.lit(0.0)).alias("pit_loss_std"),
        F.percentile("loss_s", 0.1).alias("pit_loss_p10"),
        F.percentile("loss_s", 0.9).alias("pit_loss_p90"),
        F.count(F.lit(1)).alias("n_events"),
    )


def ingested_races(ingested: DataFrame) -> DataFrame:
    """Distinct races of the ingested laps with their event name."""
    return ingested.groupBy(*RACE).agg(F.first("event_name").alias("event_name"))


def estimate_pit_loss(ingested: DataFrame) -> DataFrame:
    """Per-race stop cost statistics; a race with no kept stop has n_events 0 and null statistics."""
    races = race_base(ingested)
    baselines = driver_baseline(ingested, races)
    kept = trim_losses(pit_stop_pairs(ingested, baselines))
    stats = loss_statistics(kept)
    return (
        ingested_races(ingested)
        .join(races.select(*RACE, "base_lap_median"), RACE, "left")
        .join(stats, RACE, "left")
        .select(
            *RACE, "event_name", "pit_loss_median", "pit_loss_mean", "pit_loss_std", "pit_loss_p10",
            "pit_loss_p90", F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"), "base_lap_median",
        )
        .orderBy(*RACE)
    )


def pit_loss_point(ingested: DataFrame) -> DataFrame:
    """Median trimmed stop loss per race without the all-laps fallback (null then)."""
    races = race_base(ingested)
    baselines = driver_baseline(ingested, races)
    kept = trim_losses(pit_stop_pairs(ingested, baselines))
    med = kept.groupBy(*RACE).agg(F.median("loss_s").alias("_m"))
    return races.join(med, RACE, "left").select(
        *RACE, F.when(F.col("has_base"), F.col("_m")).alias("pit_loss_s")
    )


def unpaired_pit_losses(ingested: DataFrame) -> DataFrame:
    """Each in-lap and each out-lap measured alone against the race's base median."""
    base = race_base(ingested).select(*RACE, "base_lap_median")
    timed = _timed(ingested).join(base, RACE, "inner")
    loss = (F.col("t") - F.col("base_lap_median")).alias("loss_s")
    ins = timed.filter("is_in").select(*LAP, F.lit("in").alias("kind"), loss)
    outs = timed.filter("is_out").select(*LAP, F.lit("out").alias("kind"), loss)
    return ins.unionByName(outs)


def current_stop_cost(overrides: DataFrame) -> DataFrame:
    """The analyst-entered cost in force per race: latest usable entry, ties to the larger value."""
    usable = overrides.filter(F.col("pit_loss_s").isNotNull() & (F.col("pit_loss_s") > 0))
    latest = usable.groupBy(*RACE).agg(
        F.max_by(F.struct("pit_loss_s", "set_at"), F.struct("set_at", "pit_loss_s")).alias("_v")
    )
    return latest.select(*RACE, "_v.pit_loss_s", "_v.set_at")


def resolve_pit_loss(
    races: DataFrame,
    overrides: DataFrame | None = None,
    summary: DataFrame | None = None,
    point: DataFrame | None = None,
) -> DataFrame:
    """Stop cost centre and spread per race: override, else summary, else raw point, else 20 s.

    ``overrides`` is the current cost per race, ``summary`` the per-race
    statistics (a row of nulls still counts as found), ``point`` the raw median.
    All inputs are one row per race, so the joins are small.
    """
    out = races.select(*RACE).distinct()
    if overrides is not None:
        out = out.join(overrides.select(*RACE, F.col("pit_loss_s").alias("_ov")), RACE, "left")
    else:
        out = out.withColumn("_ov", F.lit(None).cast("double"))
    if summary is not None:
        out = out.join(
            summary.select(
                *RACE, F.lit(True).alias("_has_sum"), F.col("pit_loss_mean").alias("_mean"),
                F.col("pit_loss_median").alias("_med"), F.col("pit_loss_std").alias("_std"),
                F.col("pit_loss_p10").alias("_p10"), F.col("pit_loss_p90").alias("_p90"),
            ),
            RACE,
            "left",
        )
    else:
        out = out.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("_has_sum", "boolean"), ("_mean", "double"), ("_med", "double"), ("_std", "double"),
            ("_p10", "double"), ("_p90", "double")]])
    if point is not None:
        out = out.join(point.select(*RACE, F.col("pit_loss_s").alias("_pt")), RACE, "left")
    else:
        out = out.withColumn("_pt", F.lit(None).cast("double"))

    default = F.lit(DEFAULT_STOP_COST_S)
    sigma_default = F.lit(DEFAULT_SIGMA_S)
    spread = F.col("_p90") - F.col("_p10")
    summary_sigma = (
        F.when(F.col("_std") > 0, F.col("_std"))
        .when(spread > 0, spread / F.lit(P10_P90_SIGMAS))
        .otherwise(sigma_default)
    )
    has_ov = F.col("_ov").isNotNull()
    has_sum = F.coalesce(F.col("_has_sum"), F.lit(False))
    has_pt = F.col("_pt").isNotNull()
    source = F.when(has_ov, "override").when(has_sum, "summary").when(has_pt, "raw").otherwise("default")
    centre = (
        F.when(has_ov, F.col("_ov"))
        .when(has_sum, F.coalesce("_mean", "_med", default))
        .when(has_pt, F.col("_pt"))
        .otherwise(default)
    )
    sigma = F.when(has_ov, sigma_default).when(has_sum, summary_sigma).otherwise(sigma_default)
    median = (
        F.when(has_ov, F.col("_ov"))
        .when(has_sum, F.coalesce("_med", default))
        .when(has_pt, F.col("_pt"))
        .otherwise(default)
    )
    return out.select(
        *RACE, source.alias("source"), centre.cast("double").alias("centre_s"),
        sigma.cast("double").alias("sigma_s"), median.cast("double").alias("median_s"),
    )


def pit_loss_by_season(summary: DataFrame) -> DataFrame:
    """Season view of stop costs: spread of race medians and races without a stop."""
    return summary.groupBy(*SEASON).agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("n_events") > 0).alias("races_with_stops"),
        F.median("pit_loss_median").alias("median_of_medians"),
        F.min("pit_loss_median").alias("min_median"),
        F.max("pit_loss_median").alias("max_median"),
        F.sum("n_events").cast("bigint").alias("stops"),
    )


# DuckDB statements stating the same results, used as independent checks.

PIT_LOSS_CTES_SQL = INGESTED_SQL + """,
timed AS (
    SELECT series_id, season, round_number, driver, lap_number, event_name,
        lap_time_ns / 1e9 AS t,
        (lap_time_ns IS NOT NULL AND deleted = false AND pit_in_time_ns IS NULL AND pit_out_time_ns IS NULL
         AND NOT coalesce(regexp_matches(track_status, '[45]'), false)) AS is_base,
        pit_in_time_ns IS NOT NULL AS is_in, pit_out_time_ns IS NOT NULL AS is_out
    FROM ingested
),
race_base AS (
    SELECT series_id, season, round_number, bool_or(is_base) AS has_base,
        CASE WHEN bool_or(is_base) THEN median(t) FILTER (WHERE is_base) ELSE median(t) END AS base_lap_median
    FROM timed GROUP BY ALL
),
baselines AS (
    SELECT t.series_id, t.season, t.round_number, t.driver,
        median(t.t) FILTER (WHERE (r.has_base AND t.is_base) OR (NOT r.has_base AND t.t IS NOT NULL)) AS baseline_s,
        count(*) FILTER (WHERE (r.has_base AND t.is_base) OR (NOT r.has_base AND t.t IS NOT NULL)) AS base_laps,
        NOT r.has_base AS fallback
    FROM timed t JOIN race_base r USING (series_id, season, round_number)
    GROUP BY t.series_id, t.season, t.round_number, t.driver, r.has_base
    HAVING base_laps > 0
),
pairs AS (
    SELECT i.series_id, i.season, i.round_number, i.driver, i.lap_number AS in_lap,
        i.t + o.t - 2 * b.baseline_s AS loss_s
    FROM timed i
    JOIN timed o ON o.series_id = i.series_id AND o.season = i.season AND o.round_number = i.round_number
        AND o.driver = i.driver AND o.lap_number = i.lap_number + 1 AND o.is_out
    JOIN baselines b ON b.series_id = i.series_id AND b.season = i.season
        AND b.round_number = i.round_number AND b.driver = i.driver
    WHERE i.is_in AND i.t + o.t - 2 * b.baseline_s IS NOT NULL
),
positives AS (SELECT * FROM pairs WHERE loss_s > 0),
bounds AS (
    SELECT series_id, season, round_number, count(*) AS n,
        CASE WHEN count(*) >= 5 THEN greatest(quantile_cont(loss_s, 0.05), 5) END AS low,
        CASE WHEN count(*) >= 5 THEN least(quantile_cont(loss_s, 0.95), 60) END AS high
    FROM positives GROUP BY ALL
),
marked AS (
    SELECT p.*, b.low, b.high, (b.low IS NOT NULL AND p.loss_s BETWEEN b.low AND b.high) AS inb
    FROM positives p JOIN bounds b USING (series_id, season, round_number)
),
applies AS (
    SELECT series_id, season, round_number,
        (max(low) IS NOT NULL AND count(*) FILTER (WHERE inb) >= 3) AS applies
    FROM marked GROUP BY ALL
),
kept AS (
    SELECT m.series_id, m.season, m.round_number, m.driver, m.in_lap, m.loss_s, a.applies AS trimmed,
        CASE WHEN a.applies THEN m.low END AS low, CASE WHEN a.applies THEN m.high END AS high
    FROM marked m JOIN applies a USING (series_id, season, round_number)
    WHERE NOT a.applies OR m.inb
),
stats AS (
    SELECT series_id, season, round_number, median(loss_s) AS pit_loss_median, avg(loss_s) AS pit_loss_mean,
        coalesce(stddev_samp(loss_s), 0) AS pit_loss_std, quantile_cont(loss_s, 0.1) AS pit_loss_p10,
        quantile_cont(loss_s, 0.9) AS pit_loss_p90, count(*) AS n_events
    FROM kept GROUP BY ALL
),
summary AS (
    SELECT r.series_id, r.season, r.round_number, r.event_name, s.pit_loss_median, s.pit_loss_mean,
        s.pit_loss_std, s.pit_loss_p10, s.pit_loss_p90, coalesce(s.n_events, 0) AS n_events, b.base_lap_median
    FROM (SELECT series_id, season, round_number, any_value(event_name) AS event_name FROM ingested GROUP BY ALL) r
    LEFT JOIN race_base b USING (series_id, season, round_number)
    LEFT JOIN stats s USING (series_id, season, round_number)
),
point AS (
    SELECT b.series_id, b.season, b.round_number,
        CASE WHEN b.has_base THEN (SELECT median(k.loss_s) FROM kept k WHERE k.series_id = b.series_id
            AND k.season = b.season AND k.round_number = b.round_number) END AS pit_loss_s
    FROM race_base b
)"""

ESTIMATE_PIT_LOSS_SQL = "WITH " + PIT_LOSS_CTES_SQL + "\nSELECT * FROM summary"
DRIVER_BASELINE_SQL = "WITH " + PIT_LOSS_CTES_SQL + "\nSELECT * FROM baselines"
PIT_STOP_PAIRS_SQL = "WITH " + PIT_LOSS_CTES_SQL + "\nSELECT * FROM pairs"
TRIMMED_PIT_LOSSES_SQL = "WITH " + PIT_LOSS_CTES_SQL + "\nSELECT * FROM kept"
PIT_LOSS_POINT_SQL = "WITH " + PIT_LOSS_CTES_SQL + "\nSELECT * FROM point"

UNPAIRED_PIT_LOSSES_SQL = "WITH " + PIT_LOSS_CTES_SQL + """
SELECT t.series_id, t.season, t.round_number, t.driver, t.lap_number, 'in' AS kind, t.t - b.base_lap_median AS loss_s
FROM timed t JOIN race_base b USING (series_id, season, round_number) WHERE t.is_in
UNION ALL
SELECT t.series_id, t.season, t.round_number, t.driver, t.lap_number, 'out' AS kind, t.t - b.base_lap_median AS loss_s
FROM timed t JOIN race_base b USING (series_id, season, round_number) WHERE t.is_out"""

CURRENT_STOP_COST_SQL = """
SELECT series_id, season, round_number, arg_max(pit_loss_s, (set_at, pit_loss_s)) AS pit_loss_s, max(set_at) AS set_at
FROM stop_cost_overrides WHERE pit_loss_s IS NOT NULL AND pit_loss_s > 0 GROUP BY ALL"""

RESOLVE_PIT_LOSS_SQL = "WITH " + PIT_LOSS_CTES_SQL + """,
current_cost AS (""" + CURRENT_STOP_COST_SQL + """)
SELECT s.series_id, s.season, s.round_number,
    CASE WHEN c.pit_loss_s IS NOT NULL THEN 'override' ELSE 'summary' END AS source,
    CASE WHEN c.pit_loss_s IS NOT NULL THEN c.pit_loss_s ELSE coalesce(s.pit_loss_mean, s.pit_loss_median, 20) END AS centre_s,
    CASE WHEN c.pit_loss_s IS NOT NULL THEN 2
         WHEN s.pit_loss_std > 0 THEN s.pit_loss_std
         WHEN s.pit_loss_p90 - s.pit_loss_p10 > 0 THEN (s.pit_loss_p90 - s.pit_loss_p10) / 2.563
         ELSE 2 END AS sigma_s,
    CASE WHEN c.pit_loss_s IS NOT NULL THEN c.pit_loss_s ELSE coalesce(s.pit_loss_median, 20) END AS median_s
FROM summary s LEFT JOIN current_cost c USING (series_id, season, round_number)"""

PIT_LOSS_BY_SEASON_SQL = "WITH " + PIT_LOSS_CTES_SQL + """
SELECT series_id, season, count(*) AS races, count(*) FILTER (WHERE n_events > 0) AS races_with_stops,
    median(pit_loss_median) AS median_of_medians, min(pit_loss_median) AS min_median,
    max(pit_loss_median) AS max_median, sum(n_events) AS stops
FROM summary GROUP BY ALL"""
