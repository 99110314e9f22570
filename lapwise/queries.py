"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding ``lap_timing``,
``race_calendar``, ``weather_samples``, ``stop_cost_overrides`` and
``plan_requests`` as Parquet, and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.keys import LAP, RACE, RUN, SEASON
from lapwise.operators import effects
from lapwise.operators import features as feat
from lapwise.operators import ingest
from lapwise.operators import models as M
from lapwise.operators import pit_loss as pl
from lapwise.operators import rivals
from lapwise.operators import running_order as order
from lapwise.operators import summaries as summ
from lapwise.operators.quantile_store import QuantileStore
from lapwise.operators.stored_models import ModelStore, score_with_earlier_season
from lapwise.plans import candidates as cand
from lapwise.plans import optimal
from lapwise.plans import scoring
from lapwise.session import ensure_checkpoint_dir, new_output_dir
from lapwise.sources.tables import Tables


def _ingested(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.ingest_race_laps(t.laps, t.calendar, t.weather)


def _ingested_no_weather(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.ingest_without_weather(t.laps, t.calendar)


def features_of(spark: SparkSession, root: str) -> DataFrame:
    return feat.build_lap_features(_ingested(spark, root))


# Ingestion -----------------------------------------------------------------


def _stored_schema(spark: SparkSession, root: str):
    return _ingested(spark, root).schema


def race_labels(spark: SparkSession, root: str) -> DataFrame:
    return ingest.race_labels(Tables(spark, root).calendar)


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.weather_coverage(t.laps, t.calendar, t.weather)


def lap_corrections(spark: SparkSession, root: str) -> DataFrame:
    return ingest.lap_corrections(Tables(spark, root).laps)


# Features ------------------------------------------------------------------


def valid_laps(spark: SparkSession, root: str) -> DataFrame:
    return feat.valid_laps(_ingested_no_weather(spark, root)).select(
        "series_id", "season", "round_number", "driver", "lap_number", "lap_time_s")


def lap_flags(spark: SparkSession, root: str) -> DataFrame:
    return feat.lap_flags(_ingested_no_weather(spark, root))


def clean_laps(spark: SparkSession, root: str) -> DataFrame:
    return feat.clean_laps(features_of(spark, root)).select(
        "series_id", "season", "round_number", "driver", "lap_number", "lap_time_s", "lap_delta_s")


def split_by_rounds(spark: SparkSession, root: str) -> DataFrame:
    return feat.split_by_rounds(feat.clean_laps(features_of(spark, root))).select(
        "series_id", "season", "round_number", "driver", "lap_number", "split")


def select_runs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feat.select_runs(features_of(spark, root), t.requests).select(
        "series_id", "season", "round_number", "driver", "lap_number", "position")


def race_median(spark: SparkSession, root: str) -> DataFrame:
    ingested = _ingested_no_weather(spark, root)
    valid = feat.valid_laps(ingested)
    return feat.race_medians(valid)


def approx_race_median(spark: SparkSession, root: str) -> DataFrame:
    return feat.approx_race_median(features_of(spark, root))


def driver_relative_pace(spark: SparkSession, root: str) -> DataFrame:
    return feat.driver_relative_pace(features_of(spark, root))


def weather_pace_effect(spark: SparkSession, root: str) -> DataFrame:
    """How much a warmer track and rain slow each race's clean laps."""
    return effects.weather_pace_effect(_ingested(spark, root))


def tyre_degradation(spark: SparkSession, root: str) -> DataFrame:
    """How many seconds a lap gets slower with each lap of tyre age, per race and compound."""
    return effects.tyre_degradation(feat.build_lap_features(_ingested(spark, root)))


# Pit-stop cost ---------------------------------------------------------------


def driver_baseline(spark: SparkSession, root: str) -> DataFrame:
    return pl.driver_baseline(_ingested_no_weather(spark, root))


def pit_stop_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pl.pit_stop_pairs(_ingested_no_weather(spark, root))


def trimmed_pit_losses(spark: SparkSession, root: str) -> DataFrame:
    return pl.trimmed_pit_losses(_ingested_no_weather(spark, root))


def pit_loss_point(spark: SparkSession, root: str) -> DataFrame:
    return pl.pit_loss_point(_ingested_no_weather(spark, root))


def unpaired_pit_losses(spark: SparkSession, root: str) -> DataFrame:
    return pl.unpaired_pit_losses(_ingested_no_weather(spark, root))


def current_stop_cost(spark: SparkSession, root: str) -> DataFrame:
    return pl.current_stop_cost(Tables(spark, root).overrides)


def _stop_laps(ingested: DataFrame) -> DataFrame:
    """What stop costs need of ingested laps, written once for the several steps that read it."""
    ensure_checkpoint_dir(ingested.sparkSession)
    return ingested.select(*pl.STOP_COLUMNS).checkpoint()


def stop_costs(spark: SparkSession, root: str, laps: DataFrame | None = None) -> DataFrame:
    """Per ingested race, the resolved stop cost centre and spread.

    Every ingested race has a row of statistics, which comes before the raw
    point estimate, so that estimate is not worked out here. ``laps`` are those
    of :func:`_stop_laps`, if the caller has them.
    """
    ingested = _stop_laps(_ingested_no_weather(spark, root)) if laps is None else laps
    summary = pl.estimate_pit_loss(ingested)
    return pl.resolve_pit_loss(pl.ingested_races(ingested), pl.current_stop_cost(Tables(spark, root).overrides), summary)


def resolve_pit_loss(spark: SparkSession, root: str) -> DataFrame:
    return stop_costs(spark, root)


def pit_loss_by_compound_change(spark: SparkSession, root: str) -> DataFrame:
    """What a pit stop costs at each race, split by the compounds before and after it."""
    return pl.loss_by_compound_change(_ingested_no_weather(spark, root))


def pit_loss_by_season(spark: SparkSession, root: str) -> DataFrame:
    return pl.pit_loss_by_season(pl.estimate_pit_loss(_ingested_no_weather(spark, root)))


def stop_cost_under_safety_car(spark: SparkSession, root: str) -> DataFrame:
    """How much cheaper a stop is behind the safety car, measured against rivals who stayed out."""
    return rivals.stop_cost_under_safety_car(_ingested_no_weather(spark, root))


def undercut_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What each stop made before the rival ahead stopped gained, and whether it won the place."""
    return rivals.undercut_outcomes(_ingested_no_weather(spark, root))


# Summaries -------------------------------------------------------------------


def stint_summary(spark: SparkSession, root: str) -> DataFrame:
    return summ.stint_summary(features_of(spark, root))


def race_running_order(spark: SparkSession, root: str) -> DataFrame:
    """Every driver's position at the end of each lap, with the gaps to the leader and to the car ahead."""
    return order.running_order(_ingested_no_weather(spark, root))


def stop_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    return summ.stop_count_distribution(summ.stint_summary(features_of(spark, root)))


def season_summary(spark: SparkSession, root: str) -> DataFrame:
    return summ.season_summary(features_of(spark, root))


def run_catalog(spark: SparkSession, root: str) -> DataFrame:
    return summ.run_catalog(features_of(spark, root))


def available_compounds(spark: SparkSession, root: str) -> DataFrame:
    return summ.available_compounds(features_of(spark, root))


# Models and evaluation -------------------------------------------------------

def features_cut(spark: SparkSession, root: str) -> DataFrame:
    """The feature table written once to the shared checkpoint folder.

    Jobs that read the features several times (fits, scoring, plans) read this
    copy instead of re-running ingestion, and a lost executor only costs the
    tasks after the cut.
    """
    ensure_checkpoint_dir(spark)
    return features_of(spark, root).checkpoint()


def _holdout(spark: SparkSession, root: str):
    features = features_cut(spark, root)
    model = M.materialise(M.fit_ridge(M.training_laps(features)))
    return features, model


def fit_ridge_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Ridge weights per series-season; the model, fill values and levels are stored as 'ridge'."""
    features, model = _holdout(spark, root)
    out = new_output_dir(spark, "lap_models") + "/ridge"
    M.save_ridge(model, out)
    train = M.training_laps(features)
    M.category_levels(M.filled(train, model.fills, SEASON), SEASON).write.mode("overwrite").parquet(f"{out}/levels")
    return model.weights


def fit_ridge_iterative(spark: SparkSession, root: str) -> DataFrame:
    features = features_cut(spark, root)
    return M.fit_ridge(M.training_laps(features), iterative=True).weights


def fill_values(spark: SparkSession, root: str) -> DataFrame:
    train = M.training_laps(features_of(spark, root))
    return M.fill_values_long(M.fill_table(train, SEASON), SEASON)


def approx_fill_values(spark: SparkSession, root: str) -> DataFrame:
    train = M.training_laps(features_of(spark, root))
    fills = M.approx_fill_table(train, SEASON)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("input"), F.col(f"fill_{c}").alias("numeric_fill")) for c in M.NUMERIC_INPUTS
    ]))
    return fills.select(*SEASON, rows.alias("_r")).select(*SEASON, "_r.*")


def fill_values_by_round(spark: SparkSession, root: str) -> DataFrame:
    """Training medians as they stood after each round, merged from stored sketches of the races."""
    store = QuantileStore(spark, new_output_dir(spark, "input_quantiles"), M.NUMERIC_INPUTS)
    store.add(M.training_laps(features_of(spark, root)), root)
    return store.quantiles_by_round().select(*RACE, "input", "values", F.get("quantiles", F.lit(0)).alias("numeric_fill"))


def category_levels(spark: SparkSession, root: str) -> DataFrame:
    train = M.training_laps(features_of(spark, root))
    fills = M.fill_table(train, SEASON)
    return M.category_levels(M.filled(train, fills, SEASON), SEASON)


def holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    features, model = _holdout(spark, root)
    return M.predict(model, M.test_laps(features), "ridge").select(*M.PREDICTION_COLUMNS)


def predict_holdout_laps(spark: SparkSession, root: str) -> DataFrame:
    return holdout_predictions(spark, root)


def lap_trace(spark: SparkSession, root: str) -> DataFrame:
    features, model = _holdout(spark, root)
    pred = M.predict(model, features, "ridge")
    return pred.select(
        *LAP, F.col("lap_time_s").alias("actual_s"), F.col("pred").alias("predicted_s"), "is_pit_lap", "is_safety_car")


# Plans -------------------------------------------------------------------------

def _candidates(spark: SparkSession, runs: DataFrame) -> DataFrame:
    return cand.candidate_plans(runs, partitions=int(spark.conf.get("spark.sql.shuffle.partitions")))


def ridge_scorer(model: M.RidgeModel):
    table = model.table

    def score(df: DataFrame) -> DataFrame:
        return model.score(df, table).withColumn("pred_s", F.col("pred_delta") + F.col("race_median_s"))

    return score


def candidate_plans(spark: SparkSession, root: str) -> DataFrame:
    features = features_cut(spark, root)
    runs = summ.run_catalog(features).join(summ.available_compounds(features), RUN, "inner")
    return _candidates(spark, runs)


def custom_plans(spark: SparkSession, root: str) -> DataFrame:
    """Parsed plan requests; valid plans and invalid requests are also written apart."""
    parsed = cand.custom_plans(Tables(spark, root).requests)
    valid, invalid = cand.split_requests(parsed)
    out = new_output_dir(spark, "plan_requests")
    valid.write.mode("overwrite").parquet(f"{out}/valid")
    invalid.write.mode("overwrite").parquet(f"{out}/invalid")
    return parsed


def plan_laps(spark: SparkSession, root: str) -> DataFrame:
    features = features_cut(spark, root)
    runs = summ.run_catalog(features).join(summ.available_compounds(features), RUN, "inner")
    return scoring.plan_laps(_candidates(spark, runs), features)


def plan_totals_of(spark: SparkSession, root: str) -> DataFrame:
    return optimal.candidate_totals(_run_terms(spark, root, *_holdout(spark, root)))


def plan_totals(spark: SparkSession, root: str) -> DataFrame:
    return plan_totals_of(spark, root).select(
        *RUN, "stints", "strategy", "total_time_s", "pit_loss_s", "stops", "laps_scored")


def _run_terms(spark: SparkSession, root: str, features: DataFrame, model: M.RidgeModel, costs: DataFrame | None = None) -> DataFrame:
    """What the plans' times of each run depend on, spread evenly over the cluster."""
    runs = summ.run_catalog(features).join(summ.available_compounds(features), RUN, "inner")
    terms = optimal.run_terms(runs, features, model, stop_costs(spark, root) if costs is None else costs)
    return terms.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *RUN)


def optimal_tyre_plans(spark: SparkSession, root: str) -> DataFrame:
    """Per run and number of stops, the fastest plan over every possible stop lap."""
    return optimal.optimal_plans(_run_terms(spark, root, *_holdout(spark, root)))


def _driven_totals(features: DataFrame, model: M.RidgeModel, costs: DataFrame) -> DataFrame:
    """The tyre plan that each run drove, scored like a candidate."""
    stint = F.struct("stint", "compound", F.col("laps").cast("int").alias("laps"))
    plans = summ.stint_summary(features).groupBy(*RUN).agg(F.transform(
        F.array_sort(F.collect_list(stint)), lambda s: F.struct(s["compound"].alias("compound"), s["laps"].alias("laps"))).alias("stints"))
    return scoring.plan_totals(plans, features, ridge_scorer(model), costs)


def rate_driven_plans(spark: SparkSession, root: str) -> DataFrame:
    """Each run's driven tyre plan scored like a candidate, and how many candidates are faster."""
    features, model = _holdout(spark, root)
    driven = _driven_totals(features, model, stop_costs(spark, root)).select(
        *RUN, "stints", "stops", F.col("total_time_s").alias("driven_total_s")).checkpoint()
    return optimal.rate_plans(driven, _run_terms(spark, root, features, model))


def custom_plan_totals(spark: SparkSession, root: str) -> DataFrame:
    features, model = _holdout(spark, root)
    parsed = cand.custom_plans(Tables(spark, root).requests).filter("valid")
    totals = scoring.plan_totals(parsed.select("request_id", *RUN, "stints"), features, ridge_scorer(model),
                                 stop_costs(spark, root), ["request_id"])
    return totals.select("request_id", "total_time_s", "pit_loss_s", "stops", "laps_scored")


# Bootstrap ---------------------------------------------------------------------


def _planned_laps(spark: SparkSession, root: str):
    """Candidate plans laid over their runs' laps, with the run table and features."""
    features = features_cut(spark, root)
    runs = summ.run_catalog(features).join(summ.available_compounds(features), RUN, "inner")
    plans = _candidates(spark, runs)
    return features, plans, scoring.plan_laps(plans, features)


# Streaming -----------------------------------------------------------------------


# Boosted trees and model storage ---------------------------------------------------
