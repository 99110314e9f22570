"""Lap models kept in versions, and laps scored with them without fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.keys import LAP, SEASON
from lapwise.operators import models as M
from lapwise.sources.versions import VersionLog, new_part

SCORED_COLUMNS = LAP + ["model_season", "lap_time_s", "pred", "residual"]


class ModelStore:
    """Ridge models of all series-seasons, a version for each fit.

    A version holds the weights, fill values and category levels, and under
    ``training`` what each model learned from. Readers get the latest version that
    is stored as a whole, or an earlier one by number.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = VersionLog(spark, path)

    def save(self, model: M.RidgeModel, train: DataFrame, label: str) -> int:
        """Publish ``model``, which was fitted on ``train``, as the latest version."""
        done, part = self.log.entries(), new_part()
        folder = self.log.folder(part)
        M.save_ridge(model, folder)
        M.category_levels(M.filled(train, model.fills, model.group), model.group).write.parquet(f"{folder}/levels")
        train.groupBy(*model.group).agg(
            F.count(F.lit(1)).alias("laps"), F.sort_array(F.collect_set("round_number")).alias("rounds"),
        ).write.parquet(f"{folder}/training")
        self.log.publish([(len(done) + 1, label, part, [part])])
        return len(done) + 1

    def load(self, version: int | None = None) -> M.RidgeModel:
        return M.load_ridge(self.spark, self.log.folder(self.log.entry(version)["added"]))

    def training(self, version: int | None = None) -> DataFrame:
        """Per series-season, how many laps of which rounds the version's model learned from."""
        return self.spark.read.parquet(self.log.folder(self.log.entry(version)["added"]) + "/training")


def score_with_earlier_season(model: M.RidgeModel, laps: DataFrame) -> DataFrame:
    """Each lap scored by its series' model of the latest season before its own; laps without one are left out."""
    fitted = model.fills.select("series_id", F.col("season").alias("model_season"))
    seasons = laps.select(*SEASON).distinct().join(fitted, "series_id").filter("model_season < season")
    chosen = seasons.groupBy(*SEASON).agg(F.max("model_season").alias("model_season"))
    renamed = M.RidgeModel(["series_id", "model_season"], model.fills.withColumnRenamed("season", "model_season"),
                           model.weights.withColumnRenamed("season", "model_season"))
    return M.predict(renamed, laps.join(chosen, SEASON)).select(*SCORED_COLUMNS)
