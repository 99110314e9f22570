"""Quantiles kept current race by race: stored sketches are merged, old laps are never read again."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.keys import RACE, SEASON
from lapwise.sources.versions import VersionLog, new_part

#: Parts that a version may consist of before the next load writes them into one.
MOST_PARTS = 16


def sketch_size(rank_error: float) -> int:
    """The KLL sketch parameter that keeps ranks within ``rank_error`` of the count, with 99 percent confidence."""
    return min(65_535, max(8, math.ceil((2.296 / rank_error) ** (1 / 0.9021))))


class QuantileStore:
    """Per race and column, a sketch of the column's values, in versions.

    ``add`` reads the laps of new or corrected races only; a race added again
    replaces its earlier sketches. Quantiles of a season, or of any other set
    of races, come from merging theirs. Values that are null don't count.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str], rank_error: float = 0.001):
        self.spark, self.columns, self.size = spark, list(columns), sketch_size(rank_error)
        self.log = VersionLog(spark, path)

    def add(self, laps: DataFrame, label: str) -> int:
        """Publish a version that also holds the races of ``laps``, each with all its laps; returns its number."""
        done, part = self.log.entries(), new_part()
        version, parts = len(done) + 1, list(done[-1]["parts"]) if done else []
        own = [F.struct(F.lit(c).alias("input"), F.kll_sketch_agg_double(F.col(c).cast("double"), self.size).alias("sketch")) for c in self.columns]
        rows = laps.groupBy(*RACE).agg(F.array(*own).alias("own")).select(*RACE, F.explode("own").alias("own")).select(
            *RACE, F.lit(version).alias("version"), "own.*")
        if len(parts) >= MOST_PARTS:
            rows, parts = _latest(rows.unionByName(self._rows(parts))), []
        rows.write.parquet(self.log.folder(part))
        self.log.publish([(version, label, part, [*parts, part])])
        return version

    def _rows(self, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*[self.log.folder(p) for p in parts])

    def sketches(self, version: int | None = None) -> DataFrame:
        """One row per race and ``input`` with its latest ``sketch``, as of a version, by default the latest."""
        return _latest(self._rows(self.log.entry(version)["parts"])).drop("version")

    def quantiles(self, group: Sequence[str] = SEASON, shares: Sequence[float] = (0.5,), version: int | None = None) -> DataFrame:
        """Per group of races and ``input``: how many ``values`` there are, and their quantiles (null without values)."""
        merged = self.sketches(version).groupBy(*group, "input").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
        return merged.select(*group, "input", *_read_off(shares))

    def quantiles_by_round(self, shares: Sequence[float] = (0.5,), version: int | None = None) -> DataFrame:
        """The season's quantiles as they stood after each round."""
        # One row per round: the frame holds a season's races, not their laps.
        so_far = Window.partitionBy(*SEASON, "input").orderBy("round_number").rowsBetween(Window.unboundedPreceding, 0)
        merged = self.sketches(version).select(*RACE, "input", F.kll_merge_agg_double("sketch").over(so_far).alias("sketch"))
        return merged.select(*RACE, "input", *_read_off(shares))


def _latest(rows: DataFrame) -> DataFrame:
    newest = F.max_by("sketch", "version").alias("sketch")
    return rows.groupBy(*RACE, "input").agg(F.max("version").alias("version"), newest)


def _read_off(shares: Sequence[float]):
    count = F.kll_sketch_get_n_double("sketch")
    found = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(float(s)) for s in shares]))
    return count.alias("values"), F.when(count > 0, found).alias("quantiles")
