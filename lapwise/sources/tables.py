"""Input tables with declared schemas.

Every table is read with an explicit schema, so no file is sampled for
inference and the scan reads only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RACE_CALENDAR = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("round_number", T.IntegerType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("session_name", T.StringType()),
    T.StructField("scheduled_laps", T.IntegerType()),
    T.StructField("session_start", T.TimestampNTZType()),
])

LAP_TIMING = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("round_number", T.IntegerType()),
    T.StructField("driver", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("lap_number", T.IntegerType()),
    T.StructField("stint", T.IntegerType()),
    T.StructField("tyre_life", T.IntegerType()),
    T.StructField("compound", T.StringType()),
    T.StructField("lap_time_ns", T.LongType()),
    T.StructField("pit_in_time_ns", T.LongType()),
    T.StructField("pit_out_time_ns", T.LongType()),
    T.StructField("track_status", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("lap_start_s", T.DoubleType()),
    T.StructField("lap_end_s", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

WEATHER_SAMPLES = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("round_number", T.IntegerType()),
    T.StructField("time_s", T.DoubleType()),
    T.StructField("air_temp", T.DoubleType()),
    T.StructField("track_temp", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_direction", T.DoubleType()),
    T.StructField("rainfall", T.BooleanType()),
])

STOP_COST_OVERRIDES = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("round_number", T.IntegerType()),
    T.StructField("pit_loss_s", T.DoubleType()),
    T.StructField("set_by", T.StringType()),
    T.StructField("set_at", T.TimestampNTZType()),
])

PLAN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("round_number", T.IntegerType()),
    T.StructField("driver", T.StringType()),
    T.StructField("plan_text", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "race_calendar": RACE_CALENDAR,
    "lap_timing": LAP_TIMING,
    "weather_samples": WEATHER_SAMPLES,
    "stop_cost_overrides": STOP_COST_OVERRIDES,
    "plan_requests": PLAN_REQUESTS,
}

WEATHER_COLUMNS = ["air_temp", "track_temp", "humidity", "wind_speed", "wind_direction", "rainfall"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def laps(self) -> DataFrame:
        return read_table(self.spark, self.root, "lap_timing")

    @property
    def calendar(self) -> DataFrame:
        return read_table(self.spark, self.root, "race_calendar")

    @property
    def weather(self) -> DataFrame:
        return read_table(self.spark, self.root, "weather_samples")

    @property
    def overrides(self) -> DataFrame:
        return read_table(self.spark, self.root, "stop_cost_overrides")

    @property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.root, "plan_requests")
