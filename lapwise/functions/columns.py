"""Scalar column expressions: lap seconds, lap flags, labels and plan text.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Track-status digits that mark a safety-car lap (4) or a red flag (5).
SAFETY_CAR_CODES = "45"
# Dry tyre compounds, the default choice for plans.
DRY_COMPOUNDS = ["SOFT", "MEDIUM", "HARD"]


def lap_seconds(col: str | Column = "lap_time_ns", unit: str = "ns") -> Column:
    """Lap time in seconds from nanoseconds, milliseconds or seconds."""
    c = F.col(col) if isinstance(col, str) else col
    scale = {"ns": 1e9, "us": 1e6, "ms": 1e3, "s": 1.0}[unit]
    return c.cast("double") / F.lit(scale)


def seconds_of(df: DataFrame, name: str, unit: str = "ns") -> Column:
    """Lap time in seconds from the column ``name``, read by its type: an interval, text or a number in ``unit``.

    Text is a number of seconds, with or without white space around it; any other text gives null.
    """
    kind, c = df.schema[name].dataType, F.col(name)
    if isinstance(kind, T.DayTimeIntervalType):
        parts = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60, "SECOND": 1}
        c = c.cast("interval day to second")
        return sum((F.extract(F.lit(part), c).cast("double") * size for part, size in parts.items()), F.lit(0.0))
    if isinstance(kind, T.StringType):
        text = strip_ws(c)
        return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    return lap_seconds(c, unit)


def is_pit_lap() -> Column:
    return F.col("pit_in_time_ns").isNotNull() | F.col("pit_out_time_ns").isNotNull()


def is_safety_car(codes: str = SAFETY_CAR_CODES) -> Column:
    """True when the status text holds any of ``codes``; a null status is False."""
    return F.coalesce(F.col("track_status").rlike(f"[{codes}]"), F.lit(False))


def is_base_lap(codes: str = SAFETY_CAR_CODES) -> Column:
    """A timed, undeleted lap with no pit time and no safety car: the pace baseline."""
    return (
        F.col("lap_time_ns").isNotNull()
        & F.coalesce(F.col("deleted") == F.lit(False), F.lit(False))
        & F.col("pit_in_time_ns").isNull()
        & F.col("pit_out_time_ns").isNull()
        & ~is_safety_car(codes)
    )


def is_valid_lap() -> Column:
    """A lap with a time that the stewards did not delete (a null flag fails)."""
    return F.col("lap_time_ns").isNotNull() & F.coalesce(F.col("deleted") == F.lit(False), F.lit(False))


def normalise_compound(col: str | Column = "compound") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def slug(col: str | Column) -> Column:
    """Lower-case text with each run outside a-z0-9 turned into one '_', outer '_' removed."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.regexp_replace(F.lower(F.trim(c)), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def race_label(round_col: str | Column = "round_number", name_col: str | Column = "event_name") -> Column:
    """Storage label such as ``round_21_s_o_paulo_grand_prix``."""
    r = F.col(round_col) if isinstance(round_col, str) else round_col
    return F.concat(F.lit("round_"), F.format_string("%02d", r), F.lit("_"), slug(name_col))


def strip_ws(col: str | Column) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")
