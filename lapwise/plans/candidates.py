"""Candidate tyre plans per run and parsing of requested plans.

A plan is an ordered list of stints, ``array<struct<compound, laps>>``. Plans
are generated from each run's row by exploding compounds and stint lengths,
so the enumeration itself needs no join and no shuffle; the run table is
spread over the cluster first so that no single task expands every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapwise.functions.columns import strip_ws
from lapwise.keys import RUN

STINT_TYPE = T.StructType([T.StructField("compound", T.StringType()), T.StructField("laps", T.IntegerType())])
PLAN_TYPE = T.ArrayType(STINT_TYPE)


def _stint(compound: Column, laps: Column) -> Column:
    return F.struct(compound.alias("compound"), laps.cast("int").alias("laps"))


def _grid(start: Column | int, stop: Column, step: int) -> Column:
    """start, start + step, ... <= stop; empty when stop < start (``sequence`` would fail)."""
    start_c = F.lit(start) if isinstance(start, int) else start
    return F.when(stop >= start_c, F.sequence(start_c, F.greatest(stop, start_c), F.lit(step))).otherwise(
        F.array().cast("array<int>"))


def plan_name(stints: Column) -> Column:
    """Such as ``1stop_M-H_10-34``: stops, compound initials and stint lengths."""
    initials = F.array_join(F.transform(stints, lambda s: F.substring(s["compound"], 1, 1)), "-")
    lengths = F.array_join(F.transform(stints, lambda s: s["laps"].cast("string")), "-")
    return F.concat((F.size(stints) - 1).cast("string"), F.lit("stop_"), initials, F.lit("_"), lengths)


def candidate_plans(
    runs: DataFrame,
    min_stint: int = 8,
    max_stint: int = 35,
    step: int = 2,
    require_two_compounds: bool = True,
    cap_all_stints: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """All one- and two-stop plans per run.

    ``runs`` has the run key, ``total_laps`` (L), ``stops`` (K) and
    ``compounds`` (C). Leading stints take min_stint, min_stint + step, ...;
    the last takes the remainder, which must lie within [min_stint, max_stint]
    (max_stint <= 0 means no cap). ``cap_all_stints`` caps every stint.

    The enumeration is a chain of ``explode`` steps (compound per stint, then
    lengths on the step grid) with filters between them, all inside
    whole-stage code generation; each run expands in the task holding it.
    """
    L = F.col("total_laps")
    cap = max_stint if max_stint > 0 else 10**6
    lead_cap = cap if cap_all_stints else 10**6
    src = runs.select(*RUN, "total_laps", "stops", "compounds")
    if partitions:
        src = src.repartition(partitions, *RUN)

    def with_compounds(df: DataFrame, n: int) -> DataFrame:
        for i in range(1, n + 1):
            df = df.select("*", F.explode("compounds").alias(f"_c{i}"))
        if require_two_compounds:
            distinct = F.size(F.array_distinct(F.array(*[F.col(f"_c{i}") for i in range(1, n + 1)])))
            df = df.filter(distinct >= 2)
        return df

    def lead(df: DataFrame, name: str, used: Column, later: int) -> DataFrame:
        """Next leading stint on the grid, leaving room for ``later`` more stints of min_stint."""
        grid = _grid(min_stint, L - used - F.lit(later * min_stint), step)
        return df.select("*", F.explode(grid).alias(name)).filter(F.col(name) <= lead_cap)

    one = lead(with_compounds(src.filter(F.col("stops") >= 1), 2), "_s1", F.lit(0), 1)
    one = one.filter(((L - F.col("_s1")) >= min_stint) & ((L - F.col("_s1")) <= cap)).select(
        *RUN, F.array(_stint(F.col("_c1"), F.col("_s1")), _stint(F.col("_c2"), L - F.col("_s1"))).alias("stints"))

    two = lead(with_compounds(src.filter(F.col("stops") >= 2), 3), "_s1", F.lit(0), 2)
    two = lead(two, "_s2", F.col("_s1"), 1)
    rest = L - F.col("_s1") - F.col("_s2")
    two = two.filter((rest >= min_stint) & (rest <= cap)).select(
        *RUN, F.array(_stint(F.col("_c1"), F.col("_s1")), _stint(F.col("_c2"), F.col("_s2")),
                      _stint(F.col("_c3"), rest)).alias("stints"))

    plans = one.unionByName(two)
    return plans.select(*RUN, "stints", plan_name(F.col("stints")).alias("strategy"),
                        (F.size("stints") - 1).alias("stops"))


def parse_plan_text(text: Column) -> Column:
    """Stints of plan text such as ``SOFT:18, medium : 22``; null when malformed.

    Parts split on ','; each must split on ':' into exactly two pieces, the
    compound (trimmed, upper-cased) and a base-10 integer (sign allowed).
    Empty text, an empty part or a trailing comma make the whole plan invalid.
    """
    parts = F.split(text, ",", -1)
    pieces = F.transform(parts, lambda p: F.split(p, ":", -1))
    def ok_part(ps: Column) -> Column:
        laps = strip_ws(F.try_element_at(ps, F.lit(2)))
        return (F.size(ps) == 2) & laps.rlike(r"^[+-]?[0-9]+$") & laps.try_cast("int").isNotNull()

    valid = (F.trim(text) != "") & F.forall(pieces, ok_part)
    stints = F.transform(pieces, lambda ps: _stint(
        F.upper(strip_ws(F.try_element_at(ps, F.lit(1)))), strip_ws(F.try_element_at(ps, F.lit(2))).try_cast("int")))
    return F.when(valid, stints)


def custom_plans(requests: DataFrame) -> DataFrame:
    """One row per request with text: ``valid`` and the parsed stints (null when invalid)."""
    with_text = requests.filter(F.col("plan_text").isNotNull())
    parsed = with_text.withColumn("stints", parse_plan_text(F.col("plan_text")))
    return parsed.select("request_id", *RUN, F.col("stints").isNotNull().alias("valid"), "stints")


def split_requests(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid plans and rejected requests, to be stored apart."""
    return parsed.filter("valid"), parsed.filter(~F.col("valid")).drop("stints")
