"""Dense 1..n numbering within groups without gathering a group into one task.

``row_number()`` over a window partitioned by the group sorts each whole group
in a single task, which does not hold when one group carries a large share of
the table. Here the rows are sorted globally instead: the range partitioner
spreads even one big group over many tasks, each task numbers its own slice,
and a small table of per-slice counts gives every slice its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.sizing import broadcast_if_small
from lapwise.session import ensure_checkpoint_dir


def ordered_index(df: DataFrame, group: list[str], order: list[str | Column], name: str = "idx") -> DataFrame:
    """Add ``name`` = 1..n within each group, following ``order`` (which must make rows distinct)."""
    ensure_checkpoint_dir(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # The sorted slices are written once so the counts and the local numbers see the same slices.
    sliced = df.orderBy(*[F.col(g) for g in group], *order_cols).withColumn(
        "_slice", F.spark_partition_id()).checkpoint()
    counts = sliced.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*group, "_slice").orderBy(*order_cols)
    numbered = sliced.withColumn("_local", F.row_number().over(local))
    return (
        numbered.join(broadcast_if_small(offsets), group + ["_slice"], "inner")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_slice", "_local", "_offset")
    )
