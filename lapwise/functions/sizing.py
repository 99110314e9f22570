"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 << 20


def _bytes(field: T.StructField) -> Column:
    """About how many bytes a row's value takes: text and binary by length, arrays by their number of elements."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)) + 8
    if isinstance(field.dataType, T.ArrayType):
        return F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0)) * 8 + 16
    return F.lit(8)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows of ``max_bytes`` altogether.

    The check is one cheap action on an already small or checkpointed table;
    larger tables stay an ordinary shuffled join side.
    """
    size = sum((_bytes(f) for f in df.schema.fields), F.lit(0)).cast("long")
    rows, total = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(size)).first()
    return F.broadcast(df) if rows <= max_rows and (total or 0) <= max_bytes else df
