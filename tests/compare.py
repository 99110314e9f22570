"""Helpers comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["lap_timing", "race_calendar", "weather_samples", "stop_cost_overrides", "plan_requests"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        x = v.tolist()
        return tuple(_norm(y) for y in x) if isinstance(x, list) else _norm(x)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], columns: list[str] | None = None):
    columns = columns or list(spark_df.columns)
    got_rows = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    exp_rows = [tuple(_norm(v) for v in row) for row in expected[columns].itertuples(index=False)]
    assert len(got_rows) == len(exp_rows), f"row count {len(got_rows)} != {len(exp_rows)}"
    idx = [columns.index(k) for k in key]

    def sort_key(row):
        return tuple((row[i] is None, "" if row[i] is None else row[i]) for i in idx)

    got_rows.sort(key=sort_key)
    exp_rows.sort(key=sort_key)
    for g, e in zip(got_rows, exp_rows):
        for c, a, b in zip(columns, g, e):
            assert _close(a, b), f"column {c}: {a!r} != {b!r} in row {g}"
