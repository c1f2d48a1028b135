"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["trip_records", "trip_backfill", "weather_history", "zone_lookup", "zone_points",
          "weather_payloads", "forecast_requests"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(source_dir: str, sql: str) -> pd.DataFrame:
    return duck(source_dir).execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (datetime.date, np.datetime64)):
        value = pd.Timestamp(value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_datetime64()
    if hasattr(value, "item") and not isinstance(value, (list, dict)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    return value


def _frame_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return rows


def _key(row: tuple):
    return tuple((v is None, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return str(a) == str(b) if type(a) is not type(b) else a == b


def assert_same(spark_df, expected: pd.DataFrame, tol: float = 1e-9, key: list[str] | None = None) -> None:
    """Assert equal rows as multisets, floats within a relative tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a = _frame_rows(got, cols)
    b = _frame_rows(expected, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if key:
        idx = [cols.index(k) for k in key]
        a.sort(key=lambda r: _key(tuple(r[i] for i in idx)))
        b.sort(key=lambda r: _key(tuple(r[i] for i in idx)))
    else:
        a.sort(key=_key)
        b.sort(key=_key)
    for ra, rb in zip(a, b):
        for c, va, vb in zip(cols, ra, rb):
            assert _close(va, vb, tol), f"column {c}: spark {va!r} vs sql {vb!r} in row {ra}"
