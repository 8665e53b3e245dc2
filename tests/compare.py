"""Compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("yellow_tripdata", "fhvhv_tripdata", "weather_payloads", "scenarios", "events")


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table file in ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is np.ma.masked:  # a null in a list
        return None
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_norm(v) for v in value)
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, (float, np.floating)):
        return None if math.isnan(value) else float(value)
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, np.integer)):
        return int(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime.combine(value, dt.time())
    return value


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row: tuple):
    out = []
    for v in row:
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 6)))
        elif v is None:
            out.append((0, 0))
        elif isinstance(v, tuple):
            out.append((2, str(v)))
        else:
            out.append((1, v))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame, tol: float = 1e-9) -> None:
    """The Spark DataFrame and the DuckDB frame hold the same multiset of rows."""
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_df.columns), (list(left.columns), list(duck_df.columns))
    a = sorted(_rows(left), key=_key)
    b = sorted(_rows(duck_df), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)}, duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(_close(p, q, tol) for p, q in zip(x, y)), f"row {i} differs:\n{x}\n{y}"
