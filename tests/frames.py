"""Helpers to compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("road_points", "poll_responses", "traffic_messages", "speed_history", "road_nodes",
          "road_edges", "watched_roads", "topic_archive")


def duckdb_run(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype(np.int64).item()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, dt.date):
        return int((dt.datetime(v.year, v.month, v.day) - dt.datetime(1970, 1, 1)).total_seconds()
                   * 1_000_000)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[list(columns)].itertuples(index=False)]


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame, key=None, tol: float = 1e-9):
    """Return a list of problems (empty when the two results agree)."""
    problems = []
    if list(spark_df.columns) != list(duck_df.columns):
        return [f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}"]
    if len(spark_df) != len(duck_df):
        problems.append(f"row counts differ: spark {len(spark_df)} vs duckdb {len(duck_df)}")
    cols = list(spark_df.columns)
    spark_df = spark_df.copy()
    for c in cols:
        # A nullable integer column arrives from Spark as float with NaN for null.
        if pd.api.types.is_integer_dtype(duck_df[c].dtype) and pd.api.types.is_float_dtype(spark_df[c].dtype):
            spark_df[c] = spark_df[c].astype("Int64")
    order = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def keyed(rows):
        return sorted(rows, key=lambda r: _sort_key([r[i] for i in order] + list(r)))

    a, b = keyed(rows_of(spark_df, cols)), keyed(rows_of(duck_df, cols))
    bad = 0
    for ra, rb in zip(a, b):
        if not all(_close(x, y, tol) for x, y in zip(ra, rb)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: spark {ra} vs duckdb {rb}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
