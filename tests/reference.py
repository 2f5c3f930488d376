"""Comparing a Spark result with the same query run in DuckDB over the input tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from stationflow.schemas import INPUT_TABLES

FLOAT_DIGITS = 9


def duckdb_connection(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, FLOAT_DIGITS) + 0.0
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return _normal(value.item())
    return value


def _rows(frame: pd.DataFrame) -> list[tuple]:
    rows = []
    for record in frame.itertuples(index=False, name=None):
        rows.append(tuple(_normal(None if (not isinstance(v, (list, dict)) and pd.isna(v)) else v) for v in record))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    frame = pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)
    return list(df.columns), _rows(frame)


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    frame = pd.DataFrame(cursor.fetchall(), columns=columns, dtype=object)
    return columns, _rows(frame)


def differences(spark_result, duck_result, limit: int = 5) -> list[str]:
    """Human-readable differences between two (columns, rows) results; empty when equal."""
    (s_cols, s_rows), (d_cols, d_rows) = spark_result, duck_result
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: {len(s_rows)} vs {len(d_rows)}")
    from collections import Counter

    s_count, d_count = Counter(s_rows), Counter(d_rows)
    only_spark = list((s_count - d_count).elements())[:limit]
    only_duck = list((d_count - s_count).elements())[:limit]
    if only_spark:
        problems.append(f"only in Spark: {only_spark}")
    if only_duck:
        problems.append(f"only in DuckDB: {only_duck}")
    return problems
