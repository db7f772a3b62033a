"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ["readings", "meters", "meter_profiles", "new_profiles", "month_lines", "encoder_models"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def normalize(value, digits: int = 9):
    """A hashable, rounding-tolerant form of a result value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def spark_rows(df: DataFrame, digits: int = 9) -> Counter:
    return Counter(tuple(normalize(v, digits) for v in row) for row in df.collect())


def sql_rows(con, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(normalize(v, digits) for v in row) for row in con.execute(sql).fetchall())


def differences(df: DataFrame, con, sql: str, digits: int = 9) -> tuple[int, int, list]:
    """Rows only in Spark, rows only in SQL, and a few examples of each."""
    a = spark_rows(df, digits)
    b = sql_rows(con, sql, digits)
    only_a = a - b
    only_b = b - a
    examples = list(only_a.items())[:3] + list(only_b.items())[:3]
    return sum(only_a.values()), sum(only_b.values()), examples
