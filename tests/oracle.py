"""Compare a Spark result with the same query stated as DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from hirelens.schemas import CHANGES, INPUT_TABLES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in (*INPUT_TABLES, CHANGES):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "as_tuple"):  # Decimal
        return float(f"{float(value):.10g}")
    return value


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """True when both results hold the same rows and columns (order-insensitive)."""
    duck = con.execute(sql)
    duck_cols = [d[0] for d in duck.description]
    duck_rows = normalized_rows(duck.fetchall())
    spark_rows = normalized_rows(tuple(r) for r in spark_df.collect())
    if duck_cols != spark_df.columns:
        return False, f"columns differ: spark={spark_df.columns} duckdb={duck_cols}"
    if duck_rows == spark_rows:
        return True, f"{sum(spark_rows.values())} rows equal"
    only_spark = list((spark_rows - duck_rows).elements())[:5]
    only_duck = list((duck_rows - spark_rows).elements())[:5]
    return False, (f"rows differ: spark={sum(spark_rows.values())} duckdb={sum(duck_rows.values())}; "
                   f"only spark {only_spark}; only duckdb {only_duck}")
