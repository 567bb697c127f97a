"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet inputs."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime

import duckdb

TABLES = ["movie_catalog", "user_ratings", "lookup_cache", "lookup_responses"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_path}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(data_path: str, sql: str):
    con = duck(data_path)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, data_path: str, sql: str, check_columns: bool = True) -> None:
    cols, expected = duck_rows(data_path, sql)
    actual = [tuple(r) for r in df.collect()]
    if check_columns:
        assert df.columns == cols, f"columns {df.columns} != {cols}"
    a, e = norm_rows(actual), norm_rows(expected)
    if a != e:
        extra = list((a - e).items())[:5]
        missing = list((e - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(e.values())} expected; extra={extra}; missing={missing}"
        )
