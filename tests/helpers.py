"""Comparison helpers: run SQL in DuckDB over the test tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 6):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [norm(tuple(r)) for r in con.execute(sql).fetchall()]


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    return sorted(left, key=repr) == sorted(right, key=repr)


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    ls, rs = set(map(repr, left)), set(map(repr, right))
    only_l = sorted(ls - rs)[:limit]
    only_r = sorted(rs - ls)[:limit]
    return f"{len(left)} vs {len(right)} rows; only in spark: {only_l}; only in sql: {only_r}"
