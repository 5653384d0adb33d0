"""Compare a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.0001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(t):
    return tuple((x is None, str(type(x)), str(x)) for x in t)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((norm(r) for r in df.collect()), key=_key)


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_over(folder)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((norm(r) for r in rel.fetchall()), key=_key)


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    cols, expected = sql_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of(df)
    assert len(got) == len(expected), (len(got), len(expected))
    assert got == expected
