"""Run SQL in DuckDB over the Parquet tables and compare rows with a Spark result."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
from pyspark.sql import Row

TABLES = ("shop_events", "event_lines", "category_tree")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(v):
    if isinstance(v, Row):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    return v


def rows(values, ordered: bool = False):
    out = [normalise(tuple(r)) for r in values]
    return out if ordered else sorted(out, key=repr)


def sql_rows(con, sql: str, ordered: bool = False):
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, rows(result.fetchall(), ordered)
