"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row


def _norm(value):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return ("f", round(value, 9)) if not math.isnan(value) else ("nan",)
    if isinstance(value, decimal.Decimal):
        return ("d", value.normalize() if value == value else value)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("d", decimal.Decimal(value).normalize())
    if isinstance(value, datetime.datetime):
        return ("t", value.replace(tzinfo=None))
    return value


def duckdb_rows(sql: str, source_dir: str, tables=None) -> list[tuple]:
    con = duckdb.connect()
    for name in tables or sorted(f[:-8] for f in os.listdir(source_dir) if f.endswith(".parquet")):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con.sql(sql).fetchall()


def assert_same_rows(df: DataFrame, sql: str, source_dir: str, tables=None) -> None:
    """The rows of ``df`` and of ``sql`` are equal as multisets."""
    got = Counter(_norm(tuple(r)) for r in df.collect())
    want = Counter(_norm(tuple(r)) for r in duckdb_rows(sql, source_dir, tables))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;"
        f" e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
