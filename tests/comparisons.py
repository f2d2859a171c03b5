"""Comparison helpers shared by the tests: the test-data folder and DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import pytest

from ledgerlake.sources.tables import SCHEMAS


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set", allow_module_level=True)
    return root


def normalize(value):
    """Make a cell comparable across Spark and DuckDB results."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6) if value == value else "nan"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((normalize(k), normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def duckdb_rows(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    rows = result.fetchall()
    con.close()
    return cols, rows


def assert_same_rows(spark_df, tables_dir: str, sql: str):
    """The Spark result and the SQL result hold the same rows (as multisets)."""
    sql_cols, sql_rows = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == sql_cols, (spark_df.columns, sql_cols)
    got = Counter(tuple(normalize(v) for v in row) for row in spark_df.collect())
    want = Counter(tuple(normalize(v) for v in row) for row in sql_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
    return sum(got.values())
