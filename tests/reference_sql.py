"""Comparing a job's rows with reference SQL that DuckDB runs over the same tables."""

from __future__ import annotations

import decimal
import os

import duckdb


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01, sf0.1")
    return root


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{root}/{name}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows_of(records) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same(df, con, sql) -> None:
    got = rows_of(df.collect())
    want = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
