"""Incremental merges and the backfill replay against full rebuilds and the
literal one-merge-per-day loop."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from shopper_rows import write_tables

from lakegate.jobs import storage
from lakegate.operators import incremental as inc
from lakegate.operators.refine import refine
from lakegate.sources.tables import read_table
from lakegate.specs import ORDERS


@pytest.fixture(scope="module")
def shopper_root(spark):
    return write_tables(spark, os.path.join(tempfile.mkdtemp(), "shop"))


def _rows(df):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r)
                   for r in df.collect()), key=repr)


def test_silver_merge_equals_rebuild_and_is_idempotent(spark, small_root):
    bronze = read_table(spark, small_root, "bronze_orders")
    cut = F.lit(dt.datetime(2025, 4, 1)).cast("timestamp")
    start = refine(bronze.where(F.col("_loaded_at") <= cut), ORDERS)
    new = bronze.where(F.col("_loaded_at") > cut)
    merged = inc.merge_new_loads(start, new, ORDERS)
    assert _rows(merged) == _rows(refine(bronze, ORDERS))
    assert _rows(inc.merge_new_loads(merged, new, ORDERS)) == _rows(merged)


def test_incremental_silver_upsert_job(spark, small_root):
    out = storage.incremental_silver_upsert(spark, small_root)
    assert _rows(out) == _rows(refine(read_table(spark, small_root, "bronze_orders"), ORDERS))


def test_backfill_equals_literal_replay(spark, shopper_root):
    closed = storage.daily_revenue_backfill(spark, shopper_root)
    literal = storage.replay_backfill(spark, shopper_root)
    assert _rows(closed) == _rows(literal)
    days = {r.revenue_date for r in closed.collect()}
    assert None in days and dt.datetime(2025, 3, 1) in days


def test_incremental_keeps_earlier_days(spark, shopper_root):
    cut = dt.datetime(2025, 3, 2, 12, 0, 0)
    out = {r.revenue_date: r for r in
           storage.daily_revenue_incremental(spark, shopper_root, cut).collect()}
    # Transaction 6 (day 0) arrived after the first run: day 0 keeps its first value.
    assert out[dt.datetime(2025, 3, 1)].orders == 3
    assert out[dt.datetime(2025, 3, 4)].orders == 2
