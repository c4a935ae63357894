"""Physical-plan properties the jobs rely on: filters reach the Parquet scan,
the rate sheet is broadcast, and newest-row-per-key aggregates map-side."""

import io
from contextlib import redirect_stdout

from lakegate.operators import marts
from lakegate.plans.layers import Shopper
from lakegate.quality import checks
from lakegate.sources import history
from lakegate.sources.tables import read_table
from lakegate.specs import TRANSACTIONS


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_time_travel_filter_is_pushed_to_the_scan(spark, small_root):
    t = read_table(spark, small_root, "bronze_orders")
    plan = _plan(history.read_as_of(t, 0))
    assert "PushedFilters: [IsNotNull(_loaded_at), LessThanOrEqual(_loaded_at" in plan


def test_rate_sheet_is_broadcast(spark, small_root):
    sh = Shopper(spark, small_root)
    plan = _plan(marts.fx_normalize(sh.stg(TRANSACTIONS), sh.rates()))
    assert "BroadcastHashJoin" in plan


def test_newest_row_per_key_aggregates_before_the_shuffle(spark, small_root):
    plan = _plan(Shopper(spark, small_root).stg(TRANSACTIONS))
    assert "partial_max(struct(" in plan
    assert plan.index("Exchange hashpartitioning(transaction_id") < plan.index("partial_max(")


def test_orphan_values_are_measured_before_rows_are_picked(spark):
    child = spark.range(20).selectExpr("id", "id % 5 as parent_id")
    orphans = checks.orphan_rows(child, "parent_id", spark.range(4).toDF("pid"), "pid")
    assert sorted(r.id for r in orphans.collect()) == [4, 9, 14, 19]
    assert "REBALANCE_PARTITIONS" in _plan(orphans)


def test_both_verdicts_on_a_key_count_its_values_once(spark):
    verdicts = checks.key_verdicts(spark.range(20).toDF("k"), "t", "k")
    assert _plan(verdicts).count("Range (") == 1
