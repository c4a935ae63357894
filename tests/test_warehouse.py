"""Refreshing, repairing and publishing a marketplace warehouse, declared
checks, price history and the lookback of the rated revenue."""

import datetime as dt
import os
import tempfile

import pytest
from reference_sql import assert_same, duck
from pyspark.sql import functions as F
from shopper_rows import write_tables

from lakegate.jobs import marts, quality, storage, warehouse
from lakegate.operators.marts import price_history
from lakegate.plans.layers import Marketplace
from lakegate.plans.refresh import refresh, silver_table
from lakegate.quality.declared import run_checks
from lakegate.sources import repair
from lakegate.sources.tables import read_path, read_table
from lakegate.specs import CARDS, MARKETPLACE, SHOPS

DAY = [dt.datetime(2025, 3, d) for d in range(1, 8)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def silver(spark, place, entity):
    return silver_table(place, entity).read(spark).drop(*entity.recency)


@pytest.fixture(params=["small_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def test_results_match_reference_sql(spark, root):
    con = duck(root)
    assert_same(marts.card_price_history(spark, root), con, marts.CARD_PRICE_HISTORY_SQL)
    assert_same(warehouse.double_load_repair(spark, root), con, warehouse.DOUBLE_LOAD_REPAIR_SQL)


def test_a_refresh_takes_loads_that_land_late_with_an_old_time(spark, small_root):
    place = tempfile.mkdtemp(prefix="refresh-")
    landed = Marketplace(spark, small_root)
    shops = landed.bronze(SHOPS)
    refresh(spark, landed, place)
    old = (shops.limit(1).withColumn("_loaded_at", F.expr("_loaded_at - interval 9 days"))
           .withColumn("_source_file", F.lit("late")).withColumn("shop_name", F.lit("Former name")))
    late = old.unionByName(old.withColumn("shop_id", F.lit(-1).cast("long")))
    now = Marketplace(spark, small_root, overrides={"shops": shops.unionByName(late)})
    refresh(spark, now, place)
    got = _rows(silver(spark, place, SHOPS))
    assert got == _rows(now.silver(SHOPS)) and len(got) == landed.silver(SHOPS).count() + 1


def test_only_replayed_rows_are_taken_out(spark):
    a, b, c = (1, "A", None, "NY"), (2, "B", "X", "NY"), (2, "B", "Y", "NY")
    landed = [(*a, DAY[0], "f"), (*a, DAY[0], "f"), (*b, DAY[0], "f"),  # the file repeats a line
              (*a, DAY[1], "f"), (*c, DAY[1], "f"),  # landed again, with one line corrected
              (*c, DAY[2], "f"), (*a, DAY[2], "g")]  # g is another file
    columns = SHOPS.raw_columns + ["_loaded_at", "_source_file"]
    bronze = spark.createDataFrame(landed, "shop_id long, shop_name string, city string, state string, "
                                           "_loaded_at timestamp, _source_file string").select(*columns)
    by_load = repair.rows_by_load(bronze, SHOPS)
    assert _rows(repair.relandings(by_load, SHOPS)) == [("shops", "f", DAY[1], 2, 1), ("shops", "f", DAY[2], 1, 1)]
    left = repair.without_replays(bronze, by_load, SHOPS)
    assert _rows(left) == sorted([*landed[:3], landed[4], landed[6]], key=repr)
    assert repair.rows_by_load(left, SHOPS).where("replayed").count() == 0


def test_price_periods_join_up(spark):
    prices = [(1, 1.0, 0), (1, 1.0, 1), (1, None, 2), (1, None, 3), (1, 1.0, 4), (None, None, 1), (None, 2.0, 3)]
    rows = [(i, "n", "s", "1", "r", "t", p, DAY[d], "f") for i, p, d in prices]
    cards = spark.createDataFrame(rows, CARDS.raw_schema().add("_loaded_at", "timestamp").add("_source_file", "string"))
    got = [(r.card_id, r.market_price and float(r.market_price), r.valid_from, r.valid_to)
           for r in price_history(cards).collect()]
    assert sorted(got, key=repr) == sorted([
        (1, 1.0, DAY[0], DAY[2]), (1, None, DAY[2], DAY[4]), (1, 1.0, DAY[4], None),
        (None, None, DAY[1], DAY[3]), (None, 2.0, DAY[3], None)], key=repr)


def test_views_follow_silver_and_the_mart_stays(spark, small_root):
    out = {r.object_name: r for r in warehouse.namespace_publish(spark, small_root, "analysts").collect()}
    landed = Marketplace(spark, small_root)
    assert out["stg_orders"].kind == out["stg_payments"].kind == "view"
    assert out["stg_orders"].column_names == "order_id,collector_id,order_ts,order_date,amount,status"
    assert out["stg_orders"].rows_now == landed.silver(MARKETPLACE[3]).count() > out["stg_orders"].rows_published
    assert out["fct_daily_revenue"].rows_now == out["fct_daily_revenue"].rows_published > 0
    again = warehouse.namespace_publish(spark, small_root, "analysts")
    assert _rows(again) == _rows(spark.createDataFrame(list(out.values()), again.schema))


def test_declared_checks_on_a_made_up_table(spark):
    tables = {"pets": spark.createDataFrame([(1, "cat", 3), (1, "dog", -1), (2, None, 5), (None, "cow", 9)],
                                            "id int, kind string, owner int"),
              "owners": spark.createDataFrame([(3,), (5,)], "id int")}
    owner = {"table": "pets", "column": "owner", "parent": "owners", "parent_column": "id"}
    checks = [{"check": "unique", "table": "pets", "column": "id"},
              {"check": "not_null", "table": "pets", "column": "kind", "warn_above": 0, "fail_above": None},
              {"check": "not_null", "table": "pets", "column": "colour"},
              {"check": "not_null", "table": "plants", "column": "id"},
              {"check": "relationships", **owner, "warn_above": 1, "fail_above": 2},
              {"check": "orphan_rate", **owner, "max_pct": 50.0},
              {"check": "accepted_values", "table": "pets", "column": "kind", "values": ["cat"]},
              {"check": "accepted_range", "table": "pets", "column": "owner", "min": 0, "max": 5},
              {"check": "accepted_range", "table": "pets", "column": "kind", "min": 0},  # text that is no number
              {"check": "row_count", "table": "pets", "min": 5}, {"check": "smell", "table": "pets"},
              {"check": "accepted_values", "table": "pets", "column": "kind", "values": 3}]
    verdicts = run_checks(spark, tables.__getitem__, checks).collect()
    assert [(r.check_name, r.status, r.failures) for r in verdicts] == [
        ("unique", "fail", 1), ("not_null", "warn", 1), ("not_null", "error", None), ("not_null", "error", None),
        ("relationships", "warn", 2), ("orphan_rate", "pass", 0), ("accepted_values", "fail", 2),
        ("accepted_range", "fail", 2), ("accepted_range", "error", None), ("row_count", "fail", 1),
        ("smell", "error", None), ("accepted_values", "error", None)]


def test_declared_checks_are_logged(spark, small_root):
    log = os.path.join(tempfile.mkdtemp(prefix="checks-"), "log")
    out = quality.declared_checks_run(spark, small_root, log_path=log)
    assert _rows(out) == _rows(read_path(spark, log).select(*out.columns))
    assert {r.column_name: r.status for r in out.collect()}["phone"] == "error"


def test_lookback_reaches_closed_days(spark):
    root = write_tables(spark, os.path.join(tempfile.mkdtemp(prefix="lookback-"), "shop"))
    cut = dt.datetime(2025, 3, 2, 12)
    full = {r.revenue_date: r for r in marts.daily_revenue_rated(spark, root).collect()}
    none = storage.daily_revenue_lookback(spark, root, cut, lookback=0)
    assert _rows(none) == _rows(storage.daily_revenue_incremental(spark, root, cut))
    closed = dt.datetime(2025, 3, 1)  # one of its transactions arrives after the first run
    assert {r.revenue_date: r for r in none.collect()}[closed].orders == full[closed].orders - 1
    late = {r.revenue_date: r for r in storage.daily_revenue_lookback(spark, root, cut, lookback=7).collect()}
    assert {d: r for d, r in late.items() if d} == {d: r for d, r in full.items() if d}
