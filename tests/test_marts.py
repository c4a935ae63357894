"""Marts and per-user series against reference SQL, plus approximate jobs
against their exact counterparts."""

import os

import pytest
from reference_sql import assert_same, data_root, duck

from lakegate.jobs import marts
from lakegate.specs import TRANSACTIONS

EXACT = ["daily_revenue", "pricing_features", "fx_normalize", "review_scores",
         "daily_revenue_rated", "event_gaps", "sessionize_events", "user_sessions",
         "user_activity", "card_price_history", "card_revenue"]


@pytest.mark.parametrize("name", EXACT)
def test_mart_small(spark, small_root, name):
    df = getattr(marts, name)(spark, small_root)
    assert_same(df, duck(small_root), getattr(marts, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", EXACT)
def test_mart_odd_rows(spark, odd_root, name):
    df = getattr(marts, name)(spark, odd_root)
    assert_same(df, duck(odd_root), getattr(marts, name.upper() + "_SQL"))


def test_approx_distinct_collectors_within_tolerance(spark, odd_root):
    approx = {r.order_date: r.collectors_approx
              for r in marts.approx_daily_distinct_collectors(spark, odd_root).collect()}
    exact = {r.order_date: r.collectors for r in marts.daily_revenue(spark, odd_root).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n


def test_session_revenue_quantiles_are_members_within_rank_error(spark, small_root):
    q = {r.p: r.value for r in marts.approx_session_revenue_quantiles(spark, small_root).collect()}
    values = sorted(r.session_revenue for r in marts.user_sessions(spark, small_root).collect()
                    if r.session_revenue is not None)
    n = len(values)
    assert set(q) == {0.5, 0.9, 0.99}
    for p, v in q.items():
        assert v in values
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_quantiles_of_no_sessions_are_null(spark, tmp_path):
    columns = TRANSACTIONS.raw_schema().add("_ingested_at", "timestamp")
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/transactions_raw.parquet")
    got = marts.approx_session_revenue_quantiles(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [(0.5, None), (0.9, None), (0.99, None)]


def test_pricing_model_beats_rarity_baseline_on_held_out_cards(spark):
    root = os.path.join(data_root(), "sf0.01")
    rep = {(r.model, r.split): r for r in marts.pricing_model_training(spark, root).collect()}
    assert rep[("gbt", "held_out")].rows > 0
    assert rep[("gbt", "held_out")].rmse < rep[("rarity_mean", "held_out")].rmse
