"""Marts, intermediate tables and per-user series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.jobs._io import publish
from lakegate.operators import card_revenue as cr
from lakegate.operators import marts as m
from lakegate.operators import refine as r
from lakegate.operators import sessions as s
from lakegate.operators.pricing_model import train_and_report
from lakegate.plans.layers import Marketplace, Shopper
from lakegate.specs import CARDS, ORDER_ITEMS, ORDERS, PAYMENTS, TRANSACTIONS
from lakegate.session import new_work_dir
from lakegate.sql import compose

QUANTILE_PROBABILITIES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per order day: paid orders, collectors, revenue and returned revenue."""
    return publish(Marketplace(spark, root).daily_revenue(), "fct_daily_revenue")


def card_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every market price of each card with the period in which it was current."""
    return publish(m.price_history(Marketplace(spark, root).bronze(CARDS)), "card_price_history")


def card_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per month and card: what was paid for orders, shared among their cards."""
    mp = Marketplace(spark, root)
    return publish(cr.card_revenue(mp.silver(ORDERS), mp.silver(PAYMENTS), mp.silver(ORDER_ITEMS),
                                   m.price_history(mp.bronze(CARDS))), "card_revenue")


def approx_daily_distinct_collectors(spark: SparkSession, root: str) -> DataFrame:
    """Per order day, an estimate of distinct paying collectors (mergeable
    sketches instead of exact distinct sets)."""
    mp = Marketplace(spark, root)
    return m.approx_daily_distinct_collectors(mp.silver(ORDERS), mp.silver(PAYMENTS))


def pricing_features(spark: SparkSession, root: str) -> DataFrame:
    """Per card: units sold, orders, market price and return rate."""
    mp = Marketplace(spark, root)
    return publish(m.pricing_features(mp.silver(CARDS), mp.silver(ORDER_ITEMS), mp.silver(ORDERS)),
                   "pricing_features")


def pricing_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Train the dynamic-pricing model on the pricing features and report its
    held-out accuracy next to a per-rarity baseline."""
    mp = Marketplace(spark, root)
    features = m.pricing_features(mp.silver(CARDS), mp.silver(ORDER_ITEMS), mp.silver(ORDERS))
    stored = publish(features, "pricing_features")
    return train_and_report(stored, f"{new_work_dir(spark, 'models')}/pricing_gbt")


def fx_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Refined transactions converted to US dollars."""
    return publish(Shopper(spark, root).fx(), "int_fx_normalized")


def review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Helpfulness-weighted mean rating per known user."""
    return publish(Shopper(spark, root).scores(), "int_review_scores")


def daily_revenue_rated(spark: SparkSession, root: str) -> DataFrame:
    """Per day: transactions, US-dollar revenue, mean buyer review score."""
    return publish(Shopper(spark, root).rated(), "fct_daily_revenue_rated")


def event_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Minutes since the same user's previous transaction."""
    return s.event_gaps(Shopper(spark, root).stg(TRANSACTIONS))


def sessionize_events(spark: SparkSession, root: str) -> DataFrame:
    """Session number of every transaction (30-minute inactivity gap)."""
    return s.sessionize(Shopper(spark, root).stg(TRANSACTIONS))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Start, transaction count and revenue of every user session."""
    return publish(Shopper(spark, root).sessions(), "int_user_sessions")


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Activity summary per known user."""
    return publish(Shopper(spark, root).activity(), "fct_user_activity")


def approx_session_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session revenue.

    ``percentile_approx`` merges bounded-size sketches map-side, so no sort of
    all sessions is needed; every returned value is a member of the input.
    """
    sessions = Shopper(spark, root).sessions().where(F.col("session_revenue").isNotNull())
    probs = list(QUANTILE_PROBABILITIES)
    q = sessions.agg(F.percentile_approx("session_revenue", probs, QUANTILE_ACCURACY).alias("q"))
    # Without sessions ``q`` is null, and so is each of its elements.
    found = [F.struct(F.lit(p).alias("p"), F.col("q")[i].cast("double").alias("value")) for i, p in enumerate(probs)]
    return q.select(F.explode(F.array(*found)).alias("z")).select("z.p", "z.value")


_SILVER = (("silver_orders", r.SILVER_ORDERS_SQL), ("silver_payments", r.SILVER_PAYMENTS_SQL))
_MARKET_ALL = (("silver_cards", r.SILVER_CARDS_SQL), ("silver_order_items", r.SILVER_ORDER_ITEMS_SQL),
               ("silver_orders", r.SILVER_ORDERS_SQL))
_STG = (("stg_users", r.STG_USERS_SQL), ("stg_transactions", r.STG_TRANSACTIONS_SQL),
        ("stg_reviews", r.STG_REVIEWS_SQL))
_SCORES = _STG + (("review_scores", m.REVIEW_SCORES_SQL),)

# Reference SQL over the stored feeds, one statement per job.
DAILY_REVENUE_SQL = compose(m.DAILY_REVENUE_SQL, *_SILVER)
PRICING_FEATURES_SQL = compose(m.PRICING_FEATURES_SQL, *_MARKET_ALL)
FX_NORMALIZE_SQL = compose(m.FX_NORMALIZE_SQL, *_STG)
REVIEW_SCORES_SQL = compose(m.REVIEW_SCORES_SQL, *_STG)
DAILY_REVENUE_RATED_SQL = compose(m.DAILY_REVENUE_RATED_SQL, *_SCORES,
                                  ("fx_normalize", m.FX_NORMALIZE_SQL))
EVENT_GAPS_SQL = compose(s.EVENT_GAPS_SQL, *_STG)
SESSIONIZE_EVENTS_SQL = compose(s.SESSIONIZE_EVENTS_SQL, *_STG)
USER_SESSIONS_SQL = compose(s.USER_SESSIONS_SQL, *_STG)
USER_ACTIVITY_SQL = compose(s.USER_ACTIVITY_BODY_SQL, *_SCORES)

CARD_PRICE_HISTORY_SQL = """
WITH per_load AS (
  SELECT card_id, _loaded_at, CAST(market_price AS DECIMAL(10,2)) AS price,
         row_number() OVER (PARTITION BY card_id, _loaded_at ORDER BY
           _source_file DESC, card_name DESC NULLS LAST, set_name DESC NULLS LAST,
           card_number DESC NULLS LAST, rarity DESC NULLS LAST, card_type DESC NULLS LAST,
           market_price DESC NULLS LAST) AS rn
  FROM bronze_cards),
changes AS (
  SELECT card_id, _loaded_at, price, lag(price) OVER w AS before, row_number() OVER w AS k
  FROM per_load WHERE rn = 1 WINDOW w AS (PARTITION BY card_id ORDER BY _loaded_at))
SELECT card_id, price AS market_price, _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY card_id ORDER BY _loaded_at) AS valid_to
FROM changes WHERE k = 1 OR price IS DISTINCT FROM before
"""

CARD_REVENUE_SQL = compose(cr.CARD_REVENUE_SQL, *_SILVER, ("silver_order_items", r.SILVER_ORDER_ITEMS_SQL),
                           ("card_price_history", CARD_PRICE_HISTORY_SQL))
