"""Marts and intermediate tables built from the refined layer.

Every join on a key that may be hot (one user or one card holding a large
share of rows) happens after a pre-aggregation that collapses each hot key to
a handful of rows, so no task ever receives a hot key's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.functions.parsing import money
from lakegate.operators.dedupe import latest_per_key
from lakegate.operators.joins import broadcast_if_small
from lakegate.specs import CARDS

# fx_rates is a rate sheet of one row per currency; it is broadcast only when
# it really is that small.
RATE_SHEET_MAX_ROWS = 10_000


def stg_orders(orders: DataFrame) -> DataFrame:
    """Refined orders as the revenue mart reads them: ``shop_id`` dropped and
    ``order_date``, the calendar date of ``order_ts``, added."""
    return orders.select("order_id", "collector_id", "order_ts", "amount", "status",
                         F.to_date("order_ts").alias("order_date"))


def stg_payments(payments: DataFrame) -> DataFrame:
    """Refined payments as the revenue mart reads them (four columns)."""
    return payments.select("payment_id", "order_id", "method", "paid_amount")


def daily_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order day: distinct paid orders, distinct collectors, revenue and
    returned revenue.

    Orders pair with payments of equal ``order_id`` (inner join), so unpaid
    orders and payments of unknown orders drop out.  Returned orders stay in
    revenue; ``returned_revenue`` sums pairs whose status is exactly
    ``'returned'``.  Orders with no parseable time form the null-date group.
    """
    o = stg_orders(orders).select("order_id", "collector_id", "status", "order_date")
    p = stg_payments(payments).select("order_id", "paid_amount")
    pairs = o.join(p, "order_id")
    returned = F.when(F.col("status") == "returned", F.col("paid_amount")) \
        .otherwise(F.lit(0).cast("decimal(10,2)"))
    return pairs.groupBy("order_date").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("collector_id").alias("collectors"),
        F.sum("paid_amount").cast("decimal(20,2)").alias("revenue"),
        F.sum(returned).cast("decimal(20,2)").alias("returned_revenue"),
    )


def approx_daily_distinct_collectors(orders: DataFrame, payments: DataFrame,
                                     lg_config_k: int = 14) -> DataFrame:
    """Per order day, an estimate of distinct paying collectors.

    Uses HLL sketches (``hll_sketch_agg``) that merge map-side, so no distinct
    set is ever shuffled.  The sketch keeps exact hash coupons while a group is
    small, so small counts come out exact; with ``lg_config_k=14`` the
    relative standard error of large counts is about 0.8%.
    """
    o = orders.select("order_id", "collector_id", F.to_date("order_ts").alias("order_date"))
    pairs = o.join(payments.select("order_id"), "order_id")
    sketch = F.hll_sketch_agg("collector_id", lg_config_k)
    return pairs.groupBy("order_date").agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("collectors_approx"))


def fx_normalize(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Each transaction in US dollars.

    Currencies must match exactly (case and spaces matter); transactions with
    no rate drop out.  ``amount_usd`` is null when the amount is null.
    """
    r = broadcast_if_small(rates.select("currency", "rate_to_usd"), RATE_SHEET_MAX_ROWS)
    return (transactions.join(r, "currency")
            .select("transaction_id", "user_id", "transacted_at", "amount", "currency",
                    "rate_to_usd",
                    (F.col("amount") * F.col("rate_to_usd")).alias("amount_usd")))


def review_scores(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Helpfulness-weighted mean rating per known user.

    Each review with a rating weighs ``1 + helpful_votes`` (null votes count
    as 0).  Reviews are summed per user first; only the per-user sums meet
    the user table, so a prolific reviewer is one row at the join.
    """
    w = F.lit(1) + F.coalesce(F.col("helpful_votes"), F.lit(0))
    per_user = (reviews.where(F.col("rating").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("reviews"),
                     F.sum(w * F.col("rating")).alias("_wr"),
                     F.sum(w).alias("_w")))
    known = per_user.join(users.select("user_id").where(F.col("user_id").isNotNull()).distinct(),
                          "user_id", "left_semi")
    return known.select("user_id", "reviews",
                        F.try_divide("_wr", "_w").cast("double").alias("weighted_rating"))


def daily_revenue_rated(fx: DataFrame, scores: DataFrame) -> DataFrame:
    """Per day: distinct transactions, gross US-dollar revenue and the mean
    review score over the day's transactions whose buyer has a score.

    ``revenue_date`` is ``transacted_at`` truncated to midnight; transactions
    without a time form the null group.  The revenue part needs no join.  The
    rating part first counts rows per (day, user), then meets the one-row-
    per-user scores, then averages weighted by those counts, which equals the
    plain mean over rows.
    """
    day = F.date_trunc("day", "transacted_at").alias("revenue_date")
    money = fx.groupBy(day).agg(
        F.countDistinct("transaction_id").alias("orders"),
        F.sum("amount_usd").alias("gross_revenue"))
    per_user_day = (fx.where(F.col("user_id").isNotNull())
                    .groupBy(day, F.col("user_id")).agg(F.count(F.lit(1)).alias("_n")))
    rated = (per_user_day.join(scores.select("user_id", "weighted_rating"), "user_id")
             .where(F.col("weighted_rating").isNotNull())
             .groupBy("revenue_date")
             .agg((F.sum(F.col("_n") * F.col("weighted_rating")) / F.sum("_n"))
                  .alias("avg_rating_that_day")))
    return (money.join(rated, money["revenue_date"].eqNullSafe(rated["revenue_date"]), "left")
            .select(money["revenue_date"], "orders", "gross_revenue", "avg_rating_that_day"))


def price_history(cards: DataFrame) -> DataFrame:
    """Each landed card's market prices with the period in which each was
    current; ``valid_to`` is null for the latest.

    A load's price is that of its newest row for the card.  A load that repeats
    the price before it starts no new period; a price that comes back does.
    Cards without an id form one card.
    """
    per_load = latest_per_key(cards, [CARDS.key, CARDS.load_col], CARDS.recency, CARDS.raw_columns,
                              keep_recency=True)
    loads = Window.partitionBy("card_id").orderBy("valid_from")  # one row per load of the card
    price = F.struct("market_price")  # unlike the price itself never null, so a first load shows
    return (per_load.select("card_id", money("market_price").alias("market_price"),
                            F.col(CARDS.load_col).alias("valid_from"))
            .withColumn("__before", F.lag(price).over(loads))
            .where(~price.eqNullSafe(F.col("__before")))
            .select("card_id", "market_price", "valid_from", F.lead("valid_from").over(loads).alias("valid_to")))


def pricing_features(cards: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per catalogue card: units sold, distinct orders, market price and the
    share of its (known) orders that were returned.

    Lines are first reduced to distinct (card, order) pairs, so a best-selling
    card is spread over many order ids when it meets the orders table.
    """
    units = items.groupBy("card_id").agg(F.sum("quantity").alias("units"))
    pairs = items.where(F.col("order_id").isNotNull()).select("card_id", "order_id").distinct()
    status = orders.where(F.col("order_id").isNotNull()).select(
        "order_id", (F.col("status") == "returned").alias("_returned"),
        F.lit(True).alias("_found"))
    per_card = (pairs.join(status, "order_id", "left")
                .groupBy("card_id")
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.count_if(F.col("_found")).alias("_found_n"),
                     F.count_if(F.col("_returned")).alias("_returned_n")))
    out = (cards.select("card_id", "rarity", "market_price")
           .join(units, "card_id", "left")
           .join(per_card, "card_id", "left"))
    found = F.col("_found_n")
    return out.select(
        "card_id", "rarity", "market_price",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.when(found > 0, F.col("_returned_n") / found).cast("double").alias("return_rate"))


DAILY_REVENUE_SQL = """
SELECT CAST(o.order_ts AS DATE) AS order_date,
       count(DISTINCT o.order_id) AS orders,
       count(DISTINCT o.collector_id) AS collectors,
       CAST(sum(p.paid_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(CASE WHEN o.status = 'returned' THEN p.paid_amount ELSE 0 END) AS DECIMAL(20,2))
           AS returned_revenue
FROM silver_orders o JOIN silver_payments p ON o.order_id = p.order_id
GROUP BY 1
"""

FX_NORMALIZE_SQL = """
SELECT t.transaction_id, t.user_id, t.transacted_at, t.amount, t.currency, r.rate_to_usd,
       t.amount * r.rate_to_usd AS amount_usd
FROM stg_transactions t JOIN fx_rates r ON t.currency = r.currency
"""

REVIEW_SCORES_SQL = """
SELECT r.user_id, count(*) AS reviews,
       sum((1 + coalesce(r.helpful_votes, 0)) * r.rating)::DOUBLE
         / sum(1 + coalesce(r.helpful_votes, 0)) AS weighted_rating
FROM stg_reviews r
WHERE r.rating IS NOT NULL AND r.user_id IN (SELECT user_id FROM stg_users)
GROUP BY r.user_id
"""

DAILY_REVENUE_RATED_SQL = """
SELECT date_trunc('day', f.transacted_at) AS revenue_date,
       count(DISTINCT f.transaction_id) AS orders,
       sum(f.amount_usd) AS gross_revenue,
       avg(s.weighted_rating) AS avg_rating_that_day
FROM fx_normalize f LEFT JOIN review_scores s ON f.user_id = s.user_id
GROUP BY 1
"""

PRICING_FEATURES_SQL = """
WITH lines AS (
  SELECT card_id, coalesce(sum(quantity), 0) AS units, count(DISTINCT order_id) AS orders
  FROM silver_order_items GROUP BY card_id),
pairs AS (
  SELECT DISTINCT i.card_id, i.order_id FROM silver_order_items i WHERE i.order_id IS NOT NULL),
rates AS (
  SELECT p.card_id,
         count(o.order_id) AS found,
         count(*) FILTER (WHERE o.status = 'returned') AS returned
  FROM pairs p LEFT JOIN silver_orders o ON p.order_id = o.order_id
  GROUP BY p.card_id)
SELECT c.card_id, c.rarity, c.market_price,
       coalesce(l.units, 0)::BIGINT AS units, coalesce(l.orders, 0)::BIGINT AS orders,
       CASE WHEN r.found > 0 THEN r.returned::DOUBLE / r.found END AS return_rate
FROM silver_cards c
LEFT JOIN lines l ON c.card_id = l.card_id
LEFT JOIN rates r ON c.card_id = r.card_id
"""
