"""Revenue by card: what an order was paid, shared among the cards in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def card_revenue(orders: DataFrame, payments: DataFrame, items: DataFrame, prices: DataFrame) -> DataFrame:
    """Per month and card: the orders that it had a share in, and its revenue.

    What was paid for an order is shared among its lines in proportion to
    quantity times the card's price when the order was placed (``prices`` is a
    price history; before a card's first price, that price counts).  Lines for
    which this is null or not above 0 get no share: odd quantities, cards that
    are unknown or have no price, orders without a time.  An order of which no
    line gets a share counts for the null card, so a month adds up to what was
    paid for its orders.

    Lines are summed per order and card before an order's total is taken, so
    one long order never becomes more rows than it has cards.
    """
    paid = payments.groupBy("order_id").agg(F.sum(F.coalesce("paid_amount", F.lit(0))).alias("paid"))
    orders = orders.select("order_id", "order_ts").join(paid, "order_id")
    first = F.min("valid_from").over(Window.partitionBy("card_id"))
    periods = prices.select(
        F.col("card_id").alias("priced_card"), "market_price", "valid_to",
        F.when(F.col("valid_from") > first, F.col("valid_from")).alias("since"))  # null: from the beginning
    current = ((F.col("card_id") == F.col("priced_card"))
               & (F.col("since").isNull() | (F.col("since") <= F.col("order_ts")))
               & (F.col("valid_to").isNull() | (F.col("order_ts") < F.col("valid_to"))))
    weight = F.when(F.col("order_ts").isNotNull(), F.col("quantity") * F.col("market_price"))
    lines = (orders.join(items.select("order_id", "card_id", "quantity"), "order_id", "left")
             .join(periods, current, "left")
             .withColumn("weight", F.when(weight > 0, weight.cast("double"))))
    per_card = (lines.groupBy("order_id", "order_ts", "paid",
                              F.when(F.col("weight").isNotNull(), F.col("card_id")).alias("card_id"))
                .agg(F.sum("weight").alias("weight"))
                .withColumn("total", F.sum("weight").over(Window.partitionBy("order_id"))))
    shares = per_card.where(F.col("weight").isNotNull() | F.col("total").isNull())
    share = F.col("paid").cast("double") * F.coalesce(F.col("weight") / F.col("total"), F.lit(1.0))
    return (shares.groupBy(F.trunc("order_ts", "month").alias("revenue_month"), "card_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(share).alias("revenue")))


CARD_REVENUE_SQL = """
WITH paid AS (
  SELECT o.order_id, o.order_ts, sum(coalesce(p.paid_amount, 0))::DOUBLE AS paid
  FROM silver_orders o JOIN silver_payments p ON o.order_id = p.order_id
  GROUP BY ALL),
weights AS (
  SELECT i.order_id, i.card_id, i.quantity * coalesce(
           (SELECT struct_pack(price := h.market_price) FROM card_price_history h
            WHERE h.card_id = i.card_id AND h.valid_from <= o.order_ts
            ORDER BY h.valid_from DESC LIMIT 1),
           (SELECT struct_pack(price := h.market_price) FROM card_price_history h
            WHERE h.card_id = i.card_id AND o.order_ts IS NOT NULL
            ORDER BY h.valid_from LIMIT 1)).price::DOUBLE AS weight
  FROM silver_order_items i JOIN paid o ON i.order_id = o.order_id),
shares AS (
  SELECT order_id, card_id, weight / sum(weight) OVER (PARTITION BY order_id) AS part
  FROM weights WHERE weight > 0)
SELECT CAST(date_trunc('month', p.order_ts) AS DATE) AS revenue_month, s.card_id,
       count(DISTINCT p.order_id) AS orders, sum(p.paid * coalesce(s.part, 1)) AS revenue
FROM paid p LEFT JOIN shares s ON p.order_id = s.order_id
GROUP BY 1, 2
"""
