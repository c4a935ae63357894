"""Keeping the daily revenue mart up to date from changed orders and payments.

Every order is either in a day's figures or not.  A change takes the order as it
was out of its day and puts it in as it is now.  Sums follow by adding and taking
away.  A distinct count can only fall if it is known how often each value is
there, so the paid orders of each collector and day are counted and kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Payments of an order: how many, how many with an amount, and their sum.
PAID_ORDERS = "order_id bigint, payments bigint, known bigint, paid decimal(38,2)"
#: Paid orders of a collector on a day.
DAY_COLLECTORS = "order_date date, collector_id bigint, paid_orders bigint"
#: The mart, with the number of amounts behind each sum: a sum of none is null.
DAILY = ("order_date date, orders bigint, collectors bigint, revenue decimal(38,2), returned_revenue decimal(38,2), "
         "revenue_terms bigint, returned_terms bigint")


@dataclass(frozen=True)
class Changed:
    """Rows that a refresh adds or replaces, as they were and as they are."""
    before: DataFrame
    after: DataFrame


def _signed(rows: Changed, *columns: str) -> DataFrame:
    return (rows.before.select(*columns, F.lit(-1).alias("sign"))
            .unionByName(rows.after.select(*columns, F.lit(1).alias("sign"))))


def added(stored: DataFrame, change: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows of the changed keys (or none) with the change added."""
    values = [c for c in change.columns if c not in keys]
    types = dict(stored.dtypes)
    return (stored.unionByName(change.select(*keys, *[F.col(v).cast(types[v]) for v in values]))
            .groupBy(*keys).agg(*[F.sum(v).cast(types[v]).alias(v) for v in values]))


def payments_by_order(payments: Changed) -> DataFrame:
    """What changed payments add to their orders; each row may be negative."""
    rows = _signed(payments, "order_id", "paid_amount").where("order_id is not null")
    return rows.groupBy("order_id").agg(
        F.sum("sign").alias("payments"), F.sum(F.when(F.isnotnull("paid_amount"), F.col("sign")).otherwise(0)).alias("known"),
        F.sum(F.coalesce("paid_amount", F.lit(0)) * F.col("sign")).alias("paid"))


def moved_orders(orders: Changed, paid: Changed) -> DataFrame:
    """Orders with their payments, taken out (``sign`` -1) as they were and put
    in (1) as they are.  Both arguments hold the same orders."""
    def figures(order: DataFrame, amounts: DataFrame, sign: int) -> DataFrame:
        returned = F.coalesce(F.col("status") == "returned", F.lit(False))
        return order.join(amounts.where("payments > 0"), "order_id").select(
            F.to_date("order_ts").alias("order_date"), "collector_id", F.lit(sign).alias("sign"), F.col("paid"), "known",
            F.when(returned, F.col("paid")).otherwise(0).alias("returned"),
            F.when(returned, F.col("known")).otherwise(F.col("payments")).alias("returned_known"))

    return figures(orders.before, paid.before, -1).unionByName(figures(orders.after, paid.after, 1))


def collectors_by_day(moved: DataFrame) -> DataFrame:
    """What moved orders add to each collector's paid orders of a day."""
    return (moved.where("collector_id is not null").groupBy("order_date", "collector_id")
            .agg(F.sum("sign").alias("paid_orders")).where("paid_orders <> 0"))


def updated_days(daily: DataFrame, moved: DataFrame, collectors: Changed) -> DataFrame:
    """The whole mart after the orders moved and the collectors' counts changed;
    a day without paid orders goes."""
    def signed(column: str):
        return F.sum(F.col(column) * F.col("sign"))

    orders = moved.groupBy("order_date").agg(
        F.sum("sign").alias("orders"), F.lit(0).alias("collectors"), signed("paid").alias("revenue"),
        signed("returned").alias("returned_revenue"), signed("known").alias("revenue_terms"),
        signed("returned_known").alias("returned_terms"))
    seen = (_signed(collectors, "order_date", "paid_orders").where("paid_orders > 0")
            .groupBy("order_date").agg(F.sum("sign").alias("collectors")))
    nothing = [F.lit(0).alias(c) for c in orders.columns if c not in seen.columns]
    return added(daily, orders.unionByName(seen.select("*", *nothing)), ["order_date"]).where("orders > 0")


def as_mart(daily: DataFrame) -> DataFrame:
    """The published columns of the mart."""
    def total(name: str, terms: str):
        return F.when(F.col(terms) > 0, F.col(name)).cast("decimal(20,2)").alias(name)
    return daily.select("order_date", "orders", "collectors", total("revenue", "revenue_terms"),
                        total("returned_revenue", "returned_terms"))
