"""Refined tables: one typed row per key from the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.jobs._io import publish
from lakegate.operators import refine as r
from lakegate.plans.layers import Marketplace, Shopper
from lakegate.specs import (
    CARDS,
    COLLECTORS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SHOPS,
    TRANSACTIONS,
    USERS,
    Entity,
)


def _silver(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    return publish(Marketplace(spark, root).silver(entity), entity.refined_table)


def _staged(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    return publish(Shopper(spark, root).stg(entity), entity.refined_table)


def silver_collectors(spark: SparkSession, root: str) -> DataFrame:
    """Newest row per collector; signup date typed, dirt kept."""
    return _silver(spark, root, COLLECTORS)


def silver_shops(spark: SparkSession, root: str) -> DataFrame:
    """Newest row per shop."""
    return _silver(spark, root, SHOPS)


def silver_cards(spark: SparkSession, root: str) -> DataFrame:
    """Newest row per card; market price as money."""
    return _silver(spark, root, CARDS)


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Newest row per order (latest status wins); time and amount typed."""
    return _silver(spark, root, ORDERS)


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Newest row per order line; quantity as a 32-bit integer."""
    return _silver(spark, root, ORDER_ITEMS)


def silver_payments(spark: SparkSession, root: str) -> DataFrame:
    """Newest row per payment; paid amount as money."""
    return _silver(spark, root, PAYMENTS)


def stg_users(spark: SparkSession, root: str) -> DataFrame:
    """Newest ingested row per shopper; signup time typed."""
    return _staged(spark, root, USERS)


def stg_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction from its newest ingestion; time typed."""
    return _staged(spark, root, TRANSACTIONS)


def stg_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Latest version per review: integer rating, lower-cased trimmed text."""
    return _staged(spark, root, REVIEWS)


SILVER_COLLECTORS_SQL = r.SILVER_COLLECTORS_SQL
SILVER_SHOPS_SQL = r.SILVER_SHOPS_SQL
SILVER_CARDS_SQL = r.SILVER_CARDS_SQL
SILVER_ORDERS_SQL = r.SILVER_ORDERS_SQL
SILVER_ORDER_ITEMS_SQL = r.SILVER_ORDER_ITEMS_SQL
SILVER_PAYMENTS_SQL = r.SILVER_PAYMENTS_SQL
STG_USERS_SQL = r.STG_USERS_SQL
STG_TRANSACTIONS_SQL = r.STG_TRANSACTIONS_SQL
STG_REVIEWS_SQL = r.STG_REVIEWS_SQL
