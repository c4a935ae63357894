"""Entity specifications: business key, raw columns and typed projection.

One place describes every feed the library lands and refines.  Raw columns are
listed in the order the vendor delivers them; that order is also the order in
which rows are compared when two versions of a key tie on recency.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.functions.parsing import (
    money,
    parse_date,
    parse_signed_int,
    parse_timestamp,
    parse_timestamp_strict,
)

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


def _same(name: str) -> Column:
    return F.col(name)


@dataclass(frozen=True)
class Entity:
    """A landed feed and its refined form."""

    name: str
    key: str
    raw: tuple[tuple[str, str], ...]
    typed: dict[str, Callable[[str], Column]] = field(default_factory=dict)
    typed_types: dict[str, str] = field(default_factory=dict)
    load_col: str = "_loaded_at"
    file_col: str | None = "_source_file"
    bronze_table: str = ""
    refined_table: str = ""

    @property
    def raw_columns(self) -> list[str]:
        return [c for c, _ in self.raw]

    @property
    def audit_columns(self) -> list[str]:
        return [self.load_col] + ([self.file_col] if self.file_col else [])

    @property
    def recency(self) -> list[str]:
        """Columns that decide which version of a key is newest, in order."""
        return self.audit_columns

    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in self.raw])

    def typed_columns(self) -> list[Column]:
        out = []
        for c in self.raw_columns:
            fn = self.typed.get(c, _same)
            out.append(fn(c).alias(c))
        return out

    def typed_schema_ddl(self) -> str:
        parts = []
        for c, t in self.raw:
            parts.append(f"{c} {self.typed_types.get(c, t)}")
        return ", ".join(parts)


def _ts(c: str) -> Column:
    return parse_timestamp(c)


def _money(c: str) -> Column:
    return money(c)


def _int(c: str) -> Column:
    return F.col(c).try_cast("int")


COLLECTORS = Entity(
    name="collectors", key="collector_id",
    raw=(("collector_id", "bigint"), ("handle", "string"), ("email", "string"),
         ("state", "string"), ("signup_date", "string")),
    typed={"signup_date": parse_date}, typed_types={"signup_date": "date"},
    bronze_table="bronze_collectors", refined_table="silver_collectors")

SHOPS = Entity(
    name="shops", key="shop_id",
    raw=(("shop_id", "bigint"), ("shop_name", "string"), ("city", "string"),
         ("state", "string")),
    bronze_table="bronze_shops", refined_table="silver_shops")

CARDS = Entity(
    name="cards", key="card_id",
    raw=(("card_id", "bigint"), ("card_name", "string"), ("set_name", "string"),
         ("card_number", "string"), ("rarity", "string"), ("card_type", "string"),
         ("market_price", "double")),
    typed={"market_price": _money}, typed_types={"market_price": "decimal(10,2)"},
    bronze_table="bronze_cards", refined_table="silver_cards")

ORDERS = Entity(
    name="orders", key="order_id",
    raw=(("order_id", "bigint"), ("collector_id", "bigint"), ("shop_id", "bigint"),
         ("order_ts", "string"), ("amount", "double"), ("status", "string")),
    typed={"order_ts": _ts, "amount": _money},
    typed_types={"order_ts": "timestamp", "amount": "decimal(10,2)"},
    bronze_table="bronze_orders", refined_table="silver_orders")

ORDER_ITEMS = Entity(
    name="order_items", key="order_item_id",
    raw=(("order_item_id", "bigint"), ("order_id", "bigint"), ("card_id", "bigint"),
         ("quantity", "bigint"), ("condition", "string")),
    typed={"quantity": _int}, typed_types={"quantity": "int"},
    bronze_table="bronze_order_items", refined_table="silver_order_items")

PAYMENTS = Entity(
    name="payments", key="payment_id",
    raw=(("payment_id", "bigint"), ("order_id", "bigint"), ("method", "string"),
         ("paid_amount", "double")),
    typed={"paid_amount": _money}, typed_types={"paid_amount": "decimal(10,2)"},
    bronze_table="bronze_payments", refined_table="silver_payments")


def _review_text(c: str) -> Column:
    # Lower-case first, then strip only U+0020 at both ends (tabs are kept).
    return F.trim(F.lower(F.col(c)))


USERS = Entity(
    name="users", key="user_id",
    raw=(("user_id", "bigint"), ("email", "string"), ("country", "string"),
         ("signup_at", "string")),
    typed={"signup_at": _ts}, typed_types={"signup_at": "timestamp"},
    load_col="_ingested_at", file_col=None,
    bronze_table="users_raw", refined_table="stg_users")

TRANSACTIONS = Entity(
    name="transactions", key="transaction_id",
    raw=(("transaction_id", "bigint"), ("user_id", "bigint"),
         ("transacted_at", "string"), ("amount", "double"), ("currency", "string")),
    typed={"transacted_at": _ts}, typed_types={"transacted_at": "timestamp"},
    load_col="_ingested_at", file_col=None,
    bronze_table="transactions_raw", refined_table="stg_transactions")

REVIEWS = Entity(
    name="reviews", key="review_id",
    raw=(("review_id", "bigint"), ("user_id", "bigint"), ("rating", "string"),
         ("review_text", "string"), ("helpful_votes", "bigint"),
         ("created_at", "string")),
    typed={"rating": parse_signed_int, "review_text": _review_text,
           "created_at": parse_timestamp_strict},
    typed_types={"rating": "int", "created_at": "timestamp"},
    load_col="_ingested_at", file_col=None,
    bronze_table="reviews_raw", refined_table="stg_reviews")

MARKETPLACE = (COLLECTORS, SHOPS, CARDS, ORDERS, ORDER_ITEMS, PAYMENTS)
SHOPPER = (USERS, TRANSACTIONS, REVIEWS)
BY_NAME = {e.name: e for e in MARKETPLACE + SHOPPER}

# Declared foreign keys of the marketplace, as (child, column, parent).
RELATIONSHIPS = (
    (ORDERS, "collector_id", COLLECTORS),
    (ORDERS, "shop_id", SHOPS),
    (ORDER_ITEMS, "order_id", ORDERS),
    (ORDER_ITEMS, "card_id", CARDS),
    (PAYMENTS, "order_id", ORDERS),
)
