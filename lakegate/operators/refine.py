"""Landed (bronze/raw) rows to refined (silver/staging) rows.

Refinement keeps the newest version of every key, then types the columns.
Deduplication runs on the raw text, before any cast, so all null keys collapse
into one row and malformed values never influence which version wins.
Nothing else is fixed: orphan references, odd case, padded text and null
emails flow through so the checks downstream have something real to judge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakegate.operators.dedupe import latest_per_key
from lakegate.specs import Entity


def refine(df: DataFrame, entity: Entity) -> DataFrame:
    """Newest row per ``entity.key`` with typed columns, audit columns dropped."""
    newest = latest_per_key(df, entity.key, entity.recency, entity.raw_columns)
    return newest.select(*entity.typed_columns())


# Reference SQL (DuckDB) for each refined table; used by the tests as an
# independent statement of the same rules.
SILVER_COLLECTORS_SQL = """
SELECT collector_id, handle, email, state,
       CASE WHEN regexp_full_match(signup_date, '\\d{4}-\\d{2}-\\d{2}')
            THEN TRY_CAST(signup_date AS DATE) END AS signup_date
FROM (SELECT *, row_number() OVER (PARTITION BY collector_id ORDER BY
        _loaded_at DESC, _source_file DESC, handle DESC NULLS LAST, email DESC NULLS LAST,
        state DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
      FROM bronze_collectors)
WHERE rn = 1
"""

SILVER_SHOPS_SQL = """
SELECT shop_id, shop_name, city, state
FROM (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY
        _loaded_at DESC, _source_file DESC, shop_name DESC NULLS LAST, city DESC NULLS LAST,
        state DESC NULLS LAST) AS rn
      FROM bronze_shops)
WHERE rn = 1
"""

SILVER_CARDS_SQL = """
SELECT card_id, card_name, set_name, card_number, rarity, card_type,
       CAST(market_price AS DECIMAL(10,2)) AS market_price
FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY
        _loaded_at DESC, _source_file DESC, card_name DESC NULLS LAST, set_name DESC NULLS LAST,
        card_number DESC NULLS LAST, rarity DESC NULLS LAST, card_type DESC NULLS LAST,
        market_price DESC NULLS LAST) AS rn
      FROM bronze_cards)
WHERE rn = 1
"""

SILVER_ORDERS_SQL = """
SELECT order_id, collector_id, shop_id,
       CASE WHEN regexp_full_match(order_ts, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?')
            THEN TRY_CAST(replace(order_ts, 'T', ' ') AS TIMESTAMP) END AS order_ts,
       CAST(amount AS DECIMAL(10,2)) AS amount, status
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        _loaded_at DESC, _source_file DESC, collector_id DESC NULLS LAST, shop_id DESC NULLS LAST,
        order_ts DESC NULLS LAST, amount DESC NULLS LAST, status DESC NULLS LAST) AS rn
      FROM bronze_orders)
WHERE rn = 1
"""

SILVER_ORDER_ITEMS_SQL = """
SELECT order_item_id, order_id, card_id, TRY_CAST(quantity AS INTEGER) AS quantity, condition
FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY
        _loaded_at DESC, _source_file DESC, order_id DESC NULLS LAST, card_id DESC NULLS LAST,
        quantity DESC NULLS LAST, condition DESC NULLS LAST) AS rn
      FROM bronze_order_items)
WHERE rn = 1
"""

SILVER_PAYMENTS_SQL = """
SELECT payment_id, order_id, method, CAST(paid_amount AS DECIMAL(10,2)) AS paid_amount
FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY
        _loaded_at DESC, _source_file DESC, order_id DESC NULLS LAST, method DESC NULLS LAST,
        paid_amount DESC NULLS LAST) AS rn
      FROM bronze_payments)
WHERE rn = 1
"""

STG_USERS_SQL = """
SELECT user_id, email, country,
       CASE WHEN regexp_full_match(signup_at, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?')
            THEN TRY_CAST(replace(signup_at, 'T', ' ') AS TIMESTAMP) END AS signup_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
        _ingested_at DESC, email DESC NULLS LAST, country DESC NULLS LAST,
        signup_at DESC NULLS LAST) AS rn
      FROM users_raw)
WHERE rn = 1
"""

STG_TRANSACTIONS_SQL = """
SELECT transaction_id, user_id,
       CASE WHEN regexp_full_match(transacted_at, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?')
            THEN TRY_CAST(replace(transacted_at, 'T', ' ') AS TIMESTAMP) END AS transacted_at,
       amount, currency
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
        _ingested_at DESC, user_id DESC NULLS LAST, transacted_at DESC NULLS LAST,
        amount DESC NULLS LAST, currency DESC NULLS LAST) AS rn
      FROM transactions_raw)
WHERE rn = 1
"""

STG_REVIEWS_SQL = """
SELECT review_id, user_id,
       CASE WHEN regexp_full_match(rating, '\\s*[+-]?\\d+\\s*')
            THEN TRY_CAST(regexp_extract(rating, '[+-]?\\d+') AS INTEGER) END AS rating,
       trim(lower(review_text), ' ') AS review_text,
       helpful_votes,
       CASE WHEN regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
            THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
        _ingested_at DESC, user_id DESC NULLS LAST, rating DESC NULLS LAST,
        review_text DESC NULLS LAST, helpful_votes DESC NULLS LAST,
        created_at DESC NULLS LAST) AS rn
      FROM reviews_raw)
WHERE rn = 1
"""
