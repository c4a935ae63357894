"""Quality checks, verdict logs and diagnostic reports as jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.jobs._io import publish
from lakegate.operators import refine as r
from lakegate.operators import sessions as s
from lakegate.plans import marketplace as mk
from lakegate.plans import shopper as sp
from lakegate.plans.layers import Marketplace, Shopper
from lakegate.quality import audit
from lakegate.quality import checks as c
from lakegate.quality import reports as rp
from lakegate.quality.declared import run_checks
from lakegate.quality.reconcile import as_verdicts
from lakegate.session import new_work_dir, utc_time
from lakegate.sql import compose
from lakegate.sources.tables import read_table
from lakegate.specs import (
    CARDS,
    COLLECTORS,
    MARKETPLACE,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    RELATIONSHIPS,
    REVIEWS,
    TRANSACTIONS,
)

DEFAULT_RUN_ID = "manual"
DEFAULT_RUN_CLOCK = dt.datetime(2025, 7, 28, 6, 0, 0)


def key_uniqueness_check(spark: SparkSession, root: str) -> DataFrame:
    """Landed order ids seen more than once (replays that silver would hide)."""
    return c.duplicate_keys(Marketplace(spark, root).bronze(ORDERS), "order_id")


def not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """Null collector emails, reported with warn severity."""
    v = c.not_null_verdict(Marketplace(spark, root).silver(COLLECTORS), "silver_collectors",
                           "email", c.WARN_SEVERITY)
    return v.select("table_name", "column_name", "failures", "status")


def relationship_check(spark: SparkSession, root: str) -> DataFrame:
    """Orders naming unknown collectors: warn above 0, fail above 150."""
    mp = Marketplace(spark, root)
    v = c.relationship_verdict(mp.silver(ORDERS), "silver_orders", "collector_id",
                               mp.silver(COLLECTORS), "collector_id", c.Severity(0, 150))
    return v.select("table_name", "column_name", "failures", "status")


def orphan_rate_check(spark: SparkSession, root: str) -> DataFrame:
    """A row when more than 1.5% of orders name an unknown collector."""
    mp = Marketplace(spark, root)
    return c.orphan_rate(mp.silver(ORDERS), "collector_id", mp.silver(COLLECTORS),
                         "collector_id", 1.5)


def row_count_check(spark: SparkSession, root: str) -> DataFrame:
    """A row when refined orders fall outside 8,000..12,000 rows."""
    return c.row_count_outside(Marketplace(spark, root).silver(ORDERS), 8000, 12000)


def accepted_values_check(spark: SparkSession, root: str) -> DataFrame:
    """Review ratings outside 1..5 with their frequency."""
    return c.values_not_accepted(Shopper(spark, root).stg(REVIEWS), "rating",
                                 sp.ACCEPTED_RATINGS).select(
        F.col("value").cast("int"), "n_records")


def accepted_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose revenue is below zero."""
    return c.outside_range(Shopper(spark, root).sessions(), "session_revenue", 0) \
        .select("user_id", "session_id", "session_revenue")


def revenue_conservation_check(spark: SparkSession, root: str) -> DataFrame:
    """A row when raw and gold US-dollar revenue differ by more than a cent."""
    return sp.revenue_not_conserved(Shopper(spark, root))


def rows_conservation_check(spark: SparkSession, root: str) -> DataFrame:
    """A row when distinct raw review ids differ from staged review rows."""
    return sp.review_rows_not_conserved(Shopper(spark, root))


def counts_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Bronze against silver row counts per marketplace entity."""
    return mk.reconcile(Marketplace(spark, root)).drop("message")


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The marketplace's 27 declared checks, one verdict each."""
    return mk.quality_gate(Marketplace(spark, root)).select(
        "check_name", "table_name", "column_name", "status", "failures")


#: Checks on the raw shopper feeds and the rate sheet.
RAW_FEED_CHECKS = [
    {"check": "unique", "table": "fx_rates", "column": "currency"},
    {"check": "not_null", "table": "users_raw", "column": "email", "warn_above": 0, "fail_above": None},
    {"check": "not_null", "table": "users_raw", "column": "phone"},
    {"check": "relationships", "table": "transactions_raw", "column": "currency",
     "parent": "fx_rates", "parent_column": "currency"},
    {"check": "relationships", "table": "reviews_raw", "column": "user_id",
     "parent": "users_raw", "parent_column": "user_id", "warn_above": 0, "fail_above": 150},
    {"check": "orphan_rate", "table": "transactions_raw", "column": "user_id",
     "parent": "users_raw", "parent_column": "user_id", "max_pct": 1.5},
    {"check": "accepted_values", "table": "reviews_raw", "column": "rating", "values": ["1", "2", "3", "4", "5"]},
    {"check": "accepted_range", "table": "transactions_raw", "column": "amount", "min": 0},
    {"check": "row_count", "table": "fx_rates", "min": 16, "max": 24},
]


def declared_checks_run(spark: SparkSession, root: str, checks: list[dict] = RAW_FEED_CHECKS,
                        log_path: str | None = None, run_id: str = DEFAULT_RUN_ID,
                        run_clock: dt.datetime = DEFAULT_RUN_CLOCK) -> DataFrame:
    """Run a list of checks over the tables stored under ``root``, append the
    verdicts to the check log and return one row per check."""
    verdicts = run_checks(spark, lambda name: read_table(spark, root, name), checks)
    audit.append_log(audit.log_rows(verdicts, run_id, run_clock, "declared"),
                     log_path or f"{new_work_dir(spark, 'qc')}/qc_log")
    return verdicts.select("check_name", "table_name", "column_name", "status", "failures")


def stage_report(spark: SparkSession, root: str) -> DataFrame:
    """Checks passed and failed per stage of the shopper pipeline."""
    return sp.stage_report(sp.verify_stages(Shopper(spark, root)))


def gated_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the revenue mart only if no check failed; report the decision."""
    mp = Marketplace(spark, root)
    mart = mp.daily_revenue()
    verdicts = mk.quality_gate(mp, mart).unionByName(as_verdicts(mk.reconcile(mp)))
    result = mk.gated_publish(mart, verdicts, f"{new_work_dir(spark, 'published')}/"
                              f"{mk.MART_TABLE}")
    return spark.createDataFrame([(result.published, result.fail_count, result.warn_count)],
                                 "published boolean, fail_count bigint, warn_count bigint")


def _run_log(spark: SparkSession, root: str, run_id: str, run_clock: dt.datetime,
             log_path: str) -> DataFrame:
    mp = Marketplace(spark, root)
    gate = mk.quality_gate(mp)
    rec = as_verdicts(mk.reconcile(mp))
    rows = audit.log_rows(gate, run_id, run_clock, "gate").unionByName(
        audit.log_rows(rec, run_id, run_clock, "reconcile"))
    audit.append_log(rows, log_path)
    return audit.read_log(spark, log_path)


def qc_log_append(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN_ID,
                  run_clock: dt.datetime = DEFAULT_RUN_CLOCK) -> DataFrame:
    """Append every verdict of a gate and reconcile run to the audit log and
    return the rows this run appended."""
    log_path = f"{new_work_dir(spark, 'qc')}/qc_log"
    log = _run_log(spark, root, run_id, run_clock, log_path)
    return log.where((F.col("invocation_id") == run_id)
                     & (F.col("logged_at") == utc_time(run_clock)))


def qc_open_issues(spark: SparkSession, root: str) -> DataFrame:
    """Every logged check that did not pass, newest first."""
    log_path = f"{new_work_dir(spark, 'qc')}/qc_log"
    return audit.open_issues(_run_log(spark, root, DEFAULT_RUN_ID, DEFAULT_RUN_CLOCK, log_path))


def signup_date_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed collector rows whose signup date text is not a valid
    'YYYY-MM-DD' date, set aside with the failing column (null text stays)."""
    bad = rp.cast_failures(Marketplace(spark, root).bronze(COLLECTORS), "signup_date", "date")
    return publish(bad, "quarantine_collectors")


def card_orphan_rate_check(spark: SparkSession, root: str) -> DataFrame:
    """A row when more than 0.15% of refined order lines name an unknown card."""
    mp = Marketplace(spark, root)
    return c.orphan_rate(mp.silver(ORDER_ITEMS), "card_id", mp.silver(CARDS), "card_id", 0.15)


def shopper_stage_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every check of the shopper pipeline with its stage, status and failures."""
    return sp.verify_stages(Shopper(spark, root)).select(
        "stage", "check_name", "table_name", "column_name", "status", "failures")


def payment_amount_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose paid amount differs from their order's amount."""
    mp = Marketplace(spark, root)
    return c.differing_amounts(mp.silver(PAYMENTS), mp.silver(ORDERS))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every refined row whose foreign key has no parent, per relationship."""
    mp = Marketplace(spark, root)
    rel = [(f"{child.name}.{fk}", mp.silver(child), child.key, fk, mp.silver(parent), parent.key)
           for child, fk, parent in RELATIONSHIPS]
    return rp.orphan_listing(rel)


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Per repeated landed order id: rows, loads, files and versions."""
    return rp.duplicate_key_report(Marketplace(spark, root).bronze(ORDERS), "order_id",
                                   ORDERS.raw_columns)


def hot_key_report(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The most frequent values of the main foreign keys and their share."""
    sources = [("transactions_raw.user_id", read_table(spark, root, "transactions_raw"), "user_id"),
               ("bronze_orders.shop_id", read_table(spark, root, "bronze_orders"), "shop_id"),
               ("bronze_order_items.card_id", read_table(spark, root, "bronze_order_items"),
                "card_id")]
    return rp.hot_key_report(sources, k)


def orphan_rate_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Orders-to-collectors orphan baseline per load day."""
    mp = Marketplace(spark, root)
    return rp.orphan_rate_by_load_day(mp.bronze(ORDERS), "collector_id",
                                      mp.silver(COLLECTORS), "collector_id")


def volume_baseline_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Daily landed volume per feed and row-count bounds of +-20%."""
    mp = Marketplace(spark, root)
    return rp.volume_baseline([(e.name, mp.bronze(e)) for e in MARKETPLACE])


def late_transactions_report(spark: SparkSession, root: str) -> DataFrame:
    """Transactions first ingested more than a day after they happened."""
    sh = Shopper(spark, root)
    return rp.late_arrivals(sh.raw(TRANSACTIONS), sh.stg(TRANSACTIONS))


def cast_failure_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed order rows whose time text cannot be typed, set aside with the
    failing column; the quarantine table is written."""
    bad = rp.cast_failures(Marketplace(spark, root).bronze(ORDERS), "order_ts")
    return publish(bad, "quarantine_orders")





# Reference SQL (DuckDB) over the stored feeds, one statement per job.
_SILVER = (("silver_collectors", r.SILVER_COLLECTORS_SQL), ("silver_shops", r.SILVER_SHOPS_SQL),
           ("silver_cards", r.SILVER_CARDS_SQL), ("silver_orders", r.SILVER_ORDERS_SQL),
           ("silver_order_items", r.SILVER_ORDER_ITEMS_SQL),
           ("silver_payments", r.SILVER_PAYMENTS_SQL))
_STG = (("stg_users", r.STG_USERS_SQL), ("stg_transactions", r.STG_TRANSACTIONS_SQL),
        ("stg_reviews", r.STG_REVIEWS_SQL))

KEY_UNIQUENESS_CHECK_SQL = """
SELECT order_id, count(*) AS n_records
FROM bronze_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1
"""

NOT_NULL_CHECK_SQL = compose("""
SELECT 'silver_collectors' AS table_name, 'email' AS column_name,
       count(*) FILTER (WHERE email IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE email IS NULL) > 0 THEN 'warn' ELSE 'pass' END AS status
FROM silver_collectors
""", *_SILVER)

RELATIONSHIP_CHECK_SQL = compose("""
WITH o AS (
  SELECT count(*) AS n FROM silver_orders c
  WHERE c.collector_id IS NOT NULL
    AND c.collector_id NOT IN (SELECT collector_id FROM silver_collectors
                               WHERE collector_id IS NOT NULL))
SELECT 'silver_orders' AS table_name, 'collector_id' AS column_name, n AS failures,
       CASE WHEN n > 150 THEN 'fail' WHEN n > 0 THEN 'warn' ELSE 'pass' END AS status
FROM o
""", *_SILVER)

ORPHAN_RATE_CHECK_SQL = compose("""
WITH o AS (
  SELECT count(*) AS n FROM silver_orders c
  WHERE c.collector_id IS NOT NULL
    AND c.collector_id NOT IN (SELECT collector_id FROM silver_collectors
                               WHERE collector_id IS NOT NULL)),
t AS (SELECT count(*) AS n FROM silver_orders)
SELECT o.n AS orphan_rows, t.n AS total_rows,
       round(100.0 * o.n / t.n, 3)::DOUBLE AS orphan_pct, 1.5::DOUBLE AS max_orphan_pct
FROM o, t
WHERE t.n > 0 AND 100.0 * o.n / t.n > 1.5
""", *_SILVER)

ROW_COUNT_CHECK_SQL = compose("""
SELECT count(*) AS row_count, 8000::BIGINT AS min_rows, 12000::BIGINT AS max_rows
FROM silver_orders HAVING count(*) < 8000 OR count(*) > 12000
""", *_SILVER)

ACCEPTED_VALUES_CHECK_SQL = compose("""
SELECT rating AS value, count(*) AS n_records FROM stg_reviews
WHERE rating IS NOT NULL AND rating NOT IN (1, 2, 3, 4, 5)
GROUP BY rating
""", *_STG)

ACCEPTED_RANGE_CHECK_SQL = compose("""
SELECT user_id, session_id, session_revenue FROM user_sessions
WHERE session_revenue IS NOT NULL AND session_revenue < 0
""", *_STG, ("user_sessions", s.USER_SESSIONS_SQL))

ROWS_CONSERVATION_CHECK_SQL = compose("""
SELECT a.n AS raw_distinct, b.n AS refined_rows
FROM (SELECT count(DISTINCT review_id) AS n FROM reviews_raw) a,
     (SELECT count(*) AS n FROM stg_reviews) b
WHERE a.n <> b.n
""", *_STG)

COUNTS_RECONCILE_SQL = compose("""
WITH c AS (
  SELECT 'collectors' AS entity, (SELECT count(*) FROM bronze_collectors) AS b,
         (SELECT count(*) FROM silver_collectors) AS s
  UNION ALL SELECT 'shops', (SELECT count(*) FROM bronze_shops), (SELECT count(*) FROM silver_shops)
  UNION ALL SELECT 'cards', (SELECT count(*) FROM bronze_cards), (SELECT count(*) FROM silver_cards)
  UNION ALL SELECT 'orders', (SELECT count(*) FROM bronze_orders),
                   (SELECT count(*) FROM silver_orders)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM bronze_order_items),
                   (SELECT count(*) FROM silver_order_items)
  UNION ALL SELECT 'payments', (SELECT count(*) FROM bronze_payments),
                   (SELECT count(*) FROM silver_payments))
SELECT entity, b AS bronze_rows, s AS silver_rows,
       CASE WHEN s = 0 THEN NULL ELSE b::DOUBLE / s END AS ratio,
       CASE WHEN s = 0 THEN 'fail' WHEN s > b THEN 'fail'
            WHEN b::DOUBLE / s >= 1.5 THEN 'warn' ELSE 'pass' END AS status,
       CASE WHEN s = 0 THEN b WHEN s > b THEN s - b
            WHEN b::DOUBLE / s >= 1.5 THEN b - s ELSE 0 END AS failures
FROM c
""", *_SILVER)

PAYMENT_AMOUNT_MISMATCH_SQL = compose("""
SELECT p.payment_id, p.order_id, o.amount, p.paid_amount
FROM silver_payments p JOIN silver_orders o ON p.order_id = o.order_id
WHERE p.paid_amount IS DISTINCT FROM o.amount
""", *_SILVER)

ORPHAN_ROWS_SQL = compose("""
SELECT 'orders.collector_id' AS relationship, order_id AS child_key, collector_id AS fk_value
FROM silver_orders WHERE collector_id IS NOT NULL
  AND collector_id NOT IN (SELECT collector_id FROM silver_collectors WHERE collector_id IS NOT NULL)
UNION ALL
SELECT 'orders.shop_id', order_id, shop_id FROM silver_orders WHERE shop_id IS NOT NULL
  AND shop_id NOT IN (SELECT shop_id FROM silver_shops WHERE shop_id IS NOT NULL)
UNION ALL
SELECT 'order_items.order_id', order_item_id, order_id FROM silver_order_items
WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM silver_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_items.card_id', order_item_id, card_id FROM silver_order_items
WHERE card_id IS NOT NULL
  AND card_id NOT IN (SELECT card_id FROM silver_cards WHERE card_id IS NOT NULL)
UNION ALL
SELECT 'payments.order_id', payment_id, order_id FROM silver_payments
WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM silver_orders WHERE order_id IS NOT NULL)
""", *_SILVER)

DUPLICATE_KEY_REPORT_SQL = """
WITH g AS (
  SELECT order_id, count(*) AS rows, count(DISTINCT _loaded_at) AS loads,
         count(DISTINCT _source_file) AS files
  FROM bronze_orders GROUP BY order_id HAVING count(*) > 1),
v AS (
  SELECT order_id, count(*) AS versions
  FROM (SELECT DISTINCT order_id, collector_id, shop_id, order_ts, amount, status
        FROM bronze_orders)
  GROUP BY order_id)
SELECT g.order_id, g.rows, g.loads, g.files, v.versions
FROM g JOIN v ON g.order_id IS NOT DISTINCT FROM v.order_id
"""

HOT_KEY_REPORT_SQL = """
WITH c AS (
  SELECT 'transactions_raw.user_id' AS source, user_id AS key_value, count(*) AS rows,
         (SELECT count(*) FROM transactions_raw) AS total
  FROM transactions_raw WHERE user_id IS NOT NULL GROUP BY user_id
  UNION ALL
  SELECT 'bronze_orders.shop_id', shop_id, count(*), (SELECT count(*) FROM bronze_orders)
  FROM bronze_orders WHERE shop_id IS NOT NULL GROUP BY shop_id
  UNION ALL
  SELECT 'bronze_order_items.card_id', card_id, count(*),
         (SELECT count(*) FROM bronze_order_items)
  FROM bronze_order_items WHERE card_id IS NOT NULL GROUP BY card_id),
r AS (SELECT *, rank() OVER (PARTITION BY source ORDER BY rows DESC) AS rk FROM c)
SELECT source, key_value, rows, rows::DOUBLE / total AS share FROM r WHERE rk <= 5
"""

ORPHAN_RATE_BY_DELIVERY_SQL = compose("""
SELECT CAST(_loaded_at AS DATE) AS load_date, count(*) AS rows,
       count(*) FILTER (WHERE collector_id IS NOT NULL AND collector_id NOT IN
           (SELECT collector_id FROM silver_collectors WHERE collector_id IS NOT NULL))
         AS orphan_rows,
       100.0 * count(*) FILTER (WHERE collector_id IS NOT NULL AND collector_id NOT IN
           (SELECT collector_id FROM silver_collectors WHERE collector_id IS NOT NULL))
         / count(*) AS orphan_pct
FROM bronze_orders GROUP BY 1
""", *_SILVER)

VOLUME_BASELINE_BOUNDS_SQL = """
WITH d AS (
  SELECT 'collectors' AS feed, CAST(_loaded_at AS DATE) AS d, count(*) AS n
  FROM bronze_collectors GROUP BY 2
  UNION ALL SELECT 'shops', CAST(_loaded_at AS DATE), count(*) FROM bronze_shops GROUP BY 2
  UNION ALL SELECT 'cards', CAST(_loaded_at AS DATE), count(*) FROM bronze_cards GROUP BY 2
  UNION ALL SELECT 'orders', CAST(_loaded_at AS DATE), count(*) FROM bronze_orders GROUP BY 2
  UNION ALL SELECT 'order_items', CAST(_loaded_at AS DATE), count(*)
            FROM bronze_order_items GROUP BY 2
  UNION ALL SELECT 'payments', CAST(_loaded_at AS DATE), count(*)
            FROM bronze_payments GROUP BY 2)
SELECT feed, count(*) AS load_days, avg(n) AS mean_rows,
       floor(0.8 * avg(n))::BIGINT AS min_rows, ceil(1.2 * avg(n))::BIGINT AS max_rows
FROM d GROUP BY feed
"""

LATE_TRANSACTIONS_REPORT_SQL = compose("""
WITH f AS (SELECT transaction_id, min(_ingested_at) AS first_ingested_at
           FROM transactions_raw GROUP BY transaction_id)
SELECT s.transaction_id, s.transacted_at, f.first_ingested_at,
       floor((epoch_us(f.first_ingested_at) - epoch_us(s.transacted_at)) / 86400000000.0)::BIGINT
         AS days_late
FROM stg_transactions s JOIN f ON s.transaction_id IS NOT DISTINCT FROM f.transaction_id
WHERE s.transacted_at IS NOT NULL
  AND epoch_us(f.first_ingested_at) - epoch_us(s.transacted_at) > 86400000000
""", *_STG)

CAST_FAILURE_QUARANTINE_SQL = """
SELECT *, 'order_ts' AS failed_column FROM bronze_orders
WHERE order_ts IS NOT NULL AND NOT coalesce(
  regexp_full_match(order_ts, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?')
  AND TRY_CAST(replace(order_ts, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
"""

SIGNUP_DATE_QUARANTINE_SQL = """
SELECT *, 'signup_date' AS failed_column FROM bronze_collectors
WHERE signup_date IS NOT NULL AND NOT coalesce(
  regexp_full_match(signup_date, '\\d{4}-\\d{2}-\\d{2}')
  AND TRY_CAST(signup_date AS DATE) IS NOT NULL, false)
"""

CARD_ORPHAN_RATE_CHECK_SQL = compose("""
WITH o AS (
  SELECT count(*) AS n FROM silver_order_items c
  WHERE c.card_id IS NOT NULL
    AND c.card_id NOT IN (SELECT card_id FROM silver_cards WHERE card_id IS NOT NULL)),
t AS (SELECT count(*) AS n FROM silver_order_items)
SELECT o.n AS orphan_rows, t.n AS total_rows,
       round(100.0 * o.n / t.n, 3)::DOUBLE AS orphan_pct, 0.15::DOUBLE AS max_orphan_pct
FROM o, t
WHERE t.n > 0 AND 100.0 * o.n / t.n > 0.15
""", *_SILVER)
