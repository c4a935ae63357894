"""Load history, time travel, restores, exports and incremental refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.jobs._io import publish
from lakegate.operators import incremental as inc
from lakegate.operators import marts as m
from lakegate.operators import refine as refine_sql
from lakegate.operators.refine import refine
from lakegate.operators.replay import backfill_daily, ingestion_days, replay_daily
from lakegate.plans.layers import Shopper
from lakegate.quality import audit
from lakegate.quality import checks as c
from lakegate.quality.drift import orphans_by_day
from lakegate.plans.refresh import silver_table
from lakegate.session import new_work_dir, utc_time
from lakegate.sources import history, versions
from lakegate.sources.jsonl import export_jsonl, read_jsonl
from lakegate.sources.tables import read_table, table_path
from lakegate.specs import COLLECTORS, ORDERS, SHOPPER

AS_OF_DEFAULT = dt.datetime(2025, 3, 1, 0, 0, 0)
CUT_DEFAULT = dt.datetime(2025, 4, 1, 0, 0, 0)
RATED_DAY = "revenue_date"
LOOKBACK_DAYS = 21


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_orders")


def load_history(spark: SparkSession, root: str) -> DataFrame:
    """Loads of the landed orders table: version, time, rows and files."""
    return history.load_history(_orders(spark, root))


def read_as_of(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Landed orders as of a load (default: the last load before March)."""
    t = _orders(spark, root)
    v = history.latest_version_at(t, AS_OF_DEFAULT) if version is None else version
    return history.read_as_of(t, v)


def version_compare(spark: SparkSession, root: str, a: int = 0,
                    b: int | None = None) -> DataFrame:
    """Row counts of landed orders at two versions (default first and last)."""
    t = _orders(spark, root)
    if b is None:
        b = int(history.load_history(t).agg(F.max("version")).collect()[0][0])
    return history.version_compare(t, a, b)


def restore_load(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Landed orders as of a version, written to a new location."""
    src = table_path(root, "bronze_orders")
    t = _orders(spark, root)
    v = history.latest_version_at(t, AS_OF_DEFAULT) if version is None else version
    return history.restore(spark, src, v, f"{new_work_dir(spark, 'restore')}/bronze_orders")


def table_detail(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and rows of the stored landed orders table."""
    return history.table_detail(spark, table_path(root, "bronze_orders"))


def feed_export_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """The landed orders' raw columns written as a JSON Lines delivery folder
    (replacing the previous delivery), read back with the raw schema."""
    folder = f"{new_work_dir(spark, 'export')}/orders"
    raw = _orders(spark, root).select(*ORDERS.raw_columns)
    export_jsonl(raw, folder)
    export_jsonl(raw, folder)
    return read_jsonl(spark, folder, ORDERS.raw_schema())


def incremental_silver_upsert(spark: SparkSession, root: str,
                              cut: dt.datetime = CUT_DEFAULT) -> DataFrame:
    """Refined orders built from loads up to ``cut``, then merged with the
    loads after it, newest load winning."""
    place = new_work_dir(spark, "silver")
    table = silver_table(place, ORDERS)
    loaded = F.col("_loaded_at") <= utc_time(cut)
    for rows in (_orders(spark, root).where(loaded), _orders(spark, root).where(~loaded)):
        table.stage(inc.newest_rows(rows, ORDERS), f"{place}/aside", ORDERS.recency)
        table.place(spark, f"{place}/aside")
    return table.read(spark).drop(*ORDERS.recency)


def _rated_builder(sh: Shopper):
    def build(since):
        fx = sh.fx()
        if since is not None:
            fx = fx.where(F.col("transacted_at") >= F.lit(since))
        return m.daily_revenue_rated(fx, sh.scores())
    return build


def _visible(spark: SparkSession, root: str, until: dt.datetime | None) -> Shopper:
    raw = {}
    for e in SHOPPER:
        t = read_table(spark, root, e.bronze_table)
        raw[e.name] = t if until is None else t.where(F.col(e.load_col) < utc_time(until))
    return Shopper(spark, root, overrides=raw)


def daily_revenue_incremental(spark: SparkSession, root: str,
                              cut: dt.datetime = CUT_DEFAULT, lookback: int = 0) -> DataFrame:
    """Rated daily revenue stored from rows ingested up to ``cut``, then
    refreshed incrementally over all rows, from ``lookback`` days before the
    last stored day."""
    table_dir = f"{new_work_dir(spark, 'rated')}/fct_daily_revenue"
    first = _visible(spark, root, cut + dt.timedelta(microseconds=1))
    versions.write_next(_rated_builder(first)(None), table_dir)
    stored = versions.read_current(spark, table_dir)
    refreshed = inc.recompute_from(stored, _rated_builder(_visible(spark, root, None)),
                                   RATED_DAY, "transacted_at", lookback)
    versions.write_next(refreshed, table_dir)
    return versions.read_current(spark, table_dir)


def daily_revenue_lookback(spark: SparkSession, root: str, cut: dt.datetime = CUT_DEFAULT,
                           lookback: int = LOOKBACK_DAYS) -> DataFrame:
    """The incremental refresh with a lookback, so that transactions that arrive
    late still reach days already closed."""
    return daily_revenue_incremental(spark, root, cut, lookback)


def daily_revenue_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The rated revenue mart as the incremental run, replayed once per
    ingestion day in order, would have left it (one distributed pass)."""
    out = backfill_daily(read_table(spark, root, "transactions_raw"),
                         read_table(spark, root, "reviews_raw"),
                         read_table(spark, root, "users_raw"),
                         read_table(spark, root, "fx_rates"))
    return publish(out, "fct_daily_revenue_backfill")


def replay_backfill(spark: SparkSession, root: str,
                    run_days: list[dt.date] | None = None) -> DataFrame:
    """The same backfill replayed literally, one merge per ingestion day
    (exact but one Spark job per day; meant for short histories and checks)."""
    if run_days is None:
        run_days = sorted(r.run_day for r in ingestion_days(
            [(read_table(spark, root, e.bronze_table), e.load_col) for e in SHOPPER]).collect())
    table_dir = f"{new_work_dir(spark, 'replay')}/fct_daily_revenue"

    def build(until, since):
        return _rated_builder(_visible(spark, root, until))(since)

    def store(df):
        versions.write_next(df, table_dir)
        return versions.read_current(spark, table_dir)

    ends = [dt.datetime.combine(d + dt.timedelta(days=1), dt.time()) for d in run_days]
    return replay_daily(build, ends, store)


def qc_drift(spark: SparkSession, root: str) -> DataFrame:
    """Orders-to-collectors orphan count per daily run, from the audit log.

    The log rows of every daily run (relationships and orphan-rate checks on
    refined orders' collector ids) are derived in one pass over the landed
    history, appended to the log, and the drift is read back from the log.
    """
    daily = orphans_by_day(read_table(spark, root, "bronze_orders"), ORDERS, "collector_id",
                           read_table(spark, root, "bronze_collectors"), COLLECTORS)
    rel_status = c.Severity(0, 150).column(F.col("orphans"))
    pct = F.lit(100.0) * F.col("orphans") / F.col("total_rows")
    rate_fail = ((F.col("total_rows") > 0) & (pct > F.lit(1.5))).cast("bigint")
    clock = F.col("run_date").cast("timestamp")
    base = [clock.alias("logged_at"), F.col("run_date"),
            F.format_string("daily-%s", F.col("run_date")).alias("invocation_id"),
            F.lit("gate").alias("source")]
    rel = daily.select(*base, F.lit("relationships").alias("check_name"),
                       F.lit("silver_orders").alias("table_name"),
                       F.lit("collector_id").alias("column_name"), rel_status.alias("status"),
                       F.col("orphans").alias("failures"), F.lit(0.0).alias("execution_time_s"),
                       F.format_string("%d orphan rows", F.col("orphans")).alias("message"))
    rate = daily.select(*base, F.lit("orphan_rate").alias("check_name"),
                        F.lit("silver_orders").alias("table_name"),
                        F.lit("collector_id").alias("column_name"),
                        F.when(rate_fail > 0, F.lit(c.FAIL)).otherwise(F.lit(c.PASS)).alias("status"),
                        rate_fail.alias("failures"), F.lit(0.0).alias("execution_time_s"),
                        F.format_string("orphan rate %.3f%%", pct).alias("message"))
    log_path = f"{new_work_dir(spark, 'qc')}/qc_log"
    audit.append_log(rel.unionByName(rate), log_path)
    return audit.drift(audit.read_log(spark, log_path), "silver_orders", "collector_id")




# Reference SQL (DuckDB) over the stored feeds.
LOAD_HISTORY_SQL = """
SELECT (row_number() OVER (ORDER BY _loaded_at) - 1)::BIGINT AS version,
       _loaded_at AS loaded_at, count(*) AS rows, count(DISTINCT _source_file) AS files
FROM bronze_orders GROUP BY _loaded_at
"""

READ_AS_OF_SQL = """
SELECT * FROM bronze_orders
WHERE _loaded_at <= (SELECT max(_loaded_at) FROM bronze_orders
                     WHERE _loaded_at <= TIMESTAMP '2025-03-01 00:00:00')
"""

RESTORE_LOAD_SQL = READ_AS_OF_SQL

VERSION_COMPARE_SQL = """
SELECT 0::BIGINT AS version_a,
       count(*) FILTER (WHERE _loaded_at <= (SELECT min(_loaded_at) FROM bronze_orders)) AS rows_a,
       (SELECT count(DISTINCT _loaded_at) - 1 FROM bronze_orders)::BIGINT AS version_b,
       count(*) AS rows_b,
       count(*) - count(*) FILTER (WHERE _loaded_at <= (SELECT min(_loaded_at) FROM bronze_orders))
         AS difference
FROM bronze_orders
"""

FEED_EXPORT_JSONL_SQL = """
SELECT order_id, collector_id, shop_id, order_ts, amount, status FROM bronze_orders
"""

INCREMENTAL_SILVER_UPSERT_SQL = refine_sql.SILVER_ORDERS_SQL

# Rebuilds the refined orders and collectors as of every run day (brute force).
QC_DRIFT_SQL = """
WITH days AS (SELECT DISTINCT CAST(_loaded_at AS DATE) AS run_date FROM bronze_orders),
o AS (
  SELECT d.run_date, b.order_id, b.collector_id,
         row_number() OVER (PARTITION BY d.run_date, b.order_id ORDER BY
           b._loaded_at DESC, b._source_file DESC, b.collector_id DESC NULLS LAST,
           b.shop_id DESC NULLS LAST, b.order_ts DESC NULLS LAST, b.amount DESC NULLS LAST,
           b.status DESC NULLS LAST) AS rn
  FROM days d JOIN bronze_orders b ON b._loaded_at < d.run_date + INTERVAL 1 DAY),
c AS (
  SELECT DISTINCT d.run_date, b.collector_id
  FROM days d JOIN bronze_collectors b ON b._loaded_at < d.run_date + INTERVAL 1 DAY
  WHERE b.collector_id IS NOT NULL)
SELECT o.run_date,
       count(*) FILTER (WHERE o.collector_id IS NOT NULL AND c.collector_id IS NULL) AS orphans
FROM o LEFT JOIN c ON o.run_date = c.run_date AND o.collector_id = c.collector_id
WHERE o.rn = 1
GROUP BY o.run_date
ORDER BY o.run_date
"""
