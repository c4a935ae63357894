"""Keeping a marketplace warehouse up to date from new loads only.

A refresh finds the loads that no earlier refresh has taken and merges their rows
into the stored silver tables, of which it rewrites only the partitions that they
touch.  The revenue mart follows from the orders and payments that changed.  A
load is a file and its load time, so one that lands late with an old time is
taken too.

Everything is first written aside.  Then the run is recorded, and from there on
it is only put in place, which the next refresh makes up for if it was cut short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators import revenue_changes as rc
from lakegate.operators.incremental import newest_rows
from lakegate.plans.layers import Marketplace
from lakegate.quality.checks import union_all
from lakegate.sources import versions
from lakegate.sources.keyed import KeyedTable
from lakegate.sources.tables import write_and_read
from lakegate.specs import MARKETPLACE, ORDERS, PAYMENTS, Entity

MART_TABLE = "fct_daily_revenue"


def silver_table(warehouse: str, entity: Entity) -> KeyedTable:
    """The stored silver table of a feed, each row with the load it came in."""
    return KeyedTable(f"{warehouse}/{entity.refined_table}", f"{entity.typed_schema_ddl()}, {entity.load_col} timestamp, "
                      f"{entity.file_col} string", entity.key)


def stored_tables(warehouse: str) -> dict[str, KeyedTable]:
    return {e.name: silver_table(warehouse, e) for e in MARKETPLACE} | {
        "paid_orders": KeyedTable(f"{warehouse}/paid_orders", rc.PAID_ORDERS, "order_id"),
        "day_collectors": KeyedTable(f"{warehouse}/day_collectors", rc.DAY_COLLECTORS, "order_date", 0, ("collector_id",))}


def revised_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days whose mart row was added, removed or changed, with the revenue
    before and after.  The row without a date is a day of its own."""
    values = [c for c in after.columns if c != "order_date"]
    old = before.select(F.col("order_date").alias("__day"), F.struct(*values).alias("__old"))
    new = after.select("order_date", F.struct(*values).alias("__new"))
    both = new.join(old, new["order_date"].eqNullSafe(old["__day"]), "full_outer")
    change = (F.when(F.col("__old").isNull(), "added").when(F.col("__new").isNull(), "removed")
              .otherwise("changed"))
    return both.where(~F.col("__new").eqNullSafe(F.col("__old"))).select(
        F.coalesce("order_date", "__day").alias("order_date"), change.alias("change"),
        F.col("__old.revenue").alias("revenue_before"), F.col("__new.revenue").alias("revenue_after"))


def loads_of(bronze: DataFrame, entity: Entity) -> DataFrame:
    """The loads of a landed table: ``feed``, ``file`` and load time ``micros``."""
    return bronze.select(F.lit(entity.name).alias("feed"), F.col(entity.file_col).alias("file"),
                         F.unix_micros(entity.load_col).alias("micros")).distinct()


def of_loads(rows: DataFrame, loads: DataFrame, entity: Entity) -> DataFrame:
    """Those of ``rows`` that came in one of ``loads``."""
    return rows.join(loads.where(F.col("feed") == entity.name), F.col(entity.file_col).eqNullSafe(F.col("file"))
                     & F.unix_micros(entity.load_col).eqNullSafe(F.col("micros")), "left_semi")


def changed_revenue(spark: SparkSession, warehouse: str, aside: str, changes: dict[str, DataFrame],
                    daily: DataFrame | None) -> DataFrame:
    """Stage what changed orders and payments do to the counts behind the mart;
    returns the figures of all days, given those before (None: nothing is stored)."""
    tables = stored_tables(warehouse)
    paid_orders, day_collectors = tables["paid_orders"], tables["day_collectors"]

    def stored(entity: Entity, keys: DataFrame) -> DataFrame:
        table = tables[entity.name]
        return table.matches(table.touched(keys), keys, "left_semi").drop("key_range")

    paid = rc.payments_by_order(rc.Changed(stored(PAYMENTS, changes[PAYMENTS.name]), changes[PAYMENTS.name]))
    ids = changes[ORDERS.name].select("order_id")
    if daily is not None:  # several reads follow, to look up what is stored
        paid = write_and_read(paid, f"{aside}/changed_payments")
        ids = write_and_read(ids.union(paid.select("order_id")).where("order_id is not null").distinct(), f"{aside}/changed_ids")
    paid_before = paid_orders.touched(ids).drop("key_range")
    paid_orders.stage_whole(rc.added(paid_before, paid, ["order_id"]), f"{aside}/paid_orders")
    before = stored(ORDERS, ids)
    orders = tables[ORDERS.name].matches(before, changes[ORDERS.name], "left_anti").unionByName(changes[ORDERS.name])
    moved = write_and_read(rc.moved_orders(rc.Changed(before, orders), rc.Changed(
        paid_before, paid_orders.staged(spark, f"{aside}/paid_orders"))), f"{aside}/moved_orders")
    seen = day_collectors.touched(moved).drop("key_range")
    day_collectors.stage_whole(rc.added(seen, rc.collectors_by_day(moved), ["order_date", "collector_id"]),
                               f"{aside}/day_collectors")
    return rc.updated_days(spark.createDataFrame([], rc.DAILY) if daily is None else daily, moved,
                           rc.Changed(seen, day_collectors.staged(spark, f"{aside}/day_collectors")))


def put_in_place(spark: SparkSession, warehouse: str) -> int:
    """Finish the last recorded run if it has not been; returns its number."""
    run = versions.committed(spark, f"{warehouse}/runs") or 0
    if run != (versions.committed(spark, f"{warehouse}/placed") or 0):
        for name, table in stored_tables(warehouse).items():
            table.place(spark, f"{warehouse}/aside/{run % 2}/{name}")
        versions.commit(spark, f"{warehouse}/{MART_TABLE}", run)
        versions.commit(spark, f"{warehouse}/placed", run)
    return run


def refresh(spark: SparkSession, landed: Marketplace, warehouse: str) -> DataFrame:
    """Bring the silver tables and the mart in ``warehouse`` up to date with the
    landed tables; returns the days that this revised.

    An empty warehouse is filled.  Without new loads nothing is written and no
    day returned.  One refresh at a time.
    """
    def of_run(name: str, number: int) -> DataFrame:
        return spark.read.parquet(versions.version_path(f"{warehouse}/{name}", number))

    last = put_in_place(spark, warehouse)
    run = last + 1
    aside, mart_dir = f"{warehouse}/aside/{run % 2}", f"{warehouse}/{MART_TABLE}"
    before = versions.read_current(spark, mart_dir)
    taken = of_run("taken_loads", last) if last else None
    loads = union_all([loads_of(landed.bronze(e), e) for e in MARKETPLACE])
    new_loads = write_and_read(loads if taken is None else loads.subtract(taken), f"{aside}/new_loads")
    since = {r.feed: r.micros for r in new_loads.groupBy("feed").agg(F.min("micros").alias("micros")).collect()}
    if before is not None and not since:
        return revised_days(before, before)

    changes = {}
    for e in MARKETPLACE:
        rows, table, place = landed.bronze(e), silver_table(warehouse, e), f"{aside}/{e.name}"
        if taken is None:
            table.stage(newest_rows(rows, e), place)
            changes[e.name] = table.staged(spark, place)
        else:  # files of earlier loads are passed over by their statistics
            first = since.get(e.name)
            rows = rows.where(F.lit(e.name in since) if first is None else F.col(e.load_col) >= F.timestamp_micros(F.lit(first)))
            newest = write_and_read(newest_rows(of_loads(rows, new_loads, e), e), f"{aside}/newest_{e.name}")
            table.stage(newest, place, e.recency)
            changes[e.name] = of_loads(table.staged(spark, place), new_loads, e)  # an older row may have stayed
    daily = changed_revenue(spark, warehouse, aside, changes, of_run("daily_figures", last) if last else None)
    versions.write_version(daily, f"{warehouse}/daily_figures", run, commit_now=False)
    versions.write_version(rc.as_mart(of_run("daily_figures", run)), mart_dir, run, commit_now=False)
    versions.write_version(new_loads if taken is None else taken.union(new_loads), f"{warehouse}/taken_loads", run, commit_now=False)
    versions.commit(spark, f"{warehouse}/runs", run)
    put_in_place(spark, warehouse)
    after = versions.read_current(spark, mart_dir)
    return revised_days(after.limit(0) if before is None else before, after)
