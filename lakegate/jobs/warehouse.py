"""Jobs on a whole marketplace warehouse: refreshing, repairing, publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.jobs._io import publish
from lakegate.operators.refine import refine
from lakegate.plans import namespace as ns
from lakegate.plans.layers import Marketplace
from lakegate.plans.refresh import MART_TABLE, refresh
from lakegate.quality.checks import union_all
from lakegate.session import new_work_dir, utc_time
from lakegate.sources import repair
from lakegate.sources.tables import overwrite, read_table, table_path, write_and_read
from lakegate.specs import MARKETPLACE, ORDERS, PAYMENTS

CUT_DEFAULT = dt.datetime(2025, 4, 1)


def _landed_until(spark: SparkSession, root: str, cut: dt.datetime) -> Marketplace:
    return Marketplace(spark, root, overrides={
        e.name: read_table(spark, root, e.bronze_table).where(F.col(e.load_col) <= utc_time(cut)) for e in MARKETPLACE})


def marketplace_incremental_run(spark: SparkSession, root: str, cut: dt.datetime = CUT_DEFAULT,
                                warehouse: str | None = None) -> DataFrame:
    """Fill a warehouse from the loads up to ``cut``, refresh it with the later
    ones, and list the days of the revenue mart that the refresh revised."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    refresh(spark, _landed_until(spark, root, cut), warehouse)
    return refresh(spark, Marketplace(spark, root), warehouse)


def double_load_repair(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the six landed tables without replayed rows to a new place,
    rebuild silver and the revenue mart there, and list every load of a file
    that had been landed before.  The landed tables stay as they are."""
    folder = folder or new_work_dir(spark, "repair")
    found, repaired = [], {}
    for e in MARKETPLACE:
        bronze = read_table(spark, root, e.bronze_table)
        by_load = write_and_read(repair.rows_by_load(bronze, e), table_path(folder, f"rows_by_load_{e.name}"))
        found.append(repair.relandings(by_load, e))
        repaired[e.name] = write_and_read(repair.without_replays(bronze, by_load, e),
                                          table_path(folder, e.bronze_table))
    refined = {e.name: write_and_read(refine(repaired[e.name], e), table_path(folder, e.refined_table))
               for e in MARKETPLACE}
    overwrite(Marketplace(spark, None, refined=refined).daily_revenue(), table_path(folder, MART_TABLE))
    return publish(union_all(found), "relandings", folder)


def namespace_publish(spark: SparkSession, root: str, namespace: str = "marketplace",
                      cut: dt.datetime = CUT_DEFAULT) -> DataFrame:
    """Publish staging views and the revenue mart under a schema, from the loads
    up to ``cut``; then bring the silver tables up to date.  Lists the objects
    with their rows before and after: views follow silver, the mart does not."""
    ns.create_namespace(spark, namespace)
    for e in (ORDERS, PAYMENTS):
        ns.store_table(_landed_until(spark, root, cut).silver(e), namespace, e.refined_table)
    kinds = ns.publish_marketplace(spark, namespace)

    def rows() -> dict[str, int]:
        return {name: spark.table(f"{ns.quoted(namespace)}.{name}").count() for name in kinds}

    published = rows()
    for e in (ORDERS, PAYMENTS):
        ns.store_table(Marketplace(spark, root).silver(e), namespace, e.refined_table)
    now = rows()
    return spark.createDataFrame(
        [(name, kind, ",".join(spark.table(f"{ns.quoted(namespace)}.{name}").columns), published[name], now[name])
         for name, kind in kinds.items()],
        "object_name string, kind string, column_names string, rows_published bigint, rows_now bigint")


# Reference SQL (DuckDB) over the stored feeds.
DOUBLE_LOAD_REPAIR_SQL = " UNION ALL ".join(f"""
SELECT '{e.name}' AS feed, _source_file, _loaded_at, count(*) AS rows,
       count(*) FILTER (WHERE _loaded_at > row_first) AS replayed
FROM (SELECT *, min(_loaded_at) OVER (PARTITION BY _source_file) AS file_first,
             min(_loaded_at) OVER (PARTITION BY _source_file, {', '.join(e.raw_columns)}) AS row_first
      FROM {e.bronze_table})
WHERE _loaded_at > file_first
GROUP BY _source_file, _loaded_at
""" for e in MARKETPLACE)
