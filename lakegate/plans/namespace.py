"""Publishing the marketplace under a schema of the session's catalog.

Analysts read by name: staging views that follow the stored silver tables, and
the revenue mart, which stays as published until it is published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.operators.marts import daily_revenue
from lakegate.session import new_work_dir

VIEWS = {
    "stg_orders": "SELECT order_id, collector_id, order_ts, to_date(order_ts) AS order_date, amount, status "
                  "FROM {schema}.silver_orders",
    "stg_payments": "SELECT payment_id, order_id, method, paid_amount FROM {schema}.silver_payments",
}
MART_TABLE = "fct_daily_revenue"


def quoted(namespace: str) -> str:
    return "`" + namespace.replace("`", "``") + "`"


def create_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the schema if it is missing, in the cluster's shared folder."""
    folder = new_work_dir(spark, "schema").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(namespace)} LOCATION '{folder}'")


def store_table(df: DataFrame, namespace: str, name: str) -> None:
    """Store ``df`` as a table of the schema, in place of one of that name.
    Each version has a folder of its own, so a table can replace what it reads."""
    folder = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").option("path", folder).saveAsTable(f"{quoted(namespace)}.{name}")


def publish_marketplace(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Publish the views and the mart over the schema's silver tables; returns
    the kind of each object."""
    schema = quoted(namespace)
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {query.format(schema=schema)}")
    mart = daily_revenue(spark.table(f"{schema}.silver_orders"), spark.table(f"{schema}.silver_payments"))
    store_table(mart, namespace, MART_TABLE)
    return dict.fromkeys(VIEWS, "view") | {MART_TABLE: "table"}
