"""Cross-layer reconciliation of row counts.

Per-table checks cannot see a double load that deduplication hides; comparing
bronze and silver row counts per entity can.  Rules, first match wins:

* silver is empty                     -> fail, failures = bronze rows
* silver has more rows than bronze    -> fail, failures = silver - bronze
* bronze / silver >= ratio (1.5)      -> warn, failures = bronze - silver
* otherwise                           -> pass, failures = 0

Every entity is reported; the caller decides to stop afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.quality.checks import FAIL, PASS, WARN, union_all

RECONCILE_CHECK = "bronze_silver_count_reconcile"


def counts_reconcile(pairs: Iterable[tuple[str, DataFrame, DataFrame]],
                     ratio: float = 1.5) -> DataFrame:
    """One row per (entity, bronze, silver), also when both tables are empty:
    counts, ratio, status, failures and a message."""
    rows = []
    for entity, bronze, silver in pairs:
        rows.append(bronze.sparkSession.range(1).select(
            F.lit(entity).alias("entity"), F.lit(0).alias("__b"), F.lit(0).alias("__s")))
        rows.append(bronze.select(F.lit(entity).alias("entity"), F.lit(1).alias("__b"),
                                  F.lit(0).alias("__s")))
        rows.append(silver.select(F.lit(entity).alias("entity"), F.lit(0).alias("__b"),
                                  F.lit(1).alias("__s")))
    counts = union_all(rows).groupBy("entity").agg(
        F.sum("__b").cast("bigint").alias("bronze_rows"),
        F.sum("__s").cast("bigint").alias("silver_rows"))
    b, s = F.col("bronze_rows"), F.col("silver_rows")
    r = F.try_divide(b.cast("double"), s.cast("double"))
    status = (F.when(s == 0, F.lit(FAIL)).when(s > b, F.lit(FAIL))
              .when(r >= ratio, F.lit(WARN)).otherwise(F.lit(PASS)))
    failures = (F.when(s == 0, b).when(s > b, s - b).when(r >= ratio, b - s)
                .otherwise(F.lit(0)))
    advice = (F.when(s == 0, F.lit("nothing was refined; check the delivery and rerun the refinement"))
              .when(s > b, F.lit("refined rows without a landed row; rebuild silver from bronze"))
              .when(r >= ratio, F.lit("many landed rows per refined row; look for a delivery landed twice"))
              .otherwise(F.lit("counts agree")))
    message = F.format_string("%s: %d landed, %d refined; %s", "entity", b, s, advice)
    return counts.select("entity", "bronze_rows", "silver_rows", r.alias("ratio"),
                         status.alias("status"), failures.cast("bigint").alias("failures"),
                         message.alias("message"))


def as_verdicts(reconciled: DataFrame) -> DataFrame:
    """Reconcile rows in the common verdict shape."""
    return reconciled.select(
        F.lit(RECONCILE_CHECK).alias("check_name"), F.col("entity").alias("table_name"),
        F.lit("").alias("column_name"), "status", "failures",
        F.lit(0.0).alias("execution_time_s"), "message")
