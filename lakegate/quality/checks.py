"""Data-quality checks.

A check is a query whose rows are violations; its verdict counts them and
compares the count with warn and fail thresholds.  Every check here is a
distributed aggregate or anti-join; only one-row verdicts ever reach the
driver.

Referential checks pre-aggregate the child by foreign-key value before the
anti-join, so a hot key (one shop with a tenth of all orders) is a single row
at the join instead of a skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS, WARN, FAIL, ERROR, SKIPPED = "pass", "warn", "fail", "error", "skipped"

VERDICT_DDL = ("check_name string, table_name string, column_name string, status string, "
               "failures bigint, execution_time_s double, message string")


@dataclass(frozen=True)
class Severity:
    """Status from a failure count: fail above ``fail_above``, else warn above
    ``warn_above``, else pass.  Thresholds are strict."""

    warn_above: int | None = None
    fail_above: int | None = 0

    def column(self, failures: Column) -> Column:
        out = F.lit(PASS)
        if self.warn_above is not None:
            out = F.when(failures > self.warn_above, F.lit(WARN)).otherwise(out)
        if self.fail_above is not None:
            out = F.when(failures > self.fail_above, F.lit(FAIL)).otherwise(out)
        return out

    def status(self, failures: int) -> str:
        if self.fail_above is not None and failures > self.fail_above:
            return FAIL
        if self.warn_above is not None and failures > self.warn_above:
            return WARN
        return PASS


ERROR_SEVERITY = Severity(None, 0)
WARN_SEVERITY = Severity(0, None)


# --- violation queries -----------------------------------------------------

def key_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per key value (null keys included as one group)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))


def duplicate_keys(df: DataFrame, col: str) -> DataFrame:
    """Every non-null value of ``col`` seen more than once, with its row count."""
    return (key_counts(df, col)
            .where(F.col(col).isNotNull() & (F.col("n_records") > 1)))


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null ``fk`` equals no parent ``pk``.

    The orphan values are found on the pre-aggregated key counts (a hot key
    is one row there); only the child rows holding orphan values are then
    picked out.  The orphan values are a stage of their own, so adaptive
    execution knows their size before that join: few are broadcast, and no
    task sorts all rows of a hot key; many are joined by key, split if skewed.
    """
    orphan_values = orphan_key_counts(child, fk, parent, pk).select(fk).hint("rebalance")
    return child.join(orphan_values, fk, "left_semi")


def orphan_key_counts(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Per orphan foreign-key value, the number of child rows holding it."""
    counts = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
    return counts.join(parents, fk, "left_anti")


def orphan_count(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row: ``orphan_rows``, the number of child rows that are orphans."""
    return orphan_key_counts(child, fk, parent, pk).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def orphan_totals(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row: ``orphan_rows`` and ``total_rows`` (null keys counted in the
    total only).  The orphan side is the same anti-join of pre-aggregated
    key counts as the relationship check, so a gate running both shares its
    shuffles; the two sums come from one aggregate over a union."""
    orphans = orphan_key_counts(child, fk, parent, pk).select(
        F.col("n").alias("__o"), F.lit(0).cast("bigint").alias("__t"))
    rows = child.select(F.lit(0).cast("bigint").alias("__o"), F.lit(1).cast("bigint").alias("__t"))
    return orphans.unionByName(rows).agg(
        F.coalesce(F.sum("__o"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.sum("__t"), F.lit(0)).cast("bigint").alias("total_rows"))


def orphan_rate(child: DataFrame, fk: str, parent: DataFrame, pk: str,
                max_orphan_pct: float = 1.5) -> DataFrame:
    """One row when the orphan share of all child rows (null keys in the
    denominator only) is strictly above ``max_orphan_pct``; none otherwise.
    An empty child passes."""
    pct = F.lit(100.0) * F.col("orphan_rows") / F.col("total_rows")
    return (orphan_totals(child, fk, parent, pk)
            .where((F.col("total_rows") > 0) & (pct > F.lit(max_orphan_pct)))
            .select("orphan_rows", "total_rows",
                    F.round(pct, 3).alias("orphan_pct"),
                    F.lit(float(max_orphan_pct)).alias("max_orphan_pct")))


def row_count_outside(df: DataFrame, min_rows: int | None, max_rows: int | None) -> DataFrame:
    """One row (row_count, min_rows, max_rows) when the row count is outside
    the inclusive bounds; none otherwise."""
    n = F.col("row_count")
    cond = F.lit(False)
    if min_rows is not None:
        cond = cond | (n < min_rows)
    if max_rows is not None:
        cond = cond | (n > max_rows)
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .where(cond)
            .select("row_count",
                    F.lit(min_rows).cast("bigint").alias("min_rows"),
                    F.lit(max_rows).cast("bigint").alias("max_rows")))


def values_not_accepted(df: DataFrame, col: str, accepted: Sequence) -> DataFrame:
    """Each distinct non-null value outside ``accepted``, with its row count."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(accepted)))
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def outside_range(df: DataFrame, col: str, min_value=None, max_value=None) -> DataFrame:
    """Rows whose non-null ``col`` is below ``min_value`` or above
    ``max_value`` (bounds inclusive, each optional)."""
    c = F.col(col)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (c < min_value)
    if max_value is not None:
        cond = cond | (c > max_value)
    return df.where(c.isNotNull() & cond)


def sums_differ(a: DataFrame, a_col: str, b: DataFrame, b_col: str, tolerance: float = 0.01,
                a_name: str = "raw_total", b_name: str = "gold_total") -> DataFrame:
    """One row with both totals when both are non-null and differ by more
    than ``tolerance``; none otherwise (a null total passes).  Both sums come
    from one aggregate over the union of the two inputs."""
    both = (a.select(F.col(a_col).cast("double").alias("__a"), F.lit(None).cast("double").alias("__b"))
            .unionByName(b.select(F.lit(None).cast("double").alias("__a"),
                                  F.col(b_col).cast("double").alias("__b"))))
    totals = both.agg(F.sum("__a").alias(a_name), F.sum("__b").alias(b_name))
    return totals.where(F.col(a_name).isNotNull() & F.col(b_name).isNotNull()
                        & (F.abs(F.col(a_name) - F.col(b_name)) > tolerance))


def distinct_keys_differ(raw: DataFrame, key: str, refined: DataFrame) -> DataFrame:
    """One row (raw_distinct, refined_rows) when the number of distinct
    non-null raw keys differs from the refined row count."""
    both = (raw.select(F.col(key).alias("__k"), F.lit(False).alias("__refined"))
            .unionByName(refined.select(F.lit(None).cast(raw.schema[key].dataType).alias("__k"),
                                        F.lit(True).alias("__refined"))))
    totals = both.agg(F.countDistinct("__k").alias("raw_distinct"),
                      F.count_if("__refined").alias("refined_rows"))
    return totals.where(F.col("raw_distinct") != F.col("refined_rows"))


def differing_amounts(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments whose paid amount differs from their order's amount (a null on
    exactly one side differs); payments without an order are not reported."""
    o = orders.where(F.col("order_id").isNotNull()).select("order_id", "amount")
    return (payments.join(o, "order_id")
            .where(~F.col("paid_amount").eqNullSafe(F.col("amount")))
            .select("payment_id", "order_id", "amount", "paid_amount"))


# --- verdicts ---------------------------------------------------------------

def verdict_row(failures: DataFrame, check_name: str | Column, table_name: str, column_name: str,
                severity: Severity = ERROR_SEVERITY, message: Column | None = None) -> DataFrame:
    """Turn each row of a (small) DataFrame with a ``failures`` column into a verdict row."""
    f = F.col("failures").cast("bigint")
    msg = message if message is not None else F.format_string(
        "%s on %s.%s: %d failing", F.lit(check_name), F.lit(table_name), F.lit(column_name), f)
    return failures.select(
        F.lit(check_name).alias("check_name"), F.lit(table_name).alias("table_name"),
        F.lit(column_name).alias("column_name"), severity.column(f).alias("status"),
        f.alias("failures"), F.lit(0.0).alias("execution_time_s"), msg.alias("message"))


def count_as_failures(violations: DataFrame) -> DataFrame:
    """One row: failures = number of violation rows."""
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def key_verdicts(df: DataFrame, table_name: str, key: str,
                 severity: Severity = ERROR_SEVERITY) -> DataFrame:
    """``unique`` and ``not_null`` verdicts on a key from one aggregation."""
    counts = key_counts(df, key)
    stats = counts.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("n_records") > 1)).alias("dups"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n_records"))), F.lit(0)).alias("nulls"))
    # Both verdicts come from the one row of totals: a union would count the keys once for each.
    both = stats.select(F.inline(F.array(
        F.struct(F.lit("unique").alias("check"), F.col("dups").alias("failures")),
        F.struct(F.lit("not_null").alias("check"), F.col("nulls").alias("failures")))))
    return verdict_row(both, F.col("check"), table_name, key, severity)


def not_null_verdict(df: DataFrame, table_name: str, col: str,
                     severity: Severity = ERROR_SEVERITY) -> DataFrame:
    failures = df.agg(F.count_if(F.col(col).isNull()).alias("failures"))
    return verdict_row(failures, "not_null", table_name, col, severity)


def relationship_verdict(child: DataFrame, table_name: str, fk: str, parent: DataFrame, pk: str,
                         severity: Severity = ERROR_SEVERITY) -> DataFrame:
    failures = orphan_count(child, fk, parent, pk).select(F.col("orphan_rows").alias("failures"))
    return verdict_row(failures, "relationships", table_name, fk, severity)


def orphan_rate_verdict(child: DataFrame, table_name: str, fk: str, parent: DataFrame, pk: str,
                        max_orphan_pct: float) -> DataFrame:
    v = orphan_rate(child, fk, parent, pk, max_orphan_pct)
    return verdict_row(count_as_failures(v), "orphan_rate", table_name, fk)


def row_count_verdict(df: DataFrame, table_name: str, min_rows: int | None,
                      max_rows: int | None) -> DataFrame:
    v = row_count_outside(df, min_rows, max_rows)
    return verdict_row(count_as_failures(v), "row_count", table_name, "")


def accepted_values_verdict(df: DataFrame, table_name: str, col: str, accepted) -> DataFrame:
    v = values_not_accepted(df, col, accepted)
    return verdict_row(count_as_failures(v), "accepted_values", table_name, col)


def accepted_range_verdict(df: DataFrame, table_name: str, col: str, min_value=None,
                           max_value=None) -> DataFrame:
    v = outside_range(df, col, min_value, max_value)
    return verdict_row(count_as_failures(v), "accepted_range", table_name, col)


def custom_verdict(violations: DataFrame, check_name: str, table_name: str = "",
                   column_name: str = "") -> DataFrame:
    """Verdict of any query that must return no rows."""
    return verdict_row(count_as_failures(violations), check_name, table_name, column_name)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by name, combined as a balanced tree: every step is analysed
    eagerly, so a left-deep chain would re-analyse a growing plan each time."""
    frames = list(frames)
    if len(frames) == 1:
        return frames[0]
    mid = len(frames) // 2
    return union_all(frames[:mid]).unionByName(union_all(frames[mid:]))
