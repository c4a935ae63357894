"""Quality checks declared as data.

A check is a mapping, as read from JSON or YAML: ``check`` (its kind),
``table``, ``column`` and what its kind needs.

================  ==========================================================
``unique``        counts the non-null values that occur more than once
``not_null``      counts null rows
``relationships`` counts rows whose value is not in ``parent``.``parent_column``
``orphan_rate``   1 if more than ``max_pct`` percent of the rows are such rows
``accepted_values``  counts distinct values outside ``values``
``accepted_range``   counts rows below ``min`` or above ``max``
``row_count``     1 if the table has fewer than ``min`` or more than ``max`` rows
================  ==========================================================

``warn_above`` (none unless given) and ``fail_above`` (0 unless given, None for
a check that never fails) turn the count into a status.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.quality import checks as c

Check = Mapping[str, object]
Tables = Callable[[str], DataFrame]


def _violations(check: Check, tables: Tables) -> DataFrame:
    """One row with the check's ``failures``."""
    df, col = tables(check["table"]), check.get("column", "")
    low, high = check.get("min"), check.get("max")
    match check["check"]:
        case "unique":
            return c.count_as_failures(c.duplicate_keys(df, col))
        case "not_null":
            return df.agg(F.count_if(F.col(col).isNull()).alias("failures"))
        case "relationships":
            return c.orphan_count(df, col, tables(check["parent"]), check["parent_column"]) \
                .withColumnRenamed("orphan_rows", "failures")
        case "orphan_rate":
            return c.count_as_failures(c.orphan_rate(df, col, tables(check["parent"]), check["parent_column"],
                                                     check["max_pct"]))
        case "accepted_values":
            return c.count_as_failures(c.values_not_accepted(df, col, check["values"]))
        case "accepted_range":
            return c.count_as_failures(c.outside_range(df, col, low, high))
        case "row_count":
            return c.count_as_failures(c.row_count_outside(df, low, high))
    raise ValueError(f"no such kind of check: {check['check']}")


def _error(spark: SparkSession, check: Check, why: Exception) -> DataFrame:
    return spark.createDataFrame(
        [(str(check.get("check")), str(check.get("table")), str(check.get("column", "")), c.ERROR, None, 0.0,
          f"{type(why).__name__}: {why}".splitlines()[0])], c.VERDICT_DDL)


def run_checks(spark: SparkSession, tables: Tables, checks: Iterable[Check]) -> DataFrame:
    """One verdict per check over the tables that ``tables`` gives by name.

    All checks run as one job.  One that cannot run, for want of a table, a
    column or a setting or because of a value, gets the status ``error`` and no
    count; the others still run.
    """
    planned = []
    for check in checks:
        try:
            severity = c.Severity(check.get("warn_above"), check.get("fail_above", 0))
            planned.append((check, c.verdict_row(_violations(check, tables), check["check"], check["table"],
                                                 check.get("column", ""), severity)))
        except (PySparkException, KeyError, ValueError, TypeError, AttributeError) as why:
            planned.append((check, _error(spark, check, why)))
    if not planned:
        return spark.createDataFrame([], c.VERDICT_DDL)
    try:
        rows = c.union_all([verdict for _, verdict in planned]).collect()
    except PySparkException:  # a value stopped one of them: find out which
        rows = []
        for check, verdict in planned:
            try:
                rows += verdict.collect()
            except PySparkException as why:
                rows += _error(spark, check, why).collect()
    return spark.createDataFrame(rows, c.VERDICT_DDL)
