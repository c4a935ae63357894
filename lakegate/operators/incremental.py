"""Incremental refresh of refined tables and marts.

Merges recompute only what new data can change and upsert it by key, instead
of rebuilding from all history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.operators.dedupe import latest_per_key
from lakegate.operators.refine import refine
from lakegate.sources.versions import upsert
from lakegate.specs import Entity


def merge_new_loads(existing: DataFrame, new_bronze: DataFrame, entity: Entity) -> DataFrame:
    """Merge newly landed rows into a refined table: for each key among the
    new rows, the newest new row (same tie rule and typing as refinement)
    replaces the stored row or is inserted.  Re-running with the same new
    rows changes nothing."""
    return upsert(existing, refine(new_bronze, entity), entity.key)


def newest_rows(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Newest row per key, typed as in refinement, with the load that it came in."""
    newest = latest_per_key(bronze, entity.key, entity.recency, entity.raw_columns, keep_recency=True)
    return newest.select(*entity.typed_columns(), *entity.recency)


def last_stored_day(table: DataFrame, day_col: str, lookback: int = 0):
    """Greatest stored day less ``lookback`` days (a scalar), or None for an
    empty table."""
    last = F.max(day_col)
    if lookback:
        last = last - F.make_dt_interval(F.lit(lookback))
    return table.agg(last.alias("m")).collect()[0].m


def recompute_from(table: DataFrame | None, build, day_col: str, ts_filter_col: str,
                   lookback: int = 0):
    """Incremental refresh of a per-day table.

    ``build(since)`` returns the per-day rows computed from inputs whose
    ``ts_filter_col`` is at or after ``since`` (all inputs when ``since`` is
    None).  Days at or after the last stored day are replaced or added; earlier
    days and the null-day row keep their stored values.  With a ``lookback`` the
    recomputed days begin that many days earlier, for rows that arrive late.  An empty or missing
    table is built in full.
    """
    if table is None:
        return build(None)
    m = last_stored_day(table, day_col, lookback)
    if m is None:
        return build(None)
    fresh = build(m)
    keys = fresh.select(F.col(day_col).alias("__d")).distinct()
    kept = table.join(keys, table[day_col].eqNullSafe(keys["__d"]), "left_anti")
    return kept.unionByName(fresh.select(*table.columns))
