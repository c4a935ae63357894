"""Diagnostic reports over landed and refined tables.

Each report answers one operational question (why do keys repeat, which keys
are hot, how many orphans arrive per day, what volume is normal, which rows
arrived late, which rows cannot be typed) with aggregates that scale with the
data: keys are grouped with map-side partial aggregation, and joins happen on
pre-aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.functions.parsing import parse_date, timestamp_text_is_invalid
from lakegate.quality.checks import orphan_rows, union_all


def duplicate_key_report(bronze: DataFrame, key: str, raw_columns: Sequence[str],
                         load_col: str = "_loaded_at", file_col: str = "_source_file") -> DataFrame:
    """Per key value with more than one landed row: rows, distinct loads,
    distinct files and distinct versions (raw-column combinations, nulls
    equal).  All null keys form one group."""
    version = F.struct(*[F.col(c) for c in raw_columns])
    return (bronze.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(load_col).alias("loads"),
        F.countDistinct(file_col).alias("files"),
        F.countDistinct(version).alias("versions"))
        .where(F.col("rows") > 1))


def top_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows per non-null value of ``col`` for the values with fewer than ``k``
    values holding strictly more rows (ties at the boundary all kept).

    The k-th largest count comes from a distributed top-k (each partition
    keeps k rows) and reaches the driver as one number, so no task ever sorts
    all distinct values.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    kth = counts.select("rows").orderBy(F.col("rows").desc()).limit(k) \
        .agg(F.min("rows").alias("m")).collect()[0].m
    if kth is None:
        return counts.limit(0)
    return counts.where(F.col("rows") >= F.lit(kth))


def hot_key_report(sources: Sequence[tuple[str, DataFrame, str]], k: int = 5) -> DataFrame:
    """Most frequent values of foreign keys and their share of all rows of
    their table (nulls included in the denominator)."""
    frames = []
    for name, df, col in sources:
        total = df.count()
        top = top_values(df, col, k)
        frames.append(top.select(F.lit(name).alias("source"),
                                 F.col(col).cast("bigint").alias("key_value"), "rows",
                                 (F.col("rows") / F.lit(float(total))).alias("share")))
    return union_all(frames)


def orphan_rate_by_load_day(child: DataFrame, fk: str, parent: DataFrame, pk: str,
                            load_col: str = "_loaded_at") -> DataFrame:
    """Per load date: landed rows, orphan rows (non-null key with no parent)
    and their percentage.  Rows are first counted per (date, key), so the
    parent lookup sees each key once per day."""
    per_key = child.groupBy(F.to_date(load_col).alias("load_date"), F.col(fk)) \
        .agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct() \
        .withColumn("__known", F.lit(True))
    j = per_key.join(parents, fk, "left")
    orphan = F.col(fk).isNotNull() & F.col("__known").isNull()
    return (j.groupBy("load_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"))
        .select("load_date", "rows", "orphan_rows",
                (F.lit(100.0) * F.col("orphan_rows") / F.col("rows")).alias("orphan_pct")))


def volume_baseline(feeds: Sequence[tuple[str, DataFrame]], load_col: str = "_loaded_at",
                    slack: float = 0.2) -> DataFrame:
    """Per feed: number of load dates, mean rows per load date and the row
    bounds mean * (1 - slack) floored and mean * (1 + slack) ceiled."""
    frames = []
    for name, df in feeds:
        daily = df.groupBy(F.to_date(load_col).alias("d")).agg(F.count(F.lit(1)).alias("n"))
        frames.append(daily.agg(F.count(F.lit(1)).alias("load_days"),
                                F.avg("n").alias("mean_rows"))
                      .select(F.lit(name).alias("feed"), "*"))
    out = union_all(frames)
    return out.select("feed", F.col("load_days").cast("bigint"), "mean_rows",
                      F.floor(F.col("mean_rows") * (1 - slack)).cast("bigint").alias("min_rows"),
                      F.ceil(F.col("mean_rows") * (1 + slack)).cast("bigint").alias("max_rows"))


def late_arrivals(raw: DataFrame, refined: DataFrame, key: str = "transaction_id",
                  ts: str = "transacted_at", ingest_col: str = "_ingested_at",
                  max_hours: int = 24) -> DataFrame:
    """Rows first ingested more than ``max_hours`` after they happened, with
    whole days of delay."""
    first = raw.groupBy(key).agg(F.min(ingest_col).alias("first_ingested_at"))
    j = refined.where(F.col(ts).isNotNull()).select(key, ts).join(
        first, refined[key].eqNullSafe(first[key]))
    delay = F.unix_micros("first_ingested_at") - F.unix_micros(ts)
    return (j.where(delay > F.lit(max_hours * 3600 * 1_000_000))
            .select(refined[key], ts, "first_ingested_at",
                    F.floor(delay / F.lit(86400 * 1_000_000)).cast("bigint").alias("days_late")))


def cast_failures(bronze: DataFrame, column: str, kind: str = "timestamp") -> DataFrame:
    """Landed rows whose ``column`` text is present but cannot be typed, with
    ``failed_column``; rows with null text are not set aside."""
    c = F.col(column)
    bad = timestamp_text_is_invalid(c) if kind == "timestamp" else (c.isNotNull() & parse_date(c).isNull())
    return bronze.where(bad).withColumn("failed_column", F.lit(column))


def orphan_listing(relations: Sequence[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Every child row whose non-null foreign key has no parent, for each
    (name, child, child key, fk, parent, pk) relationship."""
    frames = []
    for name, child, child_key, fk, parent, pk in relations:
        o = orphan_rows(child.select(child_key, fk), fk, parent, pk)
        frames.append(o.select(F.lit(name).alias("relationship"),
                               F.col(child_key).cast("bigint").alias("child_key"),
                               F.col(fk).cast("bigint").alias("fk_value")))
    return union_all(frames)
