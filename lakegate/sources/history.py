"""Load history, time travel and maintenance of landed tables.

Landed tables are plain Parquet without a transaction log, so a table's
versions are its loads: every distinct ``_loaded_at`` is one load, numbered
from 0 in load-time order.  Reading "as of" a version is a filter on the load
time, which Spark pushes into the Parquet scan (row groups of later loads are
skipped from their statistics).  Restores and compactions always write to a
new location and never modify the table they read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.session import utc_time
from lakegate.sources.tables import read_path

ADVISORY_FILE_BYTES = 128 * 1024 * 1024


def load_history(table: DataFrame, load_col: str = "_loaded_at",
                 file_col: str = "_source_file") -> DataFrame:
    """One row per load: version (from 0, by load time), load time, rows and
    distinct files.  The numbering window runs over one row per load only."""
    loads = table.groupBy(F.col(load_col).alias("loaded_at")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(file_col).alias("files"))
    version = (F.row_number().over(Window.orderBy("loaded_at")) - 1).cast("bigint")
    return loads.select(version.alias("version"), "loaded_at", "rows", "files")


def version_time(table: DataFrame, version: int, load_col: str = "_loaded_at") -> dt.datetime:
    """Load time of ``version``; an error when there is no such version."""
    if version < 0:
        raise ValueError(f"version {version} does not exist")
    hist = load_history(table, load_col).where(F.col("version") == version).select("loaded_at")
    found = hist.collect()
    if not found:
        raise ValueError(f"version {version} does not exist")
    return found[0].loaded_at


def latest_version_at(table: DataFrame, at: dt.datetime, load_col: str = "_loaded_at") -> int:
    """The last version loaded at or before ``at``."""
    hist = load_history(table, load_col)
    row = hist.where(F.col("loaded_at") <= utc_time(at)) \
        .agg(F.max("version").alias("v")).collect()[0]
    if row.v is None:
        raise ValueError(f"no load at or before {at}")
    return int(row.v)


def read_as_of(table: DataFrame, version: int, load_col: str = "_loaded_at") -> DataFrame:
    """The table as it was right after load ``version``."""
    t = version_time(table, version, load_col)
    return table.where(F.col(load_col) <= F.lit(t).cast("timestamp"))


def version_compare(table: DataFrame, a: int, b: int, load_col: str = "_loaded_at") -> DataFrame:
    """Row counts at two versions and their difference, from one scan."""
    ta, tb = version_time(table, a, load_col), version_time(table, b, load_col)
    c = F.col(load_col)
    counts = table.agg(F.count_if(c <= F.lit(ta).cast("timestamp")).alias("rows_a"),
                       F.count_if(c <= F.lit(tb).cast("timestamp")).alias("rows_b"))
    return counts.select(F.lit(a).cast("bigint").alias("version_a"), "rows_a",
                         F.lit(b).cast("bigint").alias("version_b"), "rows_b",
                         (F.col("rows_b") - F.col("rows_a")).alias("difference"))


def restore(spark: SparkSession, source_path: str, version: int, dest_path: str,
            load_col: str = "_loaded_at") -> DataFrame:
    """Write the table as of ``version`` to ``dest_path`` (never the source)."""
    if source_path.rstrip("/") == dest_path.rstrip("/"):
        raise ValueError("restore destination must differ from the source table")
    as_of = read_as_of(read_path(spark, source_path), version, load_col)
    as_of.write.mode("errorifexists").parquet(dest_path)
    return read_path(spark, dest_path)


def table_detail(spark: SparkSession, path: str) -> DataFrame:
    """Data files holding the table's rows, their total bytes, and rows."""
    per_file = (spark.read.parquet(path)
                .select(F.col("_metadata.file_path").alias("f"),
                        F.col("_metadata.file_size").alias("b"))
                .groupBy("f").agg(F.first("b").alias("b"), F.count(F.lit(1)).alias("n")))
    return per_file.agg(F.count(F.lit(1)).cast("bigint").alias("num_files"),
                        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("size_bytes"),
                        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"))


def compact(spark: SparkSession, source_path: str, dest_path: str,
            advisory_file_bytes: int = ADVISORY_FILE_BYTES) -> DataFrame:
    """Rewrite a table fragmented into many small files as fewer, larger files
    with the same rows, at a new location.

    A ``rebalance`` hint lets adaptive execution size the output partitions
    (one file each) to about ``advisory_file_bytes``.
    """
    if source_path.rstrip("/") == dest_path.rstrip("/"):
        raise ValueError("compaction writes to a new location")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(advisory_file_bytes))
    try:
        spark.read.parquet(source_path).hint("rebalance").write.mode("errorifexists") \
            .parquet(dest_path)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    return read_path(spark, dest_path)
