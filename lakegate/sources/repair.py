"""Taking replayed rows out of a landed table.

A file that was landed twice leaves its rows twice, under two load times.  A
row is replayed if an earlier load of the same file holds an equal row; new or
corrected lines of a later load are not, nor are lines that the file itself
repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.specs import Entity


def rows_by_load(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Each distinct row of each load with its number ``n``, and whether it is
    ``replayed``.  Rows are counted before they meet, so a row that repeats
    often is one row per load here."""
    counts = bronze.groupBy(*entity.raw_columns, *entity.audit_columns).agg(F.count(F.lit(1)).alias("n"))
    same = Window.partitionBy(*entity.raw_columns, entity.file_col)
    return counts.withColumn("replayed", F.col(entity.load_col) > F.min(entity.load_col).over(same))


def relandings(by_load: DataFrame, entity: Entity) -> DataFrame:
    """Every load of a file that had been landed before: its rows, and how many
    of them are replayed."""
    loads = by_load.groupBy(entity.file_col, entity.load_col).agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("replayed"), F.col("n")).otherwise(0)).alias("replayed"))
    first = F.min(entity.load_col).over(Window.partitionBy(entity.file_col))
    return (loads.withColumn("__first", first).where(F.col(entity.load_col) > F.col("__first"))
            .select(F.lit(entity.name).alias("feed"), entity.file_col, entity.load_col, "rows", "replayed"))


def without_replays(bronze: DataFrame, by_load: DataFrame, entity: Entity) -> DataFrame:
    """The landed rows but for the replayed ones."""
    columns = entity.raw_columns + entity.audit_columns
    gone = by_load.where("replayed").select(*[F.col(c).alias(f"__{c}") for c in columns])
    equal = reduce(lambda a, b: a & b, (bronze[c].eqNullSafe(gone[f"__{c}"]) for c in columns))
    return bronze.join(gone, equal, "left_anti")
