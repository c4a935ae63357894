"""Erasing the personal data of collectors from the stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.operators.refine import refine
from lakegate.session import new_work_dir
from lakegate.sources.tables import overwrite, read_table, table_path, write_and_read
from lakegate.specs import COLLECTORS


def without_personal_data(landed: DataFrame, ids: DataFrame) -> DataFrame:
    """``landed`` collectors with every personal column null in all rows,
    replays and older versions included, whose id is in ``ids``.

    The id and the audit columns stay, so orders keep their parent.  Ids
    without rows, repeated ids and a null id change nothing.
    """
    listed = ids.select(F.col(COLLECTORS.key).alias("listed")).where("listed IS NOT NULL").distinct()
    marked = landed.join(listed, F.col(COLLECTORS.key) == F.col("listed"), "left")
    personal = set(COLLECTORS.raw_columns) - {COLLECTORS.key}
    return marked.select(*[F.when(F.col("listed").isNull(), F.col(c)).alias(c) if c in personal else F.col(c)
                           for c in landed.columns])


def erase_collectors(spark: SparkSession, warehouse: str, ids: DataFrame) -> DataFrame:
    """Erase the listed collectors from the landed and the refined collectors
    stored in ``warehouse``, and return the landed rows.

    Both tables are plain Parquet tables that are replaced whole, so no earlier
    version is left in them.  The new rows are first written aside: a run
    that dies while a table is replaced can be repeated from that copy, which
    holds nothing that was to be erased.
    """
    aside = new_work_dir(spark, "erasure")
    bronze = COLLECTORS.bronze_table
    cleared = write_and_read(without_personal_data(read_table(spark, warehouse, bronze), ids),
                             table_path(aside, bronze))
    overwrite(cleared, table_path(warehouse, bronze))
    overwrite(refine(cleared, COLLECTORS), table_path(warehouse, COLLECTORS.refined_table))
    return read_table(spark, warehouse, bronze)
