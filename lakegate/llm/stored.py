"""How operators read documents, hand them to Python and keep tables between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.session import new_work_dir

#: Bytes of rows that Spark hands to a Python worker at once.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: A writing task holds a row group of whole texts in memory; Parquet's usual
#: 128 MB of it would take more than all the rest of a task.
ROW_GROUP_BYTES = 16 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back, so
    that a lost executor costs no recomputation and every later step sees the
    same rows."""
    path = f"{new_work_dir(df.sparkSession, label)}/{label}.parquet"
    df.write.options(**{"compression": "zstd", "parquet.block.size": ROW_GROUP_BYTES}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(documents: DataFrame) -> DataFrame:
    """``documents``, for an operator that reads them in Python workers.

    Spark's usual batch of 10,000 rows takes tens of megabytes in the executor
    and again in its worker.  From here on the session bounds a batch by its
    bytes, however long the texts are.
    """
    documents.sparkSession.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return documents


def corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return in_small_batches(spark.read.parquet(f"{root}/{name}.parquet"))
