"""JSON Lines deliveries written by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def export_jsonl(df: DataFrame, folder: str) -> None:
    """Write ``df`` as a JSON Lines delivery folder, replacing what it held.

    Every column is written on every line (nulls as explicit JSON nulls) and
    text keeps its Unicode characters, so the folder reads back exactly.
    """
    (df.write.mode("overwrite")
       .option("ignoreNullFields", "false")
       .json(folder))


def read_jsonl(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a JSON Lines folder (sub-folders included), with a declared
    schema when one is given."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(folder)
