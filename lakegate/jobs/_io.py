"""Output handling shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakegate.session import new_work_dir
from lakegate.sources.tables import write_and_read


def publish(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` and return the stored rows."""
    folder = folder or new_work_dir(df.sparkSession, name)
    return write_and_read(df, f"{folder}/{name}.parquet")
