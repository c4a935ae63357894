"""Reading and writing stored tables (Parquet folders).

Stored tables are plain Parquet.  Zoneless timestamps written by other tools
arrive as ``timestamp_ntz``; they are exposed as session timestamps (UTC), so
every layer of the library compares times of one type.  The cast is a simple
projection that Catalyst unwraps, so filters on load times still reach the
Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.session import use_utc


def table_path(root: str, name: str) -> str:
    """Location of a named table under a root folder."""
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def session_times(df: DataFrame) -> DataFrame:
    """Expose zoneless (NTZ) timestamp columns as session timestamps."""
    casts = []
    changed = False
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            casts.append(F.col(f.name).cast("timestamp").alias(f.name))
            changed = True
        else:
            casts.append(F.col(f.name))
    return df.select(*casts) if changed else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``."""
    use_utc(spark)
    return session_times(spark.read.parquet(table_path(root, name)))


def read_path(spark: SparkSession, path: str) -> DataFrame:
    use_utc(spark)
    return session_times(spark.read.parquet(path))


def overwrite(df: DataFrame, path: str) -> None:
    """Replace a table's rows and schema."""
    df.write.mode("overwrite").parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Append rows to a table, creating it if absent."""
    df.write.mode("append").parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored table.

    Reading back cuts the lineage: later stages start from the stored files
    instead of recomputing the plan that produced them.
    """
    overwrite(df, path)
    return read_path(df.sparkSession, path)


def schema_fits(batch: T.StructType, target: T.StructType) -> tuple[bool, str]:
    """Whether a batch can be appended to a table without changing it: every
    target column present with the same type (or absent and nullable), and no
    extra column."""
    have = {f.name: f for f in batch.fields}
    want = {f.name: f for f in target.fields}
    extra = [n for n in have if n not in want]
    if extra:
        return False, f"unexpected columns: {', '.join(extra)}"
    for name, f in want.items():
        if name not in have:
            if not f.nullable:
                return False, f"missing required column {name}"
            continue
        if have[name].dataType != f.dataType:
            return False, (f"column {name} is {have[name].dataType.simpleString()}, "
                           f"expected {f.dataType.simpleString()}")
    return True, "fits"


def append_if_fits(batch: DataFrame, path: str) -> tuple[bool, str]:
    """Append ``batch`` to the table at ``path`` only when its schema fits;
    a batch that does not fit appends nothing.  Absent nullable columns are
    added as nulls."""
    target = batch.sparkSession.read.parquet(path).schema
    ok, why = schema_fits(batch.schema, target)
    if ok:
        have = set(batch.columns)
        cols = [F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
                for f in target.fields]
        batch.select(*cols).write.mode("append").parquet(path)
    return ok, why


def materialize(df: DataFrame, name: str, kind: str = "view",
                folder: str | None = None) -> DataFrame:
    """Publish ``df`` under ``name``: as a session temp view (``kind='view'``)
    or as a stored table in ``folder`` (``kind='table'``), returned read back
    and also registered as a view of that name."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table" or folder is None:
        raise ValueError("kind must be 'view', or 'table' with a folder")
    stored = write_and_read(df, table_path(folder, name))
    stored.createOrReplaceTempView(name)
    return stored
