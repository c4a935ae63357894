"""Tables with one row per key that changes are merged into in place.

A table is laid out by ranges of its key, as vendors number rows in the order in
which they come: one day's changes lie in few ranges.  A merge reads and rewrites
those alone, with Spark's dynamic partition overwrite; all other files stay.

Replacing partitions is not atomic, so a merge has two steps.  ``stage`` writes
the new partitions aside; ``place`` puts them into the table and can be repeated
until it went through.  Between the two, ``staged`` reads what was written aside.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: Consecutive keys that share a partition.
SPAN = 1 << 20
PART = "key_range"


@dataclass(frozen=True)
class KeyedTable:
    """A folder, the columns of its rows, their key, and how partitions are cut.

    ``key`` is a whole number, or, with a ``span`` of 0, any column with few
    values; then rows are told apart by ``key`` and ``also``.
    """
    path: str
    schema: str
    key: str
    span: int = SPAN
    also: tuple[str, ...] = ()

    @property
    def part(self) -> Column:
        return (F.expr(f"(`{self.key}` - pmod(`{self.key}`, {self.span})) div {self.span}") if self.span
                else F.xxhash64(self.key))

    def _read(self, spark: SparkSession, path: str) -> DataFrame:
        schema = f"{self.schema}, {PART} bigint"
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return spark.createDataFrame([], schema).limit(0)  # known to be empty, so joins with it cost nothing

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows; none before the first merge."""
        return self._read(spark, self.path).drop(PART)

    def touched(self, changes: DataFrame) -> DataFrame:
        """The rows of all partitions in which keys of ``changes`` lie."""
        stored = self._read(changes.sparkSession, self.path)
        if not stored.inputFiles():
            return stored
        parts = [r[0] for r in changes.select(self.part).distinct().collect()]  # no more than the table has partitions
        wanted = F.col(PART).isin([p for p in parts if p is not None])
        return stored.where(wanted | F.isnull(PART) if None in parts else wanted)

    def matches(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """``rows`` joined with those of ``keys`` that have the same key, null
        keys included; ``how`` is "left_semi" or "left_anti"."""
        names = (self.key, *self.also)
        other = keys.select(*[F.col(n).alias(f"__{n}") for n in names])
        on = [F.col(n).eqNullSafe(F.col(f"__{n}")) for n in names]
        return rows.join(other, on, how)

    def stage(self, changes: DataFrame, aside: str, recency: Sequence[str] = ()) -> None:
        """Write the partitions that ``changes`` touch, as they will be, to
        ``aside``: a changed row replaces the one with its key or is added.
        With ``recency`` columns it replaces only a row that is older by them.

        ``changes`` is read more than once if the table has rows, so store what
        is costly to compute."""
        stored = self.touched(changes)
        names = stored.drop(PART).columns
        stored, new = stored.select(*names), changes.select(*names)
        if recency:
            on = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in (self.key, *self.also)]
            both = (stored.select(F.struct(*stored.columns).alias("old"))
                    .join(new.select(F.struct(*new.columns).alias("new")), on, "full_outer"))
            newer = F.isnull("old") | (F.struct(*[f"new.{c}" for c in recency]) > F.struct(*[f"old.{c}" for c in recency]))
            merged = both.select(F.when(F.isnotnull("new") & newer, F.col("new")).otherwise(F.col("old")).alias("row")).select("row.*")
        else:
            merged = self.matches(stored, changes, "left_anti").unionByName(new)
        self.stage_whole(merged, aside)

    def stage_whole(self, rows: DataFrame, aside: str) -> None:
        """Write ``rows``, which are all rows of their partitions, to ``aside``."""
        (rows.withColumn(PART, self.part).hint("rebalance", PART)
         .write.mode("overwrite").partitionBy(PART).parquet(aside))

    def staged(self, spark: SparkSession, aside: str) -> DataFrame:
        """All rows of the partitions written to ``aside``."""
        return self._read(spark, aside).drop(PART)

    def place(self, spark: SparkSession, aside: str) -> None:
        """Put the partitions of ``aside`` into the table."""
        (self._read(spark, aside).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.path))
