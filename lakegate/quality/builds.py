"""Comparing two builds of a warehouse before one replaces the other."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.quality.checks import union_all
from lakegate.sources.tables import table_path, write_and_read


def differing_rows(production: DataFrame, candidate: DataFrame, key: str) -> DataFrame:
    """Rows of a table that differ between its two builds.

    Rows are matched on ``key``, which each build holds once; a null key
    matches a null key.  Returns structs ``production`` and ``candidate`` with
    the row's values, null where the build lacks the key.  A column that only
    one build has is null in the other.
    """
    columns = dict(candidate.dtypes) | dict(production.dtypes)

    def side(df: DataFrame, name: str) -> DataFrame:
        have = set(df.columns)
        values = [F.col(c) if c in have else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()]
        return df.select(F.col(key).alias(f"{name}_key"), F.struct(*values).alias(name))

    both = side(production, "production").join(
        side(candidate, "candidate"), F.col("production_key").eqNullSafe(F.col("candidate_key")), "full")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"production.{c}").eqNullSafe(F.col(f"candidate.{c}"))
    # A row whose values are all null is still a row, so presence is asked of the structs.
    present = F.col("production").isNotNull() & F.col("candidate").isNotNull()
    return both.where(~(present & same)).select("production", "candidate")


def count_differences(differing: DataFrame, table_name: str, key: str) -> DataFrame:
    """Per column of a table: rows that only one build has, and matched rows
    whose values in the column differ."""
    columns = differing.select("production.*").columns
    lost, new = F.col("candidate").isNull(), F.col("production").isNull()
    changed = [F.count_if(~lost & ~new & ~F.col(f"production.{c}").eqNullSafe(F.col(f"candidate.{c}")))
               for c in columns]
    counts = differing.agg(F.count_if(lost).alias("only_production"), F.count_if(new).alias("only_candidate"),
                           F.array(*[F.struct(F.lit(c).alias("column_name"), n.alias("changed"))
                                     for c, n in zip(columns, changed)]).alias("columns"))
    return (counts.select("only_production", "only_candidate", F.inline("columns"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "only_production", "only_candidate",
                    "changed"))


def compare_builds(tables: Iterable[tuple[str, str]], production: Mapping[str, DataFrame],
                   candidate: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """What would change if ``candidate`` replaced ``production``: one row per
    table and column.

    ``tables`` names each table and its key.  The rows that differ are written
    to ``folder`` with their values in both builds, one table each, and the
    counts are taken from there, so each build is read once and never written.
    """
    counts = []
    for name, key in tables:
        rows = write_and_read(differing_rows(production[name], candidate[name], key),
                              table_path(folder, f"differing_{name}"))
        counts.append(count_differences(rows, name, key))
    return union_all(counts)
