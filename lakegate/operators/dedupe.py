"""Newest row per business key.

Landed tables repeat keys (replays, corrections).  The refined layer keeps one
row per key: the one with the latest load time, ties broken by the remaining
recency columns and then by the row's own values (greatest wins, nulls lowest),
so the result never depends on storage order.

Implemented as a grouped ``max`` over a struct whose fields are the recency
columns followed by the payload.  Struct ordering is lexicographic with nulls
lowest, which is exactly the tie rule.  Unlike a ``row_number`` window this is
an aggregate with a map-side partial step: every map task collapses its rows to
one per key before the shuffle, so a key holding a third of all rows costs one
row per task on the wire instead of one giant sorted partition.  All null keys
group together, as a window partition would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: str | Sequence[str], recency: Sequence[str],
                   payload: Sequence[str], keep_recency: bool = False) -> DataFrame:
    """One row per ``keys``: the greatest by ``recency`` then ``payload``.

    Returns the payload columns (plus the recency columns when
    ``keep_recency``) in their given order.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    fields = list(recency) + [c for c in payload if c not in recency]
    packed = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])
    winner = df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]) \
        .agg(F.max(packed).alias("__w"))
    out = list(payload) + (list(recency) if keep_recency else [])
    # Key columns come from the grouping itself, so the hash partitioning of
    # the aggregate carries over to joins on the same key downstream.
    cols = [F.col(f"__k{keys.index(c)}").alias(c) if c in keys
            else F.col(f"__w.f{fields.index(c)}").alias(c) for c in out]
    return winner.select(*cols)
