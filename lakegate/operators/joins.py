"""Join helpers with explicit size guards.

A side is broadcast only after its row count has been measured against a
bound; beyond the bound the plain join is kept and Catalyst/AQE choose a
shuffle join (with skew splitting) instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) the library will broadcast on its own.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    The count looks at no more than ``max_rows + 1`` rows, so the guard stays
    cheap even when the table turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
