"""Join helpers.

A side is broadcast only behind a row bound the caller has established (for
example from counting a small dimension table, or from the fact that an
offset table has at most 288 cells per pair). Past the bound the join stays a
shuffle join, where adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows broadcast to every executor; a few short columns each, so a few
# tens of MB at most.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int | None, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if ``max_rows`` is known and within ``limit``, else ``df``."""
    if max_rows is not None and max_rows <= limit:
        return F.broadcast(df)
    return df


def row_bound(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> int | None:
    """Exact row count of a small table, or None when it exceeds ``limit``.

    Counts at most ``limit + 1`` rows, so checking a table that turns out to
    be large stops early.
    """
    n = df.limit(limit + 1).count()
    return n if n <= limit else None
