"""Join helpers: broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a side proven to hold at most ``max_rows`` rows.

    A larger side is returned unchanged so the join falls back to a shuffled
    (sort-merge) join, which adaptive execution may still convert at run time.
    """
    if bounded_rows(df, max_rows):
        return F.broadcast(df)
    return df
