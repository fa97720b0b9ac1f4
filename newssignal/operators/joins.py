"""Join helpers that broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest reference table (lexicon, modifier list) shipped to every task.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a base reference table for broadcast when it has at most ``max_rows`` rows.

    Counting a small base table is one cheap scan. Beyond the bound the table is
    returned unmarked and the planner falls back to a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction (e.g. a top-k list)."""
    return F.broadcast(df)
