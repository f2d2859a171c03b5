"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound for an explicit broadcast: comfortably inside executor memory
# even when every task holds a copy.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimized plan (no job is run)."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is below ``max_bytes``.

    Above the bound the plan is left alone: Spark then shuffles both sides (a
    sort-merge join), and adaptive execution may still switch to a broadcast
    once the real size is known, or split skewed partitions.
    """
    try:
        size = estimated_bytes(df)
    except Exception:
        return df
    return F.broadcast(df) if size <= max_bytes else df


def broadcast_if_few(df: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """Mark ``df``, a table of narrow rows, for broadcast if it has at most ``most_rows``.

    The rows are counted, as Spark's estimate of a joined table can be far too high.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
