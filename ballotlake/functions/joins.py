"""Join helpers with a checked broadcast.

A dimension table is broadcast only when its size is proven small: first by
the optimizer's plan-time size estimate (from file sizes, no job), else by a
bounded count.  Beyond the bound the join stays a shuffle join, and adaptive
execution may still switch it to a broadcast at run time from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension is shipped to every task.
DEFAULT_BROADCAST_ROWS = 200_000
# Plan-time size estimate under which no count is needed.  It comes from compressed
# files, so rows in memory may take some tens of times as much.
ESTIMATE_BYTES = 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df``, from the sizes of compressed files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows.

    Counts at most ``bound + 1`` rows, so the check stays cheap even on a
    large table.
    """
    return df.limit(bound + 1).count() <= bound


def is_small(df: DataFrame, bound: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` is proven small: by plan estimate, else by a bounded count."""
    return estimated_size_bytes(df) <= ESTIMATE_BYTES or row_count_at_most(df, bound)


def checked_broadcast(df: DataFrame, bound: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``bound`` rows.

    Used for the fixed dimensions (regions, parties, election years).  A
    plan estimated below ``ESTIMATE_BYTES`` is broadcast without running a
    job; otherwise at most ``bound + 1`` rows are counted.  If a table grows
    past the bound the hint is simply not given.
    """
    return F.broadcast(df) if is_small(df, bound) else df
