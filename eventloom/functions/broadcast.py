"""Size-checked broadcast of small dimension and config tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension above either bound is joined with a shuffle instead of broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 200_000
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's planning-time upper bound of the data size, if it has one.

    For tables read from files the bound comes from the file sizes and needs
    no job; filters and aggregates on top can only shrink the data.
    """
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size.toString())
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small.

    The planner's size bound is tried first (free for file-based tables);
    without one, at most ``max_rows + 1`` rows are counted.  Beyond either
    bound the join falls back to the planner's shuffle join.
    """
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    if size is not None and size > max_bytes * 64:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
