"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension table that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most ``max_rows`` rows.

    Sources such as JDBC tables carry no size statistics, so Spark would
    otherwise plan a shuffle join; the count is one small query on the
    dimension.  Larger tables are returned unmarked and joined by shuffle,
    where adaptive execution can still split a skewed key.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
