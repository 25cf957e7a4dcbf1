"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a dimension that may be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count against `max_rows`.

    The check reads at most max_rows + 1 rows.  Above the bound the side is
    returned as is, and Spark plans a shuffle join (with adaptive skew
    handling) instead."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
