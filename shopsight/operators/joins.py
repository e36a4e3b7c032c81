"""Join helpers.

Broadcasting is only safe for a side whose size is known to be bounded.  Lookup
tables are checked here, at the cost of counting them once; anything larger than
the limit is left to the planner (sort-merge or shuffled hash join, with adaptive
execution splitting skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    Meant for lookup and dimension tables; the count is a cheap action on them.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
