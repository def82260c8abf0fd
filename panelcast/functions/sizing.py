"""Size checks before broadcasting a side of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows under which a settings-sized side is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 200_000


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check is cheap. Larger
    inputs are left to the planner (shuffle join, or adaptive broadcast when
    the runtime size turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
