"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) shipped whole to every task.  Lookups here are at most a
# few columns wide, so this stays far below executor memory.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The rows are counted first (stop at ``max_rows + 1``); a larger side is left
    to the planner, which shuffles both sides (with adaptive skew splitting).
    Materialize ``df`` before calling this when it is expensive to compute.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
