"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcasts a small reference table only after checking its row count.

    A table over the bound is returned unchanged, so the join falls back to a shuffle.
    The count runs on the reference table alone, never on the large side.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
