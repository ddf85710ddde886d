"""Names for helper columns that leave a caller's own columns alone."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened by underscores until no column is called so (in any case of letters)."""
    taken = {c.lower() for c in df.columns}
    longest = max(map(len, taken), default=0)
    return [name if name.lower() not in taken else name + "_" * (longest + 1) for name in names]
