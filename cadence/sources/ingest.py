"""Typed ingest of the landed event log with a quarantine for rows that break the schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.sources.store import TableStore
from cadence.sources.tables import DECLARED_LENGTHS, EVENT_COLUMNS


def length_failures(df: DataFrame) -> Column:
    """Array naming every text column longer than its declared length (code points, no trim)."""
    checks = [
        F.when(F.length(F.col(c)) > F.lit(n), F.lit(f"{c}_too_long")) for c, n in DECLARED_LENGTHS.items()
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def split_valid(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows as typed events, invalid rows with full content and a reason)."""
    checked = landed.withColumn("_fail", length_failures(landed))
    valid = checked.where(F.size("_fail") == 0).select(*EVENT_COLUMNS)
    invalid = checked.where(F.size("_fail") > 0).select(
        *landed.columns, F.array_join("_fail", ",").alias("reason")
    )
    return valid, invalid


def event_ingest(landed: DataFrame, store: TableStore, table: str = "events", quarantine: str = "events_quarantine") -> DataFrame:
    """Overwrites the typed event table with the valid landed rows; invalid rows go to quarantine.

    A rerun on the same input replaces both tables, so it never doubles a row.
    """
    valid, invalid = split_valid(landed)
    store.replace(invalid, quarantine)
    return store.replace(valid, table)
