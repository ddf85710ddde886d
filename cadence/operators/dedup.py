"""Repeated deliveries and late batches: dedup, duplicate report, union and merge by event id.

All of these shuffle by event_id, a key with no hot values, so no customer's volume lands in
a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_dedup(events: DataFrame) -> DataFrame:
    """One row per event_id; rows sharing an id are copies, so any one serves."""
    return events.dropDuplicates(["event_id"])


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with their customer, time and number of copies."""
    return (
        events.groupBy("event_id")
        .agg(
            F.first("cluid").alias("cluid"),
            F.first("tst").alias("tst"),
            F.count(F.lit(1)).alias("n_copies"),
        )
        .where(F.col("n_copies") > 1)
    )


def event_batches_union(*batches: DataFrame) -> DataFrame:
    """All rows of every batch, repeats and re-sent copies kept."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def new_events(log: DataFrame, batch: DataFrame) -> DataFrame:
    """One row for each event id of the batch that the log does not hold yet.

    The log is first cut down to the batch's ids, for which Spark can broadcast a small batch, so the
    log's own ids need not be shuffled.
    """
    known = log.select("event_id").join(batch.select("event_id"), "event_id", "left_semi").distinct()
    return batch.dropDuplicates(["event_id"]).join(known, "event_id", "left_anti").select(*log.columns)


def late_batch_merge(log: DataFrame, batch: DataFrame) -> DataFrame:
    """The log plus the batch's new event ids, each once; merging the same batch again adds nothing."""
    return log.unionByName(new_events(log, batch))
