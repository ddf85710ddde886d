"""Per-customer time slices: the whole time line for most customers, finer ones where a customer has a very large volume.

Ordered per-customer work (windows, folds) runs in (customer, slice) groups. Most customers have a few events a
day, so their whole time line is one slice, and nothing has to be carried from slice to slice. An automated account's
time line would leave one task with a part of the log that grows with it. So where a customer has more than
``slice_target_events`` events, each day is a slice, and every day holding more than that is cut into equal
sub-slices, their width taken from a fixed list of divisors of a day so that a sub-slice holds about that many events
at the day's average rate.

The slice ids of a busy customer are ``day * 2^20 + sub-slice``: ordered in time whatever width each day uses, so
every consumer can sort slices by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.config import MICROS_PER_DAY, MICROS_PER_SECOND, ScoringConfig

# Slice widths in seconds, each dividing a day, coarsest first.
SLICE_WIDTHS = (86_400, 3_600, 600, 60, 10, 1)
SUB_SLICE_BITS = 20
# The slice of a customer who is not busy.
WHOLE = -(1 << 62)
# Events that one partition of ordered work holds, about.
PARTITION_EVENTS = 100_000
# Refined (customer, day) pairs are broadcast up to this many; beyond, they are shuffle-joined.
MAX_BROADCAST_REFINED = 100_000


def _floor_div(x: Column, d: Column) -> Column:
    return ((x - F.pmod(x, d)) / d).cast("bigint")


def _day(t: Column) -> Column:
    return _floor_div(t, F.lit(MICROS_PER_DAY))


def refined_days(timed: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """(k, knull, day, width_us) for customer-days needing slices finer than the default.

    ``timed`` has k, knull and t (microseconds, non-NULL). The count per (customer, day) is a
    pre-aggregated shuffle of one row per customer-day and task.
    """
    per_day = timed.groupBy("k", "knull", _day(F.col("t")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    per_second = F.col("n") / F.lit(86_400.0)
    width = F.lit(SLICE_WIDTHS[-1])
    for w in reversed(SLICE_WIDTHS[:-1]):
        width = F.when(per_second * F.lit(float(w)) <= F.lit(float(cfg.slice_target_events)), F.lit(w)).otherwise(width)
    return (
        per_day.where(F.col("n") > F.lit(cfg.slice_target_events))
        .select("k", "knull", "day", (width.cast("bigint") * F.lit(MICROS_PER_SECOND)).alias("width_us"))
        .where(F.col("width_us") < F.lit(cfg.bucket_micros))
    )


def busy_customers(timed: DataFrame, cfg: ScoringConfig) -> tuple[DataFrame | None, int]:
    """(k, knull) with more than ``slice_target_events`` rows, None if there are none, and the number of rows.

    ``timed`` is as for refined_days. A list of up to MAX_BROADCAST_REFINED is collected and broadcast.
    """
    per_customer = timed.groupBy("k", "knull").agg(F.count(F.lit(1)).alias("n"))
    many = F.col("n") > F.lit(cfg.slice_target_events)
    # All other customers are added up in one row.
    found = (
        per_customer.groupBy(F.when(many, F.struct("k", "knull")).alias("busy"))
        .agg(F.sum("n").alias("n"))
        .limit(MAX_BROADCAST_REFINED + 2)
        .collect()
    )
    busy = [tuple(r.busy) for r in found if r.busy is not None]
    if len(busy) > MAX_BROADCAST_REFINED:
        return per_customer.where(many).select("k", "knull"), per_customer.agg(F.sum("n")).first()[0]
    n = sum(r.n for r in found)
    if not busy:
        return None, n
    return F.broadcast(timed.sparkSession.createDataFrame(busy, "k string, knull boolean")), n


def with_slices(timed: DataFrame, cfg: ScoringConfig, located: DataFrame | None = None) -> DataFrame:
    """As sliced, without the number of partitions."""
    return sliced(timed, cfg, located)[0]


def sliced(
    timed: DataFrame, cfg: ScoringConfig, located: DataFrame | None = None
) -> tuple[DataFrame, int | None, DataFrame | None]:
    """Adds ``bucket``, the day or sub-slice of t, and ``slice``, in which ordered work runs.

    A slice is WHOLE unless the customer is busy; then it is the bucket. The volumes are those of ``located`` (k,
    knull and t), by default of ``timed`` itself. Also returns how many partitions keep the rows of each few, whatever
    the size of the log (None without adaptive slices), and the rows of customers with several slices (None if
    there are none).
    """
    if not cfg.adaptive_slices:
        out = _with_buckets(timed, cfg, None).withColumn("slice", F.col("bucket"))
        return out, None, out
    located = (timed if located is None else located).select("k", "knull", "t")
    busy, n = busy_customers(located, cfg)
    partitions = max(1, -(-n // PARTITION_EVENTS))
    whole = F.lit(WHOLE).cast("bigint")
    if busy is None:
        return _with_buckets(timed, cfg, None).withColumn("slice", whole), partitions, None
    keys = ["k", "knull"]
    refined = refined_days(located.join(busy, keys, "left_semi"), cfg)
    rows = refined.limit(MAX_BROADCAST_REFINED + 1).collect()
    if not rows:
        refined = None
    elif len(rows) <= MAX_BROADCAST_REFINED:
        # A bounded list: broadcast the collected rows instead of recomputing them.
        refined = F.broadcast(timed.sparkSession.createDataFrame(rows, refined.schema))
    every = _with_buckets(timed.join(busy.withColumn("busy", F.lit(True)), keys, "left"), cfg, refined)
    cut = _with_buckets(timed.join(busy, keys, "left_semi"), cfg, refined).withColumn("slice", F.col("bucket"))
    own = F.when(F.col("busy"), F.col("bucket")).otherwise(whole)
    return every.withColumn("slice", own).drop("busy"), partitions, cut


def _with_buckets(timed: DataFrame, cfg: ScoringConfig, refined: DataFrame | None) -> DataFrame:
    """Adds ``bucket``, and ``refined`` on days that are listed for finer slices."""
    day, width, flag, out = _day(F.col("t")), F.lit(cfg.bucket_micros).cast("bigint"), F.lit(False), timed
    if refined is not None:
        out = out.withColumn("day_", day).join(
            refined.withColumnRenamed("day", "day_"), ["k", "knull", "day_"], "left"
        ).drop("day_")
        width, flag = F.coalesce(F.col("width_us"), width), F.col("width_us").isNotNull()
    sub = _floor_div(F.col("t") - day * F.lit(MICROS_PER_DAY), width)
    return out.withColumn("bucket", day * F.lit(1 << SUB_SLICE_BITS) + sub).withColumn("refined", flag).drop("width_us")


def day_bucket(day: Column) -> Column:
    """The slice id of a whole day (its first sub-slice)."""
    return day * F.lit(1 << SUB_SLICE_BITS)


def day_of_bucket(bucket: Column) -> Column:
    """The day that a day's or sub-slice's id lies in."""
    return F.shiftright(bucket, SUB_SLICE_BITS)
