"""Per-event features: trailing session count, gap to the previous event, gap to a session.

All three are "as of" quantities along one customer's time line. A window partitioned by
customer alone would put a whole account in one task, and one automated account can hold a
large share of the log. So the time line is cut into slices:

1. Every window function runs partitioned by (customer, slice) and ordered by time.
   Most customers' time line is one slice; it is cut where one has a very large volume
   (``cadence.operators.slicing``), so no slice grows with the size of the log.
2. For customers with several slices, a per-(customer, slice) summary table carries what earlier and later slices
   know (latest event, latest and next session start, net session count). It has one row per non-empty
   slice, and its windows run per customer over those rows only.
3. Local values and carries are combined with one join on (customer, slice); the large side
   keeps its partitioning, so only the summary table moves.

The trailing session count is a running sum over a stream of signed points. Each session
start adds its weight at its own time, on its own row, and subtracts it again just after the 30-day window
has passed it, so the sum at time t counts exactly the sessions inside [t - 30 days, t]. No
range self-join is needed. In the literal reading both points move outward, which gives that
reading's open window (t - 30 days - 1 s, t + 1 s).

Repeated deliveries of an event are numbered by the sort that the windows need anyway. The
first copy carries the real gap; later copies follow a row with the same time, so their gap is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.config import MICROS_PER_DAY, MICROS_PER_SECOND, ScoringConfig
from cadence.functions.timecols import days_between, micros
from cadence.operators.slicing import sliced

KIND_EVENT = 0
KIND_SHIFT = 1

FEATURE_COLUMNS = (
    "event_id",
    "cluid",
    "tst",
    "event_type",
    "se_action",
    "n_sessions_30d",
    "days_since_last_event",
    "days_since_last_session",
)

_UNB_PREC = Window.unboundedPreceding


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def _session_shifts(cfg: ScoringConfig) -> list[tuple[int, int]]:
    """(time shift in microseconds, weight) of the points each session start adds."""
    window = cfg.session_window_days * MICROS_PER_DAY
    if cfg.literal:
        # +1 once t > s - 1 s, -1 once t >= s + window + 1 s.
        return [(-(MICROS_PER_SECOND - 1), 1), (window + MICROS_PER_SECOND, -1)]
    # +1 at s itself, -1 once t > s + window.
    return [(0, 1), (window + 1, -1)]


def _keyed(df: DataFrame) -> DataFrame:
    """Adds (k, knull): plain-equality join and partition keys that keep NULL customers apart."""
    return df.withColumn("k", F.coalesce(F.col("cluid"), F.lit(""))).withColumn(
        "knull", F.col("cluid").isNull()
    )


def _carries(marks: DataFrame, slice_key: list[str], cfg: ScoringConfig) -> DataFrame:
    """What each slice has to know of its customer's others."""
    if not cfg.count_repeats:
        marks = marks.dropDuplicates([*slice_key, "t", "kind", "event_id"])
    e = F.when(F.col("kind") == F.lit(KIND_EVENT), F.col("t"))
    s = F.when(F.col("session"), F.col("t"))
    slices = marks.groupBy(*slice_key).agg(
        F.max(e).alias("b_max_t"), F.max(s).alias("b_max_s"), F.min(s).alias("b_min_s"), F.sum("w").alias("b_w")
    )
    w_slices = Window.partitionBy("k", "knull").orderBy("slice")
    w_slices_desc = Window.partitionBy("k", "knull").orderBy(F.desc("slice"))
    before = w_slices.rowsBetween(_UNB_PREC, -1)
    return slices.select(
        *slice_key,
        F.max("b_max_t").over(before).alias("c_prev_t"),
        F.max("b_max_s").over(before).alias("c_last_s"),
        F.min("b_min_s").over(w_slices_desc.rowsBetween(_UNB_PREC, -1)).alias("c_next_s"),
        F.sum("b_w").over(before).alias("c_w"),
    )


def asof_frame(events: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """One row per event with non-NULL time, with as-of values along its customer.

    Columns: k, knull, cluid, slice, bucket, day, t, event_id, tst, event_type, se_action, copy (numbers repeated
    deliveries from 1; without ``count_repeats`` only the first is kept) and
    prev_t (time of the row before, in the order of time and event_id), first_session_at_t (smallest event_id of a
    session start at this time), rows_at_t, n_window (trailing session count for the reading),
    last_s_before (latest session strictly earlier), last_s_upto (latest session at or
    before), next_s_after (earliest session strictly later).
    """
    timed = _keyed(
        events.select("event_id", "cluid", "tst", "event_type", "se_action")
        .withColumn("t", micros(F.col("tst")))
        .where(F.col("t").isNotNull())
    ).drop("cluid", "tst")
    is_session = F.coalesce(F.col("se_action") == F.lit(cfg.session_marker), F.lit(False))
    counted = is_session & ~F.col("knull")
    # A point at the session start itself needs no row of its own.
    shifts = _session_shifts(cfg)
    own = sum(w for shift, w in shifts if not shift)
    rows = timed.select(
        "k",
        "knull",
        "t",
        "event_id",
        "event_type",
        "se_action",
        is_session.alias("session"),
        F.lit(KIND_EVENT).alias("kind"),
        F.when(counted, F.lit(own)).otherwise(F.lit(0)).cast("bigint").alias("w"),
    )
    points = F.array(
        *[F.struct(F.lit(shift).cast("bigint").alias("dt"), F.lit(w).cast("bigint").alias("w")) for shift, w in shifts if shift]
    )
    shifted = (
        timed.where((F.col("se_action") == F.lit(cfg.session_marker)) & ~F.col("knull"))
        .select("k", "knull", "t", "event_id", F.explode(points).alias("p"))
        .select(
            "k",
            "knull",
            (F.col("t") + F.col("p.dt")).alias("t"),
            (F.lit(None) if cfg.count_repeats else F.col("event_id")).cast("bigint").alias("event_id"),
            F.lit(None).cast("string").alias("event_type"),
            F.lit(None).cast("string").alias("se_action"),
            F.lit(False).alias("session"),
            F.lit(KIND_SHIFT).alias("kind"),
            F.col("p.w").alias("w"),
        )
    )
    stream, partitions, cut = sliced(rows.unionByName(shifted), cfg, rows)

    # Copies share their event_id, so they are peers: their number is that within their rank.
    slice_key = ["k", "knull", "slice"]
    in_order = Window.partitionBy(*slice_key).orderBy("t", "kind", "event_id")
    nth = F.row_number().over(in_order) - F.rank().over(in_order) + F.lit(1)
    dealt = stream.repartition(partitions, *slice_key) if partitions else stream.repartition(*slice_key)
    t_ev = F.when(F.col("kind") == F.lit(KIND_EVENT), F.col("t"))
    # This order also serves the windows by time alone, so it comes first and the rows are sorted once.
    single = dealt.select(
        "*", nth.cast("bigint").alias("copy"), F.max(t_ev).over(in_order.rowsBetween(_UNB_PREC, -1)).alias("prev_t_l")
    )
    if not cfg.count_repeats:
        single = single.where(F.col("copy") == 1)

    ev = F.col("kind") == F.lit(KIND_EVENT)
    s_ev = F.when(F.col("session"), F.col("t"))
    w_local = Window.partitionBy(*slice_key).orderBy("t")
    w_local_desc = Window.partitionBy(*slice_key).orderBy(F.desc("t"))
    local = single.select(
        "*",
        F.min(F.when(F.col("session"), F.col("event_id"))).over(w_local.rangeBetween(0, 0)).alias("first_session_at_t"),
        F.count(F.when(ev, F.lit(1))).over(w_local.rangeBetween(0, 0)).alias("rows_at_t"),
        F.sum("w").over(w_local.rangeBetween(_UNB_PREC, 0)).alias("w_l"),
        F.max(s_ev).over(w_local.rangeBetween(_UNB_PREC, -1)).alias("last_s_before_l"),
        F.max(s_ev).over(w_local.rangeBetween(_UNB_PREC, 0)).alias("last_s_upto_l"),
        # "Next" values use a descending order with a running frame: an unbounded-following
        # frame would be re-aggregated for every row, quadratic in the slice size.
        F.min(s_ev).over(w_local_desc.rangeBetween(_UNB_PREC, -1)).alias("next_s_after_l"),
    ).where(ev)
    if cut is not None:
        joined = local.join(_carries(cut, slice_key, cfg), slice_key, "left")
    else:
        joined = local.select("*", *[F.lit(None).cast("bigint").alias(c) for c in ("c_prev_t", "c_last_s", "c_next_s", "c_w")])
    return joined.select(
        "k",
        "knull",
        F.when(~F.col("knull"), F.col("k")).alias("cluid"),
        "slice",
        "bucket",
        "refined",
        _floor_div(F.col("t"), MICROS_PER_DAY).alias("day"),
        "t",
        "event_id",
        F.timestamp_micros("t").alias("tst"),
        "event_type",
        "se_action",
        "copy",
        F.coalesce("prev_t_l", "c_prev_t").alias("prev_t"),
        "first_session_at_t",
        "rows_at_t",
        (F.col("w_l") + F.coalesce(F.col("c_w"), F.lit(0))).alias("n_window"),
        F.coalesce("last_s_before_l", "c_last_s").alias("last_s_before"),
        F.coalesce("last_s_upto_l", "c_last_s").alias("last_s_upto"),
        F.coalesce("next_s_after_l", "c_next_s").alias("next_s_after"),
    )


def feature_frame(events: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Features of every event row with non-NULL time, plus the ordering columns t and copy.

    Rows keep k, knull, slice, bucket and day so later stages can reuse the partitioning.
    """
    a = asof_frame(events, cfg)
    has_customer = F.col("cluid").isNotNull()
    if cfg.literal:
        n_sessions = F.col("rows_at_t") * F.col("n_window")
        session_gap = F.when(
            F.col("next_s_after").isNotNull(), days_between(F.col("last_s_upto"), F.col("t"))
        )
    else:
        n_sessions = F.col("n_window")
        session_gap = days_between(F.col("last_s_before"), F.col("t"))
    return a.select(
        "*",
        F.when(has_customer, n_sessions).cast("bigint").alias("n_sessions_30d"),
        days_between(F.col("prev_t"), F.col("t")).alias("days_since_last_event"),
        F.when(has_customer, session_gap).alias("days_since_last_session"),
    )


def untimed_features(events: DataFrame) -> DataFrame:
    """The feature rows of events without a time."""
    return events.where(F.col("tst").isNull()).select(
        "event_id",
        "cluid",
        "tst",
        "event_type",
        "se_action",
        F.lit(None).cast("bigint").alias("n_sessions_30d"),
        F.lit(None).cast("double").alias("days_since_last_event"),
        F.lit(None).cast("double").alias("days_since_last_session"),
    )


def event_features(events: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """The per-event feature table: one row per input row, repeats kept.

    Rows with a NULL time, and rows of the NULL customer, keep NULL session features; gaps to
    the previous event are taken within the NULL customer's rows like any other customer's.
    """
    timed = feature_frame(events, cfg).select(*FEATURE_COLUMNS)
    return timed.unionByName(untimed_features(events))


def session_starts(events: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """The rows that start a session, repeats included; the filter reaches the scan."""
    return events.where(F.col("se_action") == F.lit(cfg.session_marker))


def session_lag(events: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Each session start with the same customer's previous session start.

    Order is by time with NULL first, then event_id; rows of the NULL customer form one group.
    A tied or repeated session start follows a start at its own time.
    """
    events = session_starts(events, cfg)
    a = asof_frame(events, cfg)
    after_peer = (F.col("copy") > 1) | (F.col("event_id") != F.col("first_session_at_t"))
    timed = a.select(
        "cluid",
        "event_id",
        F.col("tst").alias("tst_session"),
        F.when(after_peer, F.col("tst"))
        .otherwise(F.timestamp_micros(F.col("last_s_before")))
        .alias("tst_last_session"),
    )
    untimed = events.where(F.col("tst").isNull()).select(
        "cluid",
        "event_id",
        F.col("tst").alias("tst_session"),
        F.lit(None).cast("timestamp").alias("tst_last_session"),
    )
    return timed.unionByName(untimed)


def enclosing_session(events: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """For each event, the span between consecutive session starts that contains it.

    A span is [start, next start) of one customer; a session start lies in the span it opens.
    With no enclosing span both columns are NULL.
    """
    a = asof_frame(events, cfg)
    inside = F.col("cluid").isNotNull() & F.col("last_s_upto").isNotNull() & F.col("next_s_after").isNotNull()
    timed = a.select(
        "cluid",
        "event_id",
        "tst",
        F.when(inside, F.timestamp_micros(F.col("last_s_upto"))).alias("span_start"),
        F.when(inside, F.timestamp_micros(F.col("next_s_after"))).alias("span_end"),
    )
    untimed = events.where(F.col("tst").isNull()).select(
        "cluid",
        "event_id",
        "tst",
        F.lit(None).cast("timestamp").alias("span_start"),
        F.lit(None).cast("timestamp").alias("span_end"),
    )
    return timed.unionByName(untimed)
