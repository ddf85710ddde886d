"""Reports over activity scores and observations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.config import MICROS_PER_DAY, ScoringConfig
from cadence.functions import clamp as cl
from cadence.functions.timecols import covering_observation_days, day_number_long, micros, week_start_monday
from cadence.operators.scoring import (
    MONDAYS_2024,
    WeeklyCalendar,
    chunk_frame,
    relevant_events,
    step_frame,
    weekly_chunk_fanout,
    windows_of_chunks,
)

REL_TOL = 1e-9


def differs(a: F.Column, b: F.Column, rel_tol: float = REL_TOL) -> F.Column:
    """True when two doubles differ by more than rel_tol relative to the larger magnitude."""
    return F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))


def observation_grid(events: DataFrame, calendar: WeeklyCalendar = MONDAYS_2024) -> DataFrame:
    """Every distinct customer id of the log (NULL included) with every observation day.

    Each customer row is expanded by a fixed list of days; no join is involved.
    """
    days = F.array(*[F.lit(d) for d in calendar.dates()])
    return events.select("cluid").distinct().select("cluid", F.explode(days).alias("observation_date"))


def _days_holding(tst: F.Column, cfg: ScoringConfig, calendar: WeeklyCalendar) -> F.Column:
    """The observation days whose lookback window holds a time."""
    t = micros(tst)
    day = day_number_long(t)
    midnight = t == day * F.lit(MICROS_PER_DAY)
    return covering_observation_days(day, midnight, calendar.first_day, calendar.last_day, cfg.lookback_days)


def stage_row_counts(events: DataFrame, cfg: ScoringConfig, calendar: WeeklyCalendar = MONDAYS_2024) -> DataFrame:
    """How many rows the feature, observation and observation-event stages have for a log.

    The stages themselves are not computed: every event has one feature row, every customer (NULL
    included) one observation per day of the calendar, and every event one row per window it lies in.
    """
    cluid, tst = F.col("cluid"), F.col("tst")
    windows = F.when(cluid.isNotNull() & tst.isNotNull(), F.size(_days_holding(tst, cfg, calendar))).otherwise(0)
    customers = F.count_distinct(cluid) + F.coalesce(F.max(cluid.isNull().cast("int")), F.lit(0))
    totals = events.agg(
        F.count(F.lit(1)).alias("features"),
        (customers * len(calendar.dates())).cast("bigint").alias("observations"),
        F.coalesce(F.sum(windows), F.lit(0)).cast("bigint").alias("observation_events"),
    )
    return totals.unpivot([], totals.columns, "stage", "n_rows")


def observation_events(features: DataFrame, cfg: ScoringConfig, calendar: WeeklyCalendar = MONDAYS_2024) -> DataFrame:
    """Each observation with every feature row of its customer in its lookback window.

    The grid holds every (customer, day) pair, so each event is expanded by the at most 13
    days whose window holds it, with no join against the grid. NULL customers and times
    match nothing.
    """
    return features.where(F.col("cluid").isNotNull() & F.col("tst").isNotNull()).select(
        "cluid",
        F.explode(_days_holding(F.col("tst"), cfg, calendar)).alias("obs_day"),
        "event_id",
        "tst",
        "event_type",
        "se_action",
        "n_sessions_30d",
        "days_since_last_event",
        "days_since_last_session",
    ).select(
        "cluid",
        F.date_from_unix_date(F.col("obs_day").cast("int")).alias("observation_date"),
        "event_id",
        "tst",
        "event_type",
        "se_action",
        "n_sessions_30d",
        "days_since_last_event",
        "days_since_last_session",
    )


_SPANS = "array<struct<x0:double,x1:double,n0:bigint>>"
_FUNCTION = ("s", "L", "H", "n")


def _fold_spans(
    g: DataFrame, keys: list[str], start: F.Column, end: F.Column | None, steps_before: F.Column
) -> DataFrame:
    """For each of a group's ordered `items`: the score before (x0) and after it (x1), and the steps before (n0).

    An item is a composed function of `n` steps. The last one ends at `end`, if given, so that scores passed
    down from coarser to finer items meet exactly.
    """
    first = F.struct(start.alias("x1"), steps_before.alias("n1"), F.array().cast(_SPANS).alias("spans"))

    def step(acc, c):
        x1 = cl.apply_chunk(acc["x1"], c)
        n1 = acc["n1"] + c["n"]
        span = F.struct(acc["x1"].alias("x0"), x1.alias("x1"), acc["n1"].alias("n0"))
        return F.struct(x1.alias("x1"), n1.alias("n1"), F.array_append(acc["spans"], span).alias("spans"))

    spans = F.aggregate("items", first, step)["spans"].alias("span")
    each = g.select(
        *keys,
        (F.lit(None).cast("double") if end is None else end).alias("end"),
        F.size("items").alias("size"),
        F.posexplode(F.arrays_zip(spans, F.col("items").alias("item"))).alias("at", "one"),
    )
    after = F.coalesce(F.when(F.col("at") == F.col("size") - 1, F.col("end")), F.col("one.span.x1"))
    return each.select(*keys, "one.item.*", F.col("one.span.x0").alias("x0"), after.alias("x1"), "one.span.n0")


def _slice_spans(chunks: DataFrame, fanned: DataFrame) -> DataFrame:
    """Scores before and after each slice of each window.

    The window fold gives them for whole days; days that are cut into slices are folded once more.
    """
    chunks = chunks.withColumnRenamed("n_events", "n")
    fields = F.struct("bucket", "part", "refined", "day", *_FUNCTION)
    keys = ["cluid", "obs_day"]
    fanned = fanned.withColumnRenamed("n_events", "n")
    windows = fanned.groupBy(*keys).agg(F.array_sort(F.collect_list(fields)).alias("items"))
    days = _fold_spans(windows, keys, F.lit(0.0), None, F.lit(0).cast("bigint"))
    spans = ["cluid", "obs_day", "bucket", "part", "x0", "x1", "n0"]
    cut = days.where("refined").select("cluid", "obs_day", "day", "part", "x0", "x1", "n0")
    slices = chunks.where("refined").select("cluid", "day", "part", "bucket", *_FUNCTION)
    keys = ["cluid", "obs_day", "part"]
    g = (
        slices.join(cut, ["cluid", "day", "part"])
        .groupBy(*keys, "day", "x0", "x1", "n0")
        .agg(F.array_sort(F.collect_list(F.struct("bucket", *_FUNCTION))).alias("items"))
    )
    opened = _fold_spans(g, keys, F.col("x0"), F.col("x1"), F.col("n0"))
    return days.where(~F.col("refined")).select(*spans).unionByName(opened.select(*spans))


#: Events that are composed together before they meet the windows that hold them.
TRACE_BLOCK = 64


def _traced_blocks(steps: DataFrame, chunks: DataFrame, fanned: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Each window's blocks of at most TRACE_BLOCK events, with the scores before and after them.

    `fs` has the composed function of the block's events up to each of them. These are computed once; any
    window gets an event's scores by applying them to the block's starting score x0. No list grows beyond
    one window's slices or one slice's blocks.
    """
    in_slice = Window.partitionBy("k", "knull", "slice", "bucket", "part").orderBy("t", "event_id", "copy")
    block = F.floor((F.row_number().over(in_slice) - 1) / TRACE_BLOCK)
    fields = ("t", "event_id", "copy", "tst", "delta", "decay", "session_points", "signal_points")
    keys = ["cluid", "bucket", "part"]
    listed = (
        steps.withColumn("block", block)
        .groupBy("k", "knull", "slice", *keys, "block")
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("evs"), F.count(F.lit(1)).alias("n"))
        .drop("k", "knull", "slice")
    )
    function = "struct<s:double,L:double,H:double>"
    first = F.struct(cl.identity_summary().alias("f"), F.array().cast(f"array<{function}>").alias("all"))

    def step(acc, e):
        f = cl.compose_step(acc["f"], e["delta"], cfg.lower, cfg.upper)
        return F.struct(f.alias("f"), F.array_append(acc["all"], f).alias("all"))

    blocks = listed.withColumn("fs", F.aggregate("evs", first, step)["all"])
    composed = blocks.select(*keys, "block", "n", F.element_at("fs", -1).alias("f")).select(*keys, "block", "n", "f.*")
    grouped = (
        composed.groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("block", *_FUNCTION))).alias("items"))
        .join(_slice_spans(chunks, fanned), keys)
    )
    starts = _fold_spans(grouped, [*keys, "obs_day"], F.col("x0"), F.col("x1"), F.col("n0"))
    starts = starts.select(*keys, "obs_day", "block", "x0", "x1", "n0")
    return blocks.drop("n").join(starts, [*keys, "block"])


def score_trace(
    events: DataFrame, tiers: DataFrame, cfg: ScoringConfig, calendar: WeeklyCalendar = MONDAYS_2024
) -> DataFrame:
    """The running score after every event of every observation window; each step starts where the last ended."""
    steps = step_frame(relevant_events(events, cfg, calendar), tiers, cfg)
    chunks = chunk_frame(steps, cfg)
    blocks = _traced_blocks(steps, chunks, weekly_chunk_fanout(chunks, cfg, calendar), cfg)
    each = blocks.select(
        "cluid", "obs_day", "x0", "x1", "n0", "fs", F.size("evs").alias("size"), F.posexplode("evs").alias("at", "e")
    )
    at = F.col("at")
    before, f = F.get("fs", at - 1), F.get("fs", at)
    return each.select(
        "cluid",
        F.date_from_unix_date(F.col("obs_day").cast("int")).alias("observation_date"),
        (F.col("n0") + at + 1).cast("bigint").alias("step"),
        "e.event_id",
        "e.tst",
        "e.delta",
        F.when(at == 0, F.col("x0")).otherwise(cl.apply_chunk(F.col("x0"), before)).alias("prior_score"),
        F.when(at == F.col("size") - 1, F.col("x1")).otherwise(cl.apply_chunk(F.col("x0"), f)).alias("score"),
        "e.decay",
        "e.session_points",
        "e.signal_points",
    )


def score_attribution(
    events: DataFrame, tiers: DataFrame, cfg: ScoringConfig, calendar: WeeklyCalendar = MONDAYS_2024
) -> DataFrame:
    """Each window's decay, session and action totals, unclamped sum and clamped steps.

    Events are read and folded once: their chunks also tell how many steps the bounds cut, whatever score
    enters. Days cut into slices keep them here.
    """
    chunks = chunk_frame(step_frame(relevant_events(events, cfg, calendar), tiers, cfg), cfg, with_cuts=True)
    keys = ["cluid", "obs_day"]
    windows = windows_of_chunks(chunks.repartition("cluid"), cfg, calendar).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("bucket", "part", "s", "L", "H", "cuts"))).alias("chunks"),
        F.max(F.col("void").cast("int")).alias("void"),
        F.sum("n_events").alias("n_events"),
        F.sum("sum_decay").alias("total_decay"),
        F.sum("sum_session").alias("total_session_points"),
        F.sum("sum_signal").alias("total_signal_points"),
        F.sum("sum_delta").alias("unclamped_total"),
    )

    def step(acc, c):
        n = acc["n"] + cl.count_cuts(acc["x"], c["cuts"], cfg.lower, cfg.upper)
        return F.struct(cl.apply_chunk(acc["x"], c).alias("x"), n.alias("n"))

    start = F.struct(F.lit(0.0).alias("x"), F.lit(0).cast("bigint").alias("n"))
    return windows.withColumn("end", F.aggregate("chunks", start, step)).select(
        "cluid",
        F.date_from_unix_date(F.col("obs_day").cast("int")).alias("observation_date"),
        "n_events",
        "total_decay",
        "total_session_points",
        "total_signal_points",
        "unclamped_total",
        F.col("end.n").alias("n_clamped_steps"),
        F.when(F.col("void") == 0, F.col("end.x")).alias("score"),
    )


def literal_corrected_score_diff(literal: DataFrame, corrected: DataFrame) -> DataFrame:
    """Both readings' scores per observation, flagged where they differ."""
    both = literal.withColumnRenamed("score", "score_literal").join(
        corrected.withColumnRenamed("score", "score_corrected"), ["cluid", "observation_date"], "full"
    )
    flag = F.col("score_literal").isNull() | F.col("score_corrected").isNull() | differs(
        F.col("score_literal"), F.col("score_corrected")
    )
    return both.select("cluid", "observation_date", "score_literal", "score_corrected", flag.alias("differs"))


def customer_score_trajectory(scores: DataFrame, calendar: WeeklyCalendar = MONDAYS_2024) -> DataFrame:
    """Per customer, the weekly scores as one list in calendar order, NULL for missing weeks."""
    n = len(calendar.dates())
    k = ((F.unix_date("observation_date") - F.lit(calendar.first_day)) / F.lit(7)).cast("int")
    by_week = scores.groupBy("cluid").agg(F.map_from_entries(F.collect_list(F.struct(k, F.col("score")))).alias("m"))
    series = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.try_element_at(F.col("m"), i))
    return by_week.select("cluid", series.alias("weekly_scores")).select(
        "cluid",
        "weekly_scores",
        F.size(F.filter("weekly_scores", lambda x: x.isNotNull())).cast("bigint").alias("n_scored"),
    )


def customer_latest_score(scores: DataFrame) -> DataFrame:
    """Each scored customer's latest observation day with a score, and that score."""
    return scores.groupBy("cluid").agg(
        F.max("observation_date").alias("latest_observation_date"),
        F.max_by("score", "observation_date").alias("score"),
    )


def score_week_over_week(scores: DataFrame) -> DataFrame:
    """Each score with the same customer's score seven days earlier and the change."""
    w = Window.partitionBy("cluid").orderBy("observation_date")
    prev_date = F.lag("observation_date").over(w)
    prev = F.when(prev_date == F.date_sub(F.col("observation_date"), 7), F.lag("score").over(w))
    return scores.select("cluid", "observation_date", "score", prev.alias("prev_score")).withColumn(
        "score_change", F.col("score") - F.col("prev_score")
    )


def score_weekly_summary(scores: DataFrame, grid: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Per observation day with scores: count, bound hits, mean, range and customers without."""
    per_day = scores.groupBy("observation_date").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.count(F.when(F.col("score") == F.lit(cfg.upper), 1)).alias("n_at_upper"),
        F.count(F.when(F.col("score") == F.lit(cfg.lower), 1)).alias("n_at_lower"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    missing = (
        grid.where(F.col("cluid").isNotNull())
        .join(scores.select("cluid", "observation_date"), ["cluid", "observation_date"], "left_anti")
        .groupBy("observation_date")
        .agg(F.count(F.lit(1)).alias("n_without_score"))
    )
    return per_day.join(missing, "observation_date", "left").select(
        "observation_date",
        "n_scores",
        "n_at_upper",
        "n_at_lower",
        "mean_score",
        "min_score",
        "max_score",
        F.coalesce("n_without_score", F.lit(0)).cast("bigint").alias("n_without_score"),
    )


def observations_without_events(
    events: DataFrame, cfg: ScoringConfig, calendar: WeeklyCalendar = MONDAYS_2024
) -> DataFrame:
    """Grid rows of known customers whose window holds no event, with the last earlier event.

    Events shrink to one row per (customer, day); windows with events come from expanding
    those rows, and the latest event before each window start from a running maximum over
    the customer's days merged with the window starts.
    """
    t = micros(F.col("tst"))
    located = events.where(F.col("cluid").isNotNull() & t.isNotNull()).select(
        "cluid", t.alias("t"), day_number_long(t).alias("day")
    )
    days = located.groupBy("cluid", "day").agg(
        F.max((F.col("t") == F.col("day") * F.lit(MICROS_PER_DAY)).cast("int")).alias("midnight"),
        F.max("t").alias("max_t"),
    )
    covering = covering_observation_days(
        F.col("day"), F.col("midnight") == 1, calendar.first_day, calendar.last_day, cfg.lookback_days
    )
    non_empty = days.select("cluid", F.explode(covering).alias("obs_day")).distinct()
    cal = F.array(*[F.lit(d).cast("bigint") for d in range(calendar.first_day, calendar.last_day + 1, 7)])
    customers = events.select("cluid").where(F.col("cluid").isNotNull()).distinct()
    empty = (
        customers.select("cluid", F.explode(cal).alias("obs_day"))
        .join(non_empty, ["cluid", "obs_day"], "left_anti")
    )
    start_us = (F.col("obs_day") - F.lit(cfg.lookback_days)) * F.lit(MICROS_PER_DAY)
    marks = empty.select("cluid", "obs_day", start_us.alias("at"), F.lit(None).cast("bigint").alias("max_t"))
    # A day's events lie strictly before a window start at or after the next midnight.
    facts = days.select(
        "cluid",
        F.lit(None).cast("bigint").alias("obs_day"),
        ((F.col("day") + 1) * F.lit(MICROS_PER_DAY) - 1).alias("at"),
        "max_t",
    )
    w = Window.partitionBy("cluid").orderBy("at", F.col("obs_day").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    merged = marks.unionByName(facts).withColumn("last_t", F.max("max_t").over(w))
    return merged.where(F.col("obs_day").isNotNull()).select(
        "cluid",
        F.date_from_unix_date(F.col("obs_day").cast("int")).alias("observation_date"),
        F.timestamp_micros("last_t").alias("last_event_tst"),
    )


# Score bands for week-to-week movement: (name, lower edge inclusive), checked from the top.
SCORE_BANDS = (("high", 25.0), ("mid", -25.0), ("low", float("-inf")))
NO_SCORE = "none"


def score_band(score: F.Column) -> F.Column:
    expr = None
    for name, edge in SCORE_BANDS:
        cond = score > F.lit(edge) if name == "high" else score >= F.lit(edge)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(score.isNull(), F.lit(NO_SCORE)).otherwise(expr)


def score_band_transitions(scores: DataFrame, calendar: WeeklyCalendar = MONDAYS_2024) -> DataFrame:
    """Customers per (Monday, band a week earlier, band now), for customers scored on either day.

    Bands: high above 25, mid from -25 to 25, low below -25, none without a score. Each score
    row is placed on its own Monday and, shifted by a week, as the previous band of the next
    Monday; an outer equi-join on (customer, Monday) pairs them.
    """
    now = scores.select("cluid", "observation_date", score_band(F.col("score")).alias("to_band"))
    before = scores.select(
        "cluid", F.date_add("observation_date", 7).alias("observation_date"), score_band(F.col("score")).alias("from_band")
    )
    first, last = calendar.first + dt.timedelta(days=7), calendar.last
    pairs = now.join(before, ["cluid", "observation_date"], "full").where(
        F.col("observation_date").between(F.lit(first), F.lit(last))
    )
    return pairs.groupBy(
        "observation_date",
        F.coalesce("from_band", F.lit(NO_SCORE)).alias("from_band"),
        F.coalesce("to_band", F.lit(NO_SCORE)).alias("to_band"),
    ).agg(F.count(F.lit(1)).alias("n_customers"))


# Gap classes (upper edge in days, inclusive, label) for the session-gap histogram.
SESSION_GAP_CLASSES = ((0.0, "same time"), (1.0, "up to 1 day"), (2.0, "1-2 days"), (4.0, "2-4 days"),
                       (7.0, "4-7 days"), (14.0, "7-14 days"), (30.0, "14-30 days"))
SESSION_GAP_OVER = "over 30 days"
SESSION_GAP_FIRST = "first session"


def session_gap_histogram(delays: DataFrame) -> DataFrame:
    """Session starts per week (Monday on or before the UTC date) and class of gap since the
    previous session start, from the session-delay rows; the first session has its own class."""
    gap = F.col("days_since_last_session")
    cls = None
    for edge, label in SESSION_GAP_CLASSES:
        cond = gap <= F.lit(edge)
        cls = F.when(cond, F.lit(label)) if cls is None else cls.when(cond, F.lit(label))
    cls = F.when(gap.isNull(), F.lit(SESSION_GAP_FIRST)).otherwise(cls.otherwise(F.lit(SESSION_GAP_OVER)))
    day = day_number_long(micros(F.col("tst")))
    week = F.date_from_unix_date(week_start_monday(day).cast("int"))
    return delays.groupBy(week.alias("week_start"), cls.alias("gap_class")).agg(
        F.count(F.lit(1)).alias("n_sessions"), F.avg("delay").alias("mean_delay")
    )
