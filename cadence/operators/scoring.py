"""Activity scores: an ordered, clamped fold of each observation window's event deltas.

The window of observation (c, d) is c's events in [d - 90 days, d], both ends at 00:00 UTC.
Copying every event into every window that holds it (up to 13 weekly windows) and folding
each window from scratch would multiply the data by 13 and put a busy account's whole window
in one task. Instead the fold is cut into chunks:

1. Chunk: the events of one customer in one time slice, split at the 00:00 instant so that a
   window's closing midnight can be taken alone. Each chunk is folded once, in the
   partitioning the features already have, into one composed clamp function of three numbers.
2. Window: each customer's chunks are listed in time order, and every Monday's window folds its at most 92 days of
   them, starting at 0.

Work grows with events plus 13 x customer-days, and no task ever holds more than one
customer-slice of events or one customer's chunk summaries.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.config import MICROS_PER_DAY, ScoringConfig
from cadence.functions import clamp as cl
from cadence.functions.timecols import covering_observation_days, micros, mondays_of_year, to_day_number
from cadence.operators.deltas import scored_event_frame, with_deltas
from cadence.operators.slicing import day_bucket, day_of_bucket, with_slices


@dataclass(frozen=True)
class WeeklyCalendar:
    """Observation days: every 7th day from first to last, both included."""

    first: dt.date
    last: dt.date

    @classmethod
    def mondays(cls, year: int) -> "WeeklyCalendar":
        days = mondays_of_year(year)
        return cls(days[0], days[-1])

    @property
    def first_day(self) -> int:
        return to_day_number(self.first)

    @property
    def last_day(self) -> int:
        return to_day_number(self.last)

    def dates(self) -> list[dt.date]:
        out, d = [], self.first
        while d <= self.last:
            out.append(d)
            d += dt.timedelta(days=7)
        return out


MONDAYS_2024 = WeeklyCalendar.mondays(2024)


def step_frame(events: DataFrame, tiers: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Scorable events with their delta and chunk key (bucket, part)."""
    steps = scored_event_frame(events, tiers, cfg)
    midnight = F.col("t") == F.col("day") * F.lit(MICROS_PER_DAY)
    return steps.withColumn("part", F.when(midnight, F.lit(0)).otherwise(F.lit(1)))


def chunk_frame(steps: DataFrame, cfg: ScoringConfig, with_cuts: bool = False) -> DataFrame:
    """One row per (customer, slice, part) with its folded steps.

    ``s``, ``L``, ``H`` is the composed function of the chunk's events, in order. ``void`` marks a
    chunk holding a missing delta (literal reading only). ``cuts``, if asked for, tells how many steps the
    bounds cut.
    """
    # Of a repeated event's copies the first has the gap, so its delta is missing or the smallest.
    ordered = F.sort_array(F.collect_list(F.struct("t", "event_id", "delta")))
    grouped = steps.groupBy("k", "knull", "slice", "bucket", "refined", "part").agg(
        ordered.alias("evs"),
        F.count(F.lit(1)).alias("n_events"),
        F.sum("decay").alias("sum_decay"),
        F.sum("session_points").alias("sum_session"),
        F.sum("signal_points").alias("sum_signal"),
        F.sum("delta").alias("sum_delta"),
    )
    deltas = F.transform(F.col("evs"), lambda e: e["delta"])
    summary = cl.fold_summary(deltas, cfg.lower, cfg.upper)
    return grouped.select(
        F.col("k").alias("cluid"),
        "bucket",
        "refined",
        day_of_bucket(F.col("bucket")).alias("day"),
        "part",
        "n_events",
        "sum_decay",
        "sum_session",
        "sum_signal",
        "sum_delta",
        summary["s"].alias("s"),
        summary["L"].alias("L"),
        summary["H"].alias("H"),
        F.exists(F.col("evs"), lambda e: e["delta"].isNull()).alias("void"),
        *([cl.cut_counts(deltas, cfg.lower, cfg.upper).alias("cuts")] if with_cuts else []),
    )


def day_chunks(chunks: DataFrame) -> DataFrame:
    """Chunks of whole (customer, day, part): refined days' sub-slice chunks composed into one.

    Days cut into sub-slices are folded once more, in slice order, so that a window never holds
    more than one chunk per day and part. Chunks of other days pass through unchanged.
    """
    plain = chunks.where(~F.col("refined"))
    split = chunks.where(F.col("refined"))
    g = split.groupBy("cluid", "day", "part").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "s", "L", "H"))).alias("sl"),
        F.sum("n_events").alias("n_events"),
        F.sum("sum_decay").alias("sum_decay"),
        F.sum("sum_session").alias("sum_session"),
        F.sum("sum_signal").alias("sum_signal"),
        F.sum("sum_delta").alias("sum_delta"),
        F.max(F.col("void").cast("int")).alias("void"),
    )
    composed = F.aggregate("sl", cl.identity_summary(), lambda acc, c: cl.compose_summary(acc, c))
    merged = g.select(
        "cluid",
        day_bucket(F.col("day")).alias("bucket"),
        F.lit(True).alias("refined"),
        "day",
        "part",
        "n_events",
        "sum_decay",
        "sum_session",
        "sum_signal",
        "sum_delta",
        composed["s"].alias("s"),
        composed["L"].alias("L"),
        composed["H"].alias("H"),
        (F.col("void") == 1).alias("void"),
    )
    return plain.unionByName(merged)


def weekly_chunk_fanout(chunks: DataFrame, cfg: ScoringConfig, calendar: WeeklyCalendar) -> DataFrame:
    """Each day chunk once per observation day whose window holds it (at most 13 times).

    A customer's chunks are brought together before they are copied, so that windows can be folded where they lie.
    """
    return windows_of_chunks(day_chunks(chunks).repartition("cluid"), cfg, calendar)


def windows_of_chunks(chunks: DataFrame, cfg: ScoringConfig, calendar: WeeklyCalendar) -> DataFrame:
    """Each chunk as it is, once per observation day whose window holds it."""
    days = covering_observation_days(
        F.col("day"), F.col("part") == 0, calendar.first_day, calendar.last_day, cfg.lookback_days
    )
    return chunks.withColumn("obs_day", F.explode(days))


def _chunk_struct() -> F.Column:
    return F.struct("bucket", "part", "s", "L", "H")


def fold_windows(fanned: DataFrame, keys: list[str], cfg: ScoringConfig) -> DataFrame:
    """Folds each window's chunks in time order. Returns keys, score, n_events and part sums."""
    g = fanned.groupBy(*keys).agg(
        F.sort_array(F.collect_list(_chunk_struct())).alias("chunks"),
        F.max(F.col("void").cast("int")).alias("void"),
        F.sum("n_events").alias("n_events"),
        F.sum("sum_decay").alias("total_decay"),
        F.sum("sum_session").alias("total_session_points"),
        F.sum("sum_signal").alias("total_signal_points"),
        F.sum("sum_delta").alias("unclamped_total"),
    )
    score = F.when(F.col("void") == 1, F.lit(None).cast("double")).otherwise(
        cl.fold_chunks(F.col("chunks"))
    )
    return g.withColumn("score", score).drop("chunks", "void")


def activity_scores(
    events: DataFrame,
    tiers: DataFrame,
    cfg: ScoringConfig,
    calendar: WeeklyCalendar = MONDAYS_2024,
) -> DataFrame:
    """Score of every customer on every observation day whose window holds an event.

    An empty window gives no row. In the corrected reading scores are never NULL and always
    within [lower, upper]; in the literal reading a window holding an event without a gap to
    its predecessor scores NULL.
    """
    return scores_from_chunks(
        chunk_frame(step_frame(relevant_events(events, cfg, calendar), tiers, cfg), cfg), cfg, calendar
    )


def scores_from_chunks(
    chunks: DataFrame, cfg: ScoringConfig, calendar: WeeklyCalendar, wanted: DataFrame | None = None
) -> DataFrame:
    """Scores of the calendar's days from chunks of all events in their windows.

    A customer's chunks are listed once, in time order, and every window folds its part of the list. `wanted`, if
    given, has the days to score for each customer: (cluid, obs_days).
    """
    day, last = F.col("day"), F.lit(cfg.lookback_days)
    chunk = F.struct(
        "bucket", "part", (day + F.col("part")).alias("first"), (day + last).alias("last"), "s", "L", "H", "void"
    )
    customers = (
        chunks.where(day.between(calendar.first_day - cfg.lookback_days, calendar.last_day))
        .groupBy("cluid")
        .agg(F.sort_array(F.collect_list(chunk)).alias("chunks"))
    )
    if wanted is None:
        days = F.sequence(F.lit(calendar.first_day), F.lit(calendar.last_day), F.lit(7)).cast("array<bigint>")
    else:
        customers, days = customers.join(wanted, "cluid"), F.col("obs_days")

    def window(obs_day: Column) -> Column:
        def step(acc: Column, c: Column) -> Column:
            void, score = acc["void"] | c["void"], cl.apply_chunk(acc["score"], c)
            after = F.struct(F.lit(True).alias("any"), void.alias("void"), score.alias("score"))
            return F.when(obs_day.between(c["first"], c["last"]), after).otherwise(acc)

        start = F.struct(F.lit(False).alias("any"), F.lit(False).alias("void"), F.lit(0.0).alias("score"))
        return F.struct(obs_day.alias("obs_day"), F.aggregate("chunks", start, step).alias("end"))

    return customers.select("cluid", F.explode(F.transform(days, window)).alias("w")).where("w.end.any").select(
        "cluid",
        F.date_from_unix_date(F.col("w.obs_day").cast("int")).alias("observation_date"),
        F.when(~F.col("w.end.void"), F.col("w.end.score")).alias("score"),
    )


def relevant_events(events: DataFrame, cfg: ScoringConfig, calendar: WeeklyCalendar) -> DataFrame:
    """The events needed to score the calendar's days, with older history reduced to two rows.

    In the corrected reading an event's features depend only on events at or before it, so
    events after the last observation day's 00:00 are dropped, and so are rows without a customer. Windows start at most
    ``lookback_days`` before the first observation day and their session counts look back
    ``session_window_days`` further; before that point only each customer's last event (for the
    gap to the previous event) and last session start (for the gap to the previous session)
    matter. They are kept as one boundary row each, with negative ids, and no window ever
    reaches them. Both filters reach the Parquet scan. The literal reading looks ahead, so it
    keeps every event.
    """
    return events if cfg.literal else events_for_days(events, cfg, calendar.first_day, calendar.last_day)


def events_for_days(events: DataFrame, cfg: ScoringConfig, first_day: int, last_day: int) -> DataFrame:
    """As relevant_events, in the corrected reading, for observation days given by their day numbers."""

    def midnight(day: int) -> Column:
        return F.timestamp_micros(F.lit(day * MICROS_PER_DAY))

    start = midnight(first_day - cfg.lookback_days - cfg.session_window_days)
    cols = ["event_id", "cluid", "tst", "event_type", "se_action"]
    in_span = (F.col("tst") >= start) & (F.col("tst") <= midnight(last_day))
    recent = events.where(F.col("cluid").isNotNull() & in_span).select(*cols)
    older = events.where(F.col("cluid").isNotNull() & (F.col("tst") < start))
    is_session = F.col("se_action") == F.lit(cfg.session_marker)
    edges = older.groupBy("cluid").agg(
        F.max("tst").alias("last_event"), F.max(F.when(is_session, F.col("tst"))).alias("last_session")
    )
    boundary = F.array(
        F.struct(F.lit(-1).cast("bigint").alias("event_id"), F.col("last_event").alias("tst"), F.lit(None).cast("string").alias("se_action")),
        F.struct(F.lit(-2).cast("bigint").alias("event_id"), F.col("last_session").alias("tst"), F.lit(cfg.session_marker).alias("se_action")),
    )
    last = edges.select("cluid", F.inline(boundary)).where(F.col("tst").isNotNull())
    return recent.unionByName(last.withColumn("event_type", F.lit(None).cast("string")))


def _span(day: Column, cfg: ScoringConfig) -> Column:
    """The number of the span that a day lies in; a span is as long as a window."""
    return F.floor(day / F.lit(cfg.lookback_days + 1))


def request_spans(requests: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Each (cluid, observation_date) with the at most two spans of days that its window touches."""
    obs_day = F.col("obs_day")
    return requests.withColumn("obs_day", F.unix_date("observation_date").cast("bigint")).withColumn(
        "span", F.explode(F.sequence(_span(obs_day - F.lit(cfg.lookback_days), cfg), _span(obs_day, cfg)))
    )


def scores_for_dates(chunks: DataFrame, requests: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Scores for arbitrary (cluid, observation_date) pairs, any weekday, any year.

    ``requests`` holds distinct non-NULL (cluid, observation_date). They meet the chunks in an equi-join on
    customer and span of days, so a customer asked about often never pairs every request with every chunk.
    The requests are only doubled for it, not listed per day: they may be broadcast.
    """
    obs_day, day = F.col("obs_day"), F.col("day")
    spanned = day_chunks(chunks).withColumn("span", _span(day, cfg))
    joined = request_spans(requests, cfg).join(spanned, ["cluid", "span"]).where(
        (day >= obs_day - F.lit(cfg.lookback_days)) & ((day < obs_day) | ((day == obs_day) & (F.col("part") == 0)))
    )
    scored = fold_windows(joined, ["cluid", "observation_date"], cfg)
    return scored.select("cluid", "observation_date", "n_events", "score")


def steps_from_feature_table(features: DataFrame, tiers: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Scoring steps from a stored feature table (the columns of the feature table only).

    Repeated deliveries of one event share (tst, event_id); the copy carrying the real gap
    (NULL or positive) sorts before the copies with gap 0, as in the event order.
    """
    t = micros(F.col("tst"))
    gap = F.col("days_since_last_event")
    feats = (
        features.where(F.col("cluid").isNotNull() & F.col("tst").isNotNull())
        .withColumn("t", t)
        .withColumn("k", F.col("cluid"))
        .withColumn("knull", F.lit(False))
        .withColumn("day", ((F.col("t") - F.pmod(F.col("t"), F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("bigint"))
        .withColumn("copy", F.when(gap.isNull() | (gap > 0), F.lit(1)).otherwise(F.lit(2)).cast("bigint"))
    )
    feats = with_slices(feats, cfg)
    steps = with_deltas(feats, tiers, cfg)
    midnight = F.col("t") == F.col("day") * F.lit(MICROS_PER_DAY)
    return steps.withColumn("part", F.when(midnight, F.lit(0)).otherwise(F.lit(1)))


def scores_from_feature_table(
    features: DataFrame, tiers: DataFrame, cfg: ScoringConfig, calendar: WeeklyCalendar = MONDAYS_2024
) -> DataFrame:
    return scores_from_chunks(chunk_frame(steps_from_feature_table(features, tiers, cfg), cfg), cfg, calendar)
