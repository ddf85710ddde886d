"""Profiles of the event log: totals, distributions, per-customer rates and habits.

Every profile is a grouped aggregation with map-side partial aggregation, so a customer or
action that holds a large share of the rows is pre-combined in each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.config import MICROS_PER_DAY, SESSION_MARKER
from cadence.functions.timecols import (
    covering_observation_days,
    day_number_long,
    day_of_week,
    first_monday_on_or_after,
    micros,
    to_day_number,
    whole_seconds_between,
)

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
#: Event times that one task of `event_summary` counts, about.
VALUES_PER_TASK = 250_000


def _timed(events: DataFrame) -> DataFrame:
    return events.withColumn("t", micros(F.col("tst"))).withColumn("day", day_number_long(F.col("t")))


def event_totals(events: DataFrame) -> DataFrame:
    """All rows and distinct non-NULL customers (exact text)."""
    return events.agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("cluid").alias("n_cluid")
    )


def events_by(events: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of a column (NULL is one group), largest first."""
    return events.groupBy(column).agg(F.count(F.lit(1)).alias("n_events")).orderBy(F.desc("n_events"))


def customer_event_rate(events: DataFrame, days: int = 365, cap: float = 20.0) -> DataFrame:
    """Rows per customer divided by a fixed number of days, capped."""
    n = F.count(F.lit(1))
    rate = F.least(n / F.lit(float(days)), F.lit(float(cap)))
    return events.groupBy("cluid").agg(rate.alias("avg_events_per_day"))


def rate_summary(rates: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum of the rates.

    The exact percentile keeps one counter per distinct value. A rate is a row count over a
    fixed divisor with a cap, so it has at most divisor x cap + 1 distinct values, and the
    buffer stays bounded however many customers there are.
    """
    x = F.col("avg_events_per_day")
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return rates.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg(x).alias("mean_rate"),
        F.stddev_samp(x).alias("std_rate"),
        F.min(x).alias("min_rate"),
        q.alias("q"),
        F.max(x).alias("max_rate"),
    ).select(
        "n_customers",
        "mean_rate",
        "std_rate",
        "min_rate",
        F.col("q")[0].alias("q25_rate"),
        F.col("q")[1].alias("median_rate"),
        F.col("q")[2].alias("q75_rate"),
        "max_rate",
    )


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Rows per UTC date with its weekday (Sunday = 1); NULL times form one group first."""
    t = _timed(events)
    return (
        t.groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select(
            F.date_from_unix_date(F.col("day").cast("int")).alias("date_valid"),
            day_of_week(F.col("day")).alias("dow"),
            "n_events",
        )
        .orderBy(F.asc_nulls_first("date_valid"))
    )


def distinct_customers(events: DataFrame) -> DataFrame:
    """Distinct customer ids as stored, NULL included."""
    return events.select("cluid").distinct()


def event_summary(events: DataFrame) -> DataFrame:
    """Per column: non-NULL count, distinct count, most frequent value and its count.

    Values are compared as text; times are written in UTC with microseconds. Ties for the top
    value go to the smallest text. The tst row also carries the first and last event time.
    """
    columns = ["cluid", "tst", "event_type", "se_action"]
    n = F.count(F.lit(1)).alias("n")
    found = [
        F.sum("n").alias("n_values"),
        F.count(F.lit(1)).alias("n_unique"),
        F.min_by(F.struct("value", "n"), F.struct(-F.col("n"), F.col("value"))).alias("top"),
    ]
    texts = [c for c in columns if c != "tst"]
    long = events.select(*texts).unpivot([], texts, "column_name", "value").where(F.col("value").isNotNull())
    of_texts = long.groupBy("column_name", "value").agg(n).groupBy("column_name").agg(*found)
    # Times sort like their text, so they are counted as they are and only the winner is written out. Most occur
    # once, so they are dealt out before they are counted, to as many tasks as keep the counts of each few.
    tasks = -(-events.count() // VALUES_PER_TASK) or 1
    times = events.select(F.col("tst").alias("value")).where("value IS NOT NULL").repartition(tasks, "value")
    of_times = (
        times.groupBy("value")
        .agg(n)
        .agg(F.lit("tst").alias("column_name"), *found, F.min("value").alias("first_tst"), F.max("value").alias("last_tst"))
        .withColumn("top", F.struct(F.date_format("top.value", TIMESTAMP_TEXT_FORMAT).alias("value"), "top.n"))
    )
    per_column = of_texts.unionByName(of_times, allowMissingColumns=True)
    names = events.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(per_column, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
            F.coalesce(F.col("n_unique"), F.lit(0)).cast("bigint").alias("n_unique"),
            F.col("top.value").alias("top_value"),
            F.col("top.n").alias("top_count"),
            "first_tst",
            "last_tst",
        )
    )


def event_type_action_counts(events: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL customers per (event_type, se_action), NULL a value in both."""
    return events.groupBy("event_type", "se_action").agg(
        F.count(F.lit(1)).alias("n_events"), F.countDistinct("cluid").alias("n_customers")
    )


def _located(events: DataFrame) -> DataFrame:
    return _timed(events).where(F.col("cluid").isNotNull() & F.col("t").isNotNull())


def daily_active_customers(events: DataFrame, marker: str = SESSION_MARKER) -> DataFrame:
    """Distinct customers, distinct session-starting customers and rows per UTC date."""
    t = _located(events)
    return t.groupBy("day").agg(
        F.countDistinct("cluid").alias("n_customers"),
        F.countDistinct(F.when(F.col("se_action") == F.lit(marker), F.col("cluid"))).alias(
            "n_session_customers"
        ),
        F.count(F.lit(1)).alias("n_events"),
    ).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("activity_date"),
        "n_customers",
        "n_session_customers",
        "n_events",
    )


def customer_session_stats(events: DataFrame, marker: str = SESSION_MARKER) -> DataFrame:
    """Per customer: events, session starts, active days, first and last event, mean session gap.

    Consecutive gaps between n ordered session starts add up to last - first, so their mean
    is (last - first) / (n - 1); no ordering or window is needed.
    """
    t = _located(events)
    s = F.when(F.col("se_action") == F.lit(marker), F.col("t"))
    agg = t.groupBy("cluid").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(s).alias("n_sessions"),
        F.countDistinct("day").alias("n_active_days"),
        F.min("tst").alias("first_tst"),
        F.max("tst").alias("last_tst"),
        F.min(s).alias("s_min"),
        F.max(s).alias("s_max"),
    )
    gap = (F.col("s_max") - F.col("s_min")).cast("double") / F.lit(float(MICROS_PER_DAY)) / (
        F.col("n_sessions") - F.lit(1)
    )
    return agg.select(
        "cluid",
        "n_events",
        "n_sessions",
        "n_active_days",
        "first_tst",
        "last_tst",
        F.when(F.col("n_sessions") >= 2, gap).alias("mean_session_gap_days"),
    )


def weekly_active_customers(events: DataFrame, calendar, lookback_days: int = 90) -> DataFrame:
    """Per observation day d: customers active in [d - 7 days, d) and in [d - lookback, d].

    Events are first reduced to distinct (customer, day) pairs; each pair then names the one
    Monday whose trailing week holds it and the at most 13 whose lookback holds it.
    """
    t = _located(events).withColumn("midnight", F.col("t") == F.col("day") * F.lit(MICROS_PER_DAY))
    days = t.groupBy("cluid", "day").agg(F.max(F.col("midnight").cast("int")).alias("midnight"))
    first, last = calendar.first_day, calendar.last_day
    week = days.select("cluid", first_monday_on_or_after(F.col("day") + F.lit(1)).alias("obs_day")).where(
        F.col("obs_day").between(first, last)
    )
    n7 = week.groupBy("obs_day").agg(F.countDistinct("cluid").alias("n_active_7d"))
    covering = covering_observation_days(F.col("day"), F.col("midnight") == 1, first, last, lookback_days)
    n90 = (
        days.select("cluid", F.explode(covering).alias("obs_day"))
        .groupBy("obs_day")
        .agg(F.countDistinct("cluid").alias("n_active_90d"))
    )
    spark = events.sparkSession
    cal = spark.range(first, last + 1, 7).select(F.col("id").alias("obs_day"))
    return (
        cal.join(n7, "obs_day", "left")
        .join(n90, "obs_day", "left")
        .select(
            F.date_from_unix_date(F.col("obs_day").cast("int")).alias("observation_date"),
            F.coalesce("n_active_7d", F.lit(0)).cast("bigint").alias("n_active_7d"),
            F.coalesce("n_active_90d", F.lit(0)).cast("bigint").alias("n_active_90d"),
        )
    )


def late_arrival_report(events: DataFrame, year: int = 2024) -> DataFrame:
    """Per event day of the year: how long rows took to land, in four delay classes."""
    t = _timed(events)
    lo = F.lit(to_day_number(dt.date(year, 1, 1)) * MICROS_PER_DAY)
    hi = F.lit(to_day_number(dt.date(year + 1, 1, 1)) * MICROS_PER_DAY)
    delay = micros(F.col("loaded_at")) - F.col("t")
    minute, hour, day = 60_000_000, 3_600_000_000, MICROS_PER_DAY
    in_year = t.where((F.col("t") >= lo) & (F.col("t") < hi)).withColumn("delay", delay)
    d = F.col("delay")
    agg = in_year.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(d <= minute, 1)).alias("n_within_1m"),
        F.count(F.when((d > minute) & (d <= hour), 1)).alias("n_within_1h"),
        F.count(F.when((d > hour) & (d <= day), 1)).alias("n_within_1d"),
        F.count(F.when(d > day, 1)).alias("n_later"),
        F.max(d).alias("max_delay"),
    )
    return agg.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("event_date"),
        "n_events",
        "n_within_1m",
        "n_within_1h",
        "n_within_1d",
        "n_later",
        whole_seconds_between(F.lit(0), F.col("max_delay")).alias("max_delay_seconds"),
    )

