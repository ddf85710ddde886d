"""Repairs the event log before scoring: one row per event, ids and action names in their standard spelling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.sizing import broadcast_bounded
from cadence.functions.timecols import micros, to_day_number
from cadence.config import MICROS_PER_DAY
from cadence.operators.dedup import event_dedup
from cadence.sources.ingest import length_failures

#: White space and format characters of Unicode, which carry no meaning at the ends of a value.
INVISIBLE = r"[\p{IsWhite_Space}\p{Cf}]"
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
MAX_BROADCAST_NAMES = 100_000

#: Event times that can be true: first day, and the day after the last.
LOGGED_DAYS = (dt.date(2024, 1, 1), dt.date(2025, 1, 1))


def trim_invisible(text: Column) -> Column:
    """The text without any mix of white space and format characters at its ends."""
    # A run is tried from its first character only, so long runs inside a text cost nothing.
    return F.regexp_replace(text, rf"\A{INVISIBLE}++|(?<!{INVISIBLE}){INVISIBLE}++\z", "")


def standard_customer(cluid: Column) -> Column:
    """The eight ASCII digits that the id stands for, or the id as it is stored."""
    digits = F.translate(trim_invisible(cluid), FULL_WIDTH_DIGITS, "0123456789")
    return F.when(digits.rlike(r"\A[0-9]{8}\z"), digits).otherwise(cluid)


def standard_actions(events: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Events whose action is a known name but for case and invisible ends get that name; others keep theirs."""
    names = broadcast_bounded(
        vocabulary.where(F.col("kind") == "se_action").select(F.col("name").alias("known")).distinct(), MAX_BROADCAST_NAMES
    )
    exact, cleaned = names.withColumnRenamed("known", "exact"), names.withColumnRenamed("known", "cleaned")
    action = F.col("se_action")
    return (
        events.join(exact, action == F.col("exact"), "left")
        .join(cleaned, F.lower(trim_invisible(action)) == F.col("cleaned"), "left")
        .withColumn("se_action", F.coalesce("exact", "cleaned", action))
        .select(*events.columns)
    )


def unusable_reasons(events: DataFrame) -> Column:
    """Every reason for which an event cannot be scored, as an array that is empty for a usable one."""
    t = micros(F.col("tst"))
    first, end = (F.lit(to_day_number(day) * MICROS_PER_DAY) for day in LOGGED_DAYS)
    reasons = F.array(
        F.when(F.col("cluid").isNull(), "cluid_missing"),
        F.when(t.isNull(), "tst_missing"),
        F.when((t < first) | (t >= end), "tst_outside_log"),
    )
    return F.concat(F.filter(reasons, lambda r: r.isNotNull()), length_failures(events))


def repair_events(landed: DataFrame, vocabulary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repaired events, unusable ones with their reasons); together they hold each event id once.

    Repairing the repaired events again changes nothing. Rows with the same event id are copies.
    """
    once = event_dedup(landed).withColumn("cluid", standard_customer(F.col("cluid")))
    repaired = standard_actions(once, vocabulary)
    judged = repaired.withColumn("reasons", unusable_reasons(repaired))
    usable = judged.where(F.size("reasons") == 0).drop("reasons")
    return usable, judged.where(F.size("reasons") > 0)
