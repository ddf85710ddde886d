"""Data-quality reports on the event log, the score requests and the weight list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.config import MICROS_PER_DAY
from cadence.functions.text import edit_candidates
from cadence.functions.timecols import micros, to_day_number
from cadence.operators.deltas import signal_weights
from cadence.sources.tables import DECLARED_LENGTHS


def _checks_to_rows(df: DataFrame, names: list[str]) -> DataFrame:
    """One row per check from a one-row frame with one count column per check."""
    return df.unpivot([], names, "check_name", "n_rows").select(
        "check_name", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def _n(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _repeat_count(df: DataFrame, columns: list[str]) -> DataFrame:
    """Copies beyond the first of identical rows, as a one-row frame."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.sum(F.col("c") - F.lit(1)).alias("repeated_row"))
    )


def event_quality_report(events: DataFrame, year: int = 2024) -> DataFrame:
    """Rows failing each check of the landed log; a row can fail several, every check reported."""
    t = micros(F.col("tst"))
    lo = to_day_number(dt.date(year, 1, 1)) * MICROS_PER_DAY
    hi = to_day_number(dt.date(year + 1, 1, 1)) * MICROS_PER_DAY
    too_long_text = (F.length("event_type") > DECLARED_LENGTHS["event_type"]) | (
        F.length("se_action") > DECLARED_LENGTHS["se_action"]
    )
    rows = events.agg(
        _n(F.col("cluid").isNull()).alias("null_cluid"),
        _n(F.col("tst").isNull()).alias("null_tst"),
        _n(F.col("event_type").isNull()).alias("null_event_type"),
        _n(F.col("se_action").isNull()).alias("null_se_action"),
        _n(F.length("cluid") > DECLARED_LENGTHS["cluid"]).alias("cluid_too_long"),
        _n(too_long_text).alias("text_too_long"),
        _n(F.col("cluid").isNotNull() & ~F.col("cluid").rlike(r"^[0-9]{8}\z")).alias("cluid_not_8_digits"),
        _n(t.isNotNull() & ((t < F.lit(lo)) | (t >= F.lit(hi)))).alias("tst_outside_2024"),
        _n((micros(F.col("loaded_at")) - t) > F.lit(MICROS_PER_DAY)).alias("loaded_over_1_day_late"),
    )
    repeated = _repeat_count(events, list(events.columns))
    names = [
        "null_cluid",
        "null_tst",
        "null_event_type",
        "null_se_action",
        "cluid_too_long",
        "text_too_long",
        "cluid_not_8_digits",
        "tst_outside_2024",
        "repeated_row",
        "loaded_over_1_day_late",
    ]
    return _ordered_checks(_union_checks([rows, repeated]), names)


def _union_checks(aggregates: list[DataFrame]) -> DataFrame:
    """Stacks one-row check aggregates into (check_name, n_rows) rows."""
    out = None
    for agg in aggregates:
        part = _checks_to_rows(agg, list(agg.columns))
        out = part if out is None else out.unionByName(part)
    return out


def _ordered_checks(checks: DataFrame, names: list[str]) -> DataFrame:
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("check_name"))
    return checks.orderBy(order).select("check_name", "n_rows")


def request_quality_report(requests: DataFrame, events: DataFrame, year: int = 2024) -> DataFrame:
    """Score requests failing each check; a row can fail several, every check reported."""
    known = events.select("cluid").where(F.col("cluid").isNotNull()).distinct()
    asked = requests.where(F.col("cluid").isNotNull())
    unknown = asked.join(known, "cluid", "left_anti").agg(F.count(F.lit(1)).alias("unknown_customer"))
    d = F.col("observation_date")
    rows = requests.agg(
        _n(F.col("cluid").isNull()).alias("null_cluid"),
        _n(d.isNull()).alias("null_date"),
        _n(d.isNotNull() & (F.dayofweek(d) != 2)).alias("not_monday"),
        _n(d.isNotNull() & (F.year(d) != year)).alias("outside_2024"),
    )
    repeated = _repeat_count(requests, list(requests.columns))
    questions = (
        requests.where(F.col("cluid").isNotNull() & d.isNotNull())
        .groupBy("cluid", "observation_date")
        .agg(F.countDistinct("request_id").alias("ids"))
        .agg(F.sum(F.col("ids") - F.lit(1)).alias("repeated_question"))
    )
    names = ["null_cluid", "null_date", "unknown_customer", "not_monday", "outside_2024", "repeated_row", "repeated_question"]
    return _ordered_checks(_union_checks([rows, unknown, repeated, questions]), names)


def unknown_action_report(events: DataFrame, tiers: DataFrame, vocabulary: DataFrame, max_distance: int = 2) -> DataFrame:
    """Actions in the log that earn no weight, with the nearest weighted name by edit distance.

    Candidate pairs come from an equi-join on shared deletion variants (two strings within k
    edits share a string reachable by at most k deletions from each), then the exact
    Levenshtein distance is checked; no action is compared with every weighted name.
    """
    weighted = tiers.select("se_action").distinct()
    actions = (
        events.where(F.col("se_action").isNotNull())
        .groupBy("se_action")
        .agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct("cluid").alias("n_customers"))
        .join(weighted, "se_action", "left_anti")
    )
    vocab = vocabulary.where(F.col("kind") == "se_action").select(
        F.col("name").alias("se_action"), F.lit(True).alias("in_vocabulary")
    ).distinct()
    pairs = edit_candidates(
        actions.select(F.col("se_action").alias("a")),
        weighted.select(F.col("se_action").alias("b")),
        "a",
        "b",
        max_distance,
    )
    nearest = (
        pairs.withColumn("dist", F.levenshtein("a", "b"))
        .where(F.col("dist") <= max_distance)
        .groupBy("a")
        .agg(F.min_by("b", F.struct("dist", "b")).alias("nearest_weighted"))
        .withColumnRenamed("a", "se_action")
    )
    return (
        actions.join(vocab, "se_action", "left")
        .join(nearest, "se_action", "left")
        .select(
            "se_action",
            "n_events",
            "n_customers",
            F.coalesce(F.col("in_vocabulary"), F.lit(False)).alias("in_vocabulary"),
            "nearest_weighted",
        )
    )


def unused_weight_report(events: DataFrame, tiers: DataFrame) -> DataFrame:
    """Weighted actions that never occur in the log, with their main-tier-first weight."""
    seen = events.select("se_action").where(F.col("se_action").isNotNull()).distinct()
    return (
        signal_weights(tiers)
        .join(seen, "se_action", "left_anti")
        .select("se_action", F.col("weight_corrected").alias("weight"))
    )
