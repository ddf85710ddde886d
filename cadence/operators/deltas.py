"""Score changes per event: inactivity decay, session-regularity points and action weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.config import (
    FUSED_MINOR_NAMES,
    FUSED_NAME_WEIGHT,
    SESSION_DELAY_BANDS,
    ScoringConfig,
)
from cadence.functions.sizing import broadcast_bounded
from cadence.operators.features import feature_frame, session_starts

# The weight table is a fixed reference list; a larger one is joined by shuffle instead.
MAX_BROADCAST_WEIGHTS = 100_000


def signal_weights(tiers: DataFrame) -> DataFrame:
    """One row per distinct action of the tier table: the weight under both readings.

    weight_corrected: the main-tier weight when the action has one, else the minor-tier weight.
    weight_literal: the minor tier wins when both list the action, and the four names that
    the first version's list fused into two weigh 0.
    """
    fused_parts = [name for parts in FUSED_MINOR_NAMES.values() for name in parts]
    main_first = F.when(F.col("tier") == "main", F.lit(1)).otherwise(F.lit(0))
    minor_first = F.when(F.col("tier") == "minor", F.lit(1)).otherwise(F.lit(0))
    literal_weight = F.when(
        (F.col("tier") == "minor") & F.col("se_action").isin(fused_parts), F.lit(0.0)
    ).otherwise(F.col("weight"))
    return tiers.groupBy("se_action").agg(
        F.max_by(literal_weight, F.struct(minor_first, F.col("list_order"))).cast("double").alias("weight_literal"),
        F.max_by(F.col("weight"), F.struct(main_first, -F.col("list_order"))).cast("double").alias("weight_corrected"),
    )


def weight_table(tiers: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """(se_action, weight) pairs used for scoring in the configured reading."""
    merged = signal_weights(tiers)
    if not cfg.literal:
        return merged.select("se_action", F.col("weight_corrected").alias("weight"))
    spark = tiers.sparkSession
    fused = spark.createDataFrame(
        [(name, FUSED_NAME_WEIGHT) for name in FUSED_MINOR_NAMES], "se_action string, weight double"
    )
    return merged.select("se_action", F.col("weight_literal").alias("weight")).unionByName(fused)


def band_points(delay: Column) -> Column:
    """Points of a session delay: the first band whose upper edge exceeds it."""
    expr = None
    for edge, points in SESSION_DELAY_BANDS:
        cond = delay < F.lit(edge) if edge != float("inf") else F.lit(True)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr


def expected_gap_days(n_sessions: Column, cfg: ScoringConfig) -> Column:
    return F.lit(float(cfg.session_window_days)) / (n_sessions + F.lit(1))


def session_delay_value(gap: Column, n_sessions: Column, cfg: ScoringConfig) -> Column:
    """How late a session start is against the customer's recent rhythm: gap / expected - 1."""
    return gap / expected_gap_days(n_sessions, cfg) - F.lit(1.0)


def session_points(se_action: Column, gap: Column, n_sessions: Column, cfg: ScoringConfig) -> Column:
    measurable = (se_action == F.lit(cfg.session_marker)) & gap.isNotNull() & n_sessions.isNotNull()
    return F.when(measurable, band_points(session_delay_value(gap, n_sessions, cfg))).otherwise(F.lit(0.0))


def decay(gap: Column, cfg: ScoringConfig) -> Column:
    charged = F.lit(-cfg.decay_per_day) * gap
    if cfg.literal:
        return charged
    return F.when(gap.isNull(), F.lit(0.0)).otherwise(charged)


def with_deltas(features: DataFrame, tiers: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Adds decay, session_points, signal_points and delta = (decay + session) + signal."""
    weights = broadcast_bounded(weight_table(tiers, cfg), MAX_BROADCAST_WEIGHTS)
    joined = features.join(weights, "se_action", "left")
    d = decay(F.col("days_since_last_event"), cfg)
    s = session_points(F.col("se_action"), F.col("days_since_last_session"), F.col("n_sessions_30d"), cfg)
    g = F.coalesce(F.col("weight"), F.lit(0.0))
    return (
        joined.withColumn("decay", d)
        .withColumn("session_points", s)
        .withColumn("signal_points", g)
        .withColumn("delta", (F.col("decay") + F.col("session_points")) + F.col("signal_points"))
        .drop("weight")
    )


def scored_event_frame(events: DataFrame, tiers: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Features and deltas of every event that can be scored: non-NULL customer and time."""
    feats = feature_frame(events, cfg).where(F.col("cluid").isNotNull())
    return with_deltas(feats, tiers, cfg)


def event_deltas(events: DataFrame, tiers: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Each scorable event's score change and its three parts."""
    return scored_event_frame(events, tiers, cfg).select(
        "cluid", "event_id", "tst", "se_action", "decay", "session_points", "signal_points", "delta"
    )


def session_delay(events: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Session starts with their expected gap, relative delay and band points.

    In the corrected reading no column depends on other events, so only session starts are read. In
    the literal one, events at the same time multiply the session count.
    """
    feats = feature_frame(events if cfg.literal else session_starts(events, cfg), cfg).where(
        F.col("cluid").isNotNull() & (F.col("se_action") == F.lit(cfg.session_marker))
    )
    n = F.col("n_sessions_30d")
    gap = F.col("days_since_last_session")
    delay = F.when(gap.isNotNull(), session_delay_value(gap, n, cfg))
    return feats.select(
        "cluid",
        "event_id",
        "tst",
        "n_sessions_30d",
        "days_since_last_session",
        expected_gap_days(n, cfg).alias("expected_gap_days"),
        delay.alias("delay"),
        F.when(delay.isNotNull(), band_points(delay)).otherwise(F.lit(0.0)).alias("points"),
    )
