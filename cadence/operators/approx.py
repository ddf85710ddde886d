"""Approximate summaries: sketches where an exact answer would cost a full distinct pass.

* Distinct customers per day use HyperLogLog++ with a 1% target error, so a 5% bound holds
  with a wide margin. Days whose estimate is small are recounted exactly; on those the
  exact pass is cheap because the days are small.
* Quantiles use Spark's Greenwald-Khanna summary, whose rank error is below 1 / accuracy.
* Heavy hitters use exact counts per action. The action column has a few hundred distinct
  values, so map-side partial aggregation reduces each task to that many rows before the
  shuffle, which is cheaper than a sketch and has zero error.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.timecols import day_number_long, micros

HLL_RSD = 0.01
# Estimates at or below this are replaced by an exact count (covers the exact range <= 100).
EXACT_BELOW = 200
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_daily(events: DataFrame) -> DataFrame:
    t = micros(F.col("tst"))
    located = events.where(F.col("cluid").isNotNull() & t.isNotNull()).select(
        "cluid", day_number_long(t).alias("day")
    )
    est = located.groupBy("day").agg(F.approx_count_distinct("cluid", HLL_RSD).alias("est"))
    small = est.where(F.col("est") <= EXACT_BELOW).select("day")
    exact = (
        located.join(small, "day", "left_semi")
        .groupBy("day")
        .agg(F.countDistinct("cluid").alias("exact"))
    )
    return est.join(exact, "day", "left").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("activity_date"),
        F.coalesce("exact", "est").cast("bigint").alias("approx_customers"),
    )


def approx_quantiles(df: DataFrame, column: str, probs: list[float], names: list[str], by: list[str] | None = None) -> DataFrame:
    q = F.percentile_approx(column, probs, QUANTILE_ACCURACY).alias("q")
    agg = df.groupBy(*by).agg(q) if by else df.agg(q)
    return agg.select(*(by or []), *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_rate_quartiles(rates: DataFrame) -> DataFrame:
    return approx_quantiles(
        rates, "avg_events_per_day", [0.25, 0.5, 0.75], ["approx_q25", "approx_median", "approx_q75"]
    )


def approx_score_quantiles(scores: DataFrame) -> DataFrame:
    return approx_quantiles(
        scores.where(F.col("score").isNotNull()),
        "score",
        [0.1, 0.5, 0.9],
        ["p10", "p50", "p90"],
        by=["observation_date"],
    )


def approx_top_actions(events: DataFrame, k: int = 20, share: float = 0.02) -> DataFrame:
    """The k most frequent non-NULL actions with their counts, and all others above `share` of the rows.

    Fewer than 1 / share actions can be above it, so only that many are ranked.
    """
    named = events.where(F.col("se_action").isNotNull())
    order = [F.desc("approx_count"), F.asc("se_action")]
    leading = (
        named.groupBy("se_action")
        .agg(F.count(F.lit(1)).alias("approx_count"))
        .orderBy(*order)
        .limit(max(k, ceil(1 / share)))
    )
    frequent = F.col("approx_count") > F.lit(share * named.count())
    return (
        leading.withColumn("place", F.row_number().over(Window.orderBy(*order)))
        .where((F.col("place") <= k) | frequent)
        .drop("place")
    )
