"""Do scores foretell who comes back? Outcomes after each observation, and how well scores order them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.config import MICROS_PER_DAY, ScoringConfig
from cadence.functions.timecols import day_number_long, micros, preceding_observation_days
from cadence.operators.features import session_starts
from cadence.operators.scoring import WeeklyCalendar

#: Days in which a customer has to start a session to have returned.
RETURN_DAYS = 30
#: The Mondays whose next 30 days lie within 2024.
MONDAYS_WITH_OUTCOME = WeeklyCalendar(dt.date(2024, 1, 1), dt.date(2024, 11, 25))
#: Scores closer than this are a tie.
TIE = 1e-6
#: Ranges of scores that are counted separately, per observation day.
SCORE_RANGES = 1000


def with_outcome(
    scores: DataFrame, events: DataFrame, cfg: ScoringConfig, calendar: WeeklyCalendar = MONDAYS_WITH_OUTCOME
) -> DataFrame:
    """The scores of the calendar's days, with whether the customer returned: started a session in the
    RETURN_DAYS days after the observation day's 00:00, that instant excluded."""
    t = micros(F.col("tst"))
    day = day_number_long(t)
    starts = (
        session_starts(events, cfg)
        .where(F.col("cluid").isNotNull() & F.col("tst").isNotNull())
        .select("cluid", day.alias("day"), (t == day * F.lit(MICROS_PER_DAY)).alias("midnight"))
        .distinct()
    )
    before = preceding_observation_days(
        F.col("day"), F.col("midnight"), calendar.first_day, calendar.last_day, RETURN_DAYS
    )
    date = F.date_from_unix_date(F.col("obs_day").cast("int")).alias("observation_date")
    returned = (
        starts.select("cluid", F.explode(before).alias("obs_day"))
        .distinct()
        .select("cluid", date, F.lit(True).alias("returned"))
    )
    asked = scores.where(F.col("observation_date").between(F.lit(calendar.first), F.lit(calendar.last)))
    return asked.join(returned, ["cluid", "observation_date"], "left").withColumn(
        "returned", F.coalesce("returned", F.lit(False))
    )


def score_return_backtest(outcomes: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Per observation day: returned and lapsed customers, and how often a returned one has the higher score.

    concordance is the share of all (returned, lapsed) pairs in which the returned customer's score is
    higher, ties counting half; NULL without a pair. No pair is formed: for each score of a returned
    customer, the lapsed ones below it are twice counted, once with and once without ties.

    Equal scores are summed up first. The range of scores is cut into SCORE_RANGES parts, each counted by
    itself, so that no task has a whole day. Scores within a tie's width of a border are also counted in the
    part beyond it.
    """

    def part_of(score: Column) -> Column:
        share = (score - F.lit(cfg.lower)) / F.lit(cfg.upper - cfg.lower)
        return F.greatest(F.least(F.floor(share * SCORE_RANGES), F.lit(SCORE_RANGES - 1)), F.lit(0)).cast("int")

    by_score = outcomes.groupBy("observation_date", "score").agg(
        F.count_if("returned").alias("returned"), F.count_if(~F.col("returned")).alias("lapsed")
    )
    own = part_of(F.col("score"))
    reached = F.array_distinct(F.array(own, part_of(F.col("score") - TIE), part_of(F.col("score") + TIE)))
    placed = by_score.select("*", own.alias("own"), F.explode(reached).alias("part"))
    at_home = F.col("own") == F.col("part")

    parts = placed.groupBy("observation_date", "part").agg(
        F.sum(F.when(at_home, F.col("returned")).otherwise(0)).alias("returned"),
        F.sum(F.when(at_home, F.col("lapsed")).otherwise(0)).alias("lapsed"),
        F.sum(F.when(F.col("own") < F.col("part"), F.col("lapsed")).otherwise(0)).alias("guests"),
    )
    lower_parts = Window.partitionBy("observation_date").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Guests from the part below are counted with this part's scores, so not with the parts below.
    below = F.coalesce(F.sum("lapsed").over(lower_parts), F.lit(0)) - F.col("guests")
    below = parts.select("observation_date", "part", below.alias("below"))

    frame = "OVER (PARTITION BY observation_date, part ORDER BY score RANGE BETWEEN UNBOUNDED PRECEDING AND {})"
    with_ties = F.expr("sum(lapsed) " + frame.format(f"{TIE * (1 - 1e-9)}D FOLLOWING"))
    without = F.coalesce(F.expr("sum(lapsed) " + frame.format(f"{TIE}D PRECEDING")), F.lit(0))
    wins = (
        placed.select("observation_date", "part", "own", "returned", (with_ties + without).alias("in_part"))
        .where(at_home & (F.col("returned") > 0))
        .join(below, ["observation_date", "part"])
        .groupBy("observation_date")
        .agg(F.sum(F.col("returned") * (F.col("in_part") + 2 * F.col("below")).cast("double")).alias("wins"))
    )
    totals = parts.groupBy("observation_date").agg(
        F.sum("returned").alias("n_returned"), F.sum("lapsed").alias("n_lapsed")
    )
    pairs = F.col("n_returned").cast("double") * F.col("n_lapsed")
    return totals.join(wins, "observation_date", "left").select(
        "observation_date",
        "n_returned",
        "n_lapsed",
        F.when(pairs > 0, F.col("wins") / (2 * pairs)).alias("concordance"),
    )
