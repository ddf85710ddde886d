"""Calendar tables: a day spine, its date parts, and the observation days taken from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.timecols import to_day_number


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from start to end, both included, as ``date_valid``."""
    return spark.range(to_day_number(start), to_day_number(end) + 1).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("date_valid")
    )


def calendar_dimension(spine: DataFrame) -> DataFrame:
    """Adds year (calendar year), week (ISO week number) and dow (Sunday = 1 ... Saturday = 7).

    The year is the calendar year while the week is the ISO week, so 2024-12-31 is year 2024,
    week 1.
    """
    d = F.col("date_valid")
    return spine.select("date_valid", F.year(d).alias("year"), F.weekofyear(d).alias("week"), F.dayofweek(d).alias("dow"))


def observation_dates(calendar: DataFrame, dow: int = 2) -> DataFrame:
    """The calendar days of one weekday (Monday = 2 by default) as ``observation_date``."""
    return calendar.where(F.col("dow") == dow).select(F.col("date_valid").alias("observation_date"))
