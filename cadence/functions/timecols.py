"""Time arithmetic on UTC instants, done on integer microseconds and day numbers.

Working on ``unix_micros`` and whole day numbers keeps every result independent of the
session time zone and inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.config import MICROS_PER_DAY, MICROS_PER_SECOND

EPOCH = dt.date(1970, 1, 1)
# 1970-01-05, day number 4, was a Monday.
MONDAY_RESIDUE = 4


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts)


def day_number(t_micros: Column) -> Column:
    """UTC day number (days since 1970-01-01) of an instant in microseconds; floor division."""
    return (t_micros - F.pmod(t_micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)


def day_number_long(t_micros: Column) -> Column:
    return day_number(t_micros).cast("bigint")


def utc_date(t_micros: Column) -> Column:
    """UTC calendar date of an instant given in microseconds."""
    return F.date_from_unix_date(day_number_long(t_micros).cast("int"))


def date_micros(d: Column) -> Column:
    """Microseconds of 00:00 UTC on a date column."""
    return F.unix_date(d).cast("bigint") * F.lit(MICROS_PER_DAY)


def whole_seconds_between(start_micros: Column, end_micros: Column) -> Column:
    """Whole seconds from start to end, the fraction dropped (truncated toward zero)."""
    diff = end_micros - start_micros
    return F.when(diff >= 0, F.floor(diff / F.lit(MICROS_PER_SECOND))).otherwise(
        -F.floor(-diff / F.lit(MICROS_PER_SECOND))
    ).cast("bigint")


def days_between(start_micros: Column, end_micros: Column) -> Column:
    """Whole seconds between two instants divided by 86400, as a double."""
    return whole_seconds_between(start_micros, end_micros).cast("double") / F.lit(86400.0)


def day_of_week(day: Column) -> Column:
    """Weekday of a day number, Sunday = 1 ... Saturday = 7."""
    return (F.pmod(day + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def week_start_monday(day: Column) -> Column:
    """Day number of the Monday on or before a day number."""
    return day - F.pmod(day - F.lit(MONDAY_RESIDUE), F.lit(7))


def first_monday_on_or_after(day: Column) -> Column:
    return day + F.pmod(F.lit(MONDAY_RESIDUE) - day, F.lit(7))


def to_day_number(d: dt.date) -> int:
    return (d - EPOCH).days


def mondays_of_year(year: int) -> list[dt.date]:
    """Every Monday of a calendar year, in order."""
    d = dt.date(year, 1, 1)
    d += dt.timedelta(days=(7 - d.weekday()) % 7)
    out = []
    while d.year == year:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def covering_observation_days(
    day: Column, midnight: Column, first_day: int, last_day: int, lookback_days: int
) -> Column:
    """Every 7th day from first_day to last_day whose lookback window holds an instant.

    The window of observation day d is [d - lookback, d], both ends at 00:00 UTC and both
    included. An instant on day D lies in it for d in [D + 1, D + lookback], or also d = D when
    the instant is exactly 00:00. Returns at most ceil((lookback + 1) / 7) days.
    """
    lo = day + F.when(midnight, F.lit(0)).otherwise(F.lit(1))
    start = F.greatest(lo + F.pmod(F.lit(first_day) - lo, F.lit(7)), F.lit(first_day))
    end = F.least(day + F.lit(lookback_days), F.lit(last_day))
    return F.when(start <= end, F.sequence(start, end, F.lit(7))).otherwise(
        F.array().cast("array<bigint>")
    )


def preceding_observation_days(
    day: Column, midnight: Column, first_day: int, last_day: int, horizon_days: int
) -> Column:
    """Every 7th day from first_day to last_day whose following days hold an instant.

    The days after observation day d are (d, d + horizon], both at 00:00 UTC, the end included.
    """
    last = F.least(day - midnight.cast("int"), F.lit(last_day))
    start = day - F.lit(horizon_days) + F.when(midnight, F.lit(0)).otherwise(F.lit(1))
    start = F.greatest(start + F.pmod(F.lit(first_day) - start, F.lit(7)), F.lit(first_day))
    return F.when(start <= last, F.sequence(start, last, F.lit(7))).otherwise(F.array().cast("array<bigint>"))
