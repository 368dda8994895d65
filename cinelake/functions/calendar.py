"""UTC calendar arithmetic on epoch seconds, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Day numbers (days since 1970-01-01) of 0001-01-01 and 9999-12-31.
FIRST_SUPPORTED_DAY = -719162
LAST_SUPPORTED_DAY = 2932896


def epoch_day(epoch_seconds: Column) -> Column:
    """floor(epoch_seconds / 86400) as an exact long, flooring negatives too.

    Whole-number division keeps every 64-bit input exact, cannot overflow and is cheap.  That counts, as Spark may
    evaluate the day anew for each date part.
    """
    seconds = epoch_seconds.cast("long")
    return F.call_function("div", seconds, F.lit(SECONDS_PER_DAY)) - (seconds % SECONDS_PER_DAY < 0).cast("long")


def utc_date(epoch_seconds: Column) -> Column:
    """UTC date of epoch seconds; NULL outside years 1 to 9999."""
    day = epoch_day(epoch_seconds)
    in_range = day.between(FIRST_SUPPORTED_DAY, LAST_SUPPORTED_DAY)
    return F.when(in_range, F.date_from_unix_date(day.cast("int")))


def calendar_parts(epoch_seconds: Column) -> dict[str, Column]:
    """Year, month, day of month and day of week (1 = Sunday) in UTC.

    The date is 1970-01-01 plus floor(seconds / 86400) days.  Dates outside
    years 1 to 9999 give NULL parts.
    """
    date = utc_date(epoch_seconds)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_week": F.dayofweek(date),
    }


def utc_date_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86400 * 1_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))
