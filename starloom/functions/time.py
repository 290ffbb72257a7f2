"""Time conversions and calendar parts as Spark column expressions.

All results are wall-clock ``timestamp_ntz`` values in UTC, computed without
the session time zone, so they do not move when the zone changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.util import as_col

# SAS day numbers count days from this date.
SAS_EPOCH = "1960-01-01"
# Day numbers (from the SAS epoch) of 0001-01-01 and 9999-12-31, the span a
# Spark DATE can hold.
SAS_MIN_DAY = -715509
SAS_MAX_DAY = 2936549


def _unix_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_millis(ms) -> Column:
    """Epoch milliseconds -> ``timestamp_ntz`` keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", as_col(ms), _unix_epoch())


def epoch_whole_seconds(ms) -> Column:
    """Epoch milliseconds -> ``timestamp_ntz`` at ``floor(ms / 1000)`` seconds."""
    ms = as_col(ms)
    return F.timestamp_add("MILLISECOND", ms - F.pmod(ms, F.lit(1000)), _unix_epoch())


def iso_week(t) -> Column:
    """ISO 8601 week number (2021-01-03 is in week 53)."""
    return F.weekofyear(as_col(t))


def weekday_monday0(t) -> Column:
    """Day of week, Monday = 0 to Sunday = 6."""
    return F.weekday(as_col(t))


def weekday_sunday0(t) -> Column:
    """Day of week, Sunday = 0 to Saturday = 6."""
    return F.dayofweek(as_col(t)) - 1


def weekday_sunday1(t) -> Column:
    """Day of week, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(as_col(t))


WEEKDAY_NUMBERINGS = {
    "monday0": weekday_monday0,
    "sunday0": weekday_sunday0,
    "sunday1": weekday_sunday1,
}


def calendar_parts(t, weekday: str = "monday0") -> dict[str, Column]:
    """hour, day, week, month, year and weekday of a timestamp column."""
    t = as_col(t)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": iso_week(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": WEEKDAY_NUMBERINGS[weekday](t),
    }


def sas_date(days) -> Column:
    """SAS day number (double) -> DATE.

    The day count is truncated toward zero; NULL, NaN and results outside
    years 1 to 9999 give NULL.
    """
    days = as_col(days)
    whole = F.when(~F.isnan(days), days.try_cast("int"))
    in_range = whole.between(SAS_MIN_DAY, SAS_MAX_DAY)
    return F.when(in_range, F.date_add(F.lit(SAS_EPOCH).cast("date"), whole))
