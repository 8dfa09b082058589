"""Weekday mask, week and time window expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_recording_day(mask: str, date: Column | str) -> Column:
    """Check if a positive weekday bitmask (1 Sunday, 2 Monday ... 64 Saturday) includes ``date``."""
    return (F.col(mask) > 0) & (F.getbit(mask, F.dayofweek(date) - 1) == 1)


def week_start(date: str) -> Column:
    """Return the Sunday on or before ``date``."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def month_start(date: Column | str) -> Column:
    """Return the first day of the month containing ``date``."""
    return F.trunc(date, "month")


def window_start(timestamp: str, minutes: int) -> Column:
    """Return the tumbling window start for a ``TIMESTAMP_NTZ``; ``minutes`` must divide 60."""
    minute = F.minute(timestamp) - F.minute(timestamp) % minutes
    day = F.col(timestamp).cast("date")
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.hour(timestamp),
        minute,
        F.lit(0),
    )


def is_after_day(timestamp: str, date: str) -> Column:
    """Check if a ``TIMESTAMP_NTZ`` falls on a later day than ``date``."""
    return F.col(timestamp).cast("date") > F.col(date)
