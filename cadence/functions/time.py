"""Epoch-millisecond conversions and calendar parts.

Calendar parts are derived from the epoch value itself (UTC days and hours), so they do not
depend on the session time zone or the machine's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to an instant, keeping the milliseconds."""
    return F.timestamp_millis(_col(ms))


def epoch_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds to an instant in whole seconds (the remainder is dropped)."""
    return F.timestamp_seconds((_col(ms) / 1000).cast("long"))


def truncate_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds with the sub-second remainder dropped."""
    c = _col(ms)
    return c - c % 1000


def format_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as 'yyyy-MM-dd HH:mm:ss' text (session zone, UTC by default)."""
    return F.date_format(epoch_to_timestamp(ms), "yyyy-MM-dd HH:mm:ss")


def epoch_day(ms: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def epoch_hour(ms: Column | str) -> Column:
    """The first instant of the UTC hour holding an epoch-millisecond value."""
    return F.timestamp_seconds(F.floor(_col(ms) / MS_PER_HOUR) * 3600)


def weekday_number(day: Column, numbering: str = "sunday1") -> Column:
    """Day of week of a date. ``sunday1``: Sunday=1..Saturday=7; ``monday0``: Monday=0..Sunday=6;
    ``sunday0``: Sunday=0..Saturday=6."""
    if numbering == "sunday1":
        return F.dayofweek(day)
    if numbering == "monday0":
        return F.weekday(day)
    if numbering == "sunday0":
        return F.dayofweek(day) - 1
    raise ValueError(f"unknown weekday numbering {numbering!r}")


def calendar_parts(ms: Column | str, numbering: str = "sunday1") -> list[Column]:
    """hour, day, week (ISO-8601), month, year (calendar) and weekday of an epoch-ms value, in UTC."""
    c = _col(ms)
    day = epoch_day(c)
    return [
        F.pmod(F.floor(c / MS_PER_HOUR), F.lit(24)).cast("int").alias("hour"),
        F.dayofmonth(day).alias("day"),
        F.weekofyear(day).alias("week"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        weekday_number(day, numbering).alias("weekday"),
    ]
