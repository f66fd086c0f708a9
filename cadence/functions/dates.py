"""Dates written as day numbers or as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day numbers in the arrival extracts count from this date.
DAY_ZERO = "1960-01-01"


def days_since_1960(days: Column) -> Column:
    """1960-01-01 plus a (possibly fractional) day number; null stays null."""
    return F.date_add(F.lit(DAY_ZERO).cast("date"), days.cast("int"))


def text_date(text: Column, pattern: str) -> Column:
    """Text read as a date in ``pattern``; text that is not such a date gives null."""
    return F.when(F.length(text) == len(pattern), F.try_to_date(text, pattern))
