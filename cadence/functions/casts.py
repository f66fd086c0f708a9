"""Text and number coercions used while staging raw inputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal integer: optional sign, digits only.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"


def decimal_int(text: Column, dtype: str = "int") -> Column:
    """The integer a text spells in plain decimal digits; null for empty or other text."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast(dtype))


def empty_as_null(text: Column) -> Column:
    """Empty text becomes null; other text, including spaces, is kept."""
    return F.when(text != "", text)


def exp_text_to_long(text: Column) -> Column:
    """A number written in decimal or exponent form ('1.54108E+12') as a whole number."""
    return text.try_cast("decimal(38,0)").cast("long")


def round_half_away(value: Column) -> Column:
    """Round to a whole number, halves away from zero."""
    return F.round(value, 0)


def without_sentinels(value: Column, sentinels: Iterable[object]) -> Column:
    """Placeholder values read as missing (null stays null)."""
    return F.when(~value.isin(list(sentinels)), value)
