"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation; none calls back into Python."""

from cadence.functions.casts import (
    decimal_int,
    exp_text_to_long,
    empty_as_null,
    round_half_away,
    without_sentinels,
)
from cadence.functions.dates import days_since_1960, text_date
from cadence.functions.time import (
    calendar_parts,
    epoch_day,
    epoch_hour,
    epoch_to_second,
    epoch_to_timestamp,
    format_timestamp,
    weekday_number,
)

__all__ = [
    "calendar_parts",
    "days_since_1960",
    "decimal_int",
    "empty_as_null",
    "epoch_day",
    "epoch_hour",
    "epoch_to_second",
    "epoch_to_timestamp",
    "exp_text_to_long",
    "format_timestamp",
    "round_half_away",
    "text_date",
    "weekday_number",
    "without_sentinels",
]
