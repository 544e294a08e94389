"""Column-level helpers: rounding, missing values, bar-time parsing."""

from marketbars.functions.numeric import (
    nan_to_null,
    round_half_even,
    round_half_up,
)
from marketbars.functions.bar_time import parse_bar_time

__all__ = [
    "nan_to_null",
    "parse_bar_time",
    "round_half_even",
    "round_half_up",
]
