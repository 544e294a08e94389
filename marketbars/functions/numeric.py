"""Rounding, missing-value and exact-sum helpers shared by every indicator.

Two rounding modes are needed. Indicator values follow the usual numeric
library convention: scale by 10^n, round half to even, scale back. The
analytic queries round half away from zero on the scaled value. Both are
written as built-in expressions so they stay inside whole-stage codegen.
Adding 0.0 turns a negative zero into a positive one, so equal values hash
equally.

Rolling means of prices often land exactly on a rounding tie, so their sums
are taken in decimal arithmetic: the total is exact and independent of the
order in which rows are summed, which keeps results stable across partitions
and runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used for exact sums of prices and of returns.
PRICE_DECIMAL = "decimal(28,8)"
RETURN_DECIMAL = "decimal(28,4)"


def round_half_even(col: Column, places: int) -> Column:
    """Round the scaled value half to even: 0.125 -> 0.12 at 2 places."""
    scale = float(10**places)
    return F.rint(col * scale) / scale + F.lit(0.0)


def round_half_up(col: Column, places: int) -> Column:
    """Round the scaled value half away from zero: 0.125 -> 0.13 at 2 places."""
    scale = float(10**places)
    return F.round(col * scale, 0) / scale + F.lit(0.0)


def nan_to_null(col: Column) -> Column:
    """NaN marks a missing value in vendor feeds; Spark treats it as a number."""
    return F.nanvl(col, F.lit(None).cast("double"))


