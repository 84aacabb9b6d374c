"""Exact decimal rounding, half away from zero.

Spark's ``avg`` of integers is a double and decimal division stops at a fixed
scale, so rounding either of those to a few places can land on the wrong
side of a half. ``round_ratio`` rounds the exact ratio of two exact numbers
with integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero, as ``decimal(38, places)``.

    ``num`` is an integer or a decimal with at most six places and ``den`` a
    count. NULL when either is NULL or ``den`` is not positive.
    """
    scale = 10 ** places
    d = den.cast("decimal(38,0)")
    scaled = (F.abs(num) * F.lit(scale)).cast("decimal(38,6)")
    rest = scaled % d
    whole = ((scaled - rest) / d).cast("decimal(38,0)")
    magnitude = whole + F.when(rest * 2 >= d, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    value = (signed.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal(38,{places})")
    return F.when(den > 0, value)

