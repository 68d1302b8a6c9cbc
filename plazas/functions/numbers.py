"""Exact rounding of means, so results do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half to even, as an integral decimal.

    ``numerator`` is an integral value and ``denominator`` a positive count.
    Remainder and exact division on decimals carry no floating-point error, so
    ties are detected exactly. Null when the denominator is zero or null.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    rem = n % d
    floor_q = ((n - rem) / d).cast("decimal(38,0)")
    # Remainder takes the dividend's sign; move to the floor for negative values.
    floor_q = F.when(rem < 0, floor_q - 1).otherwise(floor_q)
    rem = F.when(rem < 0, rem + d).otherwise(rem)
    twice = rem * 2
    round_up = (twice > d) | ((twice == d) & ((floor_q % 2) != 0))
    result = F.when(round_up, floor_q + 1).otherwise(floor_q)
    return F.when(d > 0, result)


def mean_half_even(total: Column, count: Column, scale: int, divisor: int = 1, places: int | None = None) -> Column:
    """Mean rounded half to even to ``scale`` decimals, returned as a double.

    ``total`` is an exact sum of values with ``places`` decimals (``scale`` if
    not given), such as a sum of money amounts with two; the mean is
    ``total / (divisor * count)``.
    """
    places = scale if places is None else places
    units = (total * F.lit(10**places)).cast("decimal(38,0)")
    rounded = half_even_quotient(units, count * F.lit(divisor * 10 ** (places - scale)))
    return (rounded.cast("decimal(38,0)") / F.lit(10**scale)).cast("double")
