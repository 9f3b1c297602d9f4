"""Exact rounding rules used by the metrics.

Means are rounded half away from zero (like a SQL numeric average) and
rates to a tenth or a whole percent with halves up; the exact percentile is
in ``lantern.operators.quantiles``. Each is computed with integer
arithmetic, so ties are decided exactly rather than by floating-point
noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_away(total: Column, count: Column) -> Column:
    """Round ``total / count`` half away from zero; null when ``count`` is 0."""
    numerator = F.abs(total) * 2 + count
    rounded = F.floor(numerator / (count * 2)).cast("long")
    exact = numerator - (count * 2) * rounded
    # the double quotient can put the floor one off for very large sums; the
    # exact long remainder, which must lie in [0, 2 * count), corrects it
    fixed = (
        F.when(exact < 0, rounded - 1)
        .when(exact >= count * 2, rounded + 1)
        .otherwise(rounded)
    )
    return F.when(count > 0, F.when(total < 0, -fixed).otherwise(fixed))


def tenths_half_up(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as whole tenths of a percent, halves up."""
    return F.call_function("div", numerator * 2000 + denominator, denominator * 2)


def percent_half_up(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` as a whole percent, halves up."""
    return F.call_function("div", numerator * 200 + denominator, denominator * 2).cast("int")


def tenths_to_decimal(tenths: Column) -> Column:
    """Whole tenths as ``decimal(4,1)``."""
    return (tenths.cast("decimal(6,0)") / F.lit(10)).cast("decimal(4,1)")
