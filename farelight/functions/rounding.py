"""Rounding and exact, order-independent sums and means.

Money, distance and duration values carry at most four decimals (durations are
whole seconds).  Summing them as whole units of 1/10000 (or seconds) in a
``bigint`` is exact, so a sum or a mean does not depend on how rows are split
over partitions or in which order tasks finish.  The exact integer total is
turned back into a double with one correctly rounded division, and ``round2``
then rounds that double the way Python's ``round(x, 2)`` does: from the
double's exact binary value, ties to even (2.675 gives 2.67, 0.125 gives 0.12).

A ``bigint`` total of 1/10000 units holds about 9.2e14 dollars or miles, far
above any realistic sum; an overflow raises an error rather than a wrong value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_UNITS = 10_000   # 1/10000 of a dollar or a mile
SECONDS_PER_MINUTE = 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: Column | str) -> Column:
    """Round a double to two decimals from its exact binary value, ties to even.

    ``format_number`` with a ``0.00`` pattern formats through Java's
    ``DecimalFormat`` (half-even on the exact binary expansion); nulls, NaN
    and infinities pass through unchanged.
    """
    c = _col(c)
    text = F.call_function("format_number", c, F.lit("0.00"))
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, text.cast("double")).otherwise(c)


def scaled_units(c: Column | str, units: int = MONEY_UNITS) -> Column:
    """Value as a whole number of ``1/units`` (exact for values with that many decimals)."""
    return F.floor(_col(c) * F.lit(float(units)) + F.lit(0.5))


def exact_total(unit_sum: Column | str, units: int = MONEY_UNITS) -> Column:
    """Double nearest to an exact integer total of ``1/units``."""
    return _col(unit_sum).cast("double") / F.lit(float(units))


def exact_mean(unit_sum: Column | str, count: Column | str, units: int = MONEY_UNITS) -> Column:
    """Double nearest to ``unit_sum / (count * units)``; null when ``count`` is 0."""
    return F.try_divide(_col(unit_sum).cast("double"), (_col(count) * F.lit(units)).cast("double"))
