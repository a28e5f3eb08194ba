"""Display formats of the dashboard tables.

All decimals are rounded from the double's exact binary value, ties to even,
through ``format_number`` (Java ``DecimalFormat``); ``format_string('%.2f')``
would round half-up from the decimal text and give other digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pattern(c: Column | str, pattern: str) -> Column:
    return F.call_function("format_number", _col(c), F.lit(pattern))


def count_text(c: Column | str) -> Column:
    """Integer with thousands separators: ``1,234,567``."""
    return F.format_number(_col(c), 0)


def currency_text(c: Column | str) -> Column:
    """Dollars with separators and two decimals: ``$1,234.50``; negative ``$-1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))


def fare_text(c: Column | str) -> Column:
    """Dollars with two decimals and no separators: ``$1234.50``."""
    return F.concat(F.lit("$"), _pattern(c, "0.00"))


def distance_text(c: Column | str) -> Column:
    """Miles with two decimals: ``3.20 mi``."""
    return F.concat(_pattern(c, "0.00"), F.lit(" mi"))


def duration_text(c: Column | str) -> Column:
    """Minutes with one decimal: ``18.4 min``."""
    return F.concat(_pattern(c, "0.0"), F.lit(" min"))


def percentage_text(c: Column | str) -> Column:
    """Percent with one decimal: ``12.3%``."""
    return F.concat(_pattern(c, "0.0"), F.lit("%"))


def hour_text(c: Column | str) -> Column:
    """Hour as two digits and ``:00``: ``07:00``."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%02d:00", c.cast("int")))
