"""Calendar parts of wall-clock pickup times and the weekday names used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names for day_of_week 1 (Sunday) to 7 (Saturday), as the reports print them.
DAY_NAMES = ("Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado")


def month_of_year(ts: Column | str) -> Column:
    """Month 1-12 of a wall-clock timestamp."""
    return F.month(ts)


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a wall-clock timestamp."""
    return F.hour(ts)


def day_of_week(ts: Column | str) -> Column:
    """Day of week 1-7, Sunday first."""
    return F.dayofweek(ts)


def calendar_parts(ts: Column | str) -> tuple[Column, Column, Column]:
    """Month 1-12, hour 0-23 and day of week 1-7 (Sunday first) of a wall-clock timestamp."""
    return month_of_year(ts), hour_of_day(ts), day_of_week(ts)


def day_name(dow: Column | str, names: tuple[str, ...] = DAY_NAMES) -> Column:
    """Name of day_of_week ``dow`` (1 = first name); null outside 1-7."""
    dow = F.col(dow) if isinstance(dow, str) else dow
    return F.when(dow.between(1, len(names)),
                  F.element_at(F.array(*[F.lit(n) for n in names]), dow.cast("int")))


def hour_start(ts: Column | str) -> Column:
    """The full hour that a wall-clock time lies in, whatever the session's time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
