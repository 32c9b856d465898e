"""Calendar helpers for columns and Python dates, all independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    get,
    lit,
    quarter,
    trunc,
    unix_seconds,
    weekday,
)

# English month and weekday names.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

SECONDS_PER_DAY = 86_400


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def quarter_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its quarter."""
    return trunc(date_col, "quarter")


def month_index(date_col: Column | str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col)


def quarter_index(date_col: Column | str) -> Column:
    """Return a quarter index that is consecutive across year boundaries."""
    return F.year(date_col) * 4 + quarter(date_col)


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name."""
    return get(lit(MONTH_NAMES), F.month(date_col) - 1)


def day_name(date_col: Column | str) -> Column:
    """Return the full English weekday name."""
    return get(lit(DAY_NAMES), weekday(date_col))


def to_utc_date(timestamp_col: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def date_literal(value: date | None) -> Column:
    """Build a DATE literal via a string to avoid time zone and legacy calendar conversions."""
    return lit(value.isoformat() if value else None).cast("date")


def months_before(base_date: date, months: int) -> date:
    """Subtract months from a date, clamping to the last day of the resulting month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 - months, 12)
    if year < date.min.year:
        return date.min
    return date(
        year, month + 1, min(base_date.day, calendar.monthrange(year, month + 1)[1])
    )
