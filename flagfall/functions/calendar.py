"""Wall-clock arithmetic and calendar grouping keys for trips."""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    expr,
    lit,
    to_date,
    trunc,
    unix_date,
    weekday,
)

from flagfall.functions.numeric import as_column


def format_months(year: int, months: Iterable[int] = range(1, 13)) -> list[str]:
    """Format the given months of a year as yyyy-MM."""
    return [f"{year:04d}-{month:02d}" for month in months]


def month_of_day(day: datetime.date) -> str:
    """Return the month of a date as yyyy-MM."""
    return day.isoformat()[:7]


def dates_in_month(month: str) -> list[datetime.date]:
    """Return all dates in a yyyy-MM month."""
    start = datetime.date.fromisoformat(f"{month}-01")
    return [
        day
        for day in (start + datetime.timedelta(offset) for offset in range(31))
        if day.month == start.month
    ]


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional seconds between two wall-clock timestamps.

    Uses subtraction because ``timestampdiff`` converts through the session time zone, which shifts
    timestamps in a daylight-saving gap by an hour.
    """
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)").cast("double")


def week_start(time: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_date(time), "week")


def month_start(time: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(time), "month")


def month_text(time: Column | str) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return date_format(to_date(time), "yyyy-MM")


def hour_number(date: Column | str, hour: Column | str) -> Column:
    """Return wall-clock hours since the Unix epoch. Every date has 24 hours, so consecutive hours differ by 1."""
    return unix_date(date).cast("bigint") * 24 + as_column(hour)


def hour_start(epoch_hour: Column) -> Column:
    """Convert an ``hour_number`` to the wall-clock timestamp at the start of that hour."""
    return (
        lit("1970-01-01").cast("timestamp_ntz") + expr("INTERVAL 1 HOUR") * epoch_hour
    )


# Grouping keys that can be derived from a timestamp. Weekday 0 is Monday.
CALENDAR_KEYS = {
    "date": to_date,
    "year": F.year,
    "month": month_text,
    "week_start": week_start,
    "dow": weekday,
    "hour": F.hour,
}
