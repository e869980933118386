"""Date arithmetic in the shop's local time, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    floor,
    lit,
    make_date,
    make_ym_interval,
    month,
    trunc,
    year,
)

UNDATED = "undated"
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: date | None) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` alone would interpret a datetime in the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def shift_months(timestamp: Column, months: int) -> Column:
    """Add calendar months, clamping to month end. Unlike ``add_months``, this preserves the time of day."""
    return timestamp + make_ym_interval(lit(0), lit(months))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def whole_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods. From 23:00 to 01:00 this returns 0, whereas ``datediff`` returns 1."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY)


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(timestamp.cast("date"), "month")


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week as a date."""
    return trunc(timestamp.cast("date"), "week")


def month_label(timestamp: Column) -> Column:
    """Format the timestamp as ``yyyy-MM``, or return ``undated`` if it is null."""
    return coalesce(date_format(timestamp.cast("date"), "yyyy-MM"), lit(UNDATED))


def month_number(timestamp: Column) -> Column:
    """Return the month index counted from year 0, so consecutive months differ by one."""
    date_col = timestamp.cast("date")
    return year(date_col) * 12 + month(date_col) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert an index from ``month_number`` back to the first day of that month."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds``-wide time bucket that contains the timestamp."""
    return floor(
        seconds_between(timestamp_ntz_literal(date.min), timestamp) / bucket_seconds
    )
