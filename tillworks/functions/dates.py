"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    month,
    trunc,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_day_start(day: date) -> Column:
    """Return midnight UTC on ``day`` as a timestamp literal."""
    return lit(datetime.combine(day, time.min, UTC))


def before(column_name: str, day: date) -> Column:
    """Check whether a timestamp column is before a UTC date. The predicate is pushed down to the Parquet scan."""
    return col(column_name) < utc_day_start(day)


def in_date_range(column_name: str, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp column falls within an inclusive range of UTC dates."""
    return ~before(column_name, start_date) & before(
        column_name, end_date + timedelta(days=1)
    )


def calendar_months_between(start_col: str, end_col: str) -> Column:
    """Return the signed number of calendar months between two date columns."""
    return (year(end_col) - year(start_col)) * 12 + month(end_col) - month(start_col)
