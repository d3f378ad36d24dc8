"""Date and time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    last_day,
    month,
    to_date,
    trunc,
    year,
)

SECONDS_PER_DAY = 86_400


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Sunday on or before the given date."""
    day = to_date(timestamp)
    return date_sub(day, dayofweek(day) - 1)


def days_in_month(day: Column | str) -> Column:
    """Return the number of days in the date's calendar month."""
    return dayofmonth(last_day(day))


def date_key(day: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def ntz_epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to whole seconds since 1970-01-01, unaffected by daylight saving time."""
    since_epoch = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return floor(since_epoch.cast("decimal(18,6)")).cast("bigint")
