"""Date and time expressions whose results do not depend on the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, last_day, lit, month, year


def days_before(day: date, days: int) -> date:
    """Subtract the given number of days from ``day``."""
    return day - timedelta(days=days)


def start_of_day(day: Column | date) -> Column:
    """Return midnight on the given date as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def month_end(date_col: str) -> Column:
    """Return the last day of the month for a date or timestamp column."""
    return last_day(col(date_col).cast("date"))


def calendar_months_between(start_col: str, end_col: str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (year(end_col) - year(start_col)) * 12 + month(end_col) - month(start_col)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the difference between two ``timestamp_ntz`` values in fractional seconds."""
    return (end - start).cast("decimal(24, 6)").cast("double")


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size, epoch-aligned bucket containing the timestamp."""
    epoch_seconds = (timestamp - start_of_day(date(1970, 1, 1))).cast("decimal(24, 6)")
    return floor(
        epoch_seconds / lit(bucket_size.total_seconds()).cast("decimal(13, 3)")
    )
