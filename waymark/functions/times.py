"""Date and time helpers that are independent of the session time zone."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS INT))"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    return expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp_col}) / 3600) * 3600)"
    )


def sql_date_literal(day: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{day:%Y-%m-%d}'"


def subtract_year(day: date) -> date:
    """Return the same date one year earlier, clamping February 29 to February 28."""
    days_in_month = calendar.monthrange(day.year - 1, day.month)[1]
    return date(day.year - 1, day.month, min(day.day, days_in_month))


def month_ends(until: date, count: int) -> list[date]:
    """Return the last `count` month-end dates on or before `until`, oldest first."""
    end_dates = []
    day = until + timedelta(days=1)
    for _ in range(count):
        day = day.replace(day=1) - timedelta(days=1)
        end_dates.append(day)
    return end_dates[::-1]
