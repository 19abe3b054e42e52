"""Date and time expressions for ``timestamp_ntz`` columns. All are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp(moment: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` alone would interpret the value in the local time zone."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def subtract_days(moment: Column, days: int | Column) -> Column:
    """Subtract ``days`` 24-hour periods from a timestamp."""
    return moment - F.make_dt_interval(F.lit(days))


def full_days_between(start: str, end: str) -> Column:
    """Count the complete 24-hour periods from ``start`` to ``end``, given ``end >= start``: 23:00 to 01:00 is 0."""
    return F.expr(f"extract(DAY FROM {end} - {start})")


def floor_days_between(start: str, end: str) -> Column:
    """Like ``full_days_between``, but round down so that ``end`` may precede ``start``: an hour earlier is -1."""
    days = full_days_between(start, end)
    return days - (F.col(start) > subtract_days(F.col(end), days)).cast("int")


def daypart(moment: str) -> Column:
    """Return 1 for morning (hours 7 to 11), 2 for afternoon (12 to 19) and 3 for night."""
    return F.expr(
        f"CASE WHEN hour({moment}) BETWEEN 7 AND 11 THEN 1 WHEN hour({moment}) BETWEEN 12 AND 19 THEN 2 ELSE 3 END"
    )


def year_month(moment: str) -> Column:
    """Return the calendar month as a sortable yyyyMM integer, such as 201103."""
    return F.expr(f"year({moment}) * 100 + month({moment})")


def weekday_name(weekday: str) -> Column:
    """Map a weekday number (Monday = 0) to its English name."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), F.col(weekday))


def format_year_month(column: str) -> Column:
    """Format a yyyyMM integer such as 201103 as '2011 - Mar'."""
    return F.expr(
        f"format_string('%04d - %s', {column} div 100, monthname(make_date(2000, {column} % 100, 1)))"
    )
