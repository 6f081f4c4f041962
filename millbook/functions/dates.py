"""Date and time helpers.

The predicates compare a date or ``timestamp_ntz`` column directly with literals, so predicate pushdown can skip
Parquet row groups. Nothing here depends on the session time zone.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_format,
    expr,
    lit,
    substring,
    substring_index,
    trunc,
)

from millbook.functions import ColumnOrName, as_column

ONE_DAY = dt.timedelta(days=1)


def add_months(day: dt.date, months: int) -> dt.date:
    """Add ``months`` to ``day``, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(
        year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1])
    )


def first_of_month(day: dt.date, offset: int = 0) -> dt.date:
    return add_months(day.replace(day=1), offset)


def days_ending(end_date: dt.date, num_days: int) -> list[dt.date]:
    """Return ``num_days`` consecutive dates ending on ``end_date``."""
    return [end_date - offset * ONE_DAY for offset in reversed(range(num_days))]


def on_or_before(column: ColumnOrName, end_date: dt.date) -> Column:
    """Match values on or before ``end_date``."""
    return as_column(column) < lit(end_date + ONE_DAY)


def between_days(
    column: ColumnOrName, start_date: dt.date, end_date: dt.date
) -> Column:
    """Match values from ``start_date`` through ``end_date``, inclusive."""
    return (as_column(column) >= lit(start_date)) & on_or_before(column, end_date)


def on_day(column: ColumnOrName, day: dt.date) -> Column:
    return between_days(column, day, day)


def in_months(
    column: ColumnOrName, day: dt.date, start_offset: int = 0, end_offset: int = 0
) -> Column:
    """Match values in the months ``start_offset`` through ``end_offset``, relative to the month of ``day``."""
    return between_days(
        column,
        first_of_month(day, start_offset),
        first_of_month(day, end_offset + 1) - ONE_DAY,
    )


def in_years(
    column: ColumnOrName, day: dt.date, start_offset: int = 0, end_offset: int = 0
) -> Column:
    """Match values in the calendar years ``start_offset`` through ``end_offset``, relative to the year of ``day``."""
    return between_days(
        column,
        dt.date(day.year + start_offset, 1, 1),
        dt.date(day.year + end_offset, 12, 31),
    )


def midnight(day: dt.date) -> Column:
    return lit(day).cast("timestamp_ntz")


def as_date(column: ColumnOrName) -> Column:
    return as_column(column).cast("date")


def month_start(column: ColumnOrName) -> Column:
    """Truncate the column to the first day of its month, aliased as ``month_start``."""
    return trunc(as_date(column), "month").alias("month_start")


def month_offset(column: ColumnOrName, day: dt.date) -> Column:
    """Return the number of calendar months from ``day`` to the column, negative for earlier months."""
    return (F.year(column) - day.year) * 12 + F.month(column) - day.month


def display_date(column: ColumnOrName) -> Column:
    return date_format(column, "dd/MM/yyyy")


def time_of_day(column: ColumnOrName) -> Column:
    """Format the time part of a timestamp as HH:mm:ss."""
    return substring(substring_index(as_column(column).cast("string"), " ", -1), 1, 8)


def elapsed(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole 24-hour days, hours or minutes from ``start`` to ``end``, truncated toward zero."""
    return call_function(
        "div", as_column(end) - as_column(start), expr(f"INTERVAL '1' {unit}")
    )


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast(
        "double"
    ) / 3600
