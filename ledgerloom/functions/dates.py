"""Helpers for calendar months, fiscal windows and date strings."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnLike, as_column, fill_null


def month_end(day: date, months_later: int = 0) -> date:
    """Return the last day of the month `months_later` months from `day` (negative for earlier)."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months_later, 12)
    return date(year, month_index + 1, calendar.monthrange(year, month_index + 1)[1])


def month_bounds(month: str) -> tuple[date, date]:
    """Return the first and last day of a month given as 'yyyy-mm'."""
    first_day = date.fromisoformat(f"{month}-01")
    return first_day, month_end(first_day)


def is_in_date_range(date_col: ColumnLike, start_date: date, end_date: date) -> Column:
    """Return true if a date or timestamp falls within the inclusive date range.

    The column is compared without truncation to allow predicate pushdown.
    """
    date_col = as_column(date_col)
    return (date_col >= start_date) & (date_col < end_date + timedelta(days=1))


def month_start(date_col: ColumnLike) -> Column:
    """Truncate to the first day of the month. Cheaper to group by than `month_label`."""
    return F.trunc(F.to_date(date_col), "month")


def month_number(date_col: ColumnLike) -> Column:
    """Return the number of months since January of year 0, for month arithmetic."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_label(date_col: ColumnLike) -> Column:
    """Format a date or timestamp as 'yyyy-mm'."""
    return F.date_format(F.to_date(date_col), "yyyy-MM")


def date_key(date_col: ColumnLike) -> Column:
    """Format a date as 'yyyymmdd'. Null becomes '00', which sorts before all dates."""
    return fill_null(F.date_format(date_col, "yyyyMMdd"), "00")


def period_key(date_col: ColumnLike) -> Column:
    """Format a date as 'yyyymm'. Null becomes '0', which sorts before all months."""
    return fill_null(F.date_format(date_col, "yyyyMM"), "0")


def mixed_date_key(month_from: ColumnLike, day_from: ColumnLike) -> Column:
    """Concatenate 'yyyymm' from one date and 'dd' from another, using '0' for a null part."""
    return F.concat(
        period_key(month_from), fill_null(F.date_format(day_from, "dd"), "0")
    )


def parse_date_key(text: ColumnLike) -> Column:
    """Parse exactly eight digits as a 'yyyymmdd' date. Return null for any other input."""
    text = as_column(text)
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def leading_year(text: ColumnLike) -> Column:
    """Parse the first four characters as a year. Return null unless all four are digits."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]{4}"), text.substr(1, 4).try_cast("int"))


def term_in_31sts(start_date: ColumnLike, end_date: ColumnLike) -> Column:
    """Return the term length, including both dates, in units of 1/31 of a month.

    Equivalent to `31 * months_between(end_date + 1, start_date)`. The result is an integer, so
    comparisons and multiplication by amounts are exact.
    """
    start = as_column(start_date)
    stop = F.date_add(end_date, 1)
    both_month_ends = (start == F.last_day(start)) & (stop == F.last_day(stop))
    day_diff = F.when(both_month_ends, 0).otherwise(F.day(stop) - F.day(start))
    return (month_number(stop) - month_number(start)) * 31 + day_diff


def fiscal_window_start(run_date: ColumnLike) -> Column:
    """Return the 1 July that starts the tax report's journal lookback window.

    The start year is one year before the run date's year if the day before the run date falls in
    August or later, and two years before otherwise.
    """
    years_back = F.when(F.month(F.date_sub(run_date, 1)) >= 8, 1).otherwise(2)
    return F.make_date(F.year(run_date) - years_back, F.lit(7), F.lit(1))


def is_on_or_before_period(year: int, month: int) -> Column:
    """Return true if `fiscal_year` and `period_month` are on or before the given period."""
    return (
        F.col("fiscal_year").cast("bigint") * 12 + F.col("period_month")
        <= year * 12 + month
    )
