"""Helpers for deduplicating and filtering journal lines."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.functions.columns import ColumnLike
from ledgerloom.functions.dates import is_in_date_range
from ledgerloom.operators.joins import filter_by_id_range


def deduplicate_lines(journal: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Select `journal_id` and the given columns, and drop duplicate rows.

    Rows that share a `journal_id` are exact duplicates, so deduplication only has to shuffle the
    columns a job needs.
    """
    return journal.select("journal_id", *columns).distinct()


def filter_by_batch_date(
    journal: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the rows whose batch date is in the given range.

    A two-column scan first finds the matching `journal_id` range, so the remaining columns are
    read only for that range.
    """
    lines_in_range = journal.filter(is_in_date_range("batch_ts", first_day, last_day))
    return filter_by_id_range(lines_in_range, lines_in_range, "journal_id")
