"""Helpers for building column expressions."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*columns: ColumnLike) -> Column:
    """Return true if all columns are non-null."""
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def is_not_deleted(*deleted_flags: ColumnLike) -> Column:
    """Return true if every soft-delete flag is 'N'. A null flag does not satisfy the predicate."""
    return reduce(and_, (as_column(flag) == "N" for flag in deleted_flags))


def fill_null(column: ColumnLike, default: object) -> Column:
    """Replace nulls in the column with a literal default."""
    return F.coalesce(column, F.lit(default))
