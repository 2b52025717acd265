"""String formatting helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnLike, as_column


def trim_to_null(text: ColumnLike) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def concat_non_null(*parts: ColumnLike) -> Column:
    """Concatenate the non-null parts, returning null only if all parts are null."""
    return F.when(F.coalesce(*parts).isNotNull(), F.concat_ws("", *parts))


def format_decimal(number: ColumnLike) -> Column:
    """Format a decimal without insignificant zeros, e.g. 1200, 24.5, .5, -.05, 0."""
    number_str = as_column(number).cast("string")
    no_trailing_zeros = F.regexp_replace(number_str, r"\.0*$|(\.\d*[1-9])0+$", "$1")
    return F.regexp_replace(no_trailing_zeros, r"^(-?)0\.", "$1.")


def format_rate_range(low: ColumnLike, high: ColumnLike) -> Column:
    """Format a range as 'low to high', or as one number if equal. Null bounds are left blank."""
    range_str = F.concat_ws(
        "", format_decimal(low), F.lit(" to "), format_decimal(high)
    )
    return F.when(as_column(low) == as_column(high), format_decimal(high)).otherwise(
        range_str
    )
