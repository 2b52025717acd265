"""Exact decimal arithmetic for money. Amounts are never computed in floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnLike, as_column, fill_null

AMOUNT = "decimal(18,2)"
TOTAL = "decimal(28,2)"
CENT = Decimal("0.01")


def total(amount: ColumnLike) -> Column:
    """Sum the amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: ColumnLike, condition: Column | None = None) -> Column:
    """Sum the amounts, optionally filtered by a condition, returning 0 if there are none."""
    filtered_amount = (
        amount if condition is None else F.when(condition, as_column(amount))
    )
    return fill_null(total(filtered_amount), 0)


def signed_amount(indicator: ColumnLike, debit_code: str, amount: ColumnLike) -> Column:
    """Return debits unchanged and negate the rest, even if the indicator is unknown or null."""
    amount = as_column(amount)
    return F.when(as_column(indicator) == debit_code, amount).otherwise(-amount)


def strict_signed_amount(
    indicator: ColumnLike, debit_code: str, credit_code: str, amount: ColumnLike
) -> Column:
    """Return debits unchanged, credits negated, and null for any other indicator."""
    indicator = as_column(indicator)
    amount = as_column(amount)
    return F.when(indicator == debit_code, amount).when(
        indicator == credit_code, -amount
    )


def percentage_of(amount: ColumnLike, percent: ColumnLike) -> Column:
    """Compute a percentage of an amount, rounded to the cent (half away from zero)."""
    return F.round(as_column(amount) * as_column(percent) * F.lit(CENT), 2)


def prorate(amount: ColumnLike, weight: ColumnLike, total_weight: ColumnLike) -> Column:
    """Compute `amount * weight / total_weight`, rounded to the cent (half away from zero).

    Decimal division rounds its result, which can push a value just below half a cent up to the
    midpoint. Integer division into half-cents avoids this double rounding.
    """
    scaled = as_column(amount) * as_column(weight) * 200
    half_cents = F.call_function("div", scaled, as_column(total_weight))
    return F.round(half_cents * F.lit(CENT / 2), 2).cast(TOTAL)


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the quotient as a double for display, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
