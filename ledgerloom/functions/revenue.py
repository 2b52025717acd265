"""Column expressions for revenue subledger items, schedule lines and accounting entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import (
    ColumnLike,
    is_not_deleted,
    as_column,
    fill_null,
)
from ledgerloom.functions.dates import month_number, period_key
from ledgerloom.functions.money import (
    percentage_of,
    signed_amount,
    strict_signed_amount,
)


def is_undeleted_entry() -> Column:
    """Return true if neither the accounting entry nor its journal or journal detail is deleted."""
    return is_not_deleted("row_deleted", "detail_deleted", "je_deleted")


def posts_to(account_type: str) -> Column:
    """Return true for a non-deleted entry on an account of the given type."""
    return (F.col("acct_type") == account_type) & is_undeleted_entry()


def debit_signed(amount: ColumnLike) -> Column:
    """Return the amount with debits positive, as in extracts. Non-debits count as credits."""
    return signed_amount("entry_type", "D", amount)


def balance_effect(amount: ColumnLike) -> Column:
    """Return an entry's effect on a debit balance, or null if it is neither debit nor credit."""
    return strict_signed_amount("entry_type", "D", "C", amount)


def business_unit(account: ColumnLike = "acct_str") -> Column:
    """Extract the business unit (first segment) from an account string."""
    return F.substring(account, 1, 5)


def gl_account(account: ColumnLike = "acct_str") -> Column:
    """Extract the general ledger account (second segment) from an account string."""
    return F.substring(account, 7, 5)


def posting_kind() -> Column:
    """Classify an entry as a deferral of a billed amount or a schedule line release to revenue."""
    return F.when(F.col("forecast_line_id").isNull(), "AR-UNEARNED").otherwise(
        "UNEARNED-REVENUE"
    )


def position_label(balance: ColumnLike) -> Column:
    """Label a contract balance 'Asset' if debit, 'Liability' if credit, and 'Settled' otherwise."""
    balance = as_column(balance)
    return (
        F.when(balance > 0, "Asset").when(balance < 0, "Liability").otherwise("Settled")
    )


def order_group(order_code: ColumnLike) -> Column:
    """Strip trailing spaces and the four-character suffix from an order code."""
    code = F.rtrim(order_code)
    return F.left(code, F.length(code) - 4)


def undeleted_links(group_type: str) -> Column:
    """Return an item's non-deleted links to non-deleted orders ('O') or customers ('C')."""
    return F.filter(
        "group_links",
        lambda link: (link.group_type == group_type)
        & is_not_deleted(link.link_deleted, link.group_deleted),
    )


def order_codes() -> Column:
    """Return the distinct order codes linked to an item."""
    return F.array_distinct(F.array_compact(undeleted_links("O").ext_id))


def undeleted_forecasts() -> Column:
    """Return an item's non-deleted forecasts, regardless of status."""
    return F.filter("forecasts", lambda forecast: is_not_deleted(forecast.row_deleted))


def active_forecasts() -> Column:
    """Return an item's forecasts that are neither deleted nor superseded."""
    return F.filter("forecasts", is_active)


def is_active(record: Column | None = None) -> Column:
    """Return true if the row, or the given array element, has status 'A' and is not deleted."""
    get_field = F.col if record is None else record.getField
    return (get_field("status") == "A") & is_not_deleted(get_field("row_deleted"))


def is_allocated(allocation: Column) -> Column:
    """Return true for an active allocation in an active bundle."""
    is_bundle_active = (allocation.bundle_status == "A") & is_not_deleted(
        allocation.bundle_deleted
    )
    return allocation.bundle_id.isNotNull() & is_bundle_active & is_active(allocation)


def remaining_percent(allocation: Column) -> Column:
    """Return the percentage of the item left to allocate: 0 if excluded, 100 by default."""
    return F.when(allocation.excluded == "Y", 0).otherwise(
        fill_null(allocation.remaining_pct, 100)
    )


def amount_to_allocate(allocation: Column) -> Column:
    """Return the amount the item contributes to its bundle, rounded to the cent."""
    remaining_amount = percentage_of(
        allocation.orig_amount, remaining_percent(allocation)
    )
    return F.when(allocation.excluded == "Y", 0).otherwise(remaining_amount)


def revenue_date() -> Column:
    """Return a schedule line's journal date if posted, otherwise its scheduled recognition date."""
    is_pending = F.col("actual_date").isNull()
    return F.when(is_pending, F.col("recognition_date")).otherwise(F.col("je_date"))


def recognition_label() -> Column:
    """Return a schedule line's period plus '-F' (forecast), '-C' (catch-up) or '-R' (regular).

    A posted line with no recognition date counts as a catch-up if it has a journal date.
    """
    is_catch_up = fill_null(month_number("recognition_date"), -1) < month_number(
        "je_date"
    )
    suffix = (
        F.when(F.col("actual_date").isNull(), "-F")
        .when(is_catch_up, "-C")
        .otherwise("-R")
    )
    return F.concat(period_key(revenue_date()), suffix)
