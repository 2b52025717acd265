"""Column expressions for the `obligations` and `contract_versions` tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom import codes
from ledgerloom.functions.columns import all_not_null, fill_null
from ledgerloom.functions.dates import leading_year

# Status name of a contract that was cancelled after processing.
CANCELLED_STATUS = "Completed - Cancelled"


def is_complete_order_line() -> Column:
    """Return true for a completed obligation that is allocated by order."""
    return (F.col("alloc_map") == "O") & (F.col("status") == "C")


def is_open_print_line() -> Column:
    """Return true for a non-coupon legacy directory obligation not yet flagged by a review."""
    return (
        (F.col("source") == codes.LEGACY_SOURCE)
        & (F.col("product_type") == codes.DIRECTORY_TYPE)
        & (fill_null("is_coupon", "N") == "N")
        & F.col("exclude_n").isNull()
    )


def is_active_in_year(year: int) -> Column:
    """Return whether the obligation earns revenue in the given year. The result is never null.

    Directory revenue is recognized in full at publication; other revenue over the product's term.
    """
    start_year = leading_year("revenue_start")
    end_year = leading_year("revenue_end")
    is_directory = F.col("product_type") == codes.DIRECTORY_TYPE
    last_revenue_year = F.when(is_directory, start_year).when(~is_directory, end_year)
    return fill_null(F.lit(year).between(start_year, last_revenue_year), False)


def link_type() -> Column:
    """Return how the obligation is matched to a contract: 'OrderItem', 'Serial' or 'SerialNew'."""
    serial_link_type = F.when(F.col("txn_status_code").isNull(), "Serial").otherwise(
        "SerialNew"
    )
    return F.when(F.col("serial_id").isNull(), "OrderItem").otherwise(serial_link_type)


def is_processed() -> Column:
    """Return true for a contract version that its sales system has processed."""
    return F.col("status") == "P"


def is_cancelled() -> Column:
    """Return true if a contract version's transaction type or status name marks a cancellation."""
    return (F.col("transaction_type") == "C") | (
        F.col("status_name") == CANCELLED_STATUS
    )


def has_autorenewal_marker() -> Column:
    """Return true for a legacy contract version with any of the three auto-renewal markers."""
    return (F.col("source") == codes.LEGACY_SOURCE) & (
        (F.col("batch_prog_id") == "BCUPDT")
        | (F.col("autorenew_ind") == "Y")
        | (F.col("autorenew") == "A")
    )


def serial_join_key() -> Column:
    """Build the join key for a legacy advertisement with a serial number."""
    return _build_join_key("serial_id")


def item_join_key() -> Column:
    """Build the legacy item join key, used for obligations without a serial number."""
    return _build_join_key("product_code", "issue_num", "item_id", "udac")


def order_join_key() -> Column:
    """Build the join key for an item sold through the CRM."""
    return _build_join_key("order_id", "item_id")


def obligation_join_key() -> Column:
    """Select the key used to join an obligation to its contract versions."""
    source = F.col("source")
    legacy_key = F.coalesce(serial_join_key(), item_join_key())
    return F.when(source == codes.CRM_SOURCE, order_join_key()).when(
        source == codes.LEGACY_SOURCE, legacy_key
    )


def _build_join_key(*columns: str) -> Column:
    """Build a composite key as an array of strings, or null if any column is null.

    Each key type has a distinct length, so all types can share a single column and join.
    """
    return F.when(
        all_not_null(*columns),
        F.array(*(F.col(name).cast("string") for name in columns)),
    )
