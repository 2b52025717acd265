"""Charge and tax postings, and the join key that matches a tax to its charge."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import fiscal_window_start
from ledgerloom.functions.journal import debit_signed, is_charge, is_tax

# Join key for matching taxes to charges.
MATCH_KEY = ("account_id", "tax_sync", "batch_ts")

# Service-charge adjustments are taxed per account, not per record. These constants define their
# charging type, source reason codes, reported reason code and tax reason code.
SERVICE_CHARGING_TYPE = "ACC"
SERVICE_REASONS = ("SCRV", "SCSA")
SERVICE_ADJUSTMENT = "SCADJ"
SERVICE_TAX = "SCTX"


def in_fiscal_window(run_date: date) -> Column:
    """Return a predicate for journal lines in the tax reporting window for `run_date`."""
    return F.col("batch_ts") >= fiscal_window_start(F.lit(run_date))


def get_charge_and_tax_lines(journal: DataFrame, run_date: date) -> DataFrame:
    """Return the charge and tax lines in the run date's fiscal window, including duplicates.

    `is_tax` flags the tax lines. Debits are positive in `je_amount`.
    """
    return journal.filter(in_fiscal_window(run_date) & (is_charge() | is_tax())).select(
        "journal_id",
        "account_id",
        F.col("ar_entity_id").alias("element_id"),
        "batch_ts",
        "posting_date",
        "acnt_type",
        "charging_type",
        "reason_code",
        is_tax().alias("is_tax"),
        debit_signed().alias("je_amount"),
    )


def build_charge_and_tax_postings(lines: DataFrame, elements: DataFrame) -> DataFrame:
    """Deduplicate `get_charge_and_tax_lines` output, join receivable elements and add `tax_sync`.

    The journal does not link a tax to its charge, so the `tax_sync` join key is derived on both
    sides. It uses the account for service charges, otherwise a substring of the billing record ID,
    and falls back to the ID of the charged element.
    """
    is_tax_line = F.col("is_tax")
    reason = F.col("reason_code")
    is_service_tax = is_tax_line & (reason == SERVICE_TAX)
    is_service_charge = (
        ~is_tax_line
        & (F.col("charging_type") == SERVICE_CHARGING_TYPE)
        & reason.isin(*SERVICE_REASONS)
    )
    account_key = F.concat(F.col("account_id").cast("string"), F.lit(SERVICE_TAX))
    record_key = F.nullif(F.substring("record_id", 2, 14), F.lit(""))
    element_key = F.when(is_tax_line, F.col("taxable_element_id")).otherwise(
        F.col("element_id")
    )
    tax_sync = F.coalesce(
        F.when(is_service_tax | is_service_charge, account_key),
        record_key,
        element_key.cast("string"),
    )
    reported_reason = F.when(is_service_charge, SERVICE_ADJUSTMENT).otherwise(reason)
    return (
        lines.distinct()
        .join(elements, ["element_id", "account_id"])
        .withColumns({"tax_sync": tax_sync, "reason_code": reported_reason})
    )
