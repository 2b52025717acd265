"""Column expressions for the `journal_lines` table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom import codes
from ledgerloom.functions.money import signed_amount, sum_or_zero
from ledgerloom.functions.text import trim_to_null

# Charging types for fees. These replace the product in line descriptions.
FEE_CHARGING_TYPES = ("LFC", "RCK")


def debit_signed() -> Column:
    """Return the line amount with debits positive, as used for receivables and the ledger."""
    return signed_amount("cr_dr_ind", "DR", "activity_amt")


def credit_signed() -> Column:
    """Return the line amount with credits positive, as used to report charges and taxes."""
    return -debit_signed()


def debit_and_credit_totals() -> list[Column]:
    """Return the `debit_amount` and `credit_amount` aggregates. Non-debits count as credits."""
    is_debit = F.col("cr_dr_ind").eqNullSafe("DR")
    return [
        sum_or_zero("activity_amt", is_debit).alias("debit_amount"),
        sum_or_zero("activity_amt", ~is_debit).alias("credit_amount"),
    ]


def has_invalid_indicator() -> Column:
    """Return true if the debit/credit indicator is null or not exactly 'DR' or 'CR'."""
    return F.col("cr_dr_ind").isNull() | ~F.col("cr_dr_ind").isin("DR", "CR")


def is_charge() -> Column:
    """Return true for the revenue side of a charge."""
    is_charge_activity = F.col("activity_type").isin(*codes.CHARGE_ACTIVITIES)
    return (F.col("logical_acnt") == codes.UNBILLED) & is_charge_activity


def is_tax() -> Column:
    """Return true for a posting to the tax liability account."""
    return F.col("logical_acnt") == codes.TAX_LIABILITY


def line_description() -> Column:
    """Build the journal line description: `activity[-subtype]:account type[:fee or product]`.

    Codes are trimmed for matching, but raw codes in the output keep their stored padding.
    """
    charging_type = F.trim("charging_type")
    product_type = F.trim("product_type")
    item_label = (
        F.when(charging_type.isin(*FEE_CHARGING_TYPES), charging_type)
        .when(product_type.isin(*codes.PRINT_TYPES), "Print")
        .when(product_type == codes.DIGITAL_TYPE, "Digital")
        .when(product_type != "", F.col("product_type"))
    )
    sub_type = F.when(
        trim_to_null("activity_sub_type").isNotNull(), F.col("activity_sub_type")
    )
    return F.concat_ws(
        "",
        "activity_type",
        F.concat(F.lit("-"), sub_type),
        F.lit(":"),
        "acnt_type",
        F.concat(F.lit(":"), item_label),
    )
