"""Variance reports comparing print obligation amounts with monthly contract amounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import CRM_SOURCE, DIRECTORY_TYPE, PRINT_TYPES
from ledgerloom.functions import contracts
from ledgerloom.functions.columns import fill_null
from ledgerloom.functions.dates import month_bounds, month_end, term_in_31sts
from ledgerloom.functions.money import CENT, TOTAL
from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.operators.versions import get_latest_by_id
from ledgerloom.plans.contracts.history import (
    SOLD_ITEM_KEY,
    latest_per_item,
    get_processed_versions,
)
from ledgerloom.plans.contracts.obligations import with_revenue_term
from ledgerloom.plans.pricing.products import ISSUE_KEY, get_latest_issue_versions
from ledgerloom.sources.reports import write_report
from ledgerloom.sources.tables import read_table

CUTOFF_MONTH = "2022-10"


def contract_amount_variance(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff_month: str = CUTOFF_MONTH,
    first_start_month: str = "2022-07",
    last_start_month: str = "2022-09",
    output_dir: str | None = None,
) -> DataFrame:
    """Report obligations whose amount differs from term in months times monthly contract amount.

    Covers revenue that starts in the given months. The comparison is exact, even for partial
    months; `life_months` and `life_amount` are doubles only for display. Lines with malformed dates
    are excluded; `obligation_validation` lists them.
    """
    first_day = month_bounds(first_start_month)[0]
    last_day = month_bounds(last_start_month)[1]
    starts_in_range = F.col("revenue_start").between(
        f"{first_day:%Y%m%d}", f"{last_day:%Y%m%d}"
    )
    term_length = F.col("life_in_31sts")
    monthly_amount = F.col("transaction_amount")
    report = (
        _with_term_length(
            _read_priced_obligations(spark, data_dir, cutoff_month).filter(
                starts_in_range
            )
        )
        .filter(term_length * monthly_amount != 31 * F.col("amount"))
        .select(
            "obligation_id",
            "transaction_date",
            "order_id",
            "item_id",
            "revenue_start",
            "revenue_end",
            "product_type",
            "amount",
            "txn_status_code",
            (term_length / 31).alias("life_months"),
            "billing_cycle",
            "transaction_amount",
            "cycle_amount",
            ((term_length * monthly_amount).cast("double") / 31).alias("life_amount"),
        )
    )
    return write_report(report, output_dir)


def billing_cycle_variance(
    spark: SparkSession, data_dir: str, *, cutoff_month: str = CUTOFF_MONTH
) -> DataFrame:
    """Return obligations whose amount differs from issue billing cycle times monthly amount."""
    difference = (F.col("amount") - F.col("cycle_amount")).cast(TOTAL)
    return (
        _read_priced_obligations(spark, data_dir, cutoff_month)
        .filter(difference != 0)
        .select(
            "obligation_id",
            "order_id",
            "item_id",
            "contract_id",
            "amount",
            "billing_cycle",
            "transaction_amount",
            "cycle_amount",
            difference.alias("difference"),
        )
    )


def extended_term_obligations(
    spark: SparkSession, data_dir: str, *, cutoff_month: str | None = None
) -> DataFrame:
    """Return print obligations whose term or issue billing cycle exceeds twelve months.

    Extending a directory is the usual cause of a variance. Each obligation is listed once,
    regardless of source system and status, with the longest cycle of its issue's latest versions
    and the monthly amount of its item's latest processed contract, if available. `priced_as_year`
    flags lines still priced at twelve times the monthly amount. If `cutoff_month` is set, the same
    creation-time cutoff as in the variance reports applies.
    """
    cutoff_filter = _is_created_by_cutoff(cutoff_month) if cutoff_month else F.lit(True)
    obligations = read_table(spark, data_dir, "obligations").filter(cutoff_filter)
    versions = get_processed_versions(
        read_table(spark, data_dir, "contract_versions")
    ).filter(cutoff_filter)
    prices = latest_per_item(
        versions.select(*SOLD_ITEM_KEY, "contract_id", "transaction_amount")
    )
    issues = get_latest_issue_versions(read_table(spark, data_dir, "product_issues"))
    cycles = issues.groupBy(*ISSUE_KEY).agg(
        F.max("billing_cycle").alias("billing_cycle")
    )
    print_obligations = _with_term_length(
        obligations.filter(F.col("product_type").isin(*PRINT_TYPES))
    )
    term_length = F.col("life_in_31sts")
    is_extended = (term_length > 12 * 31) | (F.col("billing_cycle") > 12)
    return (
        join_aggregated_lookup(
            join_aggregated_lookup(print_obligations, cycles, ISSUE_KEY, "left"),
            prices,
            SOLD_ITEM_KEY,
            "left",
        )
        .filter(is_extended)
        .select(
            "obligation_id",
            "source",
            "status",
            "order_id",
            "item_id",
            (term_length / 31).alias("life_months"),
            "billing_cycle",
            "transaction_amount",
            _cycle_amount(),
            "amount",
            (F.col("amount") == 12 * F.col("transaction_amount")).alias(
                "priced_as_year"
            ),
        )
    )


def _read_priced_obligations(
    spark: SparkSession, data_dir: str, cutoff_month: str
) -> DataFrame:
    """Read CRM directory sales joined to their latest active contract and issue version."""
    in_scope = (
        (F.col("source") == CRM_SOURCE)
        & F.isnull("is_coupon")
        & _is_created_by_cutoff(cutoff_month)
    )
    is_sale = (
        contracts.is_complete_order_line()
        & (F.col("product_type") == DIRECTORY_TYPE)
        & (fill_null("txn_status_code", "NO") == "NO")
        & (F.col("amount") > CENT)
    )
    is_active = (
        contracts.is_processed()
        & (F.col("transaction_type") != "C")
        & (F.col("status_name") != contracts.CANCELLED_STATUS)
        & (F.col("transaction_amount") != 0)
    )
    item_key = ["order_id", "item_id"]
    sales = read_table(spark, data_dir, "obligations").filter(in_scope & is_sale)
    issues = get_latest_issue_versions(read_table(spark, data_dir, "product_issues"))
    versions = read_table(spark, data_dir, "contract_versions").filter(
        in_scope & is_active
    )
    prices = versions.select(*item_key, "contract_id", "transaction_amount")
    latest_prices = get_latest_by_id(prices, item_key, "contract_id")
    priced_sales = join_aggregated_lookup(
        sales.join(issues, ISSUE_KEY), latest_prices, item_key
    )
    return priced_sales.select("*", _cycle_amount())


def _is_created_by_cutoff(cutoff_month: str) -> Column:
    """Check whether a row was created by 00:00 on the last day of the month after the cutoff."""
    return F.col("created_ts") <= month_end(
        month_bounds(cutoff_month)[0], months_later=1
    )


def _cycle_amount() -> Column:
    return (
        (F.col("billing_cycle") * F.col("transaction_amount"))
        .cast(TOTAL)
        .alias("cycle_amount")
    )


def _with_term_length(obligations: DataFrame) -> DataFrame:
    """Add `life_in_31sts`, which is null unless both revenue dates are valid."""
    return with_revenue_term(obligations).withColumn(
        "life_in_31sts", term_in_31sts("start_date", "end_date")
    )
