"""Filter, aggregate and validate obligation lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import CRM_SOURCE, LEGACY_SOURCE
from ledgerloom.functions import contracts
from ledgerloom.functions.columns import all_not_null, fill_null
from ledgerloom.functions.dates import month_end, parse_date_key
from ledgerloom.functions.money import CENT, total, sum_or_zero
from ledgerloom.operators.joins import (
    filter_groups_with_match,
    join_aggregated_lookup,
    with_group_aggregates,
)
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import read_table

VALUATION_DATE = date(2024, 12, 1)
RESTATED_YEAR = 2021

# Composite key that identifies the sold item an obligation line belongs to.
ITEM_KEY = ("product_code", "issue_num", "udac", "order_id", "item_id")


def get_active_order_lines(
    obligations: DataFrame, year: int, valuation_date: date
) -> DataFrame:
    """Return the completed lines of orders where at least one such line earns revenue in the year.

    Obligations are created some time after their contract, so the creation cutoff is the start of
    the last day of the month following `valuation_date`.
    """
    within_cutoff = F.col("created_ts") <= month_end(valuation_date, months_later=1)
    lines = obligations.filter(contracts.is_complete_order_line() & within_cutoff)
    return filter_groups_with_match(
        lines, ["order_code"], contracts.is_active_in_year(year)
    )


def with_item_totals(lines: DataFrame) -> DataFrame:
    """Add the sold item's total to each line, split into sales, 0.01 placeholders and reversals."""
    amount = F.col("amount")
    return with_group_aggregates(
        lines,
        ITEM_KEY,
        F.count(amount).alias("amount_count"),
        total(amount).alias("total_amount"),
        sum_or_zero(amount, amount > CENT).alias("positive_amount"),
        sum_or_zero(amount, amount == CENT).alias("penny_amount"),
        sum_or_zero(amount, amount < 0).alias("negative_amount"),
    )


def with_revenue_term(obligations: DataFrame) -> DataFrame:
    """Parse the revenue term into `start_date` and `end_date`; invalid dates become null."""
    term = F.struct(
        parse_date_key("revenue_start").alias("start_date"),
        parse_date_key("revenue_end").alias("end_date"),
    )
    # With plain columns, predicate pushdown would repeat the parsing in every later date filter.
    return obligations.select("*", F.inline(F.array(term)))


def orders_active_in_year(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RESTATED_YEAR,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Return the restatement population: all completed lines of orders with revenue in the year.

    Revenue is allocated across an order, so one active line puts the whole order in scope.
    """
    lines = get_active_order_lines(
        read_table(spark, data_dir, "obligations"), year, valuation_date
    )
    line_active = contracts.is_active_in_year(year).alias("line_active")
    return lines.select(
        "obligation_id", "order_code", "product_type", "amount", line_active
    )


def obligation_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed order line with its contract link type and sold item totals."""
    lines = read_table(spark, data_dir, "obligations").filter(
        contracts.is_complete_order_line()
    )
    return with_item_totals(lines).select(
        "obligation_id",
        contracts.link_type().alias("link_type"),
        "amount",
        "amount_count",
        "total_amount",
        "positive_amount",
        "penny_amount",
        "negative_amount",
    )


def obligations_without_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed obligations whose contract is missing, never processed, or cancelled.

    Revenue on these lines has no supporting contract in the sales systems. Versions are aggregated
    to one row per join key first, so contracts with many versions do not fan out the join.
    """
    source = F.col("source")
    contract_id = F.col("contract_id")
    join_keys = F.when(source == CRM_SOURCE, F.array(contracts.order_join_key())).when(
        source == LEGACY_SOURCE,
        F.array(contracts.serial_join_key(), contracts.item_join_key()),
    )
    is_processed = contracts.is_processed()
    is_cancelled = contracts.is_cancelled()
    version_summary = (
        read_table(spark, data_dir, "contract_versions")
        .withColumn("link", F.explode(join_keys))
        .groupBy("link")
        .agg(
            F.count_distinct(contract_id).alias("version_count"),
            F.max(F.when(is_processed, contract_id)).alias("contract_id"),
            F.max(F.when(is_processed & is_cancelled, contract_id)).alias(
                "last_cancellation"
            ),
        )
    )
    obligations = (
        read_table(spark, data_dir, "obligations")
        .filter((F.col("status") == "C") & source.isin(LEGACY_SOURCE, CRM_SOURCE))
        .withColumn("link", contracts.obligation_join_key())
    )
    finding = (
        F.when(F.col("version_count").isNull(), "no_contract")
        .when(contract_id.isNull(), "not_processed")
        .when(contract_id == F.col("last_cancellation"), "cancelled")
    )
    version_count = fill_null("version_count", 0).alias("version_count")
    return (
        join_aggregated_lookup(obligations, version_summary, ["link"], "left")
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
        .select(
            "obligation_id", "source", "amount", "finding", version_count, "contract_id"
        )
    )


def obligation_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Split obligations into valid and invalid rows, and return one row per failed check.

    Valid rows are written to the `sound` table with the revenue term parsed into dates. Invalid
    rows are written to `quarantine` with their original values and their `failed_checks`.
    """
    obligations = read_table(spark, data_dir, "obligations")
    issue_key = ["product_code", "issue_num"]
    issues = read_table(spark, data_dir, "product_issues").select(
        *issue_key, F.lit(1).alias("known")
    )
    start = F.col("start_date")
    end = F.col("end_date")
    failure_conditions = {
        "bad_start": start.isNull(),
        "bad_end": end.isNull(),
        "end_before_start": end < start,
        "no_amount": F.isnull("amount"),
        "no_order": F.isnull("order_code"),
        "no_contract_key": F.isnull("serial_id") & F.isnull("item_id"),
        "unknown_issue": all_not_null(*issue_key) & F.isnull("known"),
    }
    failures = [
        F.when(condition, name) for name, condition in failure_conditions.items()
    ]
    is_valid = F.coalesce(*failures).isNull()
    enriched_df = with_revenue_term(obligations).join(issues, issue_key, "left")
    valid_df = enriched_df.filter(is_valid).withColumns(
        {"revenue_start": start, "revenue_end": end}
    )
    invalid_df = enriched_df.filter(~is_valid).withColumn(
        "failed_checks", F.array_compact(F.array(*failures))
    )

    with Store(spark, output_dir).commit() as txn:
        txn.replace("sound", valid_df.select(*obligations.columns))
        quarantine_df = txn.replace(
            "quarantine", invalid_df.select(*obligations.columns, "failed_checks")
        )
    failed_check = F.explode("failed_checks").alias("failed_check")
    return quarantine_df.select("obligation_id", failed_check, "source", "amount")
