"""Reconciliations between billing lines, revenue items, schedules and postings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import codes
from ledgerloom.functions import revenue
from ledgerloom.functions.columns import is_not_deleted, fill_null
from ledgerloom.functions.journal import credit_signed
from ledgerloom.functions.money import TOTAL, total, sum_or_zero
from ledgerloom.operators.reconcile import find_mismatches
from ledgerloom.sources.tables import read_table


def billing_subledger_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile digital and service charges between billing and the subledger.

    Returns charges that are missing from either side or differ in amount. An item's code
    references its journal line; the parts of a split item are summed before comparison.
    """
    billing_lines = (
        read_table(spark, data_dir, "journal_lines")
        .filter(F.col("logical_acnt") == codes.UNBILLED)
        .filter(F.col("product_type").isin(*codes.DEFERRED_TYPES))
        .select(
            F.col("journal_id").cast("string").alias("reference"),
            F.to_date("batch_ts").alias("batch_day"),
            credit_signed().alias("amount"),
        )
    )
    items = (
        read_table(spark, data_dir, "revenue_items")
        .filter(
            (F.col("book") == codes.BILLING_BOOK)
            & (F.col("source") == codes.LEGACY_SOURCE)
        )
        .filter(is_not_deleted("row_deleted") & F.col("code").isNotNull())
        .select(
            F.substring_index("code", ".", 1).alias("reference"),
            F.col("original_amount").alias("amount"),
        )
    )
    mismatches = find_mismatches(
        billing_lines,
        items,
        "reference",
        missing="not_in_subledger",
        unsupported="not_in_billing",
    )
    return mismatches.select(
        "reference",
        "finding",
        "batch_day",
        F.col("actual_count").alias("item_count"),
        F.col("expected_amount").alias("billing_amount"),
        F.col("actual_amount").alias("subledger_amount"),
    )


def schedule_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active items with zero or multiple active forecasts, or a mismatched schedule total."""
    items = (
        read_table(spark, data_dir, "revenue_items")
        .filter(revenue.is_active())
        .withColumn("active", revenue.active_forecasts().forecast_no)
        .withColumn(
            "forecast_count", fill_null(F.array_size("active"), 0).cast("bigint")
        )
    )
    schedule_totals = (
        read_table(spark, data_dir, "forecast_lines")
        .filter(is_not_deleted("row_deleted"))
        .groupBy("rev_item_id", "forecast_no")
        .agg(F.count("*").alias("lines"), total("trx_amount").alias("amount"))
    )
    is_active_forecast = F.array_contains("active", F.col("forecast_no"))
    difference = (F.col("scheduled_amount") - fill_null("original_amount", 0)).cast(
        TOTAL
    )
    finding = (
        F.when(F.col("forecast_count") == 0, "no_forecast")
        .when(F.col("forecast_count") > 1, "several_forecasts")
        .when(difference != 0, "amount_differs")
    )
    return (
        items.join(schedule_totals, "rev_item_id", "left")
        .groupBy("rev_item_id", "book", "forecast_count", "original_amount")
        .agg(
            F.sum(F.when(is_active_forecast, F.col("lines")).otherwise(0)).alias(
                "line_count"
            ),
            sum_or_zero("amount", is_active_forecast).alias("scheduled_amount"),
        )
        .filter(finding.isNotNull())
        .select(
            "rev_item_id",
            "book",
            finding.alias("finding"),
            "forecast_count",
            "line_count",
            "original_amount",
            "scheduled_amount",
            difference.alias("difference"),
        )
    )


def schedule_ledger_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posted schedule lines and sales postings that are unmatched or differ in amount."""
    schedule_lines = (
        read_table(spark, data_dir, "forecast_lines")
        .filter((F.col("status") == codes.POSTED) & is_not_deleted("row_deleted"))
        .select("forecast_line_id", F.col("trx_amount").alias("amount"))
    )
    earned_amount = -revenue.debit_signed("transactional_amt")
    sales_postings = (
        read_table(spark, data_dir, "accounting_entries")
        .filter(revenue.posts_to(codes.SALES))
        .filter(F.col("forecast_line_id").isNotNull())
        .select("forecast_line_id", earned_amount.alias("amount"))
    )
    mismatches = find_mismatches(
        schedule_lines,
        sales_postings,
        "forecast_line_id",
        missing="not_in_ledger",
        unsupported="not_in_schedule",
    )
    return mismatches.select(
        "forecast_line_id",
        "finding",
        F.col("actual_count").alias("entry_count"),
        F.col("expected_amount").alias("scheduled_amount"),
        F.col("actual_amount").alias("posted_amount"),
        "difference",
    )


def deferred_balance_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose deferred revenue in the ledger differs from their remaining schedule.

    These balances will never amortise to zero, and neither will any balance on an inactive item.
    Both sides cover all items. `scheduled_amount` sums the open (pending or held) lines of an
    item's active forecasts, and `stale_amount` sums its other open lines. `finding` is the first
    match of: 'unknown_item', 'inactive_item', 'not_deferred' (a schedule with no postings),
    'nothing_scheduled' (a balance with no open lines) and 'amount_differs'.
    """
    items = read_table(spark, data_dir, "revenue_items").select(
        "rev_item_id",
        fill_null(revenue.is_active(), False).alias("is_active"),
        revenue.active_forecasts().forecast_no.alias("forecasts"),
    )
    open_totals = (
        read_table(spark, data_dir, "forecast_lines")
        .filter(
            F.col("status").isin(codes.PENDING, codes.HELD)
            & is_not_deleted("row_deleted")
        )
        .groupBy("rev_item_id", "forecast_no")
        .agg(sum_or_zero("trx_amount").alias("open"))
    )
    balances = (
        read_table(spark, data_dir, "accounting_entries")
        .filter(
            revenue.posts_to(codes.DEFERRED_REVENUE) & F.col("rev_item_id").isNotNull()
        )
        .groupBy("rev_item_id")
        .agg(sum_or_zero(-revenue.balance_effect("transactional_amt")).alias("balance"))
    )
    is_active_forecast = fill_null(
        F.array_contains("forecasts", F.col("forecast_no")), False
    )
    finding = (
        F.when(F.isnull("is_active"), "unknown_item")
        .when(~F.col("is_active"), "inactive_item")
        .when(F.count("balance") == 0, "not_deferred")
        .when(F.count("open") == 0, "nothing_scheduled")
        .otherwise("amount_differs")
    )
    deferred_amount = F.col("deferred_amount")
    return (
        open_totals.unionByName(balances, allowMissingColumns=True)
        .join(items, "rev_item_id", "left")
        .groupBy("rev_item_id", "is_active")
        .agg(
            finding.alias("finding"),
            sum_or_zero("open", is_active_forecast).alias("scheduled_amount"),
            sum_or_zero("open", ~is_active_forecast).alias("stale_amount"),
            sum_or_zero("balance").alias("deferred_amount"),
        )
        .withColumn(
            "difference", (deferred_amount - F.col("scheduled_amount")).cast(TOTAL)
        )
        .filter(
            (F.col("difference") != 0) | (~F.col("is_active") & (deferred_amount != 0))
        )
        .drop("is_active")
    )


def unbalanced_subledger_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subledger journals that are unbalanced or contain untyped entries.

    An untyped entry is neither a debit nor a credit. Extracts treat it as a credit while balances
    ignore it, so the two disagree on these journals.
    """
    entry_type = F.col("entry_type")
    difference = F.col("debit_amount") - F.col("credit_amount")
    return (
        read_table(spark, data_dir, "accounting_entries")
        .filter(revenue.is_undeleted_entry())
        .groupBy("je_id")
        .agg(
            F.min("je_date").alias("je_date"),
            F.count("*").alias("entry_count"),
            (F.count("*") - F.count_if(entry_type.isin("D", "C"))).alias(
                "untyped_entries"
            ),
            sum_or_zero("functional_amt", entry_type == "D").alias("debit_amount"),
            sum_or_zero("functional_amt", entry_type == "C").alias("credit_amount"),
        )
        .withColumn("difference", difference.cast(TOTAL))
        .filter((F.col("difference") != 0) | (F.col("untyped_entries") > 0))
    )
