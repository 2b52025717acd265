"""Totals of journalled charges and taxes, with credits positive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import fiscal_window_start, month_label, month_start
from ledgerloom.functions.journal import credit_signed, is_charge, is_tax
from ledgerloom.functions.money import TOTAL, safe_divide, sum_or_zero
from ledgerloom.operators.sequences import period_to_date_window
from ledgerloom.plans.journal.lines import deduplicate_lines
from ledgerloom.plans.tax.reconciliation import get_customer_locations
from ledgerloom.sources.tables import read_table

_AMOUNT_COLUMNS = ("charge_amount", "tax_amount")


def tax_by_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly charges, taxes and effective rates by customer city, state and overall."""
    journal = read_table(spark, data_dir, "journal_lines").filter(
        is_charge() | is_tax()
    )
    locations = get_customer_locations(read_table(spark, data_dir, "billing_accounts"))
    month = month_start("batch_ts").alias("month")
    group_cols = ["month", "cust_state", "cust_city"]
    rollup_level = (
        F.when(F.col("cust_state").isNull(), "month")
        .when(F.col("cust_city").isNull(), "state")
        .otherwise("city")
    )
    return (
        deduplicate_lines(journal, "account_id", month, *_line_amounts())
        .join(locations, "account_id")
        .groupBy(*group_cols)
        .agg(*_amount_totals())
        .rollup(*group_cols)
        .agg(*_amount_totals())
        .filter(F.col("month").isNotNull())
        .select(
            month_label("month").alias("batch_month"),
            rollup_level.alias("level"),
            "cust_state",
            "cust_city",
            *_AMOUNT_COLUMNS,
            safe_divide("tax_amount", "charge_amount").alias("effective_rate"),
        )
    )


def fiscal_window_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals over the fiscal window of each daily tax report refresh.

    A day can only fall in windows starting in July of the same year or the previous two. Running
    totals are computed for all three candidates, then filtered to the window each run date uses.
    """
    # Other lines only mark days that had a batch. Null their IDs so they deduplicate to one per day.
    dedup_id = F.when(is_charge() | is_tax(), F.col("journal_id"))
    daily_totals = (
        read_table(spark, data_dir, "journal_lines")
        .select(dedup_id, F.to_date("batch_ts").alias("day"), *_line_amounts())
        .distinct()
        .groupBy("day")
        .agg(*_amount_totals())
    )
    window_starts = F.array(
        *(F.make_date(F.year("day") - n, F.lit(7), F.lit(1)) for n in range(3))
    )
    running_window = period_to_date_window(["window_start"], ["day"])
    return (
        daily_totals.withColumn("window_start", F.explode(window_starts))
        .filter(F.col("window_start") <= F.col("day"))
        .select(
            F.date_add("day", 1).alias("run_date"),
            "window_start",
            *(
                F.sum(name).over(running_window).cast(TOTAL).alias(name)
                for name in _AMOUNT_COLUMNS
            ),
        )
        .filter(F.col("window_start") == fiscal_window_start("run_date"))
    )


def _line_amounts() -> list[Column]:
    return [
        F.when(is_charge(), credit_signed()).alias("charge_amount"),
        F.when(is_tax(), credit_signed()).alias("tax_amount"),
    ]


def _amount_totals() -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in _AMOUNT_COLUMNS]
