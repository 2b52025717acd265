"""Reports on pending and recognised revenue from recognition schedules."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import CONTRACT_BOOK, PENDING, POSTED
from ledgerloom.functions import revenue
from ledgerloom.functions.columns import is_not_deleted, fill_null
from ledgerloom.functions.dates import month_number, month_start, period_key
from ledgerloom.functions.money import AMOUNT, prorate, total, sum_or_zero
from ledgerloom.sources.reports import write_report
from ledgerloom.sources.tables import read_table


def get_schedule_lines(
    items: DataFrame, lines: DataFrame, forecasts: Column
) -> DataFrame:
    """Join items to the non-deleted lines of the given forecasts, returning each line once.

    Forces a sort-merge join. Spark underestimates the size of the compressed items table after
    column pruning, and would otherwise broadcast the schedules of millions of items.
    """
    forecast_no = F.explode(F.array_distinct(forecasts.forecast_no))
    schedules = items.withColumn("forecast_no", forecast_no).drop(
        "status", "row_deleted"
    )
    undeleted_lines = lines.filter(is_not_deleted("row_deleted"))
    return undeleted_lines.join(schedules.hint("merge"), ["rev_item_id", "forecast_no"])


def get_active_schedule_lines(
    items: DataFrame, lines: DataFrame, *statuses: str
) -> DataFrame:
    """Return schedule lines with the given statuses from the active forecasts of active items."""
    return get_schedule_lines(
        items.filter(revenue.is_active()),
        lines.filter(F.col("status").isin(*statuses)),
        revenue.active_forecasts(),
    )


def deferred_revenue_waterfall(
    spark: SparkSession,
    data_dir: str,
    *,
    book: str = CONTRACT_BOOK,
    output_dir: str | None = None,
) -> DataFrame:
    """Report a book's pending revenue by recognition month, allocation mapping and product.

    Null journal and source codes become empty strings after grouping, so rows may look like
    duplicates. `schedule_status` only flags posted lines, so it is always empty here.
    """
    return write_report(
        _build_waterfall(_read_pending_lines(spark, data_dir, book)), output_dir
    )


def full_revenue_waterfall(
    spark: SparkSession, data_dir: str, *, book: str = CONTRACT_BOOK
) -> DataFrame:
    """Return the revenue waterfall for both deferred and posted revenue.

    A posted line is reported in its journal month, or in period '0' if the journal date is null.
    It is included unless its item is deleted, even if the item was later closed or the forecast
    replaced, so the result covers each contract's full lifetime.
    """
    is_posted = (F.col("status") == POSTED) & is_not_deleted("row_deleted")
    items = _read_book_items(spark, data_dir, book).filter(
        is_not_deleted("row_deleted")
    )
    lines = read_table(spark, data_dir, "forecast_lines").filter(is_posted)
    posted_lines = lines.join(items.drop("status", "row_deleted"), "rev_item_id")
    return _build_waterfall(
        _read_pending_lines(spark, data_dir, book).unionByName(posted_lines)
    )


def remaining_obligations(
    spark: SparkSession,
    data_dir: str,
    *,
    balance_date: date = date(2024, 11, 30),
    book: str = CONTRACT_BOOK,
) -> DataFrame:
    """Bucket each account's unrecognised revenue: overdue, year one, year two, later or undated."""
    due_date = F.col("recognition_date")
    year_one_end, year_two_end = (
        F.add_months(F.lit(balance_date), months) for months in (12, 24)
    )
    buckets = {
        "overdue_amount": due_date <= balance_date,
        "year_one_amount": (due_date > balance_date) & (due_date <= year_one_end),
        "year_two_amount": (due_date > year_one_end) & (due_date <= year_two_end),
        "later_amount": due_date > year_two_end,
        "undated_amount": due_date.isNull(),
    }
    return (
        _read_pending_lines(spark, data_dir, book)
        .groupBy("account_id")
        .agg(
            F.count_distinct("rev_item_id").alias("item_count"),
            *(
                sum_or_zero("trx_amount", cond).alias(name)
                for name, cond in buckets.items()
            ),
            sum_or_zero("trx_amount").alias("total_amount"),
        )
    )


def recognition_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum scheduled revenue by book and month as forecast (-F), regular (-R) or catch-up (-C)."""
    items = read_table(spark, data_dir, "revenue_items").filter(
        is_not_deleted("row_deleted")
    )
    lines = read_table(spark, data_dir, "forecast_lines")
    return (
        get_schedule_lines(items, lines, revenue.undeleted_forecasts())
        .groupBy("book", revenue.recognition_label().alias("recognition_label"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("rev_item_id").alias("item_count"),
            sum_or_zero("trx_amount").alias("amount"),
        )
    )


def daily_rate_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute active forecasts on a daily straight-line basis to validate stored schedules.

    Rounding applies to the cumulative earned amount rather than to each month, so the monthly
    amounts sum exactly to the original amount.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    amount = F.col("original_amount")
    forecasts = (
        read_table(spark, data_dir, "revenue_items")
        .filter(revenue.is_active() & amount.isNotNull())
        .select("rev_item_id", amount, F.inline("forecasts"))
        .filter(revenue.is_active() & (start <= end))
    )
    month_offsets = F.sequence(F.lit(0), month_number(end) - month_number(start))
    monthly_schedule = (
        forecasts.withColumn("offset", F.explode(month_offsets))
        .withColumn("month", F.add_months(month_start(start), "offset"))
        .withColumns(
            {
                "term_days": F.datediff(end, start) + 1,
                "days_before": F.greatest(F.datediff("month", start), F.lit(0)),
                "days_through": F.datediff(F.least(F.last_day("month"), end), start)
                + 1,
            }
        )
        .withColumn("earned", prorate(amount, "days_through", "term_days"))
    )
    earned = F.col("earned")
    prior_earned = prorate(amount, "days_before", "term_days")
    return monthly_schedule.select(
        "rev_item_id",
        "forecast_no",
        period_key("month").alias("accounting_period"),
        (F.col("days_through") - F.col("days_before")).alias("days"),
        (earned - prior_earned).cast(AMOUNT).alias("amount"),
        (amount - earned).cast(AMOUNT).alias("deferred_amount"),
    )


def _read_book_items(spark: SparkSession, data_dir: str, book: str) -> DataFrame:
    return read_table(spark, data_dir, "revenue_items").filter(F.col("book") == book)


def _read_pending_lines(spark: SparkSession, data_dir: str, book: str) -> DataFrame:
    lines = read_table(spark, data_dir, "forecast_lines")
    return get_active_schedule_lines(
        _read_book_items(spark, data_dir, book), lines, PENDING
    )


def _build_waterfall(lines: DataFrame) -> DataFrame:
    item_cols = ["book", "alloc_map", "product_type", "udac"]
    code_cols = ["je_code", "source", "je_id", "je_period_code"]
    is_posted = F.col("status") == POSTED
    month = month_start(
        F.when(is_posted, F.col("je_date")).otherwise(F.col("recognition_date"))
    )
    return (
        lines.groupBy(month.alias("month"), "status", *item_cols, *code_cols)
        .agg(total("trx_amount").alias("amount"))
        .select(
            "amount",
            period_key("month").alias("accounting_period"),
            *item_cols,
            F.when(is_posted, "Posted").otherwise("").alias("schedule_status"),
            *(
                fill_null(F.col(name).cast("string"), "").alias(name)
                for name in code_cols
            ),
        )
    )
