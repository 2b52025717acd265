"""Extracts and summaries of subledger postings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.codes import (
    BILLING_BOOK,
    DEFERRED_REVENUE,
    DEFERRED_TYPES,
    LEGACY_SOURCE,
    RECEIVABLE,
    RUN_DATE,
    SALES,
    UNKNOWN,
)
from ledgerloom.functions import revenue
from ledgerloom.functions.columns import is_not_deleted, fill_null
from ledgerloom.functions.dates import (
    date_key,
    mixed_date_key,
    month_end,
    is_in_date_range,
)
from ledgerloom.functions.money import safe_divide, total, sum_or_zero
from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.sources.reports import write_report
from ledgerloom.sources.tables import read_table

_BLANK_IF_NULL = [
    "dept_code",
    "invoice_id",
    "item_id",
    "order_id",
    "udac",
    "product_code",
    "reason_code",
]


def build_posting_extract(
    entries: DataFrame,
    items: DataFrame,
    run_date: date,
    *,
    true_create_date: bool = False,
) -> DataFrame:
    """Join prior-month billing-book postings for digital and service items to their item details.

    The prior month is the period containing the last month end before the run date. Each posting
    has one row per forecast and customer link of its item. For compatibility with downstream
    consumers, `item_create_date` takes its day from the journal's creation date unless
    `true_create_date` is set.
    """
    in_period = F.lit(month_end(run_date, -1)).between(
        F.col("period_start"), F.col("period_end")
    )
    postings = entries.filter(
        (F.col("book") == BILLING_BOOK) & revenue.is_undeleted_entry() & in_period
    )
    customer_links = F.filter(
        "group_links",
        lambda link: (link.group_type == "C") & is_not_deleted(link.link_deleted),
    )
    item_details = (
        _filter_known_product_items(items)
        .filter(
            (F.col("source") == LEGACY_SOURCE)
            & F.col("product_type").isin(*DEFERRED_TYPES)
        )
        .drop("book", "row_deleted")
    )
    enriched_postings = (
        postings.join(item_details, "rev_item_id")
        .withColumn("customer", F.explode_outer(customer_links))
        .withColumn("forecast", F.explode("forecasts"))
        .fillna({"issue_num": 0, **dict.fromkeys(_BLANK_IF_NULL, "")})
    )
    day_source_col = "create_date" if true_create_date else "je_create_date"
    return enriched_postings.select(
        mixed_date_key("create_date", day_source_col).alias("item_create_date"),
        date_key("je_date").alias("je_date"),
        date_key("trx_date").alias("trx_date"),
        "extract_date",
        "code",
        revenue.gl_account().alias("gl_account"),
        "book",
        "source",
        "je_id",
        revenue.business_unit().alias("business_unit"),
        revenue.posting_kind().alias("je_type"),
        "acct_type",
        "activity_type",
        "dept_code",
        "invoice_id",
        F.when(
            is_not_deleted("customer.group_deleted"), F.col("customer.ext_id")
        ).alias("customer_id"),
        "account_id",
        "item_id",
        "order_id",
        "charge_type",
        "udac",
        revenue.debit_signed("transactional_amt").alias("je_amount"),
        "product_code",
        "issue_num",
        "reason_code",
        date_key("forecast.start_date").alias("start_date"),
        date_key("forecast.end_date").alias("end_date"),
        F.col("term_days").cast("int"),
        "product_type",
        "account_type",
        "account_sub_type",
        F.col("status").alias("item_status"),
    )


def deferred_revenue_ar_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    true_create_date: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract prior-month deferred revenue postings that originated in billing."""
    entry_filter = (F.col("acct_type") == DEFERRED_REVENUE) & F.col(
        "forecast_line_id"
    ).isNull()
    return write_report(
        _extract(spark, data_dir, entry_filter, run_date, true_create_date), output_dir
    )


def deferred_revenue_release_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    true_create_date: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract prior-month deferred revenue postings that released a schedule line to revenue."""
    entry_filter = (F.col("acct_type") == DEFERRED_REVENUE) & F.col(
        "forecast_line_id"
    ).isNotNull()
    return write_report(
        _extract(spark, data_dir, entry_filter, run_date, true_create_date), output_dir
    )


def receivable_and_sales_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    account_types: Sequence[str] = (RECEIVABLE, SALES),
    run_date: date = RUN_DATE,
    true_create_date: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract prior-month receivable and sales postings, partitioning the output by account type.

    These are the offsetting entries for the two deferred revenue extracts.
    """
    entry_filter = F.col("acct_type").isin(*account_types)
    extract = _extract(spark, data_dir, entry_filter, run_date, true_create_date)
    return write_report(extract, output_dir, partition_by=["acct_type"])


def revenue_by_period(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2024,
    month: int = 10,
    book: str = BILLING_BOOK,
    account_type: str = SALES,
    output_dir: str | None = None,
) -> DataFrame:
    """Sum a month's postings by journal, account and advertisement code, with debits positive.

    Source and product are also grouping keys but are dropped from the output, so rows may look
    like duplicates.
    """
    first_day = date(year, month, 1)
    postings = read_table(spark, data_dir, "accounting_entries").filter(
        (F.col("book") == book)
        & (F.col("acct_type") == account_type)
        & is_in_date_range("je_date", first_day, month_end(first_day))
        & F.col("period_code").isNotNull()
        & revenue.is_undeleted_entry()
    )
    items = _filter_known_product_items(
        read_table(spark, data_dir, "revenue_items")
    ).drop("book")
    report = (
        postings.join(items, "rev_item_id")
        .groupBy(
            "je_code",
            "je_id",
            "je_date",
            revenue.business_unit().alias("business_unit"),
            revenue.gl_account().alias("gl_account"),
            "book",
            fill_null("udac", "").alias("udac"),
            F.col("status").alias("item_status"),
            "source",
            "activity_type",
        )
        .agg(total(revenue.debit_signed("functional_amt")).alias("amount"))
        .withColumn("je_date", date_key("je_date"))
        .drop("source", "activity_type")
        .orderBy("je_code", "je_id", "je_date", "business_unit", "gl_account")
    )
    return write_report(report, output_dir)


def top_customers_by_revenue(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the top customers by revenue per book and period, with their share of the total.

    `places` is the rank cutoff, and customers with equal revenue share a rank. Each item is
    attributed to its minimum customer ID, or to 'UNK' if it has no customer.
    """
    period_key = ["book", "fiscal_year", "period_month"]
    customer_id = fill_null(F.array_min(revenue.undeleted_links("C").ext_id), UNKNOWN)
    customers = (
        read_table(spark, data_dir, "revenue_items")
        .filter(is_not_deleted("row_deleted"))
        .select("rev_item_id", customer_id.alias("customer_id"))
    )
    customer_revenue = (
        read_table(spark, data_dir, "accounting_entries")
        .filter(revenue.posts_to(SALES) & is_not_deleted("period_deleted"))
        .join(customers, "rev_item_id")
        .groupBy(*period_key, "customer_id")
        .agg(sum_or_zero(-revenue.debit_signed("functional_amt")).alias("revenue"))
    )
    # Filtering directly after the rank lets each task shuffle only its local top-N rows.
    rank = F.rank().over(Window.partitionBy(*period_key).orderBy(F.desc("revenue")))
    top_customers = customer_revenue.withColumn("place", rank).filter(
        F.col("place") <= places
    )
    period_totals = customer_revenue.groupBy(*period_key).agg(
        total("revenue").alias("all_revenue")
    )
    return join_aggregated_lookup(
        top_customers, period_totals, period_key, match_nulls=True
    ).select(
        *period_key,
        "customer_id",
        "place",
        "revenue",
        safe_divide("revenue", "all_revenue").alias("share"),
    )


def _filter_known_product_items(items: DataFrame) -> DataFrame:
    """Return non-deleted items with a known subledger product."""
    return items.filter(
        is_not_deleted("row_deleted") & F.col("activity_type").isNotNull()
    )


def _extract(
    spark: SparkSession,
    data_dir: str,
    entry_filter: Column,
    run_date: date,
    true_create_date: bool,
) -> DataFrame:
    entries = read_table(spark, data_dir, "accounting_entries").filter(entry_filter)
    items = read_table(spark, data_dir, "revenue_items")
    return build_posting_extract(
        entries, items, run_date, true_create_date=true_create_date
    )
