"""Contract assets and liabilities: net deferred revenue per order group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import CONTRACT_BOOK_NO, DEFERRED_REVENUE, POSITION_ACCOUNTS
from ledgerloom.functions import revenue
from ledgerloom.functions.columns import is_not_deleted, all_not_null
from ledgerloom.functions.dates import is_on_or_before_period
from ledgerloom.functions.money import TOTAL, total, sum_or_zero
from ledgerloom.operators.sequences import period_to_date_window
from ledgerloom.sources.reports import write_report
from ledgerloom.sources.tables import read_table

PERIOD_KEY = ["fiscal_year", "period_month"]


def position_postings(entries: DataFrame) -> DataFrame:
    """Return postings to the position accounts with their item, period and signed `net_amount`."""
    amount = revenue.balance_effect("transactional_amt")
    return entries.filter(
        (F.col("book_no") == CONTRACT_BOOK_NO)
        & F.col("acct_str").isin(*POSITION_ACCOUNTS)
        & is_not_deleted("row_deleted", "je_deleted", "period_deleted")
    ).select("rev_item_id", *PERIOD_KEY, "period_code", amount.alias("net_amount"))


def order_groups(items: DataFrame) -> DataFrame:
    """Map each item to one `order_group` per active order link. Its postings count towards each."""
    return (
        items.filter(is_not_deleted("row_deleted"))
        .select("rev_item_id", F.inline(revenue.undeleted_links("O")))
        .filter(F.col("status") == "A")
        .select("rev_item_id", revenue.order_group("ext_id").alias("order_group"))
    )


def net_positions(movements: DataFrame, *also: Column) -> DataFrame:
    """Aggregate `net_amount`, `position` and `also` per order group, excluding zero balances."""
    return (
        movements.groupBy("order_group")
        .agg(
            revenue.position_label(total("net_amount")).alias("position"),
            total("net_amount").alias("net_amount"),
            *also,
        )
        .filter(F.col("net_amount") != 0)
    )


def asset_liability_position(
    spark: SparkSession,
    data_dir: str,
    *,
    fiscal_year: int = 2024,
    fiscal_month: int = 7,
    output_dir: str | None = None,
) -> DataFrame:
    """Report each order group's contract asset or liability from inception through a fiscal period.

    `thru_period` is the group's latest period with postings. Zero-balance groups are excluded.
    """
    movements = _read_balance_movements(spark, data_dir).filter(
        is_on_or_before_period(fiscal_year, fiscal_month)
    )
    positions = net_positions(movements, F.max("period_code").alias("thru_period"))
    report = positions.select("thru_period", "order_group", "position", "net_amount")
    return write_report(report.orderBy("order_group"), output_dir)


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order group's running balance per period with postings, flagging sign changes."""
    balance = (
        F.sum("movement")
        .over(period_to_date_window(["order_group"], PERIOD_KEY))
        .cast(TOTAL)
    )
    closing = F.col("balance")
    opening = F.col("balance") - F.col("movement")
    sign_changed = ((opening > 0) & (closing < 0)) | ((opening < 0) & (closing > 0))
    return (
        _read_balance_movements(spark, data_dir)
        .filter(all_not_null(*PERIOD_KEY))
        .groupBy("order_group", *PERIOD_KEY)
        .agg(sum_or_zero("net_amount").alias("movement"))
        .withColumn("balance", balance)
        .withColumns(
            {"position": revenue.position_label(closing), "flipped": sign_changed}
        )
    )


def deferred_revenue_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll forward deferred revenue per book, business unit and period.

    Each row has the opening balance, billed amount, released amount and closing balance.
    """
    unit_key = ["book", "business_unit"]
    deferred_amount = -revenue.balance_effect("functional_amt")
    is_billing = F.isnull("forecast_line_id")
    movement = F.col("billed_amount") - F.col("released_amount")
    closing = F.sum(movement).over(period_to_date_window(unit_key, PERIOD_KEY))
    return (
        read_table(spark, data_dir, "accounting_entries")
        .filter(revenue.posts_to(DEFERRED_REVENUE))
        .filter(is_not_deleted("period_deleted") & all_not_null(*PERIOD_KEY))
        .withColumn("business_unit", revenue.business_unit())
        .groupBy(*unit_key, *PERIOD_KEY)
        .agg(
            sum_or_zero(deferred_amount, is_billing).alias("billed_amount"),
            sum_or_zero(-deferred_amount, ~is_billing).alias("released_amount"),
        )
        .select(
            *unit_key,
            *PERIOD_KEY,
            (closing - movement).cast(TOTAL).alias("opening_balance"),
            "billed_amount",
            "released_amount",
            closing.cast(TOTAL).alias("closing_balance"),
        )
    )


def _read_balance_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    postings = position_postings(read_table(spark, data_dir, "accounting_entries"))
    return postings.join(
        order_groups(read_table(spark, data_dir, "revenue_items")), "rev_item_id"
    )
