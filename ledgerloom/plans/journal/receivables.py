"""Receivable balances and aging per billing account."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import RECEIVABLE, RUN_DATE
from ledgerloom.functions.columns import fill_null
from ledgerloom.functions.journal import debit_signed
from ledgerloom.functions.money import TOTAL, sum_or_zero
from ledgerloom.operators.sequences import SkewAwareWindow
from ledgerloom.plans.journal.lines import deduplicate_lines
from ledgerloom.sources.tables import read_table

# Maps each aging bucket's column name to its maximum age in days, in ascending order.
AGING_BUCKETS = {
    "days_0_30": 30,
    "days_31_60": 60,
    "days_61_90": 90,
    "days_over_90": None,
}


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's receivable lines with a line number and running balance."""
    journal = _read_receivable_lines(spark, data_dir)
    amount = fill_null(debit_signed(), 0).alias("signed_amount")
    statements = SkewAwareWindow(
        journal, ["account_id"], ["batch_ts", "journal_id"]
    ).running_totals(
        deduplicate_lines(journal, "account_id", "batch_ts", amount),
        line_no=F.lit(1),
        balance=F.col("signed_amount"),
    )
    balance = F.col("balance").cast(TOTAL)
    return statements.select(
        "journal_id", "account_id", "batch_ts", "line_no", "signed_amount", balance
    )


def receivable_aging(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Split each account's open balance into aging buckets, applying credits in FIFO order.

    Credits settle the oldest debits first, so the open balance always consists of the most recent
    debits and no line-level matching is needed: the amount aged up to n days is the lesser of the
    balance and the debits of the last n days.
    """
    journal = _read_receivable_lines(spark, data_dir).filter(
        F.col("batch_ts") < run_date
    )
    age_in_days = F.datediff(F.lit(run_date), "batch_ts").alias("age")
    lines = deduplicate_lines(
        journal, "account_id", age_in_days, debit_signed().alias("amount")
    )
    recent_debits = [
        sum_or_zero("amount", (F.col("amount") > 0) & (F.col("age") <= max_days)).alias(
            name
        )
        for name, max_days in AGING_BUCKETS.items()
        if max_days
    ]
    accounts = lines.groupBy("account_id").agg(
        sum_or_zero("amount").alias("balance"), *recent_debits
    )

    balance = F.col("balance")
    outstanding = F.greatest(balance, F.lit(0))
    bucket_columns, previous_cumulative = [], F.lit(0)
    for name, max_days in AGING_BUCKETS.items():
        cumulative = F.least(outstanding, name) if max_days else outstanding
        bucket_columns.append(
            (cumulative - previous_cumulative).cast(TOTAL).alias(name)
        )
        previous_cumulative = cumulative
    unapplied_credit = F.greatest(-balance, F.lit(0)).alias("unapplied_credit")
    return accounts.filter(balance != 0).select(
        "account_id", *bucket_columns, unapplied_credit, balance
    )


def _read_receivable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "journal_lines").filter(
        F.col("logical_acnt") == RECEIVABLE
    )
