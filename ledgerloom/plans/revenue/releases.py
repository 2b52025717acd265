"""Revenue recognition runs that post scheduled revenue once it is due."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import DEFERRED_REVENUE, PENDING, RUN_DATE, SALES
from ledgerloom.functions import revenue
from ledgerloom.functions.dates import month_end
from ledgerloom.plans.revenue.schedules import get_active_schedule_lines
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import read_table


def revenue_recognition_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = (RUN_DATE, date(2025, 1, 4)),
    output_dir: str | None = None,
) -> DataFrame:
    """Release due revenue for each run date in sequence and return all stored `postings`."""
    if not run_dates:
        raise ValueError("a recognition run needs a run date")
    store = Store(spark, output_dir)
    for run_date in run_dates:
        release_due_revenue(store, data_dir, run_date)
    return store.read("postings").drop("period")


def release_due_revenue(store: Store, data_dir: str, run_date: date) -> None:
    """Post the pending lines due by the last month end before the run date, in a single commit.

    Each line of an active forecast moves its amount from deferred revenue to sales, so debits
    equal credits. Its label ends in '-R', or '-C' for a catch-up from an earlier month. Lines
    already released by the subledger or an earlier run are skipped, so runs are idempotent.
    """
    spark = store.spark
    je_date = month_end(run_date, months_later=-1)
    amount = F.col("trx_amount")
    due_date = F.col("recognition_date")
    period = f"{je_date:%Y%m}"
    lines = read_table(spark, data_dir, "forecast_lines")
    due_lines = lines.filter(amount.isNotNull() & (due_date <= je_date))
    entries = read_table(spark, data_dir, "accounting_entries")
    released_ids = entries.filter(revenue.is_undeleted_entry()).select(
        "forecast_line_id"
    )
    if "postings" in store:
        prior_postings = store.read("postings").filter(F.col("acct_type") == SALES)
        released_ids = released_ids.union(prior_postings.select("forecast_line_id"))
    # Force a sort-merge join: these IDs span the full ledger history, but compress so well that
    # Spark would otherwise broadcast them.
    unreleased_lines = due_lines.join(
        released_ids.distinct().hint("merge"), "forecast_line_id", "anti"
    )

    label_suffix = F.when(due_date < je_date.replace(day=1), "-C").otherwise("-R")
    is_debit = (F.col("acct_type") == DEFERRED_REVENUE) == (amount >= 0)
    postings = (
        get_active_schedule_lines(
            read_table(spark, data_dir, "revenue_items"), unreleased_lines, PENDING
        )
        .withColumn("acct_type", F.explode(F.lit([DEFERRED_REVENUE, SALES])))
        .select(
            "forecast_line_id",
            "acct_type",
            "rev_item_id",
            "book",
            F.lit(je_date).alias("je_date"),
            F.concat(F.lit(period), label_suffix).alias("recognition_label"),
            F.when(is_debit, "D").otherwise("C").alias("entry_type"),
            F.abs(amount).alias("amount"),
            F.lit(period).alias("period"),
        )
    )
    with store.commit() as txn:
        txn.append("postings", postings, "period")
