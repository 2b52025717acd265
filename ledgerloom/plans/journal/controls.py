"""Controls that detect posting errors in the billing journal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import all_not_null
from ledgerloom.functions.dates import month_label, month_start
from ledgerloom.functions.journal import (
    debit_and_credit_totals,
    debit_signed,
    has_invalid_indicator,
)
from ledgerloom.functions.money import TOTAL, sum_or_zero
from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.operators.sequences import SkewAwareWindow
from ledgerloom.plans.journal.lines import deduplicate_lines
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table


def unbalanced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with an imbalance, a null amount or an invalid debit/credit indicator."""
    journal = read_table(spark, data_dir, "journal_lines")
    is_invalid = F.col("activity_amt").isNull() | has_invalid_indicator()
    return (
        deduplicate_lines(journal, "trans_id", "batch_ts", "cr_dr_ind", "activity_amt")
        .groupBy("trans_id")
        .agg(
            F.to_date(F.min("batch_ts")).alias("first_day"),
            F.count("*").alias("line_count"),
            F.count_if(is_invalid).alias("bad_lines"),
            *debit_and_credit_totals(),
        )
        .withColumn(
            "difference", (F.col("debit_amount") - F.col("credit_amount")).cast(TOTAL)
        )
        .filter((F.col("difference") != 0) | (F.col("bad_lines") > 0))
    )


def double_postings(
    spark: SparkSession, data_dir: str, *, max_days_apart: int = 7
) -> DataFrame:
    """Find journal lines that duplicate a line of another transaction within `max_days_apart` days.

    Duplicates share the same amount, debit/credit indicator, element and accounts. Each line is
    compared only with the previous match, so n matching lines produce n - 1 findings.
    """
    posting_key = [
        "account_id",
        "ar_entity_id",
        "logical_acnt",
        "cr_dr_ind",
        "activity_amt",
    ]
    journal = read_table(spark, data_dir, "journal_lines").filter(
        all_not_null(*posting_key)
    )
    candidates = _filter_multi_transaction_candidates(journal, posting_key)
    lines = materialize(
        deduplicate_lines(candidates, *posting_key, "trans_id", "batch_ts"), "repeats"
    )
    posting_window = SkewAwareWindow(lines, posting_key, ["batch_ts", "journal_id"])
    days_apart = F.datediff("batch_ts", "previous.batch_ts")
    return (
        posting_window.with_previous(lines, "journal_id", "trans_id", "batch_ts")
        .filter(
            (F.col("trans_id") != F.col("previous.trans_id"))
            & (days_apart <= max_days_apart)
        )
        .select(
            "journal_id",
            F.col("previous.journal_id").alias("earlier_journal_id"),
            "trans_id",
            "account_id",
            "logical_acnt",
            "activity_amt",
            days_apart.alias("days_apart"),
        )
    )


def late_posting_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lines whose batch month is later than their posting month, for cutoff testing."""
    journal = read_table(spark, data_dir, "journal_lines")
    late_lines = journal.filter(F.col("posting_date") < month_start("batch_ts"))
    amount = debit_signed().alias("amount")
    return (
        deduplicate_lines(
            late_lines, "posting_date", "batch_ts", "logical_acnt", "account_id", amount
        )
        .groupBy(
            month_label("posting_date").alias("posting_month"),
            month_label("batch_ts").alias("batch_month"),
            "logical_acnt",
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("account_id").alias("account_count"),
            sum_or_zero("amount").alias("net_amount"),
            F.max(F.datediff("batch_ts", "posting_date")).alias("max_days_late"),
        )
    )


def _filter_multi_transaction_candidates(
    journal: DataFrame, posting_key: list[str]
) -> DataFrame:
    """Return a superset of the lines whose posting key occurs in more than one transaction.

    Such lines are rare, and finding them shuffles a hash instead of the full key. Hash collisions
    only add false positives.
    """
    hashed_lines = journal.withColumn("series_hash", F.xxhash64(*posting_key))
    duplicate_hashes = (
        hashed_lines.groupBy("series_hash")
        .agg((F.min("trans_id") < F.max("trans_id")).alias("is_repeated"))
        .filter("is_repeated")
    )
    return join_aggregated_lookup(
        hashed_lines, materialize(duplicate_hashes, "series"), ["series_hash"], "semi"
    )
