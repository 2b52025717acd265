"""General-ledger trial balance and account assignment backfill over the full journal history."""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.codes import RULE_ATTRIBUTES, RUN_DATE
from ledgerloom.functions.dates import month_bounds, month_label, month_number
from ledgerloom.functions.journal import debit_and_credit_totals
from ledgerloom.functions.money import TOTAL
from ledgerloom.operators.rules import RuleIndex
from ledgerloom.operators.sequences import period_to_date_window
from ledgerloom.plans.ledger.rules import (
    build_gl_rule_index,
    with_gl_account,
    with_ledger_columns,
)
from ledgerloom.sources.fingerprints import content_fingerprint
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import read_table


def gl_trial_balance(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute opening balance, debits, credits and closing balance per ledger account and month.

    Each line is counted exactly once, so the totals reconcile to the journal. Ties resolve to the
    lowest rule, and lines without an account are grouped under 'UNASSIGNED'.
    """
    rules = build_gl_rule_index(read_table(spark, data_dir, "gl_rules"), run_date)
    lines = with_ledger_columns(read_table(spark, data_dir, "journal_lines"))
    matched = rules.match(lines, ["journal_id", "month", "cr_dr_ind", "activity_amt"])
    net_change = F.col("debit_amount") - F.col("credit_amount")
    closing_balance = F.sum(net_change).over(
        period_to_date_window(["account"], ["month"])
    )
    return (
        with_gl_account(rules, matched)
        .groupBy("account", "month")
        .agg(F.count("*").alias("line_count"), *debit_and_credit_totals())
        .select(
            "account",
            month_label("month").alias("batch_month"),
            "line_count",
            (closing_balance - net_change).cast(TOTAL).alias("opening_balance"),
            "debit_amount",
            "credit_amount",
            closing_balance.cast(TOTAL).alias("closing_balance"),
        )
    )


def gl_monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str | None = None,
    last_month: str | None = None,
    run_date: date = RUN_DATE,
    months_per_commit: int = 12,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the `assignments` table with each line's best-matching rules, partitioned by month.

    By default, processes months that are missing or whose lines or effective rules have changed
    since they were written, so the job resumes after an interruption and picks up corrections.
    Stored months that are no longer in the journal are retained. If `first_month` or `last_month`
    ('yyyy-mm') is set, reprocesses exactly the months in that range.
    """
    rules = build_gl_rule_index(read_table(spark, data_dir, "gl_rules"), run_date)
    lines = with_ledger_columns(read_table(spark, data_dir, "journal_lines"))
    store = Store(spark, output_dir)

    stats_by_month = {
        stats.label: stats for stats in _compute_monthly_stats(lines).collect()
    }
    (rules_fingerprint,) = rules.matrix.agg(
        content_fingerprint(F.to_json(F.struct("*")))
    ).first()
    fingerprints = {
        month: {"lines": stats_by_month[month].content, "rules": rules_fingerprint}
        for month in stats_by_month
    }
    if first_month or last_month:
        first_bounds = month_bounds(first_month or "0001-01")
        last_bounds = month_bounds(last_month or "9999-12")
        all_months = fingerprints.keys() | store.progress.keys()
        pending_months = sorted(
            month
            for month in all_months
            if first_bounds <= month_bounds(month) <= last_bounds
        )
    else:
        pending_months = sorted(
            month
            for month in fingerprints
            if store.progress.get(month) != fingerprints[month]
        )

    if not pending_months and "assignments" not in store:
        return _assign_gl_accounts(rules, lines.filter("false"))
    for start in range(0, len(pending_months), months_per_commit):
        batch = pending_months[start : start + months_per_commit]
        batch_stats = [
            stats_by_month[month] for month in batch if month in stats_by_month
        ]
        assignments = _assign_gl_accounts(rules, _filter_by_months(lines, batch_stats))
        with store.commit() as txn:
            rebalanced = assignments.hint("rebalance", "batch_month")
            txn.replace_partitions("assignments", rebalanced, "batch_month", batch)
            txn.progress.update({month: fingerprints.get(month) for month in batch})
    return store.read("assignments")


def _compute_monthly_stats(lines: DataFrame) -> DataFrame:
    fingerprint = content_fingerprint(
        "journal_id", "signed_amount", "logical_acnt", *RULE_ATTRIBUTES
    )
    return lines.groupBy("month").agg(
        month_label("month").alias("label"),
        fingerprint.alias("content"),
        month_number("month").alias("number"),
        F.min("journal_id").alias("lowest_id"),
        F.max("journal_id").alias("highest_id"),
    )


def _filter_by_months(lines: DataFrame, monthly_stats: list[Row]) -> DataFrame:
    """Filter lines to the given months, using their `journal_id` range to enable data skipping."""
    min_id = min((stats.lowest_id for stats in monthly_stats), default=None)
    max_id = max((stats.highest_id for stats in monthly_stats), default=None)
    in_months = month_number("batch_ts").isin([stats.number for stats in monthly_stats])
    return lines.filter(F.col("journal_id").between(min_id, max_id) & in_months)


def _assign_gl_accounts(rules: RuleIndex, lines: DataFrame) -> DataFrame:
    # Deduplicate rules that get the same score from multiple priority records.
    row_number = F.row_number().over(
        Window.partitionBy("rule_id", "score").orderBy("priority_no")
    )
    matched = rules.match(lines, ["journal_id", "month", "signed_amount"])
    best_matches = rules.best_rules(
        matched, "rule_id", "gl_physical_acnt", row_number.alias("twin_no")
    )
    return best_matches.filter(F.col("twin_no") == 1).select(
        "journal_id",
        "rule_id",
        month_label("month").alias("batch_month"),
        "gl_physical_acnt",
        F.col("score").alias("match_value"),
        "signed_amount",
    )
