"""Journal extracts with general-ledger accounts, and the posting exports derived from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.codes import RULE_ATTRIBUTES, RUN_DATE
from ledgerloom.functions.dates import month_bounds
from ledgerloom.functions.journal import line_description
from ledgerloom.functions.money import sum_or_zero
from ledgerloom.plans.journal.lines import filter_by_batch_date
from ledgerloom.plans.ledger.rules import build_gl_rule_index, with_ledger_columns
from ledgerloom.sources.files import join_path
from ledgerloom.sources.reports import write_report
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import read_table

_LINE_ID_COLUMNS = ("je_date", "journal_id", "trans_id")
_LINE_DETAIL_COLUMNS = (
    "account_id",
    "product_code",
    "issue_num",
    "logical_acnt",
    "acnt_type",
    "acnt_sub_type",
    "charging_type",
    "payment_method",
    "reason_code",
    "business_entity",
    "product_type",
)


def build_ledger_extract(
    journal: DataFrame,
    gl_rules: DataFrame,
    first_day: date,
    last_day: date,
    run_date: date,
) -> DataFrame:
    """Return one row per distinct line and best-matching rule for the given batch date range."""
    rules = build_gl_rule_index(gl_rules, run_date)
    lines = with_ledger_columns(filter_by_batch_date(journal, first_day, last_day))
    line_columns = [
        *_LINE_ID_COLUMNS,
        *_LINE_DETAIL_COLUMNS,
        "activity_type",
        "activity_sub_type",
        "signed_amount",
    ]
    return rules.best_rules(
        rules.match(lines, line_columns, only_hits=True), "gl_physical_acnt"
    ).select(
        *_LINE_ID_COLUMNS,
        line_description().alias("description"),
        *_LINE_DETAIL_COLUMNS,
        "gl_physical_acnt",
        F.col("signed_amount").alias("activity_amt"),
    )


def journal_gl_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2024, 10, 1),
    last_day: date = date(2024, 10, 31),
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract journal lines with their general-ledger account, signed amount and description.

    Unmatched lines are excluded (see `gl_unmatched_lines`), and lines with tied rules appear once
    per rule (see `gl_tied_lines`). The output is sorted by `je_date`.
    """
    journal = read_table(spark, data_dir, "journal_lines")
    gl_rules = read_table(spark, data_dir, "gl_rules")
    extract = build_ledger_extract(journal, gl_rules, first_day, last_day, run_date)
    return write_report(extract.orderBy("je_date", "journal_id"), output_dir)


def journal_gl_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    account: str = "12125",
    first_day: date = date(2024, 5, 1),
    last_day: date = date(2024, 5, 31),
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report journal lines that match one ledger account's rules, with their best match score.

    Other accounts' rules are ignored, so the report includes every line that could be assigned to
    this account, even if it is actually assigned to another.
    """
    account_rules = read_table(spark, data_dir, "gl_rules").filter(
        F.col("gl_physical_acnt") == account
    )
    rules = build_gl_rule_index(account_rules, run_date)
    journal = read_table(spark, data_dir, "journal_lines")
    lines = with_ledger_columns(filter_by_batch_date(journal, first_day, last_day))
    report_columns = [
        "je_date",
        "trans_id",
        "journal_id",
        "logical_acnt",
        *RULE_ATTRIBUTES,
    ]
    matched = rules.match(lines, [*report_columns, "signed_amount"], only_hits=True)
    report = rules.best_rules(matched, "gl_physical_acnt").select(
        *report_columns,
        F.col("signed_amount").alias("activity_amt"),
        F.col("score").alias("match_value"),
        "gl_physical_acnt",
    )
    return write_report(report, output_dir)


def gl_posting_export(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = "2024-10",
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate a month's extract into numbered ledger journal lines and export them as CSV.

    Writes two tables to the store at `<output_dir>/<month>`: `postings`, partitioned by day, and
    `control_totals`, for validating the ledger import. A rerun replaces both in a single commit.
    """
    journal = read_table(spark, data_dir, "journal_lines")
    gl_rules = read_table(spark, data_dir, "gl_rules")
    journal_key = ["je_date", "business_entity"]
    line_key = ["gl_physical_acnt", "description"]
    amount = F.col("activity_amt")
    aggregations = {
        "source_lines": F.count("*"),
        "debit_amount": sum_or_zero(amount, amount > 0),
        "credit_amount": sum_or_zero(-amount, amount < 0),
    }
    # Window partitions stay small: after aggregation, each day has one row per code combination.
    line_no = F.row_number().over(Window.partitionBy(*journal_key).orderBy(*line_key))
    postings = (
        build_ledger_extract(journal, gl_rules, *month_bounds(month), run_date)
        .groupBy(*journal_key, *line_key)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .repartition("je_date")
        .select(*journal_key, line_no.alias("line_no"), *line_key, *aggregations)
    )
    store = Store(spark, output_dir and join_path(output_dir, month))
    with store.commit() as txn:
        exported = txn.replace(
            "postings", postings, partition_by="je_date", file_format="csv"
        )
        control_totals = exported.groupBy("je_date").agg(
            F.count("*").alias("line_count"),
            *(F.sum(name).alias(name) for name in aggregations),
        )
        txn.replace("control_totals", control_totals, file_format="csv")
    return exported
