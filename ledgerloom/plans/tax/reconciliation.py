"""Charge-to-tax reconciliation, with audits for unmatched taxes and join fan-out."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import RUN_DATE, UNKNOWN
from ledgerloom.functions.columns import fill_null
from ledgerloom.functions.dates import month_label
from ledgerloom.functions.money import total, sum_or_zero
from ledgerloom.operators.joins import join_aggregated_lookup, filter_by_id_range
from ledgerloom.plans.invoices.lines import filter_current_lines
from ledgerloom.plans.tax.postings import (
    MATCH_KEY,
    get_charge_and_tax_lines,
    build_charge_and_tax_postings,
    in_fiscal_window,
)
from ledgerloom.sources.reports import write_report
from ledgerloom.sources.tables import read_table

_CHARGE_KEY = (
    "batch_ts",
    "posting_date",
    "acnt_type",
    "charging_type",
    "reason_code",
    "account_id",
    "tax_sync",
    "record_id",
    "product_code",
    "issue_num",
    "cr_dr_type",
)
_REPORT_KEY = (
    "batch_ts",
    "posting_date",
    "acnt_type",
    "cust_city",
    "cust_state",
    "cust_zip",
    "print_state",
    "udac",
    "product_code",
    "charging_type",
    "reason_code",
    "tax_charged",
)


def get_customer_locations(accounts: DataFrame) -> DataFrame:
    """Return each billing account's city, state and postal code, filling nulls with 'UNK'."""
    return accounts.select(
        "account_id",
        fill_null("community_name", UNKNOWN).alias("cust_city"),
        fill_null("state_abbr", UNKNOWN).alias("cust_state"),
        fill_null("zip_five", UNKNOWN).alias("cust_zip"),
    )


def charge_tax_match(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Join each charge to its taxes in the same batch, with billed and journalled amounts.

    Charges that share a tax key each get the full tax; `tax_fanout_audit` measures the effect.
    """
    detail_cols = [name for name in _CHARGE_KEY if name not in MATCH_KEY]
    charges, taxes = _aggregate_charges_and_taxes(
        spark, data_dir, run_date, charge_detail=detail_cols
    )
    taxes = taxes.select(
        *MATCH_KEY,
        F.lit("Y").alias("tax_charged"),
        F.col("billed").alias("charge_tax_amount"),
        F.col("journalled").alias("je_tax_amount"),
    )
    return join_aggregated_lookup(
        charges, taxes, MATCH_KEY, "left", match_nulls=True
    ).select(
        *_CHARGE_KEY,
        fill_null("tax_charged", "N").alias("tax_charged"),
        F.col("billed").alias("charge_amount"),
        F.col("journalled").alias("je_amount"),
        "charge_tax_amount",
        "je_tax_amount",
    )


def charge_tax_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report charges and taxes by batch, customer location and product for the tax dashboard.

    Credits are positive here, so journal amounts should equal billed amounts. A charge is counted
    once per current invoice line of its billing record. Amounts are multiplied by the line count
    to avoid duplicating rows in the join.
    """
    locations = get_customer_locations(read_table(spark, data_dir, "billing_accounts"))
    product_issues = read_table(spark, data_dir, "product_issues").select(
        "product_code", "issue_num", F.col("state_abbr").alias("print_state")
    )
    charges = (
        charge_tax_match(spark, data_dir, run_date=run_date)
        .join(locations, "account_id")
        .join(product_issues, ["product_code", "issue_num"], "left")
    )
    charges_with_counts = _with_line_count(
        charges, read_table(spark, data_dir, "invoice_lines"), "udac"
    )
    line_count = F.col("line_count")
    report = charges_with_counts.groupBy(*_REPORT_KEY).agg(
        total(F.col("charge_amount") * line_count).alias("charge_amount"),
        total(-F.col("je_amount") * line_count).alias("je_amount"),
        total(F.col("charge_tax_amount") * line_count).alias("charge_tax_amount"),
        total(-F.col("je_tax_amount") * line_count).alias("je_tax_amount"),
    )
    return write_report(report, output_dir)


def tax_fanout_audit(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure how much join fan-out inflates the tax reconciliation's monthly totals.

    `reported_*` are the reconciliation totals; `single_*` count each charge and each tax once. The
    difference comes from charges with multiple invoice lines and charges that share a tax.
    """
    accounts = read_table(spark, data_dir, "billing_accounts").select("account_id")
    charges = charge_tax_match(spark, data_dir, run_date=run_date).join(
        accounts, "account_id"
    )
    line_count = F.col("line_count")
    tax_amount = F.col("charge_tax_amount")
    taxed_row_count = F.count_if(F.col("tax_charged") == "Y")
    count_aggs = {
        "charge_rows": F.count("*"),
        "repeated_rows": F.count_if(line_count > 1),
        "shared_tax_rows": F.when(taxed_row_count > 1, taxed_row_count).otherwise(0),
    }
    amount_aggs = {
        "reported_charge": total(F.col("charge_amount") * line_count),
        "single_charge": total("charge_amount"),
        "reported_tax": total(tax_amount * line_count),
        "single_tax": F.max(tax_amount),
    }
    return (
        _with_line_count(charges, read_table(spark, data_dir, "invoice_lines"))
        .groupBy(*MATCH_KEY)
        .agg(*(expr.alias(name) for name, expr in (count_aggs | amount_aggs).items()))
        .groupBy(month_label("batch_ts").alias("batch_month"))
        .agg(
            *(F.sum(name).alias(name) for name in count_aggs),
            *(sum_or_zero(name).alias(name) for name in amount_aggs),
        )
    )


def orphan_taxes(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Find tax postings that the reconciliation omits because their batch has no matching charge.

    `cause` is 'no_key' if `tax_sync` is null, 'other_batch' if the charge was journalled in a
    different batch, and 'no_charge' otherwise.
    """
    charges, taxes = _aggregate_charges_and_taxes(
        spark, data_dir, run_date, tax_detail=["journal_id", "je_amount"]
    )
    charge_keys = charges.select(*MATCH_KEY)
    cross_batch_key = ["account_id", "tax_sync"]
    charge_counts = charge_keys.groupBy(*cross_batch_key).count()
    orphans = join_aggregated_lookup(
        taxes, charge_keys, MATCH_KEY, "anti", match_nulls=True
    )
    cause = (
        F.when(F.col("tax_sync").isNull(), "no_key")
        .when(F.col("count") > 0, "other_batch")
        .otherwise("no_charge")
    )
    return join_aggregated_lookup(
        orphans, charge_counts, cross_batch_key, "left", match_nulls=True
    ).select(
        "journal_id",
        "account_id",
        "batch_ts",
        "tax_sync",
        cause.alias("cause"),
        F.col("je_amount").alias("signed_amount"),
    )


def _aggregate_charges_and_taxes(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    charge_detail: Sequence[str] = (),
    tax_detail: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return (charges, taxes), summing `billed` and `journalled` by match key and detail columns.

    Both come from one aggregation and are split by a filter on an aggregate column, which Spark
    cannot push down, so the journal is read, joined and shuffled only once. Charge match keys are
    never null, so the two can be joined with `match_nulls`, which adds no filter to either side.
    """
    journal = read_table(spark, data_dir, "journal_lines")
    recent_lines = filter_by_id_range(
        journal, journal.filter(in_fiscal_window(run_date)), "journal_id"
    )
    lines = get_charge_and_tax_lines(recent_lines, run_date)
    is_tax = F.col("is_tax")
    totals = (
        build_charge_and_tax_postings(lines, read_table(spark, data_dir, "ar_elements"))
        .groupBy(
            *MATCH_KEY,
            is_tax,
            *(F.when(~is_tax, F.col(name)).alias(name) for name in charge_detail),
            *(F.when(is_tax, F.col(name)).alias(name) for name in tax_detail),
        )
        .agg(
            F.bool_or(is_tax).alias("of_taxes"),
            total("cr_dr_amt").alias("billed"),
            total("je_amount").alias("journalled"),
        )
    )
    return totals.filter(~F.col("of_taxes")), totals.filter("of_taxes")


def _with_line_count(
    charges: DataFrame, invoice_lines: DataFrame, *group_cols: str
) -> DataFrame:
    """Add `line_count`, the number of current invoice lines per billing record (minimum 1)."""
    join_keys = ["account_id", "record_id"]
    lines = filter_current_lines(invoice_lines).filter(F.col("record_id") != "")
    joined = join_aggregated_lookup(
        charges, lines.groupBy(*join_keys, *group_cols).count(), join_keys, "left"
    )
    return joined.withColumn("line_count", fill_null("count", 1)).drop("count")
