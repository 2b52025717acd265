"""Streaming jobs for the billing journal. Each line is counted once, even if late or duplicated."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import RULE_ATTRIBUTES, RUN_DATE, UNASSIGNED
from ledgerloom.functions.dates import month_label
from ledgerloom.functions.journal import debit_and_credit_totals
from ledgerloom.functions.money import sum_or_zero
from ledgerloom.operators.joins import join_aggregated_lookup, filter_by_id_range
from ledgerloom.operators.rules import RuleIndex
from ledgerloom.plans.ledger.rules import (
    build_gl_rule_index,
    with_gl_account,
    with_ledger_columns,
)
from ledgerloom.plans.tax.postings import (
    MATCH_KEY,
    get_charge_and_tax_lines,
    build_charge_and_tax_postings,
)
from ledgerloom.sources.scratch import working_tables
from ledgerloom.sources.store import Draft, Store
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.runner import (
    INCREMENTS,
    append_new_rows,
    process_available,
    read_table_stream,
)

# Duplicate lines match on all of these columns; a charge and its taxes match on month and day.
_LOCATOR_COLUMNS = ("batch_month", "batch_day", "journal_id")

# A single task sorts all duplicates of a line. Above this count, it pays to deduplicate first.
MAX_SORTED_COPIES = 1000


def with_batch_month(journal: DataFrame) -> DataFrame:
    """Add `batch_month` and `batch_day`, used to partition and sort the stored lines."""
    return journal.withColumns(
        {"batch_month": month_label("batch_ts"), "batch_day": F.to_date("batch_ts")}
    )


def stream_journal_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    increments: int = INCREMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Append incoming journal lines to the `lines` table and maintain `daily_totals`."""
    store = Store(spark, output_dir)
    lines = read_table_stream(
        store, data_dir, "journal_lines", increments, with_batch_month
    )
    process_available(lines, store, ingest_lines)
    return store.read("daily_totals")


def ingest_lines(draft: Draft, batch: DataFrame) -> None:
    """Deduplicate and append a micro-batch from `with_batch_month`, then update `daily_totals`."""
    group_cols = ["batch_day", "logical_acnt"]

    def merge_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*group_cols).agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("debit_amount").alias("debit_amount"),
            sum_or_zero("credit_amount").alias("credit_amount"),
            F.max("last_journal_id").alias("last_journal_id"),
        )

    with working_tables(draft.spark, "days") as materialize:
        daily_bounds = materialize(_get_daily_id_bounds(batch))
        skewed_days = daily_bounds.filter(F.col("most_copies") > MAX_SORTED_COPIES)
        lines = batch if skewed_days.isEmpty() else materialize(batch.distinct())
        new_lines, _ = _append_lines(
            draft, "lines", lines, daily_bounds, drop_copies=True
        )
    totals = new_lines.groupBy(*group_cols).agg(
        F.count("*").alias("line_count"),
        *debit_and_credit_totals(),
        F.max("journal_id").alias("last_journal_id"),
    )
    draft.upsert("daily_totals", totals, group_cols, merge_totals)


def stream_gl_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    increments: int = INCREMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain month-to-date `totals` per ledger account, for a continuous close.

    Lines with no matching account are totalled as 'UNASSIGNED' and copied to the `suspense` table.
    """
    rules = build_gl_rule_index(read_table(spark, data_dir, "gl_rules"), run_date)
    store = Store(spark, output_dir)
    lines = read_table_stream(
        store, data_dir, "journal_lines", increments, lines_to_post
    )
    process_available(lines, store, partial(post_lines, rules))
    return store.read("totals")


def lines_to_post(journal: DataFrame) -> DataFrame:
    """Select the columns needed to post journal lines or clear them from suspense."""
    line_cols = [
        "journal_id",
        "trans_id",
        "batch_ts",
        "cr_dr_ind",
        "activity_amt",
        "logical_acnt",
    ]
    return with_batch_month(journal.select(*line_cols, *RULE_ATTRIBUTES))


def post_lines(rules: RuleIndex, draft: Draft, batch: DataFrame) -> None:
    """Post a micro-batch of `lines_to_post` to their ledger accounts."""
    group_cols = ["batch_month", "account"]

    def merge_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*group_cols).agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("net_amount").alias("net_amount"),
        )

    line_cols = [*_LOCATOR_COLUMNS, "signed_amount"]
    postings = with_gl_account(
        rules, rules.match(with_ledger_columns(batch), line_cols)
    )
    new_postings, _ = _append_lines(
        draft, "postings", postings.select(*line_cols, "account"), batch
    )
    unassigned = new_postings.filter(F.col("account") == UNASSIGNED)
    draft.append(
        "suspense",
        join_aggregated_lookup(batch, unassigned, ["journal_id"], "semi").distinct(),
    )
    draft.merge_small_files("suspense", ["journal_id"])
    deltas = new_postings.select(
        *group_cols,
        F.lit(1).alias("line_count"),
        F.col("signed_amount").alias("net_amount"),
    )
    draft.upsert("totals", deltas, group_cols, merge_totals)


def stream_charge_tax_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    increments: int = INCREMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each matching charge and tax to the `pairs` table once both have arrived.

    They can arrive in either order. Both are retained indefinitely in the `postings` table.
    """

    def prepare_lines(journal: DataFrame) -> DataFrame:
        return with_batch_month(get_charge_and_tax_lines(journal, run_date))

    store = Store(spark, output_dir)
    lines = read_table_stream(
        store, data_dir, "journal_lines", increments, prepare_lines
    )
    process_available(
        lines, store, partial(pair_lines, read_table(spark, data_dir, "ar_elements"))
    )
    return store.read("pairs")


def pair_lines(elements: DataFrame, draft: Draft, batch: DataFrame) -> None:
    """Pair lines from `get_charge_and_tax_lines` within a micro-batch and with earlier batches."""
    candidate_elements = filter_by_id_range(elements, batch, "element_id")
    postings = build_charge_and_tax_postings(batch, candidate_elements).select(
        *_LOCATOR_COLUMNS, *MATCH_KEY, "is_tax", (-F.col("je_amount")).alias("amount")
    )
    new_df, existing_df = _append_lines(draft, "postings", postings, batch)
    draft.append(
        "pairs",
        _join_charges_to_taxes(new_df, new_df.unionByName(existing_df)).union(
            _join_charges_to_taxes(existing_df, new_df)
        ),
    )
    draft.merge_small_files("pairs", ["charge_journal_id"])


def _join_charges_to_taxes(
    charge_source: DataFrame, tax_source: DataFrame
) -> DataFrame:
    charges = charge_source.filter(~F.col("is_tax")).withColumnsRenamed(
        {"journal_id": "charge_journal_id", "amount": "charge_amount"}
    )
    taxes = tax_source.filter("is_tax").withColumnsRenamed(
        {"journal_id": "tax_journal_id", "amount": "tax_amount"}
    )
    return charges.join(taxes, list(MATCH_KEY)).select(
        "charge_journal_id",
        "tax_journal_id",
        "account_id",
        "batch_ts",
        "tax_sync",
        "charge_amount",
        "tax_amount",
    )


def _get_daily_id_bounds(batch: DataFrame) -> DataFrame:
    """Return each day's min and max `journal_id`, and its max row count per ID as `most_copies`.

    These rows cover the same days and ID range as the batch, so they can replace it for pruning.
    """
    id_bounds = F.array(F.min("journal_id"), F.max("journal_id"))
    return (
        batch.groupBy("batch_day", "journal_id")
        .count()
        .groupBy("batch_day")
        .agg(
            F.explode(id_bounds).alias("journal_id"),
            F.max("count").alias("most_copies"),
        )
        .withColumn("batch_month", month_label("batch_day"))
    )


def _append_lines(
    draft: Draft,
    table: str,
    lines: DataFrame,
    batch: DataFrame,
    *,
    drop_copies: bool = False,
) -> tuple[DataFrame, DataFrame]:
    locators = batch.select(*_LOCATOR_COLUMNS)
    return append_new_rows(
        draft, table, lines, ["journal_id"], locators, drop_copies=drop_copies
    )
