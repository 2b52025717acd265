"""Identify print obligations on autorenewed contracts and exclude them from a restatement."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import contracts
from ledgerloom.functions.dates import leading_year, month_end
from ledgerloom.functions.money import sum_or_zero
from ledgerloom.operators.joins import (
    join_aggregated_lookup,
    prefilter_by_values,
    update_matched,
)
from ledgerloom.operators.versions import get_latest_by_id
from ledgerloom.plans.contracts.obligations import (
    ITEM_KEY,
    RESTATED_YEAR,
    VALUATION_DATE,
    get_active_order_lines,
    with_item_totals,
)
from ledgerloom.sources.scratch import Materializer, working_tables
from ledgerloom.sources.store import Draft, Store
from ledgerloom.sources.tables import read_table

EXCLUSION_REASON = "Autorenewal"
_FLAG_COLUMNS = ("exclude_n", "source_flag", "source_reason")


def explode_renewal_join_keys(versions: DataFrame, counts_by_item: Column) -> DataFrame:
    """Explode the versions with an autorenewal marker into one row per non-null join key (`link`).

    The serial number key always applies; the item key applies only where `counts_by_item` is true.
    """
    keys = F.array(
        contracts.serial_join_key(), F.when(counts_by_item, contracts.item_join_key())
    )
    renewals = versions.filter(contracts.has_autorenewal_marker())
    return renewals.withColumn("link", F.explode(keys)).filter(
        F.col("link").isNotNull()
    )


def merge_review(
    txn: Draft,
    obligations: DataFrame | None,
    versions: DataFrame,
    year: int,
    valuation_date: date,
    **extra_updates: Column,
) -> None:
    """Flag the year's autorenewed lines as excluded in the `obligations` table, with a reason.

    Inserts any given obligations missing from the stored table, then reads and updates that table.
    Lines that are already excluded are not candidates, so their flags are preserved and the reason
    is never appended twice. Only files containing a newly excluded line are rewritten.
    `obligations` may be None if there are no rows to insert.
    """
    reason = F.concat_ws(
        "; ", F.nullif("source_reason", F.lit("")), F.lit(EXCLUSION_REASON)
    )
    updates = dict(zip(_FLAG_COLUMNS, (F.lit("Y"), F.lit("Y"), reason))) | extra_updates
    with working_tables(txn.spark, "review") as materialize:
        if "obligations" not in txn:
            renewed_ids = _find_renewed_ids(
                obligations, versions, year, valuation_date, materialize
            )
            txn.replace(
                "obligations", update_matched(obligations, renewed_ids, **updates)
            )
            return
        if obligations is not None:
            new_rows = obligations.join(
                txn.read("obligations"), "obligation_id", "anti"
            )
            empty_target = txn.read("obligations").limit(0)
            txn.append(
                "obligations",
                empty_target.unionByName(new_rows, allowMissingColumns=True),
            )
        target = txn.read("obligations")
        renewed_ids = _find_renewed_ids(
            target, versions, year, valuation_date, materialize
        )
        matched = prefilter_by_values(target, renewed_ids, "obligation_id").join(
            renewed_ids, "obligation_id"
        )
        # Materialize first: the rewrite sorts its rows, so Spark would compute them twice.
        txn.replace_keys(
            "obligations", renewed_ids, materialize(matched.withColumns(updates))
        )


def flag_autorenewals(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RESTATED_YEAR,
    valuation_date: date = VALUATION_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Exclude autorenewed print obligations and return the exclusion flags of all obligations.

    The flags are merged into the stored `obligations` table, which retains all rows and columns.
    A rerun on the same output directory preserves existing flags and inserts new obligations.
    """
    obligations = read_table(spark, data_dir, "obligations")
    versions = read_table(spark, data_dir, "contract_versions")
    store = Store(spark, output_dir)
    with store.commit() as txn:
        merge_review(txn, obligations, versions, year, valuation_date)
    return store.read("obligations").select("obligation_id", *_FLAG_COLUMNS)


def cumulative_exclusion_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = (2020, 2021, 2022, 2023, 2024),
    valuation_dates: Sequence[date] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply yearly autorenewal reviews to one table, recording which review excluded each line.

    Each year has a valuation date, which defaults to 1 December. Each review is a single commit
    and reads the results of earlier reviews. Completed reviews are checkpointed and skipped on a
    rerun; obligations that have arrived since then are inserted by the next pending review.
    """
    valuation_dates = valuation_dates or [date(year, 12, 1) for year in years]
    if not years or len(years) != len(valuation_dates):
        raise ValueError("give at least one year, and as many valuation dates as years")
    null_review_year = F.lit(None).cast("int").alias("review_year")
    obligations = read_table(spark, data_dir, "obligations").select(
        "*", null_review_year
    )
    versions = read_table(spark, data_dir, "contract_versions")
    store = Store(spark, output_dir)
    reviews = {
        f"{year} valued on {day}": (year, day)
        for year, day in zip(years, valuation_dates)
    }
    pending = [review for review in reviews if review not in store.progress]
    with working_tables(spark, "marked-versions") as materialize:
        null_id_lines = None
        if len(pending) > 1:
            # Avoid a broadcast: the join keys take far more memory than the file sizes suggest.
            versions = materialize(_select_renewal_versions(versions)).hint("merge")
            null_id_lines = _get_null_id_lines(obligations)
        for review in pending:
            year, valuation_date = reviews[review]
            to_insert = obligations if review == pending[0] else null_id_lines
            with store.commit() as txn:
                merge_review(
                    txn,
                    to_insert,
                    versions,
                    year,
                    valuation_date,
                    review_year=F.lit(year),
                )
                txn.progress[review] = True
    return store.read("obligations").select(
        "obligation_id", "review_year", *_FLAG_COLUMNS
    )


def autorenewal_evidence(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RESTATED_YEAR,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Return the contract versions and item totals for each line `flag_autorenewals` would flag.

    A line with a serial number is joined to all matching autorenewal versions; any other line is
    joined only to the latest one.
    """
    term_columns = [
        "contract_id",
        "transaction_amount",
        "contract_term",
        "contract_status",
    ]
    renewals = (
        read_table(spark, data_dir, "contract_versions")
        .filter(contracts.has_autorenewal_marker())
        .withColumn("contract_status", F.col("status"))
    )
    by_serial = renewals.select(
        contracts.serial_join_key().alias("link"), *term_columns
    ).distinct()
    by_item = renewals.filter(_can_match_by_item(valuation_date)).select(
        contracts.item_join_key().alias("link"), *term_columns
    )
    evidence = by_serial.unionByName(get_latest_by_id(by_item, ["link"], "contract_id"))
    lines = _filter_open_lines(
        read_table(spark, data_dir, "obligations"), year, valuation_date
    )
    return join_aggregated_lookup(
        _filter_candidate_lines(lines), evidence, ["link"]
    ).select(
        "obligation_id",
        "contract_id",
        contracts.link_type().alias("link_type"),
        "product_code",
        "issue_num",
        "order_id",
        "item_id",
        "udac",
        "amount",
        "total_amount",
        "positive_amount",
        "penny_amount",
        "negative_amount",
        "transaction_amount",
        "contract_term",
        "contract_status",
    )


def autorenewal_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = RESTATED_YEAR,
    valuation_date: date = VALUATION_DATE,
) -> DataFrame:
    """Aggregate the revenue `flag_autorenewals` would exclude by publication year and link type.

    Use this as a dry run to measure the impact on the restatement before flagging any lines.
    """
    obligations = read_table(spark, data_dir, "obligations")
    versions = read_table(spark, data_dir, "contract_versions")
    return (
        _filter_renewed_lines(
            _filter_open_lines(obligations, year, valuation_date),
            versions,
            valuation_date,
        )
        .groupBy(
            leading_year("revenue_start").alias("revenue_year"),
            contracts.link_type().alias("link_type"),
        )
        .agg(
            F.count("*").alias("obligation_count"),
            F.count_distinct("order_code").alias("order_count"),
            sum_or_zero("amount").alias("excluded_amount"),
        )
    )


def _select_renewal_versions(versions: DataFrame) -> DataFrame:
    """Prune contract versions to the rows and columns a review needs, regardless of its date."""
    marker_columns = ["source", "batch_prog_id", "autorenew_ind", "autorenew"]
    key_columns = ["serial_id", "product_code", "issue_num", "item_id", "udac"]
    renewals = versions.filter(contracts.has_autorenewal_marker())
    return renewals.select(*marker_columns, *key_columns, "status", "created_ts")


def _get_null_id_lines(obligations: DataFrame) -> DataFrame | None:
    """Return the lines with a null `obligation_id`, or None if there are none.

    Null ids never match in the anti join, so only these lines still count as new once stored.
    """
    null_id_lines = obligations.filter(F.isnull("obligation_id"))
    return None if null_id_lines.isEmpty() else null_id_lines


def _find_renewed_ids(
    obligations: DataFrame,
    versions: DataFrame,
    year: int,
    valuation_date: date,
    materialize: Materializer,
) -> DataFrame:
    """Return the ids of the obligations to flag.

    The result is materialized so Spark knows how small it is and avoids shuffling the wide table.
    """
    columns = ["obligation_id", "source", "serial_id", "amount", *ITEM_KEY]
    lines = materialize(
        _filter_open_lines(obligations, year, valuation_date).select(columns)
    )
    return materialize(
        _filter_renewed_lines(lines, versions, valuation_date).select("obligation_id")
    )


def _filter_renewed_lines(
    lines: DataFrame, versions: DataFrame, valuation_date: date
) -> DataFrame:
    """Return the open candidate lines that match an autorenewal version, without join fan-out."""
    keys = (
        explode_renewal_join_keys(versions, _can_match_by_item(valuation_date))
        .select("link")
        .distinct()
    )
    return join_aggregated_lookup(
        _filter_candidate_lines(lines), keys, ["link"], "semi"
    )


def _filter_open_lines(
    obligations: DataFrame, year: int, valuation_date: date
) -> DataFrame:
    """Return the open print lines of orders active in the given year."""
    lines = get_active_order_lines(obligations, year, valuation_date)
    return lines.filter(contracts.is_open_print_line())


def _filter_candidate_lines(lines: DataFrame) -> DataFrame:
    """Keep the open lines whose sold item has a nonzero total, and add their join key."""
    return (
        with_item_totals(lines)
        .filter(F.col("total_amount") != 0)
        .withColumn("link", contracts.obligation_join_key())
    )


def _can_match_by_item(valuation_date: date) -> Column:
    return contracts.is_processed() & (F.col("created_ts") <= month_end(valuation_date))
