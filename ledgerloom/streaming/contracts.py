"""Streaming jobs for contract versions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import contracts
from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.plans.contracts.autorenewals import explode_renewal_join_keys
from ledgerloom.sources.scratch import working_tables
from ledgerloom.sources.store import Draft, Store
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.runner import (
    INCREMENTS,
    append_new_rows,
    process_available,
    read_table_stream,
)


def stream_autorenewal_watch(
    spark: SparkSession,
    data_dir: str,
    *,
    increments: int = INCREMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a `review_list` of open print obligations that incoming versions mark as renewed.

    The list shows what `flag_autorenewals` may exclude, without waiting for a valuation.
    """
    store = Store(spark, output_dir)
    versions = read_table_stream(
        store, data_dir, "contract_versions", increments, marked_versions
    )
    with working_tables(spark, "watched") as materialize:
        open_obligations = materialize(
            get_open_print_obligations(read_table(spark, data_dir, "obligations"))
        )
        process_available(versions, store, partial(watch_versions, open_obligations))
    return store.read("review_list")


def get_open_print_obligations(obligations: DataFrame) -> DataFrame:
    """Return the open print obligations with `link`, their join key to contract versions."""
    lines = obligations.filter(
        contracts.is_complete_order_line() & contracts.is_open_print_line()
    )
    return lines.select(
        "obligation_id", "amount", contracts.obligation_join_key().alias("link")
    )


def marked_versions(versions: DataFrame) -> DataFrame:
    """Filter to versions with a renewal marker, adding year and day to partition and sort by."""
    renewals = versions.filter(contracts.has_autorenewal_marker())
    return renewals.withColumns(
        {"created_year": F.year("created_ts"), "created_day": F.to_date("created_ts")}
    )


def watch_versions(watched: DataFrame, draft: Draft, batch: DataFrame) -> None:
    """Upsert the obligations that match a micro-batch of `marked_versions` into `review_list`.

    `watched` is the output of `get_open_print_obligations`.
    """
    locators = batch.select("created_year", "created_day", "contract_id")
    new_versions, _ = append_new_rows(
        draft, "marked_versions", batch.distinct(), ["contract_id"], locators
    )
    renewal_stats = (
        explode_renewal_join_keys(new_versions, counts_by_item=contracts.is_processed())
        .groupBy("link")
        .agg(
            F.count("*").alias("hit_count"),
            F.min("created_ts").alias("first_marked_ts"),
            F.max("contract_id").alias("latest_contract_id"),
        )
    )
    matches = join_aggregated_lookup(watched, renewal_stats, ["link"]).drop("link")
    draft.upsert("review_list", matches, ["obligation_id"], _aggregate_matches)


def _aggregate_matches(hits: DataFrame) -> DataFrame:
    return hits.groupBy("obligation_id", "amount").agg(
        F.sum("hit_count").alias("hit_count"),
        F.min("first_marked_ts").alias("first_marked_ts"),
        F.max("latest_contract_id").alias("latest_contract_id"),
    )
