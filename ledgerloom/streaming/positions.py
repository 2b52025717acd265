"""Streaming jobs for subledger postings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.joins import prefilter_by_values
from ledgerloom.plans.revenue.positions import (
    net_positions,
    order_groups,
    position_postings,
)
from ledgerloom.sources.scratch import working_tables
from ledgerloom.sources.store import COMPACTION_FILE_THRESHOLD, Draft, Store
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.runner import INCREMENTS, process_available, read_table_stream


def stream_order_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    increments: int = INCREMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each order group's contract asset or liability in the `positions` table.

    A group is deleted when its net amount returns to zero, and reinserted on its next posting.
    """
    store = Store(spark, output_dir)
    postings = read_table_stream(
        store, data_dir, "accounting_entries", increments, position_postings
    )
    with working_tables(spark, "order-groups") as materialize:
        items = read_table(spark, data_dir, "revenue_items")
        groups = materialize(order_groups(items).sortWithinPartitions("rev_item_id"))
        process_available(postings, store, partial(move_positions, groups))
    return store.read("positions")


def move_positions(groups: DataFrame, draft: Draft, batch: DataFrame) -> None:
    """Join a micro-batch of `position_postings` to `order_groups` and upsert the net positions."""
    if len(groups.inputFiles()) > COMPACTION_FILE_THRESHOLD:
        groups = prefilter_by_values(groups, batch, "rev_item_id")
    deltas = batch.join(groups, "rev_item_id").select("order_group", "net_amount")
    draft.upsert("positions", deltas, ["order_group"], net_positions)
