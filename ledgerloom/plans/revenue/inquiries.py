"""A precomputed table for single-order lookups that avoid scanning the subledger."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import PENDING, RECEIVABLE, SALES
from ledgerloom.functions import revenue
from ledgerloom.functions.columns import is_not_deleted, fill_null
from ledgerloom.functions.money import TOTAL, sum_or_zero
from ledgerloom.plans.revenue.schedules import get_schedule_lines
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import read_table


def order_inquiry_table(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = 16,
    output_dir: str | None = None
) -> DataFrame:
    """Publish every order's items with their allocated, billed, recognised and pending amounts.

    An item appears under each of its orders with its full amounts and latest active bundle. Each
    run overwrites `order_items`. The table is hash-partitioned by order code into `buckets`
    partitions and sorted, so `look_up_order` reads one contiguous range of a single partition.
    """
    items = read_table(spark, data_dir, "revenue_items").filter(
        is_not_deleted("row_deleted")
    )
    signed_amount = revenue.balance_effect("transactional_amt")
    account_type = F.col("acct_type")
    posted_totals = (
        read_table(spark, data_dir, "accounting_entries")
        .filter(revenue.is_undeleted_entry() & account_type.isin(RECEIVABLE, SALES))
        .groupBy("rev_item_id")
        .agg(
            sum_or_zero(signed_amount, account_type == RECEIVABLE).alias(
                "billed_amount"
            ),
            sum_or_zero(-signed_amount, account_type == SALES).alias(
                "recognised_amount"
            ),
        )
    )
    pending_lines = read_table(spark, data_dir, "forecast_lines").filter(
        F.col("status") == PENDING
    )
    pending_totals = (
        get_schedule_lines(items, pending_lines, revenue.active_forecasts())
        .groupBy("rev_item_id")
        .agg(
            sum_or_zero("trx_amount").alias("pending_amount"),
            F.min("recognition_date").alias("next_due"),
        )
    )
    amount_cols = ("billed_amount", "recognised_amount", "pending_amount")
    order_items = (
        _with_latest_allocation(items)
        .join(posted_totals, "rev_item_id", "left")
        .join(pending_totals, "rev_item_id", "left")
        .select(
            F.explode("order_codes").alias("order_code"),
            "rev_item_id",
            "book",
            "original_amount",
            "bundle_id",
            "allocated_amount",
            *(fill_null(name, 0).alias(name) for name in amount_cols),
            "next_due",
        )
        .withColumn("bucket", F.crc32("order_code") % buckets)
    )
    with Store(spark, output_dir).commit() as txn:
        stored = txn.replace(
            "order_items",
            order_items.orderBy("bucket", *order_items.columns[:2]),
            "bucket",
        )
        txn.progress["buckets"] = buckets
    return stored.drop("bucket")


def look_up_order(store: Store, order_code: str) -> DataFrame:
    """Return one order's rows from an `order_inquiry_table` store; empty for an unknown code."""
    bucket = zlib.crc32(order_code.encode()) % store.progress["buckets"]
    order_items = store.read("order_items", [str(bucket)])
    return order_items.filter(F.col("order_code") == order_code).drop("bucket")


def _with_latest_allocation(items: DataFrame) -> DataFrame:
    """Add `order_codes`, the highest active `bundle_id` and the item's `allocated_amount` in it."""
    active_allocations = F.filter("allocations", revenue.is_allocated)
    latest_allocations = F.filter(
        active_allocations,
        lambda allocation: allocation.bundle_id == F.col("bundle_id"),
    )
    allocated_amount = F.aggregate(
        F.array_compact(latest_allocations.alloc_amount),
        F.lit(0).cast(TOTAL),
        lambda acc, x: (acc + x).cast(TOTAL),
    )
    return items.withColumn(
        "bundle_id", F.array_max(active_allocations.bundle_id)
    ).withColumns(
        {
            "allocated_amount": F.when(F.isnotnull("bundle_id"), allocated_amount),
            "order_codes": revenue.order_codes(),
        }
    )
