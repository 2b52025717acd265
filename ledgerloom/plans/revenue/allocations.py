"""Allocation of an order's transaction price to its items.

Each change to an order reallocates it in a new bundle.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import RUN_DATE
from ledgerloom.functions import revenue
from ledgerloom.functions.columns import is_not_deleted, fill_null
from ledgerloom.functions.dates import date_key
from ledgerloom.functions.money import AMOUNT, TOTAL, prorate, total, sum_or_zero
from ledgerloom.operators.graphs import connected_components, with_component
from ledgerloom.operators.joins import (
    join_aggregated_lookup,
    prefilter_by_values,
    with_group_aggregates,
)
from ledgerloom.operators.sequences import SkewAwareWindow, with_validity_dates
from ledgerloom.sources.reports import write_report
from ledgerloom.sources.scratch import Materializer, materialize, working_tables
from ledgerloom.sources.tables import read_table

_SCHEDULE_KEY = ["rev_item_id", "forecast_no"]
_BLANK_IF_NULL = ["item_id", "order_id", "udac", "product_code", "product_type"]


def allocation_windows(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the effective date range of each allocation bundle per order.

    A bundle ends the day before the order's next bundle begins. The last ends on the run date.
    """
    allocations = _build_order_allocations(read_table(spark, data_dir, "revenue_items"))
    return _build_allocation_windows(
        allocations, run_date, partial(materialize, label="bundles")
    )


def allocation_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    order_code: str | None = None,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report each bundle's items, allocations and schedule lines for one order or all orders.

    `forecast_amount` is the line's amount if its revenue date falls in the bundle's date range,
    and 0 otherwise. Split items, whose code contains a '.', are excluded. Rows are deduplicated
    on all output columns plus the line's amount.
    """
    items = read_table(spark, data_dir, "revenue_items")
    lines = read_table(spark, data_dir, "forecast_lines")
    with working_tables(spark, "allocation-detail") as materializer:
        if order_code is None:
            allocations = _build_order_allocations(items)
        else:
            items = materializer(
                items.filter(F.array_contains("group_links.ext_id", order_code))
            )
            lines = prefilter_by_values(lines, items, "rev_item_id")
            allocations = _build_order_allocations(items).filter(
                F.col("order_code") == order_code
            )
        headers = materializer(
            _build_schedule_headers(
                allocations,
                _build_allocation_windows(allocations, run_date, materializer),
            )
        )
        return write_report(_join_lines_to_headers(lines, headers), output_dir)


def allocation_recalculation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each bundle by relative fair value and compare with the stored allocation.

    Shares are rounded to the cent and the remainder goes to the item with the highest fair value,
    so they sum exactly to the bundle total. If a bundle has no fair value, each item keeps its own
    `amount_to_allocate`.
    """
    allocation = F.col("allocation")
    bundle_item_key = ["bundle_id", "rev_item_id"]
    bundle_items = materialize(
        read_table(spark, data_dir, "revenue_items")
        .select("rev_item_id", F.explode("allocations").alias("allocation"))
        .filter(revenue.is_allocated(allocation) & ~allocation.excluded.eqNullSafe("Y"))
        .groupBy("allocation.bundle_id", "rev_item_id")
        .agg(
            sum_or_zero(revenue.amount_to_allocate(allocation)).alias(
                "amount_to_allocate"
            ),
            sum_or_zero(allocation.fmv, allocation.fmv > 0).alias("weight"),
            sum_or_zero(allocation.alloc_amount).alias("stored_amount"),
        ),
        "allocations",
    )
    amount_to_allocate = F.col("amount_to_allocate")
    prorated_amount = prorate("bundle_amount", "weight", "bundle_weight")
    shares = with_group_aggregates(
        bundle_items,
        ["bundle_id"],
        total(amount_to_allocate).alias("bundle_amount"),
        total("weight").alias("bundle_weight"),
    ).withColumn(
        "share",
        F.when(F.col("bundle_weight") > 0, prorated_amount).otherwise(
            amount_to_allocate
        ),
    )
    max_weight_item_id = F.min(F.struct(-F.col("weight"), "rev_item_id")).rev_item_id
    remainders = (
        shares.groupBy("bundle_id")
        .agg(
            max_weight_item_id.alias("rev_item_id"),
            total(amount_to_allocate - F.col("share")).alias("remainder"),
        )
        .filter(F.col("remainder") != 0)
    )
    recalculated_amount = F.col("share") + fill_null("remainder", 0)
    return shares.join(remainders, bundle_item_key, "left").select(
        *bundle_items.columns,
        recalculated_amount.cast(TOTAL).alias("recalculated_amount"),
        (F.col("stored_amount") - recalculated_amount).cast(TOTAL).alias("difference"),
    )


def combined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders that share revenue items, directly or transitively, into combined contracts.

    Each order gets the minimum order code and the totals of its connected component. An item is
    counted under its minimum order code (`anchor`), and its other orders are linked to that one.
    """
    is_anchor = F.col("order_code") == F.col("anchor")
    edges = materialize(
        read_table(spark, data_dir, "revenue_items")
        .filter(is_not_deleted("row_deleted"))
        .select("original_amount", revenue.order_codes().alias("codes"))
        .withColumn("anchor", F.array_min("codes"))
        .withColumn("order_code", F.explode("codes"))
        .groupBy("order_code", "anchor")
        .agg(
            F.count_if(is_anchor).alias("items"),
            sum_or_zero("original_amount", is_anchor).alias("amount"),
        ),
        "orders",
    )
    components = connected_components(
        edges.select("order_code", "anchor").toDF("src", "dst")
    )
    orders = edges.groupBy("order_code").agg(
        F.sum("items").alias("items"), total("amount").alias("amount")
    )
    combined = with_group_aggregates(
        with_component(orders, "order_code", components),
        ["component"],
        F.min("order_code").alias("combined_code"),
        F.count("*").alias("order_count"),
        F.sum("items").alias("item_count"),
        total("amount").alias("combined_amount"),
    )
    return combined.drop("component", "items", "amount")


def _build_order_allocations(items: DataFrame) -> DataFrame:
    """Explode items to one row per item, `order_code` and `allocation`."""
    allocations = items.withColumn("allocation", F.explode("allocations"))
    return allocations.withColumn("order_code", F.explode(revenue.order_codes()))


def _select_allocated_items(allocations: DataFrame) -> DataFrame:
    """Select the detail report columns for each order, non-split item, allocation and forecast."""
    allocation = F.col("allocation")
    forecast = F.col("forecast")
    return (
        allocations.filter(is_not_deleted("row_deleted", allocation.row_deleted))
        .filter(~F.col("code").contains("."))
        .withColumn("forecast", F.explode("forecasts"))
        .filter(is_not_deleted(forecast.row_deleted))
        .fillna({"issue_num": 0, **dict.fromkeys(_BLANK_IF_NULL, "")})
        .select(
            "rev_item_id",
            forecast.forecast_no.alias("forecast_no"),
            "order_code",
            "allocation.bundle_id",
            "code",
            "source",
            "account_id",
            "item_id",
            "order_id",
            "charge_type",
            "udac",
            "product_code",
            "issue_num",
            F.col("term_days").cast("int").alias("item_term_days"),
            date_key(forecast.start_date).alias("forecast_start_date"),
            date_key(forecast.end_date).alias("forecast_end_date"),
            "product_type",
            "account_type",
            F.col("status").alias("item_status"),
            "original_amount",
            "ssp_amount",
            "allocation.excluded",
            "allocation.orig_amount",
            revenue.remaining_percent(allocation)
            .cast("decimal(9,4)")
            .alias("remaining_pct"),
            allocation.term_days.alias("allocation_term_days"),
            "allocation.fmv",
            revenue.amount_to_allocate(allocation)
            .cast(AMOUNT)
            .alias("amount_to_allocate"),
            "allocation.alloc_amount",
            allocation.trx_amount.alias("allocation_trx_amount"),
        )
    )


def _build_schedule_headers(allocations: DataFrame, windows: DataFrame) -> DataFrame:
    """Build the 30 header columns shared by each schedule's lines, plus their MD5 `digest`."""
    bundle_key = ["order_code", "bundle_id"]
    items = _select_allocated_items(allocations)
    date_keys = (date_key(name).alias(name) for name in ("begin_date", "end_date"))
    windows = windows.select(*bundle_key, *date_keys, "alloc_option")
    header_cols = [*windows.columns, *items.drop(*_SCHEDULE_KEY, *bundle_key).columns]
    digest = F.unhex(F.md5(F.to_json(F.struct(*header_cols)))).alias("digest")
    return join_aggregated_lookup(items, windows, bundle_key).select(
        *_SCHEDULE_KEY, digest, *header_cols
    )


def _join_lines_to_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Fan out and deduplicate lines by header digest, then join the full header columns back."""
    in_window = F.col("counts_on").between(F.col("begin_date"), F.col("end_date"))
    line_cols = [
        "recognition_date",
        "recognition_label",
        "forecast_amount",
        "line_status",
    ]
    distinct_lines = (
        lines.filter(is_not_deleted("row_deleted"))
        .select(
            *_SCHEDULE_KEY,
            date_key("recognition_date").alias("recognition_date"),
            revenue.recognition_label().alias("recognition_label"),
            date_key(revenue.revenue_date()).alias("counts_on"),
            "trx_amount",
            F.col("status").alias("line_status"),
        )
        .join(headers, _SCHEDULE_KEY)
        .withColumn(
            "forecast_amount", F.when(in_window, F.col("trx_amount")).otherwise(0)
        )
        .select("digest", *line_cols, "trx_amount")
        .distinct()
    )
    distinct_headers = headers.drop(*_SCHEDULE_KEY).distinct()
    return distinct_headers.join(distinct_lines, "digest").drop("digest", "trx_amount")


def _build_allocation_windows(
    allocations: DataFrame, run_date: date, materializer: Materializer
) -> DataFrame:
    bundle_cols = ["bundle_id", "alloc_date", "alloc_option"]
    active_allocations = allocations.filter(revenue.is_allocated(F.col("allocation")))
    bundles = active_allocations.select(
        "order_code", *(f"allocation.{name}" for name in bundle_cols)
    )
    bundles = materializer(bundles.distinct())
    order_window = SkewAwareWindow(bundles, ["order_code"], bundle_cols)
    windows = with_validity_dates(bundles, order_window, "alloc_date", run_date)
    return windows.select(
        "order_code", "bundle_id", "alloc_option", "begin_date", "end_date"
    )
