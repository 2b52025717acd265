"""Selling price estimation for items with sparse sales history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import fill_null
from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.plans.contracts.history import (
    SOLD_ITEM_KEY,
    latest_per_item,
    get_processed_versions,
)
from ledgerloom.plans.pricing.products import PRICE_KEY, get_list_prices
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table

# Prior weight, as a pseudo-count of sales, for shrinking a segment median towards the global one.
PRIOR_SALES = 2
_ALL_SALES = "all"


def selling_price_model(
    spark: SparkSession, data_dir: str, *, learn_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the monthly amount for each item contracted on or after `learn_before`.

    Items with a list price use the price-to-list ratio of earlier contracts with the same term. If
    an item's issue has no list price, the mean of the directory's other issues is the fallback.
    All other items use the historical price of their advertisement code. Both estimates are
    medians, which minimise absolute error and are robust to mistyped amounts. Segments with fewer
    sales are shrunk more strongly towards the global median.
    """
    versions = get_processed_versions(
        read_table(spark, data_dir, "contract_versions")
    ).select(
        *SOLD_ITEM_KEY,
        "contract_id",
        *PRICE_KEY,
        "contract_term",
        "transaction_amount",
        "created_ts"
    )
    items = latest_per_item(versions).filter(F.col("transaction_amount") > 0)
    items = _with_list_price(items, read_table(spark, data_dir, "product_issues"))
    items = materialize(items, "prices")
    is_history = F.col("created_ts") < learn_before
    has_list_price = F.col("list_price").isNotNull()

    # A sale with a list price is training data for both estimates.
    by_list_flags = F.when(
        has_list_price, F.array(F.lit(True), F.lit(False))
    ).otherwise(F.array(F.lit(False)))
    history = _with_segment(
        items.filter(is_history).withColumn("by_list", F.explode(by_list_flags))
    )
    # Round to 0.1% steps to limit distinct prices per segment, so exact medians use little memory.
    log_price = F.round(F.ln(F.col("transaction_amount") / F.col("unit")), 3)
    medians = (
        history.withColumn("segment", F.explode(F.array("segment", F.lit(_ALL_SALES))))
        .groupBy("by_list", "segment")
        .agg(F.median(log_price).alias("median"), F.count("*").alias("sales"))
    )
    global_medians = medians.filter(F.col("segment") == _ALL_SALES).select(
        "by_list", F.col("median").alias("general_median")
    )
    targets = _with_segment(
        items.filter(~is_history).withColumn("by_list", has_list_price)
    )
    targets = join_aggregated_lookup(targets, medians, ["by_list", "segment"], "left")
    segment_weight = F.col("sales") / (F.col("sales") + PRIOR_SALES)
    adjustment = fill_null(
        segment_weight * (F.col("median") - F.col("general_median")), 0.0
    )
    estimate = F.col("unit") * F.exp(F.col("general_median") + adjustment)
    return join_aggregated_lookup(targets, global_medians, ["by_list"], "left").select(
        "contract_id",
        F.col("transaction_amount").alias("actual_amount"),
        F.coalesce(estimate, "list_price", F.lit(0.0)).alias("predicted_amount"),
    )


def _with_list_price(items: DataFrame, issues: DataFrame) -> DataFrame:
    """Add the `list_price` of the item's issue, falling back to the directory's mean."""
    directory_keys = ["product_code", "udac"]
    prices = get_list_prices(issues)
    mean_prices = prices.groupBy(*directory_keys).agg(
        F.avg("list_price").alias("usual_price")
    )
    priced = join_aggregated_lookup(items, prices, PRICE_KEY, "left")
    normalised = priced.withColumn("udac", F.upper(F.trim("udac")))
    priced = join_aggregated_lookup(normalised, mean_prices, directory_keys, "left")
    list_price = (
        F.coalesce("list_price", "usual_price").cast("double").alias("list_price")
    )
    return priced.select(
        "contract_id",
        "udac",
        "contract_term",
        "transaction_amount",
        "created_ts",
        list_price,
    )


def _with_segment(items: DataFrame) -> DataFrame:
    """Add the pricing `segment` and the `unit` (list price or 1) used to normalise amounts."""
    by_list = F.col("by_list")
    term = F.col("contract_term").cast("string")
    code = F.col("udac")
    return items.withColumns(
        {
            "segment": fill_null(F.when(by_list, term).otherwise(code), "unknown"),
            "unit": F.when(by_list, F.col("list_price")).otherwise(1.0),
        }
    )
