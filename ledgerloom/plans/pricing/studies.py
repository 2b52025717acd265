"""Standalone selling price (SSP) studies."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import UNKNOWN
from ledgerloom.functions.columns import all_not_null, fill_null
from ledgerloom.functions.money import CENT, safe_divide, sum_or_zero
from ledgerloom.functions.text import concat_non_null, format_decimal, format_rate_range
from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.operators.quantiles import exact_quantiles
from ledgerloom.plans.contracts.history import (
    SOLD_ITEM_KEY,
    latest_per_item,
    get_processed_versions,
)
from ledgerloom.plans.pricing.products import (
    ISSUE_KEY,
    PRICE_KEY,
    get_list_prices,
    get_active_prices,
    active_tiers,
)
from ledgerloom.sources.reports import write_report
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table

# Product types excluded from SSP studies: other and digital.
EXCLUDED_TYPES = ("O", "V")
STUDY_KEY = ["collection_code", "udac", "tier"]


def tiered_market_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    collection_code: str = "20241001-20240331",
    output_dir: str | None = None,
) -> DataFrame:
    """Report the annual list rate range per advertisement code and market tier for one study.

    Covers the issues in which the study has sales for the code. Prices with no directory are
    appended as fallback rates and are not annualised.
    """
    issues = read_table(spark, data_dir, "product_issues")
    obligations = read_table(spark, data_dir, "obligations")
    study_lines = _filter_study_lines(obligations).filter(
        F.col("collection_code") == collection_code
    )
    prices = get_active_prices(issues)
    annual_rate = F.col("list_price") * 12
    rate_ranges = (
        prices.drop("tier")
        .join(study_lines.select(*PRICE_KEY).distinct(), PRICE_KEY, "semi")
        .join(
            issues.select(*ISSUE_KEY, F.explode(active_tiers()).alias("tier")),
            ISSUE_KEY,
        )
        .groupBy("udac", "tier")
        .agg(format_rate_range(F.min(annual_rate), F.max(annual_rate)).alias("rate"))
    )
    fallback_rates = prices.filter(F.isnull("product_code")).select(
        "udac", "tier", format_decimal("list_price").alias("rate")
    )
    rate_key = concat_non_null("udac", "tier").alias("rate_key")
    rates = rate_ranges.unionByName(fallback_rates).select(
        rate_key, "udac", "tier", "rate"
    )
    return write_report(rates.orderBy("rate_key", "udac"), output_dir)


def standalone_price_study(
    spark: SparkSession, data_dir: str, *, band: Decimal = Decimal("0.15")
) -> DataFrame:
    """Compute exact quartiles of sale amounts per study, advertisement code and market tier.

    `lines_in_band` counts the lines within the relative tolerance `band` of the median. If there
    are enough, the median can serve as the SSP. Issues with multiple tiers use the minimum tier.
    """
    obligations = read_table(spark, data_dir, "obligations")
    issues = read_table(spark, data_dir, "product_issues")
    histogram = materialize(build_sales_histogram(obligations, issues), "amounts")
    quartiles = compute_study_quartiles(histogram)
    median = F.col("median_amount")
    in_band = F.abs(F.col("amount") - median) <= median * band
    return (
        join_aggregated_lookup(histogram, quartiles, STUDY_KEY)
        .groupBy(*quartiles.columns)
        .agg(F.sum(F.when(in_band, F.col("count"))).alias("lines_in_band"))
    )


def with_tier(lines: DataFrame, issues: DataFrame) -> DataFrame:
    """Add the minimum active `tier` of each line's issue, defaulting to 'UNK'."""
    tiers = issues.select(*ISSUE_KEY, F.array_min(active_tiers()).alias("tier"))
    return lines.join(tiers, ISSUE_KEY, "left").withColumn(
        "tier", fill_null("tier", UNKNOWN)
    )


def build_sales_histogram(obligations: DataFrame, issues: DataFrame) -> DataFrame:
    """Count eligible sales by study, advertisement code, tier and `amount`."""
    is_sale = all_not_null("collection_code", "udac") & (F.col("amount") > CENT)
    sales = with_tier(_filter_study_lines(obligations).filter(is_sale), issues)
    return sales.groupBy(*STUDY_KEY, "amount").count()


def compute_study_quartiles(histogram: DataFrame) -> DataFrame:
    """Compute `line_count` and exact quartiles from materialized `build_sales_histogram` output."""
    return exact_quantiles(
        histogram,
        STUDY_KEY,
        "amount",
        low_quartile=Fraction(1, 4),
        median_amount=Fraction(1, 2),
        high_quartile=Fraction(3, 4),
    ).withColumnRenamed("count", "line_count")


def discount_to_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare contracted monthly amounts with list prices per directory and advertisement code.

    Uses each sold item's latest processed version, skipping the item if that is a cancellation.
    Items without a list price are counted but excluded from the amounts.
    """
    sold_amount = F.col("transaction_amount")
    list_price = F.col("list_price")
    versions = get_processed_versions(
        read_table(spark, data_dir, "contract_versions")
    ).select(*SOLD_ITEM_KEY, "contract_id", *PRICE_KEY, "transaction_type", sold_amount)
    is_sale = (sold_amount > 0) & ~F.col("transaction_type").eqNullSafe("C")
    items = latest_per_item(versions).filter(
        is_sale & all_not_null("product_code", "udac")
    )
    prices = get_list_prices(read_table(spark, data_dir, "product_issues"))
    return (
        join_aggregated_lookup(items, prices, PRICE_KEY, "left")
        .groupBy("product_code", "udac")
        .agg(
            F.count("*").alias("item_count"),
            F.count(list_price).alias("priced_count"),
            sum_or_zero(sold_amount, list_price.isNotNull()).alias("sold_amount"),
            sum_or_zero(list_price).alias("list_amount"),
            F.count_if(sold_amount > list_price).alias("above_list"),
        )
        .withColumn("price_ratio", safe_divide("sold_amount", "list_amount"))
    )


def _filter_study_lines(obligations: DataFrame) -> DataFrame:
    is_eligible = (F.col("ssp_use_flg") == 0) & ~F.col("product_type").isin(
        *EXCLUDED_TYPES
    )
    return obligations.filter(is_eligible)
