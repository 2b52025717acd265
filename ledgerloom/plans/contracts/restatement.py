"""Yearly revenue as booked and as restated after reallocating each order's transaction price."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import DIRECTORY_TYPE
from ledgerloom.functions import contracts
from ledgerloom.functions.columns import all_not_null, fill_null
from ledgerloom.functions.money import CENT, TOTAL, prorate, total
from ledgerloom.operators.joins import join_aggregated_lookup, with_group_aggregates
from ledgerloom.plans.contracts.obligations import with_revenue_term
from ledgerloom.plans.pricing.studies import (
    STUDY_KEY,
    build_sales_histogram,
    compute_study_quartiles,
    with_tier,
)
from ledgerloom.sources.scratch import Materializer, working_tables
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import read_table


def revenue_restatement(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return yearly revenue per obligation, as booked and as allocated by standalone selling price.

    An order's price is allocated across its sale lines, each weighted by its price study median, or
    by its own amount if it has no study. Placeholders and reversals keep their booked amounts.
    Directory revenue is recognized in full in the first year; other products are prorated daily.
    An order's booked and restated totals reconcile to the cent. Excluded lines and lines with
    malformed or reversed dates are filtered out.

    Writes the result to the `restated_lines` table and its totals by year to `yearly_totals`.
    """
    obligations = read_table(spark, data_dir, "obligations")
    issues = read_table(spark, data_dir, "product_issues")
    is_open = contracts.is_complete_order_line() & F.isnull("exclude_n")
    parsed_df = with_revenue_term(
        obligations.filter(is_open & all_not_null("order_code", "amount"))
    )
    lines = with_tier(
        parsed_df.filter(F.col("start_date") <= F.col("end_date")), issues
    )
    is_directory = F.col("product_type") == DIRECTORY_TYPE
    recognition_end = F.when(is_directory, F.col("start_date")).otherwise(
        F.col("end_date")
    )
    weight = F.when(F.col("amount") > CENT, F.coalesce("median_amount", "amount"))

    with working_tables(spark, "restatement") as materialize, Store(
        spark, output_dir
    ).commit() as txn:
        prices = compute_study_quartiles(
            materialize(build_sales_histogram(obligations, issues))
        )
        weighted_df = join_aggregated_lookup(lines, prices, STUDY_KEY, "left").select(
            "obligation_id",
            "order_code",
            "amount",
            "start_date",
            recognition_end.alias("end_date"),
            weight.alias("weight"),
        )
        restated_df = txn.replace(
            "restated_lines",
            _split_by_year(
                _with_allocated_shares(materialize(weighted_df), materialize)
            ),
        )
        totals = (
            total(name).alias(name) for name in ("booked_revenue", "restated_revenue")
        )
        txn.replace("yearly_totals", restated_df.groupBy("revenue_year").agg(*totals))
    return restated_df


def _with_allocated_shares(lines: DataFrame, materialize: Materializer) -> DataFrame:
    """Add each line's allocated `share` of its order's price.

    The rounding residual is assigned to the line with the largest weight.
    """
    amount, weight = F.col("amount"), F.col("weight")
    lines_with_totals = with_group_aggregates(
        lines,
        ["order_code"],
        total(F.when(weight.isNotNull(), amount)).alias("price"),
        total(weight).alias("weights"),
    )
    share = F.coalesce(prorate("price", weight, "weights"), amount)
    allocated_df = materialize(
        lines_with_totals.select(*lines.columns, share.alias("share"))
    )
    max_weight_id = F.min(F.struct(-weight, "obligation_id")).obligation_id
    residuals = (
        allocated_df.filter(weight.isNotNull())
        .groupBy("order_code")
        .agg(
            max_weight_id.alias("obligation_id"),
            total(amount - F.col("share")).alias("leftover"),
        )
        .filter(F.col("leftover") != 0)
    )
    joined_df = allocated_df.join(residuals.drop("order_code"), "obligation_id", "left")
    return joined_df.withColumn(
        "share", (F.col("share") + fill_null("leftover", 0)).cast(TOTAL)
    )


def _split_by_year(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per revenue year.

    Rounding is applied to cumulative revenue so that the yearly amounts sum to the line total.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    year = F.col("revenue_year")
    term_days = F.datediff(end, start) + 1
    prior_days = F.greatest(
        F.datediff(F.make_date(year, F.lit(1), F.lit(1)), start), F.lit(0)
    )
    cumulative_days = (
        F.datediff(F.least(F.make_date(year, F.lit(12), F.lit(31)), end), start) + 1
    )

    def prorate_for_year(amount_column: str) -> Column:
        cumulative_revenue = prorate(amount_column, cumulative_days, term_days)
        return (
            cumulative_revenue - prorate(amount_column, prior_days, term_days)
        ).cast(TOTAL)

    years = F.explode(F.sequence(F.year(start), F.year(end)))
    return lines.withColumn("revenue_year", years).select(
        "obligation_id",
        "revenue_year",
        "order_code",
        prorate_for_year("amount").alias("booked_revenue"),
        prorate_for_year("share").alias("restated_revenue"),
    )
