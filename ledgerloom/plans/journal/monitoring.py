"""Approximate dashboard metrics computed in a single scan, shuffling only mergeable sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_label, month_start
from ledgerloom.sources.tables import read_table

# 2^14 HyperLogLog registers give a standard error of 0.8% in 16 KB.
SKETCH_BITS = 14


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account and transaction counts per month and activity type.

    Rows for month 'ALL' merge the monthly sketches, so accounts are not double-counted.
    """
    id_columns = {"accounts": "account_id", "transactions": "trans_id"}
    sketches = (
        F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
        for name, column in id_columns.items()
    )
    return (
        read_table(spark, data_dir, "journal_lines")
        .groupBy(month_start("batch_ts").alias("month"), "activity_type")
        .agg(*sketches)
        .withColumn(
            "batch_month", F.explode(F.array(month_label("month"), F.lit("ALL")))
        )
        .groupBy("batch_month", "activity_type")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            )
        )
    )


def heavy_accounts(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find accounts with at least the given share of a month's journal rows, including duplicates.

    There are no false negatives, and no account below half that share is returned: the threshold
    is midway between the two, and the frequent-items sketch is sized for an error below a tenth of
    the share.
    """
    threshold = 0.75 * share
    k = math.ceil(1 / threshold) + 1
    max_items_tracked = math.ceil(40 / share)
    top_accounts = F.call_function(
        "approx_top_k", F.col("account_id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        read_table(spark, data_dir, "journal_lines")
        .groupBy(month_start("batch_ts").alias("month"))
        .agg(top_accounts.alias("top"), F.count("*").alias("month_rows"))
        .select(
            month_label("month").alias("batch_month"),
            F.inline("top").alias("account_id", "estimated_rows"),
            "month_rows",
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("month_rows"))
    )
