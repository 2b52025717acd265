"""Audit invoiced charges against the contract terms in effect at the time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import contracts
from ledgerloom.functions.columns import all_not_null
from ledgerloom.functions.money import TOTAL, sum_or_zero
from ledgerloom.operators.sequences import period_to_date_window
from ledgerloom.plans.invoices.lines import filter_current_lines
from ledgerloom.sources.tables import read_table


def contract_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly charges that are over- or underbilled, or lack an active contract or rate.

    A charge is the sum of an item's current lines for one service period. It is compared with the
    highest-id processed version created on or before the period's start date. This as-of join
    unions lines and versions, aggregates them to one row per item and day, and forward-fills the
    terms, which avoids joining each charge to every version of its item.
    """
    item_key = ["order_id", "item_id"]
    charges = (
        filter_current_lines(read_table(spark, data_dir, "invoice_lines"))
        .filter(F.col("record_type") == "CHG")
        .select(*item_key, "start_date", "line_id", "line_amt")
    )
    terms = F.struct(
        "contract_id", "transaction_amount", contracts.is_cancelled().alias("ended")
    )
    versions = (
        read_table(spark, data_dir, "contract_versions")
        .filter(contracts.is_processed())
        .select(
            *item_key, F.to_date("created_ts").alias("start_date"), terms.alias("terms")
        )
    )
    rate = F.col("terms.transaction_amount")
    difference = (F.col("billed_amount") - rate).cast(TOTAL)
    finding = (
        F.when(F.isnull("terms"), "no_contract")
        .when(F.col("terms.ended"), "cancelled")
        .when(rate.isNull(), "no_rate")
        .when(difference > 0, "overbilled")
        .when(difference < 0, "underbilled")
    )
    return (
        charges.unionByName(versions, allowMissingColumns=True)
        .filter(all_not_null(*item_key, "start_date"))
        .groupBy(*item_key, "start_date")
        .agg(
            F.count("line_id").alias("line_count"),
            sum_or_zero("line_amt").alias("billed_amount"),
            F.max("terms").alias("terms"),
        )
        .withColumn(
            "terms",
            F.max("terms").over(period_to_date_window(item_key, ["start_date"])),
        )
        .filter((F.col("line_count") > 0) & finding.isNotNull())
        .select(
            *item_key,
            "start_date",
            finding.alias("finding"),
            "line_count",
            "billed_amount",
            "terms.contract_id",
            rate.alias("contract_amount"),
            difference.alias("difference"),
        )
    )
