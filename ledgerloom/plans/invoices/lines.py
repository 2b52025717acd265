"""Reports on current invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import all_not_null, fill_null
from ledgerloom.functions.money import TOTAL, sum_or_zero
from ledgerloom.operators.graphs import paths_to_root
from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.operators.reconcile import find_mismatches
from ledgerloom.sources.tables import read_table

MONITORED_QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def filter_current_lines(invoice_lines: DataFrame) -> DataFrame:
    """Return lines that have not been marked as superseded by a reload."""
    return invoice_lines.filter(
        F.isnull("last_version_ind") | (F.col("last_version_ind") == "Y")
    )


def charge_invoice_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile charges and adjustments against invoice lines.

    Returns amount mismatches and records missing from either side. An element billed across
    multiple lines reconciles if those lines sum to its amount.
    """
    elements = (
        read_table(spark, data_dir, "ar_elements")
        .filter(F.col("cr_dr_type").isin("CHG", "ADJ"))
        .select("element_id", F.col("cr_dr_amt").alias("amount"))
    )
    lines = _read_billed_elements(spark, data_dir).select(
        F.col("entity_id").alias("element_id"), F.col("line_amt").alias("amount")
    )
    mismatches = find_mismatches(
        elements, lines, "element_id", missing="not_invoiced", unsupported="no_element"
    )
    return mismatches.select(
        "element_id",
        "finding",
        F.col("actual_count").alias("line_count"),
        F.col("expected_amount").alias("element_amount"),
        F.col("actual_amount").alias("invoiced_amount"),
        "difference",
    )


def adjustment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each adjustment through its parent adjustments to the original charge.

    `chain_amount` is the net amount of that charge after the adjustment. If an element references
    multiple parents, the lowest ID is used. The root, depth and chain amount are null for chains
    that contain a cycle.
    """
    parent_id = F.nullif("related_entity_id", "entity_id")
    entities = (
        _read_billed_elements(spark, data_dir)
        .groupBy(F.col("entity_id").alias("node"))
        .agg(F.min(parent_id).alias("parent"), sum_or_zero("line_amt").alias("weight"))
    )
    paths = paths_to_root(entities.filter(F.col("parent").isNotNull()))
    roots = entities.select(
        F.col("node").alias("root"), F.col("weight").alias("root_amount")
    )
    return join_aggregated_lookup(paths, roots, ["root"], "left").select(
        F.col("node").alias("entity_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
        F.col("weight").alias("amount"),
        (F.col("path_weight") + fill_null("root_amount", 0))
        .cast(TOTAL)
        .alias("chain_amount"),
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of billed charges per advertisement code and year.

    Provides low-cost monitoring of selling prices between the exact pricing studies.
    """
    is_sale = (
        (F.col("last_version_ind") == "Y")
        & (F.col("record_type") == "CHG")
        & (F.col("line_amt") > 0)
        & all_not_null("udac", "invoice_date")
    )
    quantiles = F.percentile_approx(
        "line_amt", list(MONITORED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "invoice_lines")
        .filter(is_sale)
        .groupBy("udac", F.year("invoice_date").alias("invoice_year"))
        .agg(
            F.count("*").alias("line_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(MONITORED_QUANTILES)
            ),
        )
    )


def _read_billed_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = filter_current_lines(read_table(spark, data_dir, "invoice_lines"))
    return lines.filter(F.col("entity_id").isNotNull())
