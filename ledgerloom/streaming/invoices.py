"""Streaming jobs for invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import sum_or_zero
from ledgerloom.operators.versions import get_latest_by_version
from ledgerloom.plans.invoices.loads import invoice_type
from ledgerloom.sources.store import Draft, Store
from ledgerloom.streaming.runner import (
    INCREMENTS,
    append_new_rows,
    process_available,
    read_table_stream,
)

_FILE_VERSION = ["file_seq_num", "version_num"]

# Counted invoices are partitioned by ranges of consecutive files, which tend to arrive together.
# Each partition is sorted by file, so a micro-batch reads only the rows for its own files.
FILES_PER_PARTITION = 128
MAX_PARTITIONS = 1024


def stream_invoice_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    increments: int = INCREMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain `totals` by invoice type for the latest version of each invoice file.

    The first line of a newer version retracts all existing totals for its file. Lines of an older
    version are ignored, regardless of arrival order.
    """
    store = Store(spark, output_dir)
    lines = read_table_stream(
        store, data_dir, "invoice_lines", increments, loaded_amounts
    )
    process_available(lines, store, total_loads)
    return store.read("totals")


def loaded_amounts(invoice_lines: DataFrame) -> DataFrame:
    """Select the columns needed for the totals and add the `file_range` partition column."""
    file_range = F.pmod(
        F.floor(F.col("file_seq_num") / FILES_PER_PARTITION), MAX_PARTITIONS
    )
    return invoice_lines.select(
        *_FILE_VERSION, "invoice_id", "line_amt", file_range.alias("file_range")
    )


def total_loads(draft: Draft, batch: DataFrame) -> None:
    """Add a micro-batch of `loaded_amounts` to the totals.

    An invoice's lines can span micro-batches, so the `invoices` table tracks which invoices have
    already been counted.
    """
    invoice_key = [*_FILE_VERSION, "invoice_id"]
    invoices = batch.select(*invoice_key, "file_range").distinct()
    locators = batch.select("file_range", "file_seq_num", "invoice_id")
    appended_df, _ = append_new_rows(draft, "invoices", invoices, invoice_key, locators)
    new_invoices = appended_df.select(
        *_FILE_VERSION, invoice_type(), F.lit(1).alias("invoice_count")
    )
    new_lines = batch.select(
        *_FILE_VERSION,
        invoice_type(),
        F.lit(1).alias("line_count"),
        F.col("line_amt").alias("amount"),
    )
    deltas = new_lines.unionByName(new_invoices, allowMissingColumns=True)
    draft.upsert("totals", deltas, ["file_seq_num"], _get_latest_totals)


def _get_latest_totals(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy("file_seq_num", "invoice_type", "version_num").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("invoice_count").alias("invoice_count"),
        sum_or_zero("amount").alias("amount"),
    )
    return get_latest_by_version(totals, ["file_seq_num"], "version_num")
