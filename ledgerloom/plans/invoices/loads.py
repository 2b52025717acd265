"""Jobs that handle the versions created when corrected invoice files are reloaded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import fill_null
from ledgerloom.functions.dates import month_bounds, is_in_date_range
from ledgerloom.functions.money import total, sum_or_zero
from ledgerloom.operators.joins import join_aggregated_lookup, prefilter_by_values
from ledgerloom.operators.versions import get_latest_by_version
from ledgerloom.sources.increments import apply_in_increments
from ledgerloom.sources.reports import write_report
from ledgerloom.sources.store import Draft, Store
from ledgerloom.sources.tables import read_table

# The file status of a completed load.
LOAD_COMPLETE = "LC"


def invoice_type() -> Column:
    """Extract the invoice type from the invoice ID prefix."""
    return F.substring("invoice_id", 1, 3).alias("invoice_type")


def invoice_detail_for_month(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = "2024-11",
    output_dir: str | None = None,
) -> DataFrame:
    """Report current lines of invoice files whose latest completed load is in the given month.

    Lines are selected by their last-version flag, not their version number, and duplicate load
    records produce duplicate lines. `invoice_file_status` reports incorrect flags.
    """
    loads = get_latest_by_version(
        _read_completed_loads(spark, data_dir), ["file_seq_num"], "version_num"
    )
    files = loads.filter(is_in_date_range("created_ts", *month_bounds(month))).select(
        "file_seq_num"
    )
    detail = (
        prefilter_by_values(
            read_table(spark, data_dir, "invoice_lines"), files, "file_seq_num"
        )
        .filter(F.col("last_version_ind") == "Y")
        .join(files, "file_seq_num")
        .join(read_table(spark, data_dir, "billing_accounts"), "account_id")
        .select(
            F.lit(month).alias("load_month"),
            invoice_type(),
            "invoice_id",
            "account_id",
            "record_id",
            "last_version_ind",
            "record_status",
            "line_id",
            "related_entity_id",
            "record_type",
            "udac",
            "line_amt",
            "product_code",
            "issue_num",
            "account_sub_type",
            "adj_reason_code",
            "item_id",
            "order_id",
            "cr_dr_type",
            "product_type",
            "start_date",
            "end_date",
            "invoice_date",
        )
    )
    return write_report(detail, output_dir)


def invoice_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice file's latest completed load, with counts of incorrectly flagged lines.

    `unflagged_lines` belong to that load but are not flagged as current; `stale_lines` are flagged
    as current but belong to another version.
    """
    load = F.struct("version_num", "created_ts")
    latest_load = F.max(F.when(F.col("file_status") == LOAD_COMPLETE, load))
    files = (
        read_table(spark, data_dir, "invoice_files")
        .groupBy("file_seq_num")
        .agg(
            F.max("version_num").alias("newest_version"),
            latest_load.version_num.alias("loaded_version"),
            latest_load.created_ts.alias("loaded_ts"),
        )
    )
    current_flag = F.col("last_version_ind").eqNullSafe("Y").alias("flagged")
    line_totals = (
        read_table(spark, data_dir, "invoice_lines")
        .groupBy("file_seq_num", "version_num", current_flag)
        .agg(F.count("*").alias("lines"), total("line_amt").alias("amount"))
    )
    is_loaded_version = F.col("version_num").eqNullSafe(F.col("loaded_version"))
    is_flagged = F.col("flagged")
    conditions = {
        "loaded_lines": is_loaded_version,
        "unflagged_lines": is_loaded_version & ~is_flagged,
        "stale_lines": is_flagged & ~is_loaded_version,
    }
    counts = (
        fill_null(F.sum(F.when(condition, F.col("lines"))), 0).alias(name)
        for name, condition in conditions.items()
    )
    return (
        files.join(line_totals, "file_seq_num", "left")
        .groupBy(*files.columns)
        .agg(
            *counts,
            sum_or_zero("amount", conditions["stale_lines"]).alias("stale_amount"),
        )
    )


def invoice_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elements added, dropped or changed in amount by each invoice file reload.

    A line is on the new side of the diff against the previous version and on the old side of the
    diff against the next. Lines of files that were never reloaded are neither compared nor
    shuffled.
    """
    lines = read_table(spark, data_dir, "invoice_lines")
    # This window runs over one row per file version, not over individual lines.
    version_window = Window.partitionBy("file_seq_num").orderBy("later")
    version_pairs = (
        lines.select("file_seq_num", F.col("version_num").alias("later"))
        .distinct()
        .withColumn("earlier", F.lag("later").over(version_window))
        .filter(F.col("earlier").isNotNull())
        .withColumn("version_num", F.explode(F.array("earlier", "later")))
    )
    is_new = F.col("version_num") == F.col("later")
    amount = fill_null("line_amt", 0)
    old_amount = F.col("old_amount")
    new_amount = F.col("new_amount")
    change_type = (
        F.when(old_amount.isNull(), "added")
        .when(new_amount.isNull(), "dropped")
        .otherwise("changed")
    )
    element_lines = lines.filter(F.col("entity_id").isNotNull())
    return (
        join_aggregated_lookup(
            element_lines, version_pairs, ["file_seq_num", "version_num"]
        )
        .groupBy("file_seq_num", "later", "entity_id", "earlier")
        .agg(
            total(F.when(~is_new, amount)).alias("old_amount"),
            total(F.when(is_new, amount)).alias("new_amount"),
        )
        .filter(~old_amount.eqNullSafe(new_amount))
        .select(
            "file_seq_num",
            F.col("later").alias("version_num"),
            "entity_id",
            F.col("earlier").alias("previous_version"),
            change_type.alias("change"),
            old_amount,
            new_amount,
        )
    )


def invoice_reload_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    months_per_increment: int = 8,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge each invoice file's latest completed version into `lines` and return invoice totals.

    A load, even an empty one, replaces all stored lines of its file unless the `versions` table
    already records an equal or higher version. Both tables are updated in a single commit.
    """
    invoice_lines = read_table(spark, data_dir, "invoice_lines")

    def merge_loads(txn: Draft, loads: DataFrame) -> None:
        new_versions = _get_latest_file_versions(loads)
        if "versions" in txn:
            stored_versions = txn.read("versions").toDF("stored_file", "stored_version")
            is_same_file = F.col("stored_file") == F.col("file_seq_num")
            is_up_to_date = F.col("stored_version") >= F.col("version_num")
            new_versions = new_versions.join(
                stored_versions, is_same_file & is_up_to_date, "anti"
            )
        candidate_lines = prefilter_by_values(
            invoice_lines, new_versions, "file_seq_num"
        )
        new_lines = join_aggregated_lookup(
            candidate_lines, new_versions, new_versions.columns, "semi"
        )
        txn.replace_keys("lines", new_versions.select("file_seq_num"), new_lines)
        txn.upsert(
            "versions", new_versions, ["file_seq_num"], _get_latest_file_versions
        )

    store = Store(spark, output_dir)
    loads = _read_completed_loads(spark, data_dir)
    apply_in_increments(loads, "file_seq_num", months_per_increment, store, merge_loads)
    return (
        store.read("lines")
        .groupBy("file_seq_num", "invoice_id", "account_id", "version_num")
        .agg(F.count("*").alias("line_count"), sum_or_zero("line_amt").alias("amount"))
    )


def _read_completed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_files").filter(
        F.col("file_status") == LOAD_COMPLETE
    )


def _get_latest_file_versions(loads: DataFrame) -> DataFrame:
    return loads.groupBy("file_seq_num").agg(F.max("version_num").alias("version_num"))
