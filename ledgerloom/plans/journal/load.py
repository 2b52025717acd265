"""Incremental loading of delimited journal extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import REQUIRED_ATTRIBUTES
from ledgerloom.functions.columns import all_not_null
from ledgerloom.functions.dates import month_label
from ledgerloom.functions.journal import has_invalid_indicator
from ledgerloom.functions.money import sum_or_zero
from ledgerloom.sources.delimited import CORRUPT_RECORD_COLUMN, read_delimited
from ledgerloom.sources.files import is_folder, join_path, list_names, get_file_stats
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.scratch import working_tables
from ledgerloom.sources.store import Store

LOADED = "loaded"
UNPARSABLE = "unparsable"


def load_journal_extracts(
    spark: SparkSession, extract_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the journal extracts in a directory and summarize the outcomes of all loads by month.

    Valid lines are appended to the `lines` table, partitioned by month. All other rows go to
    `quarantine` with their `outcome`; identical rows are stored once, with a count in `copies`.
    Files are tracked by name, size and modification time, so a rerun loads only new files. Rows
    that share a `journal_id` are expected to be exact duplicates, so a file modified after loading
    raises `ValueError`: its corrections would otherwise be treated as duplicates.
    """
    if not is_folder(spark, extract_dir):
        raise FileNotFoundError(extract_dir)
    store = Store(spark, output_dir)
    file_names = [
        name
        for name in list_names(spark, extract_dir)
        if not name.startswith(("_", "."))
    ]
    file_stats = get_file_stats(spark, extract_dir, file_names)
    changed_files = [
        name
        for name in file_names
        if store.progress.get(name, file_stats[name]) != file_stats[name]
    ]
    if changed_files:
        raise ValueError(
            f"changed since they were loaded into {store.root}: {', '.join(changed_files)}"
        )
    new_files = [name for name in file_names if name not in store.progress]
    if new_files or "lines" not in store:
        paths = [join_path(extract_dir, name) for name in new_files]
        records = read_delimited(spark, paths, SCHEMAS["journal_lines"])
        record_counts = records.groupBy(*records.columns).count()
        with working_tables(spark, "records") as materialize, store.commit() as txn:
            # Materialize so that the files are parsed only once for both tables.
            parsed = materialize(
                record_counts.withColumn("batch_month", month_label("batch_ts"))
            )
            classified = _with_outcomes(parsed, store)
            is_loaded = F.col("outcome") == LOADED
            valid_lines = classified.filter(is_loaded).drop(
                "outcome", "copies", CORRUPT_RECORD_COLUMN
            )
            txn.append(
                "lines", valid_lines.hint("rebalance", "batch_month"), "batch_month"
            )
            txn.append("quarantine", classified.filter(~is_loaded).hint("rebalance"))
            txn.progress.update(file_stats)
    return _summarize_load_outcomes(store)


def _with_outcomes(record_counts: DataFrame, store: Store) -> DataFrame:
    """Add `outcome`, with one row for a record's first occurrence and one for any duplicates."""
    is_parsed = F.col(CORRUPT_RECORD_COLUMN).isNull() & all_not_null(
        "journal_id", "trans_id", "account_id", "batch_ts"
    )
    is_first = F.col("copy_no") == 1
    outcome = (
        F.when(~is_parsed, UNPARSABLE)
        .when(~is_first | F.col("seen_before"), "repeat")
        .when(F.col("activity_amt").isNull(), "no_amount")
        .when(has_invalid_indicator(), "bad_indicator")
        .when(F.col("logical_acnt").isNull(), "no_logical_account")
        .when(~all_not_null(*REQUIRED_ATTRIBUTES), "no_account_type")
        .otherwise(LOADED)
    )
    occurrences = F.when(is_first, 1).otherwise(F.col("count") - 1)
    return (
        _flag_already_loaded(record_counts, store)
        .withColumn(
            "copy_no", F.explode(F.sequence(F.lit(1), F.least("count", F.lit(2))))
        )
        .select(
            *record_counts.drop("count").columns,
            outcome.alias("outcome"),
            occurrences.alias("copies"),
        )
    )


def _flag_already_loaded(records: DataFrame, store: Store) -> DataFrame:
    """Add `seen_before`. Duplicates share a batch month, so other `lines` partitions are pruned."""
    if "lines" not in store:
        return records.withColumn("seen_before", F.lit(False))
    months = {month for (month,) in records.select("batch_month").distinct().collect()}
    rejected_lines = store.read("quarantine").filter(
        ~F.col("outcome").isin("repeat", UNPARSABLE)
    )
    existing_ids = (
        store.read("lines", months)
        .select("journal_id")
        .union(rejected_lines.select("journal_id"))
    )
    flagged_ids = existing_ids.distinct().withColumn("seen_before", F.lit(True))
    return records.join(flagged_ids, "journal_id", "left")


def _summarize_load_outcomes(store: Store) -> DataFrame:
    loaded_lines = store.read("lines").withColumns(
        {"outcome": F.lit(LOADED), "copies": F.lit(1)}
    )
    occurrences = F.col("copies")
    null_sub_type_count = F.when(F.isnull("activity_sub_type"), occurrences).otherwise(
        0
    )
    return (
        loaded_lines.unionByName(store.read("quarantine"), allowMissingColumns=True)
        .groupBy("batch_month", "outcome")
        .agg(
            F.sum(occurrences).alias("line_count"),
            sum_or_zero(F.col("activity_amt") * occurrences).alias("amount"),
            F.sum(null_sub_type_count).alias("null_sub_types"),
        )
    )
