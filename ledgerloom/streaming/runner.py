"""Write a stream to a store in micro-batches with exactly-once semantics."""

import math
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.joins import (
    join_aggregated_lookup,
    prefilter_by_values,
    filter_by_id_range,
)
from ledgerloom.sources.files import is_folder, join_path
from ledgerloom.sources.fingerprints import table_fingerprint
from ledgerloom.sources.store import Draft, Store
from ledgerloom.sources.tables import (
    catalog_name,
    conform_to_schema,
    read_table,
    table_path,
)

ApplyBatch = Callable[[Draft, DataFrame], None]

INCREMENTS = 3
MAX_FILES_PER_BATCH = 1000
MIN_ROWS_PER_TASK = 20_000

# By default Spark would skip files that are a week older than the newest it has seen.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def read_table_stream(
    store: Store,
    data_dir: str,
    table: str,
    increments: int,
    prepare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read an input table as a stream and apply `prepare` to it.

    A catalog table or directory is streamed in place, so later runs pick up newly added data.
    A single file cannot grow; it is split once into staging files under the store, and later runs
    fail if the input has changed. A directory or file is processed in about `increments`
    micro-batches.

    `prepare` filters rows and selects columns. Predicate pushdown and column pruning only work
    here, not inside a micro-batch.
    """
    spark = store.spark
    path = table_path(data_dir, table)
    stored_fingerprint = store.progress.get("source")
    if stored_fingerprint and stored_fingerprint != table_fingerprint(
        spark, data_dir, table
    ):
        raise ValueError(
            f"{table} is no longer the file that {store.root} was built from; use a new output "
            "folder, and land a table that grows as a folder"
        )
    if qualified_name := catalog_name(data_dir, table):
        reader = spark.readStream.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        return prepare(
            conform_to_schema(
                reader.options(**_NO_FILE_AGE_LIMIT).table(qualified_name), table
            )
        )
    source_df = read_table(spark, data_dir, table)
    if is_folder(spark, path):
        return prepare(_read_file_stream(path, source_df, increments))
    prepared_df = prepare(source_df)
    if "deliveries" not in store.progress:
        with store.commit() as txn:
            txn.progress["source"] = table_fingerprint(spark, data_dir, table)
            txn.progress["deliveries"] = store.new_folder("_deliveries")
            _write_increment_files(prepared_df, increments, txn.progress["deliveries"])
    return _read_file_stream(store.progress["deliveries"], prepared_df, increments)


def start(
    stream: DataFrame, store: Store, apply_batch: ApplyBatch, **trigger: object
) -> StreamingQuery:
    """Start a query that applies a stream from any source to the store, with the given trigger.

    Changes made by `apply_batch` are committed atomically with the batch ID. When Spark replays
    the last micro-batch after a restart, it is skipped if it was already committed.
    """
    checkpoint = join_path(store.root, "_stream")
    if "batch" in store.progress and not is_folder(store.spark, checkpoint):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so it is unknown which rows were applied"
        )

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.get("batch", -1):
            with store.commit() as txn:
                apply_batch(txn, batch)
                txn.progress["batch"] = batch_id

    return (
        stream.writeStream.foreachBatch(apply_once)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def process_available(stream: DataFrame, store: Store, apply_batch: ApplyBatch) -> None:
    """Apply all available, unprocessed data to the store, then stop."""
    start(stream, store, apply_batch, availableNow=True).awaitTermination()
    if "batch" not in store.progress:
        # Apply an empty batch so the output tables exist even if the source has no files.
        with store.commit() as txn:
            apply_batch(txn, store.spark.createDataFrame([], stream.schema))


def append_new_rows(
    txn: Draft,
    table: str,
    df: DataFrame,
    keys: list[str],
    locators: DataFrame,
    *,
    drop_copies: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Append the rows whose key is not yet in the table. Keys must be unique within `df`.

    `locators` has three micro-batch columns on which a redelivered row matches its original: the
    partition column (e.g. month), a clustering column within it (e.g. day), and an ID. Rows are
    stored in that order, so the lookup reads only the batch's clustering values and ID range.
    Returns the appended rows and a superset of the existing rows with those clustering values.

    With `drop_copies`, `df` may contain exact duplicates, which are shuffled to the same task and
    appended once. `keys` must then be a subset of the columns of `locators`.
    """
    partition_by, cluster_col, id_col = sort_cols = locators.columns
    if table in txn:
        partitions = {
            str(value)
            for (value,) in locators.select(partition_by).distinct().collect()
        }
        existing_df = prefilter_by_values(
            txn.read(table, partitions), locators, cluster_col
        )
        candidates_df = filter_by_id_range(existing_df, locators, id_col)
    else:
        existing_df = candidates_df = df.filter("false")
    if drop_copies:
        # Avoid broadcasting the stored keys: they grow with the table, even if the files look small.
        redelivered_df = join_aggregated_lookup(
            df.select(sort_cols), candidates_df.select(keys).hint("merge"), keys, "semi"
        )
        new_df = _deduplicate_and_sort(df, sort_cols, without=redelivered_df)
    else:
        new_df = (
            df.join(candidates_df, keys, "anti").select(df.columns).orderBy(*sort_cols)
        )
    appended_df = txn.append(table, new_df, partition_by)
    txn.merge_small_files(table, sort_cols, partition_by)
    return appended_df, existing_df


def _deduplicate_and_sort(
    df: DataFrame, sort_cols: list[str], without: DataFrame
) -> DataFrame:
    """Deduplicate and sort `df`, excluding rows that match a row of `without` on `sort_cols`.

    One shuffle is enough, as sorting puts a row next to its duplicates and its match in `without`.
    """
    value_cols = [column for column in df.columns if column not in sort_cols]
    window = Window.partitionBy(*sort_cols).orderBy(F.desc("_unwanted"), *value_cols)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_unmatched = F.first("_unwanted").over(running_window).isNull()
    equals_prev = [
        F.lag(column).over(window).eqNullSafe(F.col(column)) for column in value_cols
    ]
    is_duplicate = reduce(and_, equals_prev, F.row_number().over(window) > 1)
    return (
        df.unionByName(
            without.withColumn("_unwanted", F.lit(True)), allowMissingColumns=True
        )
        .repartitionByRange(*sort_cols)
        .withColumn("_kept", is_unmatched & ~is_duplicate)
        .filter("_kept")
        .select(df.columns)
        .sortWithinPartitions(*sort_cols)
    )


def _read_file_stream(
    folder: str, template_df: DataFrame, increments: int
) -> DataFrame:
    spark = template_df.sparkSession
    file_count = len(spark.read.schema(template_df.schema).parquet(folder).inputFiles())
    files_per_batch = min(
        max(math.ceil(file_count / increments), 1), MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **_NO_FILE_AGE_LIMIT
    )
    return reader.schema(template_df.schema).parquet(folder)


def _write_increment_files(df: DataFrame, increments: int, folder: str) -> None:
    """Write `df` as enough files for each micro-batch to use the cluster's parallelism."""
    rows_per_increment = math.ceil(df.count() / increments)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(max(rows_per_increment // MIN_ROWS_PER_TASK, 1), parallelism)
    df.write.option(
        "maxRecordsPerFile", math.ceil(rows_per_increment / num_tasks)
    ).parquet(folder)
