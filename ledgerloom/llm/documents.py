"""Helpers for reading documents and filtering them by decisions computed on narrow projections.

IDs may be null or duplicated, so rows are identified by the composite key (`doc_id`, `text_key`).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import catalog_name, table_path

ROW_KEY = ("doc_id", "text_key")
MAX_BROADCAST_KEYS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` from an input directory or database."""
    table_name = catalog_name(data_dir, name)
    return (
        spark.table(table_name)
        if table_name
        else spark.read.parquet(table_path(data_dir, name))
    )


def text_or_empty(column: str = "text") -> Column:
    """Replace null text with '', casting first because an all-null column may have any type."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty()
    )


def select_valid_utf8_text(documents: DataFrame) -> DataFrame:
    """Apply `select_id_and_text` and replace invalid UTF-8 with U+FFFD for tokenization."""
    return select_id_and_text(documents).withColumn("text", F.make_valid_utf8("text"))


def text_key() -> Column:
    """Return a fast hash of the text for lookups. It is never used to decide text equality."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return true if CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized, fixed-width keys if the row count is within the limit.

    A broadcast join avoids shuffling the document text. Above the limit, both sides are shuffled.
    """
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def filter_by_text_keys(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `text_key` for documents matching the materialized `keys_df`."""
    keyed_df = select_id_and_text(documents).select("*", text_key())
    return keyed_df.join(
        broadcast_if_small(keys_df.select("text_key")), "text_key", "semi"
    )


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents flagged as `kept` in `decisions`, preserving all columns.

    `decisions` must have one row per document. Rows with the same ID and text are deduplicated.
    """
    summary_df = decisions.groupBy(*ROW_KEY).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    affected_df = materialize(
        summary_df.filter(~F.col("kept") | (F.col("copies") > 1)), "dropped"
    )
    keyed_df = documents.select("doc_id", text_key(), F.struct("*").alias("row"))

    def join_on_row_key(keys_df: DataFrame, how: str) -> DataFrame:
        lookup_df = broadcast_if_small(keys_df.select(*ROW_KEY))
        return join_aggregated_lookup(
            keyed_df, lookup_df, ROW_KEY, how, match_nulls=True
        )

    df = join_on_row_key(affected_df, "anti")
    duplicate_keys = affected_df.filter("kept")
    if not duplicate_keys.isEmpty():
        df = df.unionByName(
            join_on_row_key(duplicate_keys, "semi").dropDuplicates(list(ROW_KEY))
        )
    return df.select("row.*")
