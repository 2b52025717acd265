"""Exact deduplication by content hash, verified byte by byte. Uses Spark SQL functions only."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    select_id_and_text,
    filter_kept_documents,
    text_key,
    filter_by_text_keys,
)
from ledgerloom.llm.runtime import workspace
from ledgerloom.operators.joins import join_aggregated_lookup, with_group_aggregates
from ledgerloom.sources.scratch import materialize


def exact_duplicates(
    documents: DataFrame,
    *,
    fold_case: bool = False,
    keep_largest: bool = False,
    hash_bytes: int = 16,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_key` for each row.

    Rows with identical text form a group. The smallest id is kept, or the largest with
    `keep_largest`. With `fold_case`, ASCII letters are lowercased before hashing and comparison.

    Rows are grouped by the first `hash_bytes` of the digest, without their text. Only texts that
    share a hash are re-read and compared, with each task shuffling one copy of each, and groups
    with a hash collision are split. The hash width therefore affects cost but never the result.

    Null text is treated as empty, and texts of any length are compared in full. Duplicate rows are
    each counted and get the same result. A row with a null id is kept only if every id in its group
    is null. Empty input returns no rows.
    """
    keep_id_agg = F.max if keep_largest else F.min
    group_aggs = keep_id_agg("doc_id").alias("keep_id"), F.count("*").alias(
        "group_size"
    )

    def hash_content(df: DataFrame) -> DataFrame:
        content = (_lowercase_ascii("text") if fold_case else F.col("text")).cast(
            "binary"
        )
        hashed = df.select("doc_id", text_key(), content.alias("content"))
        hashed = hashed.withColumn("text_sha256", F.sha2("content", 256))
        return hashed.withColumn(
            "hash", F.unhex(F.substring("text_sha256", 1, 2 * hash_bytes))
        )

    with workspace(documents.sparkSession, "exact-dedup") as checkpoint:
        hashes = checkpoint(hash_content(select_id_and_text(documents)).drop("content"))
        groups = hashes.groupBy("hash").agg(*group_aggs).filter(F.col("group_size") > 1)
        result = materialize(
            join_aggregated_lookup(hashes, groups, ["hash"], "left"), "exact-duplicates"
        )

        candidate_keys = checkpoint(
            result.filter(F.col("group_size") > 1).select("text_key").distinct()
        )
        candidates = hash_content(filter_by_text_keys(documents, candidate_keys))
        distinct_counts = (
            candidates.select("hash", "content").distinct().groupBy("hash").count()
        )
        collisions = checkpoint(
            distinct_counts.filter(F.col("count") > 1).select("hash")
        )
        if not collisions.isEmpty():
            colliding = candidates.join(collisions, "hash", "semi")
            regrouped = with_group_aggregates(colliding, ["content"], *group_aggs).drop(
                "content"
            )
            non_colliding = result.join(collisions, "hash", "anti")
            result = materialize(
                non_colliding.unionByName(regrouped), "exact-duplicates"
            )

    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(
        F.col("keep_id")
    )
    return result.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        "text_key",
    )


def drop_exact_duplicates(documents: DataFrame, **options: bool | int) -> DataFrame:
    """Return one row per document kept by `exact_duplicates`, preserving all columns."""
    return filter_kept_documents(documents, exact_duplicates(documents, **options))


def _lowercase_ascii(column: str) -> Column:
    """Lowercase A-Z only. `lower` is much faster, but also changes non-ASCII letters."""
    translated = F.translate(column, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(
        F.octet_length(column) == F.length(column), F.lower(column)
    ).otherwise(translated)
