"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is materialized as Parquet and
read back as the next stage's `docs`. This avoids recomputing stages and limits retries after an
executor failure to tasks of the current stage.

Every stage except the last filters documents and preserves all input columns, regardless of name.
Null text is treated as empty, long texts are not truncated, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.documents import read_corpus_table
from ledgerloom.llm.exact_dedup import drop_exact_duplicates
from ledgerloom.llm.minhash import drop_near_duplicates
from ledgerloom.llm.quality import drop_low_quality, train_quality_model
from ledgerloom.llm.queries import packing_plan
from ledgerloom.sources.scratch import materialize, working_tables


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents in `labels` and drop low-quality documents."""
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate byte-identical documents, keeping one row with the smallest ID (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per connected component of near-duplicates (80% word 5-gram overlap)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document to a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the materialized result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with working_tables(spark, "corpus") as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
