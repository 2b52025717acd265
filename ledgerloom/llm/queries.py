"""Queries that run each operator on its full table in an input directory, with production settings.

Tokenizer files are loaded from `tokenizer_dir`, falling back to the directory in the
`TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.byte_bpe import decode_documents, encode_documents
from ledgerloom.llm.documents import in_fold, read_corpus_table
from ledgerloom.llm.embedding_dedup import embedding_duplicates
from ledgerloom.llm.exact_dedup import exact_duplicates
from ledgerloom.llm.line_dedup import deduplicate_lines
from ledgerloom.llm.maxent import score_documents, train_language_model
from ledgerloom.llm.minhash import Similarity, near_duplicates
from ledgerloom.llm.packing import split_into_pieces, pack_pieces
from ledgerloom.llm.quality import MIN_SCORE, train_quality_model
from ledgerloom.llm.tokens import count_tokens
from ledgerloom.llm.warc import read_archive, write_archive
from ledgerloom.sources.scratch import materialize, scratch_folder

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate component, at 80% word-bigram Jaccard similarity."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates(documents, Similarity(shingle_words=2, min_percent=80)).drop(
        "text_key"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the ids are held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = in_fold(4, 2)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    score = train_quality_model(documents, labels).score(spark)
    scored = documents.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC and read back each page's payload size, digest and record type.

    A revisit record inherits its size and digest from the referenced response, whose page id is
    returned as `refers_to`.
    """
    archive_dir = scratch_folder(spark, "archive")
    write_archive(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    response_id = F.coalesce("refers_to_record", "record_id").alias("response_id")
    size = F.length("payload").cast("bigint").alias("payload_bytes")
    columns = "page_id", "record_type", response_id, size, "payload_digest"
    records = materialize(read_archive(spark, archive_dir).select(*columns), "records")
    responses = records.filter(F.col("record_type") == "response").select(
        "response_id",
        F.col("page_id").alias("response_page"),
        "payload_bytes",
        "payload_digest",
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("response_page")).alias(
        "refers_to"
    )
    return (
        records.select("page_id", "record_type", "response_id")
        .join(responses, "response_id", "left")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", refers_to)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches and component within its label, at cosine similarity >= 0.93."""
    return embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability. A fifth of the ids are held out of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = in_fold(5, 1)
    model = train_language_model(documents.filter(~is_holdout))
    return score_documents(documents, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    ranks_path = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), ranks_path
    )
    return decode_documents(encoded, ranks_path).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return exact_duplicates(documents, fold_case=True, keep_largest=True).drop(
        "text_key"
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    model_path = _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), model_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def best_fit_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's training sequence, offset and token id checksum."""
    tokenizer_path = _tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    pieces = split_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksums = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksums, SEQUENCE_TOKENS)


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
