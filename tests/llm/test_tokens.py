"""Tests comparing token counts with the tokenizer libraries' output on unchunked texts."""

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from ledgerloom.llm import tokens
from ledgerloom.llm.queries import token_counts
from ledgerloom.llm.runtime import byte_ranges
from ledgerloom.llm.tokens import ChunkEncoder, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_random_texts,
    read_sample_rows,
    tokenizer_file,
)
from tests.support import assert_same_rows

SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def reference_token_ids(name, texts):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode(texts)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_FILE, "word_bpe_49k.json", "byte_bpe_50k.json"]
)
def test_chunking_and_caching_preserve_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "ENCODER_BATCH_BYTES", 3000)
    monkeypatch.setattr(tokens, "REMEMBERED_CHUNKS", 200)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + generate_random_texts(
        seed=1, count=3000, longest=25
    )
    encoder = ChunkEncoder(tokenizer_file(name))
    expected = reference_token_ids(name, texts)
    ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert encoder.cuts_texts
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))
    assert encoder.count(pa.array(["", ""])).tolist() == [0, 0]


def test_chunking_is_disabled_when_tokenizer_merges_across_spaces(tmp_path):
    vocabulary = {"a": 0, "b": 1, " ": 2, "a ": 3, "a b": 4}
    Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "b")])).save(
        str(tmp_path / "own.json")
    )
    encoder = ChunkEncoder(str(tmp_path / "own.json"))
    assert not encoder.cuts_texts
    assert encoder.count(pa.array(["a b", "", "b a"])).tolist() == [1, 0, 3]


def test_batches_are_split_by_byte_size():
    texts = pa.array(["aaaa", "bbbb", None, "cc", "d" * 30, "e", "f"])
    assert list(byte_ranges(texts, 10)) == [slice(0, 4), slice(4, 5), slice(5, 7)]


def test_count_tokens_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows()
    reference_ids = reference_token_ids(SENTENCEPIECE_FILE, [text for _, text in rows])
    expected = [
        (row[0], len((row[1] or "").encode()), len(ids))
        for row, ids in zip(rows, reference_ids)
    ]
    assert_same_rows(
        count_tokens(
            documents(spark, rows), tokenizer_file(SENTENCEPIECE_FILE)
        ).collect(),
        expected,
    )
    assert (
        count_tokens(documents(spark, []), tokenizer_file(SENTENCEPIECE_FILE)).count()
        == 0
    )


def test_invalid_utf8_is_tokenized_as_replacement_character(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1L AS doc_id, string(x'61FF62') AS text")
    (ids,) = reference_token_ids(SENTENCEPIECE_FILE, ["a\ufffdb"])
    assert count_tokens(malformed_df, tokenizer_file(SENTENCEPIECE_FILE)).collect() == [
        (1, 5, len(ids))
    ]


def test_token_counts_query_matches_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents")
    expected = [
        (row["doc_id"], len(row["text"].encode()), len(ids), len(ids) > 4096)
        for row, ids in zip(
            rows, reference_token_ids(SENTENCEPIECE_FILE, [row["text"] for row in rows])
        )
    ]
    assert_same_rows(token_counts(spark, sample_dir).collect(), expected)
