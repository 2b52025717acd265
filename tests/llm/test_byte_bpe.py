"""Tests for tree-reduction BPE, checked against `tiktoken` on unsplit texts."""

import base64
import hashlib
import struct
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from ledgerloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    TreeCodec,
    decode_documents,
    encode_documents,
)
from ledgerloom.llm.queries import bpe_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_random_texts,
    read_sample_rows,
    tokenizer_file,
)
from tests.support import assert_same_rows

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Repetitive runs in which a change at one end shifts every token boundary in the run.
REPETITIVE_TEXTS = [
    "b" + "a" * 3001,
    "x" + " " * 999 + "y",
    "=" * 2500,
    "ab" * 900,
    "7" * 1001,
    "\n" * 777,
]


def library(name=RANKS_FILE):
    lines = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize(
    ("name", "leaf_size"),
    [(RANKS_FILE, 8), (RANKS_FILE, 150), ("byte_bpe_multi_50k.tiktoken", 90)],
)
def test_codec_matches_tiktoken_across_leaf_sizes(name, leaf_size):
    codec = TreeCodec(tokenizer_file(name), leaf_size)
    reference = library(name)
    for text in [
        *EDGE_CASE_TEXTS[1:],
        *REPETITIVE_TEXTS,
        *generate_random_texts(seed=leaf_size, count=400, longest=400),
    ]:
        ids = codec.encode(text.encode()).ids
        assert ids == reference.encode_ordinary(text)
        assert codec.decode(np.array(ids)) == text.encode()


def test_join_is_associative_with_empty_span_as_identity():
    codec = TreeCodec(tokenizer_file(RANKS_FILE))
    text = (b"they'll   see!'s " + b"a" * 52 + b" 12345\n\n we've ") * 2
    for start, stop in combinations_with_replacement(range(0, len(text) + 1, 3), 2):
        spans = (0, start), (start, stop), (stop, len(text))
        a, b, c = (codec.encode(text, *span) for span in spans)
        assert codec.join(text, codec.join(text, a, b), c) == codec.encode(text)
        assert codec.join(text, a, codec.join(text, b, c)) == codec.encode(text)


def test_join_reencodes_only_boundary_window(monkeypatch):
    codec = TreeCodec(tokenizer_file(RANKS_FILE))
    widths = []
    text = b"the quick brown fox jumps over the lazy dog. " * 200
    left = codec.encode(text, 0, 4507)
    right = codec.encode(text, 4507)
    original_leaf = codec._leaf

    def leaf_spy(text, start, stop):
        widths.append(stop - start)
        return original_leaf(text, start, stop)

    monkeypatch.setattr(codec, "_leaf", leaf_spy)
    assert codec.join(text, left, right).ids == library().encode_ordinary(text.decode())
    assert 0 < sum(widths) < 200


def test_handles_edge_case_rows_and_empty_input(spark):
    path = tokenizer_file(RANKS_FILE)
    reference = library()
    expected = [
        (doc_id, packed(reference.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    ]
    for input_rows, expected_rows in ((make_edge_case_rows(), expected), ([], [])):
        encoded_df = encode_documents(documents(spark, input_rows), path, leaf_size=64)
        assert_same_rows(
            decode_documents(encoded_df, path, leaf_size=64).collect(), expected_rows
        )


def test_query_matches_tiktoken(spark, sample_dir):
    reference, expected = library(), []
    for row in read_sample_rows(sample_dir, "documents"):
        ids = reference.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(bpe_round_trip(spark, sample_dir).collect(), expected)
