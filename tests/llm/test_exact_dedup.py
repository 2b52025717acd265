"""Tests for exact deduplication."""

import hashlib
from collections import defaultdict

import pytest

from ledgerloom.llm import documents as document_helpers
from ledgerloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from ledgerloom.llm.queries import exact_dedup
from ledgerloom.sqltext import load_sql
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_matches_sql, assert_same_rows

ROWS = [
    *make_edge_case_rows(),
    (30, "ONE"),
    (31, "Été"),
    (32, "été"),
    (33, "éTé"),
    (None, "one"),
    *((100 + number, f"text {number % 150}") for number in range(400)),
]


def brute_force_dedup(rows, fold_case, select_keep_id):
    def normalize(text):
        return (text or "").encode().lower() if fold_case else (text or "").encode()

    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[normalize(text)].append(doc_id)
    for doc_id, text in rows:
        ids = ids_by_text[normalize(text)]
        keep_id = select_keep_id(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        digest = hashlib.sha256(normalize(text)).hexdigest()
        yield doc_id, keep_id, len(ids), doc_id == keep_id, digest


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        exact_dedup(spark, sample_dir), load_sql("exact_dedup"), sample_dir
    )


def test_compares_exact_bytes_and_keeps_smallest_id_by_default(spark):
    result_df = exact_duplicates(documents(spark, ROWS)).drop("text_key")
    assert_same_rows(result_df.collect(), brute_force_dedup(ROWS, False, min))


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result_df = exact_duplicates(
        documents(spark, ROWS), fold_case=True, keep_largest=True, hash_bytes=1
    )
    assert_same_rows(
        result_df.drop("text_key").collect(), brute_force_dedup(ROWS, True, max)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_drop_duplicates_keeps_one_row_per_text_with_all_columns(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(document_helpers, "MAX_BROADCAST_KEYS", broadcast_limit)
    input_df = documents(
        spark, [(3, "a"), (2, "a"), (2, "a"), (2, "b"), (None, "c"), (7, None), (8, "")]
    )
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(2, "a"), (2, "b"), (None, "c"), (7, None)]
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
