"""Tests for MinHash near-duplicate detection, checked against a brute-force comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import minhash
from ledgerloom.llm.minhash import Similarity, near_duplicates, shingle_ids
from ledgerloom.llm.queries import minhash_near_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    find_connected_components,
)
from tests.support import assert_same_rows, frame


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_dedup(rows, width, threshold_pct=80):
    def is_near_duplicate(a, b):
        if not a or 100 * min(len(a), len(b)) < threshold_pct * max(len(a), len(b)):
            return False
        return (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))

    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    component_ids = find_connected_components(
        shingle_sets,
        (
            ids
            for ids in combinations(shingle_sets, 2)
            if is_near_duplicate(*map(shingle_sets.get, ids))
        ),
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def found(spark, rows, similarity):
    return (
        near_duplicates(documents(spark, rows), similarity).drop("text_key").collect()
    )


def generate_near_duplicates(rng, n_words, n_copies, get_change_count):
    """Yield copies of a random text, each with `get_change_count()` words replaced."""
    original = [f"w{rng.randrange(10**6)}" for _ in range(n_words)]
    for _ in range(n_copies):
        changed_indices = rng.sample(range(n_words), get_change_count())
        yield " ".join(
            f"x{rng.randrange(10**6)}" if i in changed_indices else w
            for i, w in enumerate(original)
        )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        minhash_near_dedup(spark, sample_dir).collect(), brute_force_dedup(rows, 2)
    )


@pytest.mark.parametrize("crowded_list", [1, 1000])
def test_handles_sparse_clusters_chains_and_pairs_at_threshold(
    spark, monkeypatch, crowded_list
):
    monkeypatch.setattr(minhash, "SETS_PER_BLOCK", 16)
    monkeypatch.setattr(minhash, "CROWDED_LIST", crowded_list)
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "ONE", "one two", "One\ttwo", "été", "ÉTÉ"]
    texts += generate_near_duplicates(rng, 150, 120, lambda: rng.randint(2, 4))
    texts += (
        " ".join(f"c{i}" for i in range(start, start + 94))
        for start in range(0, 300, 10)
    )
    for size in (5, 80, 500, 4000):
        texts += (
            " ".join(f"s{size}-{i}" for i in range(n + 4))
            for n in (size, size * 4 // 5)
        )
        texts += (
            " ".join(f"t{size}-{i}" for i in range(n + 4))
            for n in (size + 1, size * 4 // 5)
        )
    rng.shuffle(texts)
    assert_same_rows(
        found(spark, texts, Similarity()), brute_force_dedup(list(enumerate(texts)), 5)
    )


def test_large_cluster_with_outliers_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_plausible = minhash._plausible

    def plausible_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_plausible(pairs_df, *args)

    monkeypatch.setattr(minhash, "_plausible", plausible_spy)
    change_counts = iter([1] * 1500 + [6] * 500)
    texts = list(
        generate_near_duplicates(
            random.Random(2), 200, 2000, lambda: next(change_counts)
        )
    )
    rows = found(spark, texts, Similarity())
    assert {row.component_id for row in rows if row.doc_id < 1500} == {0}
    assert sum(row.kept for row in rows) > 400
    assert sum(pair_counts) < 10 * len(rows)


def test_block_products_count_shared_shingles_exactly(monkeypatch):
    monkeypatch.setattr(minhash, "SHINGLES_PER_PRODUCT", 7)
    texts = [
        "a",
        "a b",
        "A b",
        "a b a",
        *generate_near_duplicates(random.Random(3), 40, 12, lambda: 3),
    ]
    left = np.arange(0, 16, 2)
    right = np.arange(1, 16, 2)
    shingle_sets = [shingles(text, 3) for text in texts]
    overlaps = minhash._intersection_sizes(shingle_ids(pa.array(texts), 3), left, right)
    assert overlaps.tolist() == [
        [len(shingle_sets[a] & shingle_sets[b]) for b in right] for a in left
    ]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (4, "d e"), (2, "D E")]
    rows += [(None, "f"), (None, None)]
    expected = [(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (4, 1, 2, False)]
    expected += [(2, 1, 2, True), (None, 1, None, True), (None, 0, None, True)]
    assert_same_rows(found(spark, rows, Similarity(2)), expected)
    assert found(spark, [], Similarity()) == []


@pytest.mark.parametrize("share", [0.8, 0.85, 8 / 9])
def test_sketch_hit_threshold_has_negligible_false_negative_rate(spark, share):
    sizes = [
        (size, math.ceil(share * size)) for size in [*range(1, 400), 1000, 10**4, 10**6]
    ]
    min_hits_col = Similarity().least_hits(F.col("size"), F.col("marked"))
    for size, n_shared, min_hits in (
        frame(spark, "size long, marked long", sizes)
        .select("*", min_hits_col)
        .collect()
    ):
        sample_size = min(size, Similarity().sketch_size)
        tail_count = sum(
            math.comb(n_shared, n) * math.comb(size - n_shared, sample_size - n)
            for n in range(min_hits)
        )
        assert tail_count / math.comb(size, sample_size) < 1e-7
