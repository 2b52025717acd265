"""Tests for the language model: exact counts, normalized probabilities and held-out performance."""

import math
import pickle
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import maxent
from ledgerloom.llm import softmax as arithmetic
from ledgerloom.llm.maxent import score_documents, train_language_model
from ledgerloom.llm.queries import language_model_scores
from ledgerloom.llm.softmax import END_LEAF, LEAVES, FactoredSoftmax
from ledgerloom.llm.words import mix64
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows

ROWS_PER_TOKEN = len(arithmetic.FEATURE_KINDS) * arithmetic.LEVELS


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def build_reference_scorer(training_texts):
    """Return a function that computes a text's expected `n_tokens`, `n_known` and `base_score`."""
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + (len(counts) + 1) / 2

    def score_text(text):
        token_counts = [counts[token] for token in tokens(text)]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            len(token_counts),
            np.count_nonzero(token_counts),
            pytest.approx(score, rel=1e-10),
        )

    return score_text


def test_query_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(maxent, "BROADCAST_WORDS", 3000)
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    training_texts = {
        n: text for n, text in texts.items() if zlib.crc32(b"%d" % n) % 5 != 1
    }
    reference_scorer = build_reference_scorer(training_texts.values())
    rows = language_model_scores(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens(text)) for text in training_texts.values())
    }
    for row in rows:
        assert row.held_out == (row.doc_id not in training_texts)
        assert (row.n_tokens, row.n_known, row.base_score) == reference_scorer(
            texts[row.doc_id]
        )
    assert (
        np.mean([row.base_score < row.score < 0 for row in rows if row.held_out]) > 0.9
    )


def test_sharded_training_learns_word_order(spark, monkeypatch):
    monkeypatch.setattr(maxent, "MIN_TOKENS_PER_SHARD", 10)
    training_rows = [
        *make_edge_case_rows(),
        *((100 + n, f"the cat sat on mat {n % 7}") for n in range(3000)),
    ]
    model = train_language_model(documents(spark, training_rows), mixing_steps=2)
    rows = [
        *make_edge_case_rows(),
        (50, "The cat sat on mat 3"),
        (51, "mat on 3 sat the cat"),
    ]
    scored = score_documents(documents(spark, rows), model).collect()
    reference_scorer = build_reference_scorer(text for _, text in training_rows)
    assert len(scored) == len(rows)
    assert all(
        (doc_id, *reference_scorer(text)) in [row[:4] for row in scored]
        for doc_id, text in rows
    )
    assert all(-math.inf < row.score < 0 for row in scored)
    by_id = {row.doc_id: row for row in scored}
    assert by_id[51].score < by_id[50].base_score < by_id[50].score - 2


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    softmax = FactoredSoftmax(rng.random(LEAVES))
    softmax.learn(np.append(rng.integers(0, 40, 20_000) ** 2, END_LEAF), np.array([0]))
    texts = np.array([[4, 9, leaf, END_LEAF] for leaf in range(LEAVES)])
    log_odds = softmax.log_odds(texts.ravel(), np.arange(0, texts.size, 4))[2::4]
    assert 10**log_odds @ softmax.masses == pytest.approx(1, abs=1e-4)


def record_weight_reads(softmax):
    """Instrument the model's weights and return a list that records the row count of each read."""
    reads = []

    class ReadCountingArray(np.ndarray):
        def take(self, indices, **kwargs):
            reads.append(indices.size)
            return np.asarray(self).take(indices, **kwargs)

    softmax.weights = softmax.weights.view(ReadCountingArray)
    return reads


def test_training_reads_weights_once_per_use():
    softmax = FactoredSoftmax(np.ones(LEAVES))
    reads = record_weight_reads(softmax)
    softmax.learn(np.arange(LEAVES), np.array([0]))
    assert sum(reads) == softmax.visits.sum() == LEAVES * ROWS_PER_TOKEN


def test_scores_each_distinct_trigram_once():
    softmax = FactoredSoftmax(np.ones(LEAVES))
    text = np.array([7, 263, 7, 4000, END_LEAF])
    softmax.learn(text, np.array([0]))
    single_scores = softmax.log_odds(text, np.array([0]))
    reads = record_weight_reads(softmax)
    batch_scores = softmax.log_odds(np.tile(text, 300), len(text) * np.arange(300))
    assert np.array_equal(batch_scores, np.tile(single_scores, 300))
    assert sum(reads) == len(text) * ROWS_PER_TOKEN


def test_copies_are_independent_and_cache_line_aligned():
    softmax = FactoredSoftmax(np.ones(LEAVES))
    softmax.learn(np.arange(LEAVES), np.array([0]))
    assert softmax.weights.ctypes.data % 64 == 0
    for clone in softmax.copy(), pickle.loads(pickle.dumps(softmax)):
        assert clone.weights.ctypes.data % 64 == 0
        for original, copied in (softmax.weights, clone.weights), (
            softmax.visits,
            clone.visits,
        ):
            assert np.array_equal(original, copied) and not np.shares_memory(
                original, copied
            )


def test_training_and_scoring_match_reference_gradient_descent():
    rng = np.random.default_rng(2)
    n_tokens = arithmetic.TOKENS_PER_PLAN + 700
    leaves = np.append(rng.integers(0, 64, n_tokens - 1) ** 2, END_LEAF)
    lag1 = np.append(END_LEAF, leaves[:-1])
    lag2 = np.append([END_LEAF] * 2, leaves[:-2])
    features = np.array([lag1 // 16, lag1, lag1 * LEAVES + lag2, lag2], np.uint64)
    contexts = (mix64(features) % arithmetic.ROWS_PER_KIND).astype(int)
    contexts += arithmetic.ROWS_PER_KIND * np.arange(4)[:, None]
    rows = contexts[:, None] ^ np.array(
        [0 * leaves, 1 + leaves // 256, 17 + leaves // 16]
    )
    targets = np.eye(16)[np.array([leaves // 256, leaves // 16 % 16, leaves % 16])]
    weights = np.zeros((arithmetic.WEIGHT_ROWS, 16))
    visits = np.zeros(arithmetic.WEIGHT_ROWS)

    def predict_proba(row_indices):
        exp_logits = np.exp(weights[row_indices].sum(axis=0))
        return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

    order = np.random.default_rng(n_tokens).permutation(n_tokens)
    for start in range(0, n_tokens, arithmetic.TOKENS_PER_STEP):
        batch = order[start : start + arithmetic.TOKENS_PER_STEP]
        batch_rows = rows[:, :, batch]
        batch_visits = np.bincount(batch_rows.ravel(), minlength=len(visits))
        visits += batch_visits
        damping = (
            np.sqrt(visits[batch_rows] + arithmetic.PRIOR_VISITS)
            / arithmetic.LEARNING_RATE
        )
        gradient = targets[:, batch] - predict_proba(batch_rows)
        np.add.at(
            weights,
            batch_rows,
            gradient / (damping + batch_visits[batch_rows])[..., None],
        )

    softmax = FactoredSoftmax(np.ones(LEAVES))
    inputs = (leaves.astype(np.int32), np.array([0]))
    softmax.learn(*inputs)
    expected = np.log10((predict_proba(rows) * targets).sum(axis=-1)).sum(axis=0)
    assert np.array_equal(softmax.visits, visits)
    assert np.abs(softmax.weights - weights).max() < 1e-5
    assert np.abs(softmax.log_odds(*inputs) - expected).max() < 1e-5


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []), mixing_steps=1)
    assert score_documents(documents(spark, []), model).count() == 0
    (row,) = score_documents(documents(spark, ["two words"]), model).collect()
    assert row[1:] == (3, 0, pytest.approx(0), pytest.approx(3 * math.log10(0.5)))
