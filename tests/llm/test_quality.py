"""Tests for the quality classifier, including its accuracy on held-out rows."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import quality
from ledgerloom.llm.quality import (
    drop_low_quality,
    ngram_indicators,
    train_quality_model,
)
from ledgerloom.llm.queries import quality_classifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support import assert_same_rows, frame

# Synthetic training data: plain sentences are high quality, all-caps spam is low quality.
TEXTS = [
    f"BUY!! NOW!! OFFER{n}!!" if n % 3 == 0 else f"A calm line about item {n}."
    for n in range(90)
]
LABELS = [(n, int(n % 3 != 0)) for n in range(90)]


def labels(spark, rows):
    return frame(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 7), (4, 1), (4, 1), (5000, 0)]
    return train_quality_model(
        documents(spark, TEXTS), labels(spark, LABELS + edge_case_labels)
    )


def test_classifier_is_accurate_on_held_out_documents(
    spark, large_sample_dir, monkeypatch
):
    monkeypatch.setattr(quality, "EXAMPLES_PER_SHARD", 500)
    rows = quality_classifier(spark, large_sample_dir).collect()
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows(large_sample_dir, "labels")
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) > 0.97


def test_drops_low_quality_rows_and_leaves_others_unchanged(spark, model):
    docs_df = documents(
        spark, [(1, "SELL!! THIS!! TODAY!!"), *[(None, "A new line on boats.")] * 2]
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text").collect(),
        [(None, "A new line on boats.")] * 2,
    )


def test_edge_case_texts_get_valid_scores(spark, model):
    scores = dict(
        documents(spark, make_edge_case_rows())
        .select("text", model.score(spark))
        .collect()
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""] == scores[" "]


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS[1:], "same", "same"]
    features, offsets = ngram_indicators(pa.array(texts))
    for text, batched_features in zip(texts, np.split(features, offsets[1:-1])):
        assert (
            batched_features.tolist()
            == ngram_indicators(pa.array([text])).features.tolist()
        )


def test_label_sample_respects_size_limit(spark):
    assert quality._sample_labels(labels(spark, LABELS), 20).count() == 20


@pytest.mark.parametrize(
    ("texts", "rows", "score"), [([], [], 1), (TEXTS, [(0, 0)], 0)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, texts, rows, score):
    model = train_quality_model(documents(spark, texts), labels(spark, rows))
    assert documents(spark, ["any text"]).select(model.score(spark)).first()[0] == score
