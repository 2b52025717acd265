"""Tests for embedding near-duplicate detection, checked against a brute-force comparison."""

import math

import numpy as np

from ledgerloom.llm.embedding_dedup import embedding_duplicates
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, frame


def embeddings(spark, rows):
    return with_conflicting_columns(
        frame(spark, "vec_id long, embedding array<double>, label int", rows)
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_counts_each_link_once_with_dense_cells_duplicates_and_chains(spark):
    rng = np.random.default_rng(1)
    centres = unit(rng.normal(size=(300, 32)))
    dense_cluster = make_vectors_at_cosine(rng, centres[[0] * 400], 0.995)
    chain = [centres[1:40]]
    for _ in range(4):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.95))
    vectors = np.concatenate(
        [
            centres,
            dense_cluster,
            dense_cluster[:50],
            *chain,
            make_vectors_at_cosine(rng, centres[50:90], 0.929),
        ]
    )
    labels = rng.choice(2, len(vectors), p=[0.85, 0.15])
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]
    df = embeddings(spark, zip(component_ids, vectors.tolist(), labels.tolist()))
    assert_same_rows(embedding_duplicates(df, 0.93, block_rows=100).collect(), expected)


def test_recall_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(3000, 64)))
    vectors = np.concatenate(
        [base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.9301)]
    ).tolist()
    df = embeddings(
        spark, ((vec_id, vector, 0) for vec_id, vector in enumerate(vectors))
    )
    matched_count = (
        embedding_duplicates(df, 0.93, cells=250).filter("n_links = 1").count()
    )
    assert matched_count / len(vectors) > 0.995


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (31, [1e300, 0.0], 1),
        (31, [1e300, 0.0], 1),
        (30, [1e-300, 0.0], 1),
        (None, [2.0, 0.1], 1),
    ]
    expected += [
        (31, 3, 30, False),
        (31, 3, 30, False),
        (30, 3, 30, True),
        (None, 3, 30, False),
    ]
    assert_same_rows(
        embedding_duplicates(embeddings(spark, rows), 0.93).collect(), expected
    )
    assert embedding_duplicates(embeddings(spark, []), 0.93).count() == 0
