"""Tests for the edit distance join and line deduplication, checked against brute force."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import edit_join as join_module
from ledgerloom.llm.edit_join import banded_edit_distance, edit_distance_join
from ledgerloom.llm.line_dedup import deduplicate_lines, find_component_min_nodes
from ledgerloom.llm.runtime import workspace
from tests.llm.corpus import documents, make_edge_case_rows, find_connected_components
from tests.support import assert_same_rows, frame, settings


def distance(a, b, max_edits):
    """Compute the edit distance by brute force, capped at `max_edits + 1`."""
    prefix_len = next(
        (pos for pos, pair in enumerate(zip(a, b)) if pair[0] != pair[1]), None
    )
    if prefix_len is None or abs(len(a) - len(b)) > max_edits:
        return min(abs(len(a) - len(b)), max_edits + 1)
    if max_edits == 0:
        return 1
    return 1 + min(
        distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def apply_random_edits(rng, line, n_edits, alphabet):
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def generate_near_duplicate_groups(seed, lengths, group_size, alphabet="abé🙂"):
    rng = random.Random(seed)
    for length in lengths:
        line = "".join(rng.choices(alphabet, k=length))
        yield [
            apply_random_edits(rng, line, rng.randrange(5), alphabet)
            for _ in range(group_size)
        ]


@pytest.mark.parametrize("max_edits", [0, 2, 5, 30])
def test_banded_distance_matches_capped_levenshtein(spark, max_edits):
    pairs = [
        *generate_near_duplicate_groups(1, [*range(40)] * 30, 2),
        *generate_near_duplicate_groups(2, [*range(12)] * 90, 2, "ab"),
        ["a" * 40, ""],
    ]
    actual = banded_edit_distance(F.col("a"), F.col("b"), max_edits)
    expected = F.least(F.levenshtein("a", "b"), F.lit(max_edits + 1))
    assert (
        frame(spark, "a string, b string", pairs)
        .filter(~actual.eqNullSafe(expected))
        .take(3)
        == []
    )


@pytest.mark.parametrize("max_edits", [1, 3])
def test_join_finds_all_pairs(spark, monkeypatch, max_edits):
    monkeypatch.setattr(join_module, "LINES_PER_TILE", 3)
    lines = [
        line
        for group in generate_near_duplicate_groups(max_edits, range(90), 6)
        for line in group
    ]
    assert_all_pairs_found(spark, lines, max_edits)


def test_join_resegments_templated_lines(spark, monkeypatch):
    monkeypatch.setattr(join_module, "CROWDED_SEGMENT", 150)
    senders = (
        sender
        for group in generate_near_duplicate_groups(5, [12] * 130, 4, "abcdefgh")
        for sender in group
    )
    lines = [
        f"This message was sent by {sender} through the contact form."
        for sender in senders
    ]
    assert_all_pairs_found(spark, [*lines, lines[0][1:], lines[1] + "!"], 2)


@pytest.mark.parametrize("max_edits, broadcast_limit", [(2, "10m"), (4, "-1")])
def test_join_stays_within_codegen_size_limit(
    spark, monkeypatch, max_edits, broadcast_limit
):
    monkeypatch.setattr(join_module, "LINES_PER_TILE", 3)
    lines = [
        line
        for group in generate_near_duplicate_groups(7, range(20, 60, 2), 6)
        for line in group
    ]
    no_fallback_conf = {
        "spark.sql.codegen.fallback": "false",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with settings(spark, no_fallback_conf):
        assert_all_pairs_found(spark, lines, max_edits)


def assert_all_pairs_found(spark, lines, max_edits):
    eligible_lines = {line for line in lines if len(line) > max_edits}
    expected = [
        (*sorted(hashlib.md5(line.encode()).digest() for line in pair), n_edits)
        for pair in combinations(eligible_lines, 2)
        if (n_edits := distance(*pair, max_edits)) <= max_edits
    ]
    with workspace(spark, "test") as materialize:
        lines_df = frame(spark, "line string", [(line,) for line in [*lines, None]])
        actual = [
            (*sorted(row[:2]), row.distance)
            for row in edit_distance_join(lines_df, max_edits, materialize).collect()
        ]
    assert_same_rows(actual, expected)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((200, leaf) for leaf in range(100, 120))]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with workspace(spark, "test") as materialize:
        actual = find_component_min_nodes(
            frame(spark, "src long, dst long", edges), materialize
        ).collect()
    assert_same_rows(actual, [pair for pair in expected.items() if pair[0] != pair[1]])


def test_keeps_only_first_line_of_each_duplicate_cluster(spark):
    rng = random.Random(3)
    pool = [
        "",
        " ",
        *(
            line
            for group in generate_near_duplicate_groups(3, range(14, 70, 2), 7)
            for line in group
        ),
    ]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(80)]
    occurrences = [
        (doc_id, n, line)
        for doc_id, text in enumerate(texts)
        for n, line in enumerate(text.split("\n"))
    ]
    first_pos = {
        line: (doc_id, n) for doc_id, n, line in reversed(occurrences) if line.strip()
    }
    long_lines = (line for line in first_pos if len(line) >= 20)
    edges = [pair for pair in combinations(long_lines, 2) if distance(*pair, 2) <= 2]
    component_ids = find_connected_components(
        first_pos.values(), ((first_pos[a], first_pos[b]) for a, b in edges)
    )
    canonical_pos = {line: component_ids[pos] for line, pos in first_pos.items()}
    line_counts = Counter(line for *_, line in occurrences)
    degree = Counter(node for edge in edges for node in edge)

    rows = deduplicate_lines(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        lines = list(enumerate(texts[row.doc_id].split("\n")))
        duplicates = [
            (
                n,
                line_counts[line],
                degree[line],
                *canonical_pos[line],
                canonical_pos[line] == (row.doc_id, n),
            )
            for n, line in lines
            if line in first_pos and line_counts[line] + degree[line] > 1
        ]
        removed = {duplicate[0] for duplicate in duplicates if not duplicate[-1]}
        text = "\n".join(line for n, line in lines if n not in removed)
        assert row[1:] == (text, len(lines), len(removed), duplicates)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *make_edge_case_rows(),
        (None, "one\nnew"),
        (90, "x" * 2500 + "y" + "x" * 2499 + "\n\nend"),
    ]
    expected = [
        *((doc_id, text or "") for doc_id, text in make_edge_case_rows()),
        (None, "new"),
        (90, "\nend"),
    ]
    assert_same_rows(
        deduplicate_lines(documents(spark, rows)).select("doc_id", "text").collect(),
        expected,
    )
    assert deduplicate_lines(documents(spark, [])).count() == 0
