"""Tests for lookups, updates, latest records and reconciliation with nulls, ties and duplicates."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators.joins import (
    filter_groups_with_match,
    join_aggregated_lookup,
    update_matched,
    with_group_aggregates,
)
from ledgerloom.operators.reconcile import find_mismatches
from ledgerloom.operators.versions import get_latest_by_id, get_latest_by_version
from tests.support import assert_same_rows, frame

NUMBERS_SCHEMA = "key string, number int"


def test_null_join_keys_match_only_when_match_nulls_is_set(spark):
    df = frame(spark, NUMBERS_SCHEMA, [("a", 1), ("", 2), (None, 3)])
    lookup_df = frame(
        spark, "key string, label string", [("a", "letter"), (None, "nothing")]
    )
    assert_same_rows(
        join_aggregated_lookup(df, lookup_df, ["key"]).collect(), [("a", 1, "letter")]
    )
    assert_same_rows(
        join_aggregated_lookup(df, lookup_df, ["key"], "anti").collect(),
        [("", 2), (None, 3)],
    )
    assert_same_rows(
        join_aggregated_lookup(df, lookup_df, ["key"], match_nulls=True).collect(),
        [("a", 1, "letter"), (None, 3, "nothing")],
    )


def test_null_keys_form_a_group_for_aggregation_but_not_for_filtering(spark):
    df = frame(
        spark,
        NUMBERS_SCHEMA,
        [("a", 1), ("a", 9), ("a", 9), ("b", 1), (None, 9), (None, 2)],
    )
    totals_df = with_group_aggregates(df, ["key"], F.sum("number").alias("total")).drop(
        "number"
    )
    assert_same_rows(
        totals_df.collect(), [("a", 19)] * 3 + [("b", 1)] + [(None, 11)] * 2
    )
    filtered_df = filter_groups_with_match(df, ["key"], F.col("number") == 9)
    assert_same_rows(filtered_df.collect(), [("a", 1), ("a", 9), ("a", 9)])


def test_duplicate_matches_update_target_row_once(spark):
    target_df = frame(spark, NUMBERS_SCHEMA, [("a", 1), ("b", 2), ("c", None)])
    matches_df = frame(spark, "key string", [("b",), ("b",), ("z",)])
    updated_df = update_matched(target_df, matches_df, number=F.col("number") * 10)
    assert_same_rows(updated_df.collect(), [("a", 1), ("b", 20), ("c", None)])


def test_latest_by_id_preserves_nulls_in_latest_row(spark):
    rows = [("a", 1, "old"), ("a", 2, None), ("a", 2, None), ("b", 1, "only")]
    latest_df = get_latest_by_id(
        frame(spark, f"{NUMBERS_SCHEMA}, note string", rows), ["key"], "number"
    )
    assert_same_rows(latest_df.collect(), [("a", 2, None), ("b", 1, "only")])


def test_latest_by_version_keeps_ties_and_drops_unversioned_keys(spark):
    rows = [
        ("p", 1, "a"),
        ("p", 2, "b"),
        ("p", 2, "c"),
        ("q", None, "d"),
        (None, 5, "e"),
    ]
    latest_df = get_latest_by_version(
        frame(spark, f"{NUMBERS_SCHEMA}, note string", rows), ["key"], "number"
    )
    assert_same_rows(latest_df.collect(), [("p", 2, "b"), ("p", 2, "c")])


def test_find_mismatches_reports_differing_missing_and_unsupported_rows(spark):
    schema = "key string, amount decimal(18,2)"
    five = Decimal(5)
    ten = Decimal(10)
    expected = [
        ("halves", ten),
        ("halves", ten),
        ("short", ten),
        ("lost", None),
        ("nil", None),
    ]
    actual = [
        ("halves", five),
        ("halves", five),
        ("short", five),
        ("stray", None),
        ("nil", None),
    ]
    mismatches_df = find_mismatches(
        frame(spark, schema, expected),
        frame(spark, schema, actual),
        "key",
        missing="missing",
        unsupported="unsupported",
    )
    assert_same_rows(
        mismatches_df.select("key", "finding", "actual_count", "difference").collect(),
        [
            ("short", "amount_differs", 1, -5),
            ("lost", "missing", 0, 0),
            ("stray", "unsupported", 1, 0),
        ],
    )
