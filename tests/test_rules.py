"""Test the rule index on a worked example and against brute-force matching."""

import random
from datetime import date

import pytest

from ledgerloom.operators.rules import RuleIndex, build_rule_matrix
from tests.support import assert_same_rows, frame, settings

TODAY = date(2024, 12, 4)
LATER = date(2024, 12, 5)
RULES_SCHEMA = """rule_id bigint, key string, a string, b string, effective_to date,
    priorities array<struct<effective_to: date, a: int, b: int>>"""
ROWS_SCHEMA = "id bigint, key string, a string, b string"


def make_rule_index(spark, conditions, **options):
    """Build a RuleIndex with IDs from 1, where `a` is required with weight 8 and `b` has weight 4."""
    priorities = [{"effective_to": LATER, "a": 7, "b": 8}]
    rules = [
        (rule_id, *rule, LATER, priorities)
        for rule_id, rule in enumerate(conditions, 1)
    ]
    matrix_df = build_rule_matrix(frame(spark, RULES_SCHEMA, rules), ["a", "b"], TODAY)
    return RuleIndex(matrix_df, "key", ["a", "b"], required=["a"], **options)


def test_best_rules_returns_highest_scoring_matches(spark):
    conditions = [
        ("*", "X"),
        ("A", "*"),
        ("A", "X"),
        ("*", "*"),
        ("*", "*"),
        (None, "*"),
        ("B", "NULL"),
    ]
    rule_index = make_rule_index(spark, [("L", *rule) for rule in conditions])
    rows = [
        (1, "L", "A", None),
        (2, "L", "B", "X"),
        (3, "L", None, "X"),
        (4, "L", "A", "X"),
        (4, "L", "A", "X"),
        (5, "L", "*", "*"),
        (6, "M", "A", "X"),
        (7, "L", "B", None),
    ]
    matched_df = rule_index.match(frame(spark, ROWS_SCHEMA, rows), ["id"])
    best_df = rule_index.best_rules(matched_df, "rule_id").select(
        "id", "rule_id", "score"
    )
    expected = [(1, 2, 8), (2, 1, 4), (4, 3, 12), (5, 4, 0), (5, 5, 0), (7, 7, 12)]
    assert_same_rows(best_df.collect(), expected)


def test_rules_and_priorities_expire_on_effective_to_date(spark):
    active, expired, undated = (
        {"effective_to": day, "a": 1} for day in (LATER, TODAY, None)
    )
    rules = [
        (1, "L", "A", "*", LATER, [active, active, expired, undated]),
        (2, "L", "A", "*", TODAY, [active]),
        (3, "L", "A", "*", None, [active]),
        (4, "L", "A", "*", LATER, None),
    ]
    matrix_df = build_rule_matrix(frame(spark, RULES_SCHEMA, rules), ["a", "b"], TODAY)
    assert_same_rows(
        matrix_df.select("rule_id", "score").collect(), [(1, 512), (1, 512)]
    )


@pytest.mark.parametrize("max_broadcast_rules", [100_000, 0])
def test_multi_block_index_matches_brute_force(spark, max_broadcast_rules):
    choice = random.Random(5).choice
    values = [*"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "NULL", "*", None]
    conditions = [(choice("LLLM"), choice(values), choice(values)) for _ in range(300)]
    conditions += [("L", "A", "*")] * 70
    rows = [
        (row_id, choice("LMN"), choice(values), choice(values)) for row_id in range(600)
    ]

    expected_matches, best_by_row = [], {}
    for row_id, key, a, b in rows:
        scores = {
            rule_id: 8 * (rule_a != "*") + 4 * (rule_b != "*")
            for rule_id, (rule_key, rule_a, rule_b) in enumerate(conditions, 1)
            if a
            and rule_key == key
            and rule_a in ("*", a)
            and rule_b in ("*", b or "NULL")
        }
        expected_matches += [(row_id, rule_id) for rule_id in scores]
        best_by_row[row_id] = [
            rule for rule, score in scores.items() if score == max(scores.values())
        ]

    def collect_id_pairs(df):
        return df.select("id", "rule_id").collect()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rule_index = make_rule_index(
            spark, conditions, max_broadcast_rules=max_broadcast_rules
        )
        input_df = frame(spark, ROWS_SCHEMA, rows)
        matched_df = rule_index.match(input_df, ["id"])
        assert_same_rows(
            collect_id_pairs(rule_index.all_rules(matched_df, "rule_id")),
            expected_matches,
        )
        assert_same_rows(
            collect_id_pairs(rule_index.best_rules(matched_df, "rule_id")),
            [(row_id, rule) for row_id, best in best_by_row.items() for rule in best],
        )
        assert_same_rows(
            collect_id_pairs(rule_index.first_rule(matched_df, "rule_id")),
            [(row_id, min(best, default=None)) for row_id, best in best_by_row.items()],
        )
        assert {row.id for row in rule_index.tied(matched_df).collect()} == {
            row_id for row_id, best in best_by_row.items() if len(best) > 1
        }
        assert {row.id for row in rule_index.unmatched(input_df).collect()} == {
            row_id for row_id, best in best_by_row.items() if not best
        }
