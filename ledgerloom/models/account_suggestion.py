"""Suggest ledger accounts for journal lines that match no rule."""

import json
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.codes import RULE_ATTRIBUTES, RUN_DATE
from ledgerloom.functions.columns import fill_null
from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.plans.ledger.rules import build_gl_rule_index
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table

FEATURES = ["logical_acnt", *RULE_ATTRIBUTES]

# Pseudo-count of counterexamples per pattern, which lowers the confidence of rare patterns.
CONFIDENCE_SMOOTHING = 2
# Above this many cases, suggestions use a sort-merge join instead of a broadcast join.
MAX_BROADCAST_CASES = 500_000


def gl_account_suggestion(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_before: date = date(2024, 10, 1),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Suggest a ledger account for each unlabelled journal line, training on the labelled lines.

    Lines on or after `learn_before` are held out and also returned, so `suggested_account` can be
    evaluated against their `rule_account`. The model uses only line attributes, not the rules.
    """
    journal = read_table(spark, data_dir, "journal_lines")
    rules = build_gl_rule_index(read_table(spark, data_dir, "gl_rules"), run_date)
    is_held_out = F.col("batch_ts") >= learn_before
    is_unlabelled = F.col("rule_account").isNull()
    cases = journal.groupBy(*FEATURES).agg(
        F.bool_or(~is_held_out).alias("in_training"),
        F.bool_or(is_held_out).alias("in_holdout"),
    )
    label = F.col("gl_physical_acnt").alias("rule_account")
    labelled = rules.first_rule(rules.match(cases, cases.columns), label)
    cases = materialize(labelled.select(*cases.columns, "rule_account"), "cases")

    suggestions = suggest_accounts(
        examples=cases.filter(F.col("in_training") & ~is_unlabelled),
        cases=cases.filter(F.col("in_holdout") | is_unlabelled).select(
            *FEATURES, "rule_account"
        ),
    )
    lookup = materialize(_with_case_id(suggestions).drop(*FEATURES), "suggestions")
    lookup = lookup.hint(
        "broadcast" if lookup.count() <= MAX_BROADCAST_CASES else "merge"
    )
    lines = _with_case_id(journal).select(
        "journal_id", "case_id", is_held_out.alias("held_out")
    )
    return (
        lines.join(lookup, "case_id")
        .filter(F.col("held_out") | is_unlabelled)
        .select("journal_id", "rule_account", "suggested_account", "confidence")
        .distinct()
    )


def suggest_accounts(examples: DataFrame, cases: DataFrame) -> DataFrame:
    """Add `suggested_account` and `confidence` to `cases`, using `examples` as training data.

    Both inputs hold distinct combinations of `FEATURES`; examples are labelled by `rule_account`.
    The model is a decision list. A pattern fixes the logical account and up to two attributes, and
    predicts the most frequent account among its matching examples. Each case uses its
    highest-confidence pattern. An exact match with an example has confidence 1, and a case with an
    unseen logical account falls back to the most frequent account overall.
    """
    label_counts = (
        _with_patterns(examples).groupBy("pattern", "is_exact", "rule_account").count()
    )
    most_frequent_account = F.min(
        F.struct(-F.col("count"), "rule_account")
    ).rule_account
    smoothing = F.when(F.col("is_exact"), 0).otherwise(CONFIDENCE_SMOOTHING)
    model = label_counts.groupBy("pattern", "is_exact").agg(
        most_frequent_account.alias("suggested_account"),
        (F.max("count") / (F.sum("count") + smoothing)).alias("confidence"),
    )
    best = F.max(F.struct(F.col("pattern") != 0, "confidence", "suggested_account"))
    # Spark estimates both sides from the compressed cases, ignoring that each explodes into dozens
    # of patterns. Without the merge hint, it would broadcast millions of rows.
    predictions = (
        join_aggregated_lookup(
            _with_patterns(cases), model.hint("merge"), ["pattern", "is_exact"]
        )
        .groupBy("case_id")
        .agg(
            best.suggested_account.alias("suggested_account"),
            best.confidence.alias("confidence"),
        )
    )
    suggestions = join_aggregated_lookup(
        _with_case_id(cases), predictions, ["case_id"], "left"
    )
    return suggestions.withColumn("confidence", fill_null("confidence", 0.0)).drop(
        "case_id"
    )


def _attribute_hashes() -> list[Column]:
    return [F.xxhash64("logical_acnt", F.lit(name), name) for name in RULE_ATTRIBUTES]


def _with_case_id(cases: DataFrame) -> DataFrame:
    return cases.withColumn("case_id", F.xxhash64(*_attribute_hashes()))


def _with_patterns(cases: DataFrame) -> DataFrame:
    """Explode each case into one row per matching `pattern` hash. Pattern 0 matches every case.

    A pattern is the XOR of two terms. The first three terms are a wildcard, the full case and its
    logical account; each remaining term is one attribute scoped to that account.
    """
    terms = F.array(
        F.lit(0), "case_id", F.xxhash64("logical_acnt"), *_attribute_hashes()
    )
    term_indices = range(3 + len(RULE_ATTRIBUTES))
    pairs = [(0, index) for index in term_indices] + list(
        combinations(term_indices[3:], 2)
    )
    all_pairs = F.from_json(F.lit(json.dumps(pairs)), "array<array<int>>")
    return (
        _with_case_id(cases)
        .withColumn("terms", terms)
        .withColumn("pair", F.explode(all_pairs))
        .withColumn("pattern", F.expr("terms[pair[0]] ^ terms[pair[1]]"))
        .withColumn("is_exact", F.col("pair")[1] == 1)
    )
