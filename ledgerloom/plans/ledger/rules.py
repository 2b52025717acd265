"""Effective general ledger (GL) rules and reports on their coverage of journal lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.codes import REQUIRED_ATTRIBUTES, RULE_ATTRIBUTES, RUN_DATE, UNASSIGNED
from ledgerloom.functions.columns import all_not_null, fill_null
from ledgerloom.functions.dates import month_label, month_start
from ledgerloom.functions.journal import debit_signed
from ledgerloom.functions.money import TOTAL, sum_or_zero
from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.operators.rules import RuleIndex, is_effective_as_of, build_rule_matrix
from ledgerloom.sources.tables import read_table


def build_gl_rule_index(gl_rules: DataFrame, run_date: date) -> RuleIndex:
    """Index the GL rules effective on the run date for matching against journal lines."""
    matrix = build_rule_matrix(gl_rules, RULE_ATTRIBUTES, run_date)
    return RuleIndex(matrix, "logical_acnt", RULE_ATTRIBUTES, REQUIRED_ATTRIBUTES)


def with_gl_account(rules: RuleIndex, matched: DataFrame) -> DataFrame:
    """Add a single GL `account` to each matched line, defaulting to 'UNASSIGNED'."""
    assigned = rules.first_rule(matched, F.col("gl_physical_acnt").alias("account"))
    return assigned.withColumn("account", fill_null("account", UNASSIGNED))


def with_ledger_columns(journal: DataFrame) -> DataFrame:
    """Add the derived ledger columns `je_date`, `month` and `signed_amount`."""
    return journal.withColumns(
        {
            "je_date": F.to_date("batch_ts"),
            "month": month_start("batch_ts"),
            "signed_amount": debit_signed(),
        }
    )


def gl_rule_matrix(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the effective GL rules with their attribute weights and scores.

    Each rule has one row per effective priority record, which exposes missing or duplicate records.
    """
    matrix = build_rule_matrix(
        read_table(spark, data_dir, "gl_rules"), RULE_ATTRIBUTES, run_date
    )
    weight_cols = [f"{name}_weight" for name in RULE_ATTRIBUTES]
    return matrix.select(
        "rule_id", "logical_acnt", "gl_physical_acnt", *weight_cols, "score"
    )


def gl_rule_candidates(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank all matching rules for each attribute combination in the journal.

    Use this to trace why a line was assigned to an account. Rules with equal scores share a rank.
    """
    lines, rules = _read(spark, data_dir, run_date)
    attribute_cols = ["logical_acnt", *RULE_ATTRIBUTES]
    distinct_lines = lines.select("journal_id", *attribute_cols).distinct()
    line_counts = distinct_lines.groupBy(*attribute_cols).agg(
        F.count("*").alias("line_count")
    )
    matched = rules.match(line_counts, line_counts.columns)
    # Each window partition holds only the rules matching one attribute combination.
    score_window = Window.partitionBy(*line_counts.columns).orderBy(F.desc("score"))
    return (
        rules.all_rules(matched, "rule_id", "gl_physical_acnt", "score")
        .groupBy(*line_counts.columns, "rule_id", "gl_physical_acnt")
        .agg(F.max("score").alias("score"))
        .withColumn("place", F.dense_rank().over(score_window))
        .select(
            *attribute_cols,
            "rule_id",
            "gl_physical_acnt",
            "score",
            "place",
            "line_count",
        )
    )


def gl_rule_usage(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the journal lines that each effective rule matches and wins.

    A rule wins a line if it has the top score, including ties. It is 'unused' if it matches no
    lines and 'shadowed' if it matches but never wins; both are candidates for removal.
    """
    lines, rules = _read(spark, data_dir, run_date)
    match_groups = (
        rules.match(lines, ["journal_id", "je_date", "signed_amount"])
        .groupBy(*rules.match_columns)
        .agg(*_count_and_amount(), F.max("je_date").alias("last_day"))
    )
    match_groups = rules.first_rule(match_groups, F.col("score").alias("top_score"))
    is_winner = F.col("won")
    usage = (
        rules.all_rules(match_groups, "rule_id", "score")
        .groupBy(*match_groups.columns, "rule_id")
        .agg(F.bool_or(F.col("score") == F.col("top_score")).alias("won"))
        .groupBy("rule_id")
        .agg(
            F.sum("line_count").alias("matched_lines"),
            F.sum(F.when(is_winner, F.col("line_count"))).alias("won_lines"),
            sum_or_zero("amount", is_winner).alias("won_amount"),
            F.max(F.when(is_winner, F.col("last_day"))).alias("last_won"),
        )
    )
    usage_status = (
        F.when(F.col("matched_lines") == 0, "unused")
        .when(F.col("won_lines") == 0, "shadowed")
        .otherwise("used")
    )
    effective_rules = rules.matrix.select(
        "rule_id", "logical_acnt", "gl_physical_acnt"
    ).distinct()
    zero_filled = {
        name: fill_null(name, 0)
        for name in ("matched_lines", "won_lines", "won_amount")
    }
    return (
        effective_rules.join(usage, "rule_id", "left")
        .withColumns(zero_filled)
        .withColumn("verdict", usage_status)
    )


def gl_rule_expiry_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier_run_date: date = date(2024, 6, 1),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Report the amounts whose GL account changes between two run dates.

    Rules expire, so rerunning an extract may not reproduce what was posted. The journal is
    matched in a single pass against the rules effective on either date.
    """
    lines, rules = _read(spark, data_dir, min(earlier_run_date, run_date))
    matched = rules.match(lines, ["journal_id", "signed_amount"])
    match_groups = matched.groupBy(*rules.match_columns).agg(*_count_and_amount())
    return (
        rules.all_rules(
            match_groups, "rule_id", "score", "gl_physical_acnt", "effective_to"
        )
        .groupBy(*match_groups.columns)
        .agg(
            _best_match_account(earlier_run_date).alias("old_account"),
            _best_match_account(run_date).alias("new_account"),
        )
        .filter(F.col("old_account") != F.col("new_account"))
        .groupBy("logical_acnt", "old_account", "new_account")
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("amount").alias("moved_amount"),
        )
    )


def gl_restricted_assignment_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    account: str = "12125",
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Summarise the lines matching one account's rules by month and actual posting account.

    `journal_gl_assignment` evaluates only that account's rules, so it assigns too many lines to
    the account. This report reconciles it with the full extract.
    """
    lines, rules = _read(spark, data_dir, run_date)
    is_target_account = F.col("gl_physical_acnt") == account
    logical_accounts = rules.matrix.filter(is_target_account).select("logical_acnt")
    lines = lines.join(logical_accounts, "logical_acnt", "semi")
    matched = rules.match(lines, ["journal_id", "month", "signed_amount"])
    match_groups = matched.groupBy("month", *rules.match_columns).agg(
        *_count_and_amount()
    )
    return (
        rules.all_rules(
            match_groups, "rule_id", "score", "gl_physical_acnt", "effective_to"
        )
        .groupBy(*match_groups.columns)
        .agg(
            F.bool_or(is_target_account).alias("claimed"),
            _best_match_account(run_date).alias("account"),
        )
        .filter("claimed")
        .groupBy(month_label("month").alias("batch_month"), "account")
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("amount").alias("amount"),
        )
    )


def gl_unmatched_lines(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the journal lines that are not posted because no rule matches, with the cause."""
    lines, rules = _read(spark, data_dir, run_date)
    covered_accounts = rules.matrix.select(
        "logical_acnt", F.lit(True).alias("has_rules")
    ).distinct()
    cause = (
        F.when(F.col("has_rules").isNull(), "no_rules")
        .when(~all_not_null(*REQUIRED_ATTRIBUTES), "null_account_type")
        .otherwise("no_match")
    )
    return (
        join_aggregated_lookup(
            rules.unmatched(lines), covered_accounts, ["logical_acnt"], "left"
        )
        .select(
            "journal_id",
            "je_date",
            "logical_acnt",
            cause.alias("cause"),
            "signed_amount",
        )
        .distinct()
    )


def gl_tied_lines(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the journal lines posted more than once because rules tie for the top score.

    `pair_count` counts a rule once per priority record, as the extract does, so a rule can tie
    with itself. `overstated_amount` is the amount that the duplicate rows add to the ledger.
    """
    lines, rules = _read(spark, data_dir, run_date)
    line_cols = ["journal_id", "je_date", "logical_acnt", "signed_amount"]
    overstated_amount = (F.col("pair_count") - 1) * F.col("signed_amount")
    return (
        rules.best_rules(
            rules.tied(rules.match(lines, line_cols)), "rule_id", "gl_physical_acnt"
        )
        .groupBy(*line_cols)
        .agg(
            F.count("*").alias("pair_count"),
            F.size(F.collect_set("rule_id")).cast("bigint").alias("rule_count"),
            F.sort_array(F.collect_set("gl_physical_acnt")).alias("accounts"),
        )
        .withColumn("overstated_amount", overstated_amount.cast(TOTAL))
        .drop("signed_amount")
    )


def _read(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[DataFrame, RuleIndex]:
    lines = with_ledger_columns(read_table(spark, data_dir, "journal_lines"))
    return lines, build_gl_rule_index(read_table(spark, data_dir, "gl_rules"), run_date)


def _count_and_amount() -> list[Column]:
    return [
        F.count("*").alias("line_count"),
        sum_or_zero("signed_amount").alias("amount"),
    ]


def _best_match_account(as_of_date: date) -> Column:
    """Build an aggregate that selects the account of the best rule effective on `as_of_date`."""
    sort_key = F.struct(-F.col("score"), "rule_id")
    best_account = F.min_by(
        "gl_physical_acnt",
        F.when(is_effective_as_of("effective_to", as_of_date), sort_key),
    )
    return fill_null(best_account, UNASSIGNED)
