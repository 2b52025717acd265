"""Test query plan properties that matter at scale: skew, shuffles, pushdown and join strategy."""

import re
import sys
from collections import Counter
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_bounds
from ledgerloom.models import account_suggestion
from ledgerloom.operators import graphs, sequences
from ledgerloom.operators.joins import filter_groups_with_match, with_group_aggregates
from ledgerloom.operators.sequences import SkewAwareWindow
from ledgerloom.plans.journal.lines import filter_by_batch_date
from ledgerloom.registry import jobs
from ledgerloom.sources.store import Draft
from ledgerloom.sources.tables import read_table
from ledgerloom.sqltext import load_sql
from tests.rows import (
    make_catch_all_rule,
    make_entry,
    journal_line,
    revenue_item,
    make_schedule_line,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    settings,
    write_table,
)

ROW_COUNT = 90_000

# Simulate cluster-scale behaviour with kilobytes of data. Forced skew join optimisation is
# disabled, matching Spark's default.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
HOT_KEY_OPERATORS = {
    "group totals": lambda df: with_group_aggregates(
        df, ["key"], F.sum("id").alias("total")
    ),
    "groups having": lambda df: filter_groups_with_match(df, ["key"], F.col("id") > 5),
    "row numbers": lambda df: SkewAwareWindow(df, ["key"], ["id"]).running_totals(
        df, n=F.lit(1)
    ),
    "previous row": lambda df: SkewAwareWindow(df, ["key"], ["id"]).with_previous(
        df, "id"
    ),
}


@pytest.mark.parametrize("operator", HOT_KEY_OPERATORS)
def test_hot_key_is_distributed_across_tasks(spark, monkeypatch, operator):
    monkeypatch.setattr(sequences, "MIN_ROWS_PER_SLICE", 100)
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000).alias("key")
    skewed_df = spark.range(ROW_COUNT, numPartitions=12).select(
        key, "id", F.xxhash64("id")
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        result_df = HOT_KEY_OPERATORS[operator](skewed_df).withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = Counter(row.task for row in result_df.collect()).values()
    assert sum(rows_per_task) == ROW_COUNT
    assert max(rows_per_task) < ROW_COUNT / 6


def test_rule_matching_does_not_shuffle_attributes(spark, sample_dir):
    plan = get_executed_plan(jobs()["gl_trial_balance"](spark, sample_dir))
    line_shuffles = re.findall(r"Exchange hashpartitioning\(journal_id.*", plan)
    assert len(line_shuffles) == 1
    assert "acnt_type" not in line_shuffles[0]


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(jobs()["top_customers_by_revenue"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(jobs()["receivable_aging"](spark, sample_dir))
    assert "EqualTo(logical_acnt,AR)" in plan
    assert "channel_code" not in plan


def test_journal_month_filter_is_pushed_down_as_id_range(spark, tmp_path):
    lines = [
        journal_line(n, batch_ts=datetime(2024, n // 10, 5)) for n in range(10, 130)
    ]
    write_table(tmp_path, "journal_lines", lines)
    march_df = filter_by_batch_date(
        read_table(spark, tmp_path, "journal_lines"), *month_bounds("2024-03")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(march_df)
    assert "GreaterThanOrEqual(journal_id,30), LessThanOrEqual(journal_id,39)" in plan
    assert march_df.count() == 10


@pytest.mark.parametrize(
    "job",
    ["charge_invoice_tie_out", "schedule_ledger_tie_out", "billing_subledger_tie_out"],
)
def test_tie_out_uses_single_shuffle(spark, sample_dir, job):
    assert get_executed_plan(jobs()[job](spark, sample_dir)).count("Exchange ") == 1


@pytest.fixture
def report_plan(spark, sample_dir, monkeypatch):
    """Provide a function that runs a report job and returns its physical plan instead of writing."""

    def get_plan(job, **parameters):
        module = sys.modules[jobs()[job].__module__]
        monkeypatch.setattr(module, "write_report", lambda df, _: get_executed_plan(df))
        verbose_plan_conf = {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "99",
        }
        with settings(
            spark, verbose_plan_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            return jobs()[job](spark, sample_dir, **parameters)

    return get_plan


def test_monthly_file_filter_is_pushed_down_to_invoice_lines(report_plan):
    assert re.search(
        r"PushedFilters: .*In\(file_seq_num", report_plan("invoice_detail_for_month")
    )


def test_tax_period_filter_is_pushed_down_as_id_range(report_plan):
    assert "GreaterThanOrEqual(journal_id," in report_plan("charge_tax_reconciliation")


def test_unmatched_lines_are_filtered_before_shuffle(report_plan):
    pre_shuffle_plan = report_plan("journal_gl_assignment").partition(
        "hashpartitioning(je_date"
    )[2]
    assert re.search(r"NOT .*_any_channel_code.* = 0", pre_shuffle_plan)


def test_schedule_lines_are_shuffled_without_header_columns(report_plan):
    shuffles = re.findall(
        r"Exchange .*recognition_label.*", report_plan("allocation_detail")
    )
    assert (
        len(shuffles) == 1
        and "digest" in shuffles[0]
        and "order_code" not in shuffles[0]
    )


def test_order_item_filter_is_pushed_down_to_schedule_lines(
    spark, sample_dir, report_plan
):
    order_code = jobs()["allocation_detail"](spark, sample_dir).first().order_code
    plan = report_plan("allocation_detail", order_code=order_code)
    assert re.search(
        r"forecast_lines.* PushedFilters: .*(In|EqualTo)\(rev_item_id", plan
    )


def test_recognition_run_does_not_broadcast_released_ids_or_schedules(
    spark, tmp_path, monkeypatch
):
    write_table(tmp_path, "revenue_items", [revenue_item(1)])
    lines = [
        make_schedule_line(n, 1, 10, recognition_date=date(2024, 9 + n, 15))
        for n in (1, 2, 3)
    ]
    write_table(tmp_path, "forecast_lines", lines)
    write_table(
        tmp_path, "accounting_entries", [make_entry(1, 1, "D", 10, forecast_line_id=2)]
    )
    plans, original_append = [], Draft.append

    def spy_append(txn, table, df, partition_by):
        plans.append(get_executed_plan(df))
        return original_append(txn, table, df, partition_by)

    monkeypatch.setattr(Draft, "append", spy_append)
    postings_df = jobs()["revenue_recognition_run"](spark, tmp_path)
    assert [re.findall(r"\w+Join", plan) for plan in plans] == [
        ["SortMergeJoin"] * 2
    ] * 2
    assert_same_rows(
        [row[:2] for row in postings_df.collect()], product((1, 3), ("DR", "SALES"))
    )


def test_schedules_are_not_broadcast_despite_small_size_estimate(spark, tmp_path):
    write_table(tmp_path, "revenue_items", [revenue_item(1)])
    write_table(tmp_path, "forecast_lines", [make_schedule_line(1, 1, 10)])
    plan = get_executed_plan(jobs()["recognition_status_totals"](spark, tmp_path))
    assert re.findall(r"\w+Join", plan) == ["SortMergeJoin"]


def test_journal_lines_join_suggestions_on_single_key(spark, sample_dir):
    plan = get_executed_plan(jobs()["gl_account_suggestion"](spark, sample_dir))
    assert re.search(r"Join \[case_id#\d+L\], \[case_id#\d+L\]", plan)


def test_patterns_are_not_broadcast_despite_small_size_estimate(spark, tmp_path):
    lines = [journal_line(n, reason_code=f"R{n}") for n in range(20)]
    write_table(tmp_path, "journal_lines", lines)
    features_df = read_table(spark, tmp_path, "journal_lines").select(
        account_suggestion.FEATURES
    )
    training_df = features_df.withColumn("rule_account", F.lit("1200"))
    suggestions_df = account_suggestion.suggest_accounts(training_df, features_df)
    assert re.findall(r"(\w+Join) .*pattern#", get_executed_plan(suggestions_df)) == [
        "SortMergeJoin"
    ]
    assert [row[-2:] for row in suggestions_df.collect()] == [("1200", 1.0)] * 20


@pytest.mark.parametrize(
    "limit, join", [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_suggestions_are_broadcast_only_within_limit(
    spark, tmp_path, monkeypatch, limit, join
):
    monkeypatch.setattr(account_suggestion, "MAX_BROADCAST_CASES", limit)
    training = {"batch_ts": datetime(2024, 9, 1)}
    unmatched = {"logical_acnt": None}
    lines = [
        journal_line(1, **training),
        *[journal_line(2)] * 2,
        journal_line(3, **unmatched),
    ]
    write_table(tmp_path, "journal_lines", lines)
    write_table(tmp_path, "gl_rules", [make_catch_all_rule("1200")])
    suggestions_df = jobs()["gl_account_suggestion"](spark, tmp_path)
    plan = get_executed_plan(suggestions_df)
    assert re.findall(r"\w+Join", plan) == [join] and "BuildLeft" not in plan
    assert_same_rows(
        suggestions_df.collect(), [(2, "1200", "1200", 1.0), (3, None, "1200", 1 / 3)]
    )


@pytest.mark.parametrize("job", ["combined_orders", "contract_lineages"])
def test_graph_jobs_match_sql_with_multiple_tasks(spark, awkward_dir, monkeypatch, job):
    task_counts = []
    original_contract = graphs._contract

    def spy_contract(edges, num_tasks, seed):
        task_counts.append(num_tasks)
        return original_contract(edges, num_tasks, seed)

    monkeypatch.setattr(graphs, "MIN_EDGES_PER_TASK", 5)
    monkeypatch.setattr(graphs, "_contract", spy_contract)
    assert_matches_sql(jobs()[job](spark, awkward_dir), load_sql(job), awkward_dir)
    assert len(task_counts) > 1 and task_counts[0] > 1
