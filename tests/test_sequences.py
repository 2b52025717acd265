"""Test that skew-aware windows match standard Spark windows regardless of how groups are sliced."""

import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators import sequences
from ledgerloom.operators.quantiles import exact_quantiles
from ledgerloom.operators.sequences import SkewAwareWindow, with_validity_dates
from ledgerloom.registry import jobs
from ledgerloom.sqltext import load_sql
from tests.support import assert_matches_sql, assert_same_rows, get_executed_plan, frame


def over_reference_window(expr):
    return expr.over(Window.partitionBy("key").orderBy("day", "id"))


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where about half the rows share a key and a quarter have a null key."""
    choice = random.Random(7).choice
    records = [
        (
            choice(["hot", "hot", None, f"k{n % 90}"]),
            choice([None, *range(9)]),
            n,
            choice([None, -3, 5]),
        )
        for n in range(4000)
    ]
    return frame(spark, "key string, day int, id bigint, amount int", records)


@pytest.mark.parametrize("slices", [0, 7, 150])
def test_running_totals_lag_and_lead_match_standard_window(rows, slices):
    window = SkewAwareWindow(rows, ["key"], ["day", "id"], slices)
    totals_df = window.running_totals(rows, number=F.lit(1), balance=F.col("amount"))
    balance = F.coalesce(over_reference_window(F.sum("amount")), F.lit(0))
    values = F.struct("id", "amount")
    for result_df, expected_df in [
        (totals_df, rows.select("*", over_reference_window(F.row_number()), balance)),
        (
            window.with_previous(rows, "id", "amount"),
            rows.select("*", over_reference_window(F.lag(values))),
        ),
        (
            window.with_next(rows, "id", "amount"),
            rows.select("*", over_reference_window(F.lead(values))),
        ),
    ]:
        assert_same_rows(result_df.collect(), expected_df.collect())


def test_with_previous_skips_empty_slices(rows):
    subset_df = rows.filter(F.col("id") < 25)
    result_df = SkewAwareWindow(rows, ["key"], ["day", "id"], 150).with_previous(
        subset_df, "id"
    )
    assert_same_rows(
        result_df.collect(),
        subset_df.select("*", over_reference_window(F.lag(F.struct("id")))).collect(),
    )


def test_bundle_superseded_on_start_date_has_no_validity_period(spark):
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    today = date(2024, 6, 30)
    bundles_df = frame(
        spark,
        "key string, bundle int, start date",
        [
            ("a", 9, january),
            ("a", 10, march),
            ("a", 11, march),
            ("b", 1, march),
            ("b", 2, None),
        ],
    )
    periods_df = with_validity_dates(
        bundles_df, SkewAwareWindow(bundles_df, ["key"], ["bundle"]), "start", today
    )
    assert_same_rows(
        periods_df.select("bundle", "begin_date", "end_date").collect(),
        [
            (9, january, date(2024, 2, 29)),
            (11, march, today),
            (1, march, today),
            (2, None, today),
        ],
    )


def test_exact_quantiles_match_sorted_reference(spark):
    rng = random.Random(9)
    groups = {
        size: sorted(rng.randrange(900) for _ in range(size))
        for size in (1, 2, 6, 3001)
    }
    pairs = [(size, value) for size, values in groups.items() for value in values]
    df = frame(spark, "key int, value int", pairs)
    quantiles = {"third": Fraction(1, 3), "median": Fraction(1, 2), "top": Fraction(1)}
    result_df = exact_quantiles(
        df.groupBy("key", "value").count(), ["key"], "value", **quantiles
    )
    expected = [
        (
            size,
            size,
            *(
                values[math.ceil(quantile * size) - 1]
                for quantile in quantiles.values()
            ),
        )
        for size, values in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    "job",
    [
        "account_running_balance",
        "allocation_windows",
        "contract_history",
        "double_postings",
        "monetary_unit_sample",
        "standalone_price_study",
    ],
)
def test_jobs_match_sql_when_groups_are_sliced(spark, awkward_dir, monkeypatch, job):
    monkeypatch.setattr(sequences, "MIN_ROWS_PER_SLICE", 1)
    monkeypatch.setattr(sequences, "SAMPLES_PER_SLICE", 2)
    result_df = jobs()[job](spark, awkward_dir)
    assert_matches_sql(result_df, load_sql(job), awkward_dir)
    assert "_slice" in get_executed_plan(result_df)
