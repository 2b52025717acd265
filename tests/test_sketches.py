"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from ledgerloom.plans.invoices.lines import (
    MONITORED_QUANTILES,
    approx_invoice_quantiles,
)
from ledgerloom.plans.journal.monitoring import approx_active_accounts, heavy_accounts
from tests.support import fetch_sql_rows, write_table


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2:] for row in fetch_sql_rows("exact_active_accounts", data_dir)
    }
    estimated = approx_active_accounts(spark, data_dir).collect()
    assert (
        len(estimated) == len(exact) and {row[:2] for row in estimated} == exact.keys()
    )
    for row in estimated:
        assert row[2:] == pytest.approx(exact[row[:2]], rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in fetch_sql_rows("sorted_invoice_amounts", data_dir)
    }
    estimated = approx_invoice_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        amounts = exact[row[:2]]
        assert row.line_count == len(amounts) and list(row[3:]) == sorted(row[3:])
        tolerance = 0.01 * len(amounts) + 1
        for name, quantile in MONITORED_QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def assert_heavy_accounts_found(spark, data_dir):
    heavy_hitters = {row[:2]: row for row in heavy_accounts(spark, data_dir).collect()}
    assert heavy_hitters
    for month, account, account_rows, month_rows in fetch_sql_rows(
        "exact_account_rows", data_dir
    ):
        if estimate := heavy_hitters.pop((month, account), None):
            assert (
                account_rows >= 0.005 * month_rows and estimate.month_rows == month_rows
            )
            assert abs(estimate.estimated_rows - account_rows) <= 0.005 * month_rows
        else:
            assert account_rows < 0.01 * month_rows
    assert not heavy_hitters


def test_heavy_accounts_are_within_error_bounds(spark, data_dir):
    assert_heavy_accounts_found(spark, data_dir)


def test_heavy_accounts_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    def get_account_id(index):
        return -1 if index % 100 == 0 else -2 if index % 210 == 1 else index

    lines = [
        (n, n, get_account_id(n), None, datetime(2024, 10, 1)) for n in range(60_000)
    ]
    write_table(tmp_path, "journal_lines", lines)
    assert_heavy_accounts_found(spark, tmp_path)
