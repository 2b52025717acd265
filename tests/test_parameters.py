"""Test that jobs honour their parameters and write their results in the specified sort order."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerloom.registry import jobs
from ledgerloom.sqltext import load_sql
from tests.support import assert_matches_sql, assert_same_rows, settings

# Per job: non-default arguments and the equivalent text replacements in its reference SQL.
PARAMETER_VARIANTS = {
    "journal_gl_extract": (
        {
            "first_day": date(2024, 5, 1),
            "last_day": date(2024, 5, 31),
            "run_date": date(2024, 6, 1),
        },
        {"'2024-10'": "'2024-05'", "2024-12-04": "2024-06-01"},
    ),
    "journal_gl_assignment": ({"account": "40000"}, {"12125": "40000"}),
    "flag_autorenewals": (
        {"year": 2022, "valuation_date": date(2022, 10, 15)},
        {"2021": "2022", "2024-12-31": "2022-10-31", "2025-01-31": "2022-11-30"},
    ),
    "contract_amount_variance": (
        {
            "cutoff_month": "2024-11",
            "first_start_month": "2021-01",
            "last_start_month": "2022-07",
        },
        {
            "2022-11-30": "2024-12-31",
            "2022-07-01": "2021-01-01",
            "2022-09-30": "2022-07-31",
        },
    ),
    "invoice_detail_for_month": ({"month": "2024-10"}, {"2024-11": "2024-10"}),
    "tiered_market_rates": (
        {"collection_code": "other"},
        {"20241001-20240331": "other"},
    ),
    "charge_tax_reconciliation": (
        {"run_date": date(2025, 1, 1)},
        {"2023-07-01": "2024-07-01"},
    ),
    "allocation_detail": (
        {"order_code": "ORD0~N-O", "run_date": date(2027, 1, 1)},
        {"2024-12-04": "2027-01-01", "g.ext_id IS NOT NULL": "g.ext_id = 'ORD0~N-O'"},
    ),
    "asset_liability_position": (
        {"fiscal_year": 2023, "fiscal_month": 8},
        {"2024 + 7": "2023 + 8"},
    ),
    "receivable_and_sales_extract": (
        {"run_date": date(2025, 1, 31)},
        {"2024-11-30": "2024-12-31"},
    ),
    "deferred_revenue_ar_extract": (
        {"true_create_date": True},
        {"je_create_date": "create_date"},
    ),
    "deferred_revenue_waterfall": ({"book": "STD"}, {"ASC606_ME": "STD"}),
    "revenue_by_period": (
        {"year": 2025, "month": 11, "book": "ASC606_ME", "account_type": "DR"},
        {"2024-10": "2025-11", "'STD'": "'ASC606_ME'", "'SALES'": "'DR'"},
    ),
    "monetary_unit_sample": (
        {"interval": Decimal(700), "start": Decimal(0)},
        {"2500": "0", "5000": "700"},
    ),
}
SORT_COLUMNS = {
    "journal_gl_extract": ["je_date"],
    "tiered_market_rates": ["rate_key", "udac"],
    "asset_liability_position": ["order_group"],
    "revenue_by_period": ["je_code", "je_id", "je_date", "business_unit", "gl_account"],
}


@pytest.fixture(scope="module")
def variant_results(spark, awkward_dir):
    with ThreadPoolExecutor(6) as pool:
        yield {
            job: pool.submit(jobs()[job], spark, awkward_dir, **kwargs)
            for job, (kwargs, _) in PARAMETER_VARIANTS.items()
        }


@pytest.mark.parametrize("job", PARAMETER_VARIANTS)
def test_job_matches_sql_with_non_default_arguments(variant_results, awkward_dir, job):
    sql = load_sql(job)
    for default, replacement in PARAMETER_VARIANTS[job][1].items():
        assert default in sql
        sql = sql.replace(default, replacement)
    assert assert_matches_sql(variant_results[job].result(), sql, awkward_dir) > 0


@pytest.mark.parametrize("job", SORT_COLUMNS)
def test_report_files_are_globally_sorted(spark, awkward_dir, tmp_path, job):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report_df = jobs()[job](spark, awkward_dir, output_dir=tmp_path)
    files = sorted(tmp_path.glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [
        [(row[name] is not None, row[name]) for name in SORT_COLUMNS[job]]
        for row in rows
    ]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
    assert_same_rows(report_df.collect(), [row.values() for row in rows])
