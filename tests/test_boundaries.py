"""Boundary-value tests for jobs, using small synthetic inputs and hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

from ledgerloom.plans.contracts.autorenewals import flag_autorenewals
from ledgerloom.plans.contracts.obligations import obligation_validation
from ledgerloom.plans.contracts.recurring import recurring_revenue_movement
from ledgerloom.plans.contracts.variances import contract_amount_variance
from ledgerloom.plans.invoices.loads import invoice_file_status
from ledgerloom.plans.revenue.allocations import (
    allocation_recalculation,
    allocation_windows,
)
from ledgerloom.plans.revenue.sampling import monetary_unit_sample
from ledgerloom.plans.revenue.schedules import remaining_obligations
from ledgerloom.plans.revenue.tie_outs import unbalanced_subledger_journals
from ledgerloom.plans.tax.reconciliation import get_customer_locations
from ledgerloom.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, frame, write_table

ACTIVE = {"status": "A", "row_deleted": "N"}
ACTIVE_ENTRY = {"row_deleted": "N", "detail_deleted": "N", "je_deleted": "N"}
ISSUE = {"product_code": "P1", "issue_num": 1}
PRINT_SALE = ISSUE | {
    "order_code": "ORD1",
    "order_id": "R1",
    "udac": "QD1",
    "product_type": "Y",
    "alloc_map": "O",
    "status": "C",
}
IN_BUNDLE = ACTIVE | {"bundle_id": 1, "bundle_status": "A", "bundle_deleted": "N"}


def make_numbered_rows(id_column, defaults, rows):
    return [defaults | {id_column: row_id} | row for row_id, row in enumerate(rows, 1)]


def test_each_renewal_marker_applies_through_start_of_month_end_day(spark, tmp_path):
    after_cutoff = {"created_ts": datetime(2024, 12, 31, 0, 0, 1)}
    markers = [
        {"batch_prog_id": "BCUPDT"},
        {"autorenew_ind": "Y"},
        {"autorenew": "A"},
        {},
    ]
    markers += [
        markers[0] | after_cutoff,
        markers[0] | after_cutoff | {"serial_id": 6, "status": "E"},
    ]
    items = [
        {"item_id": f"I{n}", "serial_id": m.get("serial_id")}
        for n, m in enumerate(markers)
    ]
    sale = PRINT_SALE | {"source": "KGEN", "created_ts": datetime(2024, 12, 31)}
    versions = [item | marker for item, marker in zip(items, markers)]
    obligation = sale | {"revenue_start": "20210601", "amount": Decimal(5)}
    write_table(
        tmp_path, "obligations", make_numbered_rows("obligation_id", obligation, items)
    )
    write_table(
        tmp_path,
        "contract_versions",
        make_numbered_rows("contract_id", sale | {"status": "P"}, versions),
    )
    flagged = flag_autorenewals(spark, tmp_path).filter("exclude_n = 'Y'").collect()
    assert sorted(row.obligation_id for row in flagged) == [1, 2, 3, 6]


def test_partial_month_amounts_are_compared_exactly_with_latest_priced_contract(
    spark, tmp_path
):
    sale = PRINT_SALE | {
        "source": "SFDC",
        "item_id": "I1",
        "created_ts": datetime(2022, 8, 1),
    }
    version = sale | {
        "status": "P",
        "status_name": "Completed",
        "transaction_type": "N",
    }
    prices = [
        {"transaction_amount": Decimal(amount)} for amount in ("9.99", "3.41", "0")
    ]
    # (3 + 14/31) months at 3.41 per month is exactly 11.77.
    obligation = sale | {"revenue_start": "20220701", "revenue_end": "20221014"}
    amounts = [{"amount": Decimal(amount)} for amount in ("11.77", "11.78")]
    write_table(
        tmp_path,
        "contract_versions",
        make_numbered_rows("contract_id", version, prices),
    )
    write_table(
        tmp_path,
        "obligations",
        make_numbered_rows("obligation_id", obligation, amounts),
    )
    write_table(tmp_path, "product_issues", [ISSUE | {"versions": [{"version": 1}]}])
    assert [
        row.obligation_id for row in contract_amount_variance(spark, tmp_path).collect()
    ] == [2]


def test_one_day_term_is_valid_and_earns_revenue_for_one_month(spark, tmp_path):
    obligation = PRINT_SALE | {
        "obligation_id": 1,
        "account_id": 1,
        "item_id": "I1",
        "amount": Decimal(7),
    }
    obligation |= {"revenue_start": "20241231", "revenue_end": "20241231"}
    write_table(tmp_path, "obligations", [obligation])
    write_table(tmp_path, "product_issues", [ISSUE])
    assert obligation_validation(spark, tmp_path).collect() == []
    assert_same_rows(
        recurring_revenue_movement(spark, tmp_path).collect(),
        [("2024-12", 7, 0, 0, 0, 7, 1), ("2025-01", 0, 0, 0, -7, 0, 0)],
    )


def test_reports_status_for_invoice_file_without_lines(spark, tmp_path):
    write_table(tmp_path, "invoice_files", [(7, 2, "LF", datetime(2024, 11, 1))])
    write_table(tmp_path, "invoice_lines", [])
    assert invoice_file_status(spark, tmp_path).collect() == [
        (7, 2, None, None, 0, 0, 0, 0)
    ]


def test_only_null_locations_default_to_unknown(spark):
    accounts_df = frame(
        spark, SCHEMAS["billing_accounts"], [(1,), (2, None, "", " ", "")]
    )
    assert get_customer_locations(accounts_df).collect() == [
        (1, "UNK", "UNK", "UNK"),
        (2, " ", "", ""),
    ]


def test_remaining_revenue_bucket_includes_its_end_date(spark, tmp_path):
    forecast = ACTIVE | {"rev_item_id": 1, "forecast_no": 1}
    days = [
        date(year, *day) for year in (2024, 2025, 2026) for day in ((11, 30), (12, 1))
    ] + [None]
    lines = [
        {"recognition_date": day, "trx_amount": Decimal(2**n)}
        for n, day in enumerate(days)
    ]
    item = forecast | {"book": "ASC606_ME", "forecasts": [forecast, forecast]}
    write_table(tmp_path, "revenue_items", [item])
    write_table(
        tmp_path,
        "forecast_lines",
        make_numbered_rows("forecast_line_id", forecast | {"status": "P"}, lines),
    )
    assert remaining_obligations(spark, tmp_path).collect() == [
        (None, 1, 1, 6, 24, 32, 64, 127)
    ]


def test_sample_point_on_upper_bound_selects_entry(spark, tmp_path):
    amounts = ["2499.99", "0.01", "0.01", "-4999.99", "4999.99", "5000.01"]
    entries = [{"functional_amt": Decimal(amount)} for amount in amounts]
    sale = ACTIVE_ENTRY | {"acct_type": "SALES"}
    write_table(
        tmp_path, "accounting_entries", make_numbered_rows("entry_id", sale, entries)
    )
    sample_df = monetary_unit_sample(spark, tmp_path).select(
        "entry_id", "cumulative_amount", "hits"
    )
    assert_same_rows(sample_df.collect(), [(2, 2500, 1), (4, 7500, 1), (6, 17500, 2)])


def test_equal_weight_allocations_sum_to_bundle_total_and_share_one_window(
    spark, tmp_path
):
    order_link = {
        "group_type": "O",
        "ext_id": "ORD1",
        "link_deleted": "N",
        "group_deleted": "N",
    }
    items = [
        {
            "allocations": [
                IN_BUNDLE | {"orig_amount": Decimal(amount), "fmv": Decimal(1)}
            ]
        }
        for amount in (0, 0, 100)
    ]
    write_table(
        tmp_path,
        "revenue_items",
        make_numbered_rows("rev_item_id", {"group_links": [order_link]}, items),
    )
    allocations = (
        allocation_recalculation(spark, tmp_path).orderBy("rev_item_id").collect()
    )
    assert [str(row.recalculated_amount) for row in allocations] == [
        "33.34",
        "33.33",
        "33.33",
    ]
    windows = allocation_windows(spark, tmp_path).collect()
    assert windows == [("ORD1", 1, None, None, date(2024, 12, 4))]


def test_reports_subledger_journals_with_imbalance_or_untyped_entries(spark, tmp_path):
    sides = {1: "DC", 2: "DDC", 3: "DCX"}
    entries = [
        {"je_id": je_id, "entry_type": side} for je_id in sides for side in sides[je_id]
    ]
    entry = ACTIVE_ENTRY | {"functional_amt": Decimal(5)}
    write_table(
        tmp_path, "accounting_entries", make_numbered_rows("entry_id", entry, entries)
    )
    unbalanced_df = unbalanced_subledger_journals(spark, tmp_path)
    assert_same_rows(
        unbalanced_df.select("je_id", "untyped_entries", "difference").collect(),
        [(2, 0, 5), (3, 1, 0)],
    )
