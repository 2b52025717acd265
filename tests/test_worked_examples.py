"""Tests that run jobs on small synthetic datasets and compare with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerloom.codes import POSITION_ACCOUNTS
from ledgerloom.registry import jobs
from ledgerloom.sources.schemas import SCHEMAS
from tests.rows import (
    allocation,
    make_catch_all_rule,
    make_contract_version,
    make_entry,
    forecast,
    make_group_link,
    make_invoice_line,
    journal_line,
    make_obligation,
    revenue_item,
    make_schedule_line,
)
from tests.support import assert_same_rows, write_table

ISSUE = {"product_code": "P1", "issue_num": 1}


@pytest.fixture
def land(tmp_path):
    def write_tables(**rows_by_table):
        for table_name in SCHEMAS:
            write_table(tmp_path, table_name, rows_by_table.get(table_name, []))

    return write_tables


@pytest.fixture
def expect(spark, tmp_path):
    def assert_job_output(job_name, columns, expected, **job_params):
        result_df = jobs()[job_name](spark, tmp_path, **job_params)
        assert_same_rows(result_df.select(columns.split()).collect(), expected)

    return assert_job_output


def test_highest_priority_gl_rule_applies_unless_rules_are_filtered_by_account(
    expect, land
):
    priorities = [
        {"effective_to": date(2099, 1, 1), "charging_type": 1, "reason_code": 2}
    ]
    account_criteria = {
        "12125": {},
        "A": {"charging_type": "LFC"},
        "B": {"charging_type": "LFC"},
    }
    account_criteria["C"] = {"reason_code": "NULL"}
    land(
        gl_rules=[
            make_catch_all_rule(account)
            | criteria
            | {"rule_id": rule_id, "priorities": priorities}
            for rule_id, (account, criteria) in enumerate(account_criteria.items())
        ],
        journal_lines=[
            journal_line(1, activity_type="FEES", charging_type="LFC"),
            *[journal_line(2, activity_type="CHGR", product_type="Y ", cr_dr_ind="dr")]
            * 2,
            journal_line(3, activity_sub_type="MAN", reason_code="X"),
            journal_line(4, acnt_sub_type=None),
        ],
    )
    expected = [(1, "FEES:LOC:LFC", "A", 10), (1, "FEES:LOC:LFC", "B", 10)]
    expected += [(2, "CHGR:LOC:Print", "C", -10), (3, "-MAN:LOC", "12125", 10)]
    expect(
        "journal_gl_extract",
        "journal_id description gl_physical_acnt activity_amt",
        expected,
    )
    october = {"first_day": date(2024, 10, 1), "last_day": date(2024, 10, 31)}
    expect(
        "journal_gl_assignment",
        "journal_id match_value",
        [(1, 0), (2, 0), (3, 0)],
        **october,
    )


def test_shared_tax_is_counted_per_charge_and_invoice_line(expect, land):
    charge = {"logical_acnt": "UNBILLED", "activity_type": "CHGR", "cr_dr_ind": "CR"}
    land(
        journal_lines=[
            journal_line(1, ar_entity_id=1, activity_amt=100, **charge),
            journal_line(2, ar_entity_id=2, activity_amt=50, **charge),
            journal_line(
                3,
                ar_entity_id=3,
                activity_amt=8,
                logical_acnt="TAX-LIAB",
                cr_dr_ind="CR",
            ),
        ],
        ar_elements=[
            (1, 1, None, "C77", "CHG", 100),
            (2, 1, None, "D77", "CHG", 50),
            (3, 1, 1, "T77", "TAX", 7),
        ],
        billing_accounts=[{"account_id": 1}],
        invoice_lines=[
            make_invoice_line(line_id, 7, 1)
            | {"record_id": "C77", "udac": "AD", "last_version_ind": flag}
            for line_id, flag in enumerate(["Y", None, "N"])
        ],
    )
    expect(
        "charge_tax_reconciliation",
        "cust_city udac tax_charged charge_amount je_amount charge_tax_amount je_tax_amount",
        [("UNK", "AD", "Y", 200, 200, 14, 16), ("UNK", None, "Y", 50, 50, 7, 8)],
    )


def test_invoice_detail_filters_by_latest_complete_load_and_last_version_flag(
    expect, land
):
    november = datetime(2024, 11, 30, 23)
    december = datetime(2024, 12, 1)
    versions = [(7, 1, "Y"), (7, 2, "Y"), (7, 2, "N"), (8, 1, "Y"), (9, 1, "Y")]
    land(
        invoice_files=[
            *[(7, 1, "LC", november), (7, 2, "LC", november), (7, 3, "LF", december)],
            *[(8, 1, "LC", november), (8, 2, "LC", december)],
            *[(9, 1, "LC", november)] * 2,
        ],
        invoice_lines=[
            make_invoice_line(line_id, file_seq_num, version)
            | {"last_version_ind": flag}
            for line_id, (file_seq_num, version, flag) in enumerate(versions, 1)
        ],
        billing_accounts=[{"account_id": 1}],
    )
    expect("invoice_detail_for_month", "line_id", [(1,), (2,), (5,), (5,)])


def test_directory_rates_are_annualized_ranges_and_fallback_rates_are_monthly(
    expect, land
):
    def make_prices(*pairs):
        return [
            {"udac": u, "tier": "F", "list_price": Decimal(p), "isdeleted": 0}
            for u, p in pairs
        ]

    ssp_fields = {"collection_code": "20241001-20240331", "ssp_use_flg": 0}
    prices = make_prices(
        ("AD", "10.00"), ("AD", "12.05"), ("BD", "100.00"), ("UNSOLD", "1.00")
    )
    land(
        obligations=[
            make_obligation(1, udac="AD", **ssp_fields),
            make_obligation(2, udac="BD", **ssp_fields),
        ],
        product_issues=[
            ISSUE | {"tiers": [{"tier": "1", "isdeleted": 0}], "prices": prices},
            {"prices": make_prices(("AD", "0.50"))},
        ],
    )
    expected = [("AD1", "120 to 144.6"), ("BD1", "1200"), ("ADF", ".5")]
    expect("tiered_market_rates", "rate_key rate", expected)


def test_extended_terms_include_all_print_and_variance_excludes_out_of_scope_rows(
    expect, land
):
    crm = {"source": "SFDC", "created_ts": datetime(2022, 7, 1)}
    recent = {"created_ts": datetime(2024, 1, 1), "revenue_start": "20240101"}
    land(
        obligations=[
            make_obligation(1, revenue_start="20220701", revenue_end="20230731", **crm),
            make_obligation(2, revenue_start="20220701", revenue_end="20230630", **crm),
            make_obligation(3, revenue_end="20250228", product_type="W", **recent),
            make_obligation(4, revenue_end="20250228", product_type="V", **recent),
        ],
        contract_versions=[
            make_contract_version(1, transaction_amount=9, **crm),
            make_contract_version(2, **crm),
        ],
        product_issues=[
            ISSUE | {"versions": [{"version": 1, "billing_cycle": 12}] * 2}
        ],
    )
    expect(
        "contract_amount_variance",
        "obligation_id life_months life_amount",
        [(1, 13, 130)] * 2,
    )
    columns = "obligation_id life_months transaction_amount priced_as_year"
    expect(
        "extended_term_obligations", columns, [(1, 13, 10, True), (3, 14, None, None)]
    )
    expect("extended_term_obligations", "obligation_id", [(1,)], cutoff_month="2022-10")


def test_autorenewals_match_by_serial_or_item_unless_item_nets_to_zero(expect, land):
    land(
        obligations=[
            make_obligation(1, serial_id=5, source_reason="Checked"),
            make_obligation(2, item_id="I2", amount=30),
            make_obligation(3, item_id="I3", serial_id=5),
            make_obligation(4, item_id="I3", serial_id=5, amount=-120),
            make_obligation(5, item_id="I5"),
        ],
        contract_versions=[
            make_contract_version(
                1, item_id="I5", serial_id=5, status="E", autorenew="A"
            ),
            make_contract_version(2, item_id="I2", autorenew_ind="Y"),
        ],
    )
    reasons = [
        (1, "Checked; Autorenewal"),
        (2, "Autorenewal"),
        (3, None),
        (4, None),
        (5, None),
    ]
    expect("flag_autorenewals", "obligation_id source_reason", reasons)
    impact = [(2021, "Serial", 1, 120), (2021, "OrderItem", 1, 30)]
    expect(
        "autorenewal_impact",
        "revenue_year link_type obligation_count excluded_amount",
        impact,
    )


def test_allocation_detail_deduplicates_items_unless_underlying_amounts_differ(
    expect, land
):
    bundles = [allocation(1, date(2024, 1, 1)), allocation(2, date(2024, 6, 1))]
    march = {"recognition_date": date(2024, 3, 31)}
    land(
        revenue_items=[
            revenue_item(item_id, allocations=bundles) for item_id in (1, 2)
        ],
        forecast_lines=[
            make_schedule_line(1, 1, 10, **march),
            make_schedule_line(2, 2, 10, **march),
            make_schedule_line(3, 2, 20, **march),
        ],
    )
    expected = [
        (1, "20240531", 10),
        (1, "20240531", 20),
        (2, "20241204", 0),
        (2, "20241204", 0),
    ]
    expect("allocation_detail", "bundle_id end_date forecast_amount", expected)
    expect("allocation_detail", "bundle_id", [], order_code="unknown")


def test_positions_are_netted_by_order_group_through_period_end(expect, land):
    def make_posting(entry_id, item_id, entry_type, amount, month):
        period = {
            "fiscal_year": 2024,
            "period_month": month,
            "period_code": f"2024{month:02d}",
        }
        return make_entry(
            entry_id,
            item_id,
            entry_type,
            amount,
            book_no=5,
            acct_str=POSITION_ACCOUNTS[0],
            **period,
        )

    orders = enumerate(["G1~N-O", "G1~R-O ", "G2~N-O"], 1)
    land(
        revenue_items=[
            revenue_item(n, group_links=[make_group_link("O", code)])
            for n, code in orders
        ],
        accounting_entries=[
            *(
                make_posting(1, 1, "C", 100, 5),
                make_posting(2, 2, "D", 30, 6),
                make_posting(3, 1, "X", 9, 7),
            ),
            *(
                make_posting(4, 1, "D", 500, 8),
                make_posting(5, 3, "D", 5, 1),
                make_posting(6, 3, "C", 5, 2),
            ),
        ],
    )
    expect("asset_liability_position", "*", [("202407", "G1", "Liability", -70)])


def test_postings_are_classified_by_schedule_line_and_repeated_per_customer(
    expect, land
):
    land(
        revenue_items=[
            revenue_item(
                1, group_links=[make_group_link("C", "K1"), make_group_link("C", "K2")]
            )
        ],
        accounting_entries=[
            make_entry(1, 1, "C", 120),
            make_entry(2, 1, "D", 10, forecast_line_id=7),
            make_entry(3, 1, "C", 99, period_end=date(2024, 11, 29)),
        ],
    )
    columns = "je_type customer_id je_amount"
    billed = ("AR-UNEARNED", -120)
    released = ("UNEARNED-REVENUE", 10)
    for extract_type, (je_type, amount) in (("ar", billed), ("release", released)):
        expected = [(je_type, "K1", amount), (je_type, "K2", amount)]
        expect(f"deferred_revenue_{extract_type}_extract", columns, expected)


def test_revenue_by_period_groups_by_source_and_product(expect, land):
    sale = {
        "acct_type": "SALES",
        "acct_str": "DS810-41000-1",
        "je_date": date(2024, 10, 31),
    }
    land(
        revenue_items=[
            *(revenue_item(1), revenue_item(2, udac="")),
            *(revenue_item(3, source="SFDC"), revenue_item(4, activity_type="OTHER")),
        ],
        accounting_entries=[make_entry(i, i, "C", 10, **sale) for i in (1, 2, 3, 4)],
    )
    expected = [("41000", "", -20), ("41000", "", -10), ("41000", "", -10)]
    expect("revenue_by_period", "gl_account udac amount", expected)


def test_waterfalls_distinguish_null_from_empty_and_retain_posted_revenue(expect, land):
    posted = {"status": "JE", "je_date": date(2024, 12, 2)}
    land(
        revenue_items=[
            revenue_item(
                1, book="ASC606_ME", forecasts=[forecast(1), forecast(2, "R")]
            ),
            revenue_item(2, book="ASC606_ME", status="C"),
        ],
        forecast_lines=[
            *(
                make_schedule_line(1, 1, 1),
                make_schedule_line(2, 1, 2),
                make_schedule_line(3, 1, 4, je_code=""),
            ),
            *(make_schedule_line(4, 1, 8, forecast_no=2), make_schedule_line(5, 2, 16)),
            *(
                make_schedule_line(6, 1, 32, forecast_no=2, **posted),
                make_schedule_line(7, 2, 64, **posted),
            ),
            make_schedule_line(8, 1, 128, status="JE"),
        ],
    )
    columns = "accounting_period schedule_status amount"
    expected = [("202411", "", 3), ("202411", "", 4)]
    expect("deferred_revenue_waterfall", columns, expected)
    expected += [("202412", "Posted", 96), ("0", "Posted", 128)]
    expect("full_revenue_waterfall", columns, expected)


def test_item_with_open_lines_is_not_flagged_as_unscheduled(expect, land):
    land(
        revenue_items=[*map(revenue_item, (1, 2, 3, 4)), revenue_item(5, status="C")],
        forecast_lines=[
            *(make_schedule_line(i, i, 50) for i in (1, 3, 5, 6)),
            make_schedule_line(4, 4, 50, forecast_no=2),
        ],
        accounting_entries=[make_entry(i, i, "C", 50) for i in (1, 2, 4, 5, 6)],
    )
    expected = [(2, "nothing_scheduled", 0, 0, 50), (3, "not_deferred", 50, 0, 0)]
    expected += [(4, "amount_differs", 0, 50, 50), (5, "inactive_item", 50, 0, 50)]
    expected += [(6, "unknown_item", 0, 50, 50)]
    columns = "rev_item_id finding scheduled_amount stale_amount deferred_amount"
    expect("deferred_balance_tie_out", columns, expected)


def test_due_lines_are_recognized_once_in_first_eligible_run(expect, land):
    land(
        revenue_items=[revenue_item(1)],
        forecast_lines=[
            make_schedule_line(1, 1, 10, recognition_date=date(2024, 10, 31)),
            make_schedule_line(2, 1, -20, recognition_date=date(2024, 12, 1)),
            make_schedule_line(3, 1, 30),
            make_schedule_line(4, 1, 40, recognition_date=date(2025, 1, 1)),
        ],
        accounting_entries=[make_entry(1, 1, "D", 30, forecast_line_id=3)],
    )
    expected = [(1, "DR", "202411-C", "D", 10), (1, "SALES", "202411-C", "C", 10)]
    expected += [(2, "DR", "202412-R", "C", 20), (2, "SALES", "202412-R", "D", 20)]
    columns = "forecast_line_id acct_type recognition_label entry_type amount"
    expect("revenue_recognition_run", columns, expected)


def test_restatement_allocates_order_by_median_price_to_the_cent(expect, land):
    ssp_fields = {"collection_code": "S", "ssp_use_flg": 1}
    land(
        obligations=[
            make_obligation(1, amount=20, **ssp_fields),
            make_obligation(2, amount=50, **ssp_fields),
            make_obligation(
                3, amount=30, product_type="V", revenue_start="20211231", **ssp_fields
            )
            | {"revenue_end": "20220101"},
            make_obligation(4, amount=-5, **ssp_fields),
            make_obligation(
                5, amount=70, collection_code="S", ssp_use_flg=0, status="N"
            ),
        ]
    )
    expected = [
        (1, 2021, 20, Decimal("33.34")),
        (2, 2021, 50, Decimal("33.33")),
        (4, 2021, -5, -5),
    ]
    expected += [(3, 2021, 15, Decimal("16.67")), (3, 2022, 15, Decimal("16.66"))]
    expect(
        "revenue_restatement",
        "obligation_id revenue_year booked_revenue restated_revenue",
        expected,
    )


def test_billing_audit_uses_contract_version_as_of_charge_start_date(expect, land):
    charge = {"record_type": "CHG", "order_id": "R1", "item_id": "I1"}
    land(
        invoice_lines=[
            make_invoice_line(line_id, 7, 1)
            | charge
            | {"start_date": date(2024, month, 1)}
            for line_id, month in enumerate([1, 2, 3, 3, 4, 5])
        ],
        contract_versions=[
            make_contract_version(2, created_ts=datetime(2024, 2, 1, 23)),
            make_contract_version(
                1, created_ts=datetime(2024, 2, 9), transaction_amount=20
            ),
            make_contract_version(
                3, created_ts=datetime(2024, 3, 2), transaction_amount=12
            ),
            make_contract_version(
                4, created_ts=datetime(2024, 4, 2), transaction_type="C"
            ),
        ],
    )
    expected = [
        ("no_contract", None, None),
        ("overbilled", 2, 10),
        ("underbilled", 3, -2),
    ]
    expect(
        "contract_billing_audit",
        "finding contract_id difference",
        [*expected, ("cancelled", 4, 0)],
    )
