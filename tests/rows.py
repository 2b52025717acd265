"""Row factories with default values, so tests only specify the columns they need."""

from datetime import date, datetime
from decimal import Decimal

from ledgerloom.codes import RULE_ATTRIBUTES


def journal_line(journal_id, **columns):
    """Build a journal line debiting 10.00 to accounts receivable in October 2024."""
    return {
        "journal_id": journal_id,
        "trans_id": journal_id,
        "account_id": 1,
        "batch_ts": datetime(2024, 10, 7, 1),
        "cr_dr_ind": "DR",
        "activity_amt": Decimal("10.00"),
        "logical_acnt": "AR",
        "acnt_type": "LOC",
        "acnt_sub_type": "REG",
    } | columns


def make_catch_all_rule(account):
    """Build a wildcard rule that maps every receivable line to the given GL account."""
    far_future_date = date(2099, 12, 31)
    return dict.fromkeys(RULE_ATTRIBUTES, "*") | {
        "rule_id": 1,
        "logical_acnt": "AR",
        "gl_physical_acnt": account,
        "effective_to": far_future_date,
        "priorities": [{"effective_to": far_future_date}],
    }


def make_invoice_line(line_id, file_seq_num, version_num, invoice_id="INV1"):
    """Build an invoice line of 10.00 for the given invoice file and version."""
    return {
        "line_id": line_id,
        "file_seq_num": file_seq_num,
        "version_num": version_num,
        "invoice_id": invoice_id,
        "account_id": 1,
        "line_amt": Decimal("10.00"),
    }


_SOLD_ITEM = {
    "source": "KGEN",
    "order_id": "R1",
    "item_id": "I1",
    "product_code": "P1",
    "issue_num": 1,
    "udac": "AD",
    "created_ts": datetime(2020, 6, 1),
}


def make_obligation(obligation_id, **columns):
    """Build a completed directory obligation of 120.00 covering 2021."""
    line = {"obligation_id": obligation_id, "order_code": "G1~N-O", "amount": 120}
    term = {"revenue_start": "20210101", "revenue_end": "20211231"}
    classification = {"product_type": "Y", "alloc_map": "O", "status": "C"}
    return _SOLD_ITEM | line | term | classification | columns


def make_contract_version(contract_id, **columns):
    """Build a processed contract version selling the default obligation's item at 10.00 a month."""
    sale = {
        "contract_id": contract_id,
        "transaction_type": "N",
        "transaction_amount": 10,
    }
    return _SOLD_ITEM | sale | {"status": "P", "status_name": "Completed"} | columns


def make_group_link(group_type, ext_id):
    """Build an active link to an order ('O') or a customer ('C')."""
    active_flags = {"status": "A", "link_deleted": "N", "group_deleted": "N"}
    return {"group_type": group_type, "ext_id": ext_id} | active_flags


def forecast(forecast_no, status="A"):
    return {"forecast_no": forecast_no, "status": status, "row_deleted": "N"}


def allocation(bundle_id, alloc_date):
    """Build an active allocation in an active bundle."""
    active_flags = {
        "status": "A",
        "bundle_status": "A",
        "row_deleted": "N",
        "bundle_deleted": "N",
    }
    return {"bundle_id": bundle_id, "alloc_date": alloc_date} | active_flags


def revenue_item(rev_item_id, **columns):
    """Build an active digital item in the billing book, with one order and one forecast."""
    return {
        "rev_item_id": rev_item_id,
        "code": "77",
        "source": "KGEN",
        "book": "STD",
        "activity_type": "ADS",
        "product_type": "V",
        "status": "A",
        "row_deleted": "N",
        "group_links": [make_group_link("O", "G1~N-O")],
        "forecasts": [forecast(1)],
    } | columns


def make_schedule_line(line_id, rev_item_id, amount, **columns):
    """Build a pending line for the item's first forecast, due at the end of November 2024."""
    return {
        "forecast_line_id": line_id,
        "rev_item_id": rev_item_id,
        "forecast_no": 1,
        "recognition_date": date(2024, 11, 30),
        "status": "P",
        "trx_amount": amount,
        "row_deleted": "N",
    } | columns


def make_entry(entry_id, rev_item_id, side, amount, **columns):
    """Build a non-deleted accounting entry posted to deferred revenue in November 2024."""
    return {
        "entry_id": entry_id,
        "rev_item_id": rev_item_id,
        "entry_type": side,
        "transactional_amt": amount,
        "functional_amt": amount,
        "acct_type": "DR",
        "book": "STD",
        "period_code": "202411",
        "period_start": date(2024, 11, 1),
        "period_end": date(2024, 11, 30),
        **dict.fromkeys(
            ("row_deleted", "detail_deleted", "je_deleted", "period_deleted"), "N"
        ),
    } | columns
