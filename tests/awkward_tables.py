"""Synthetic random tables in which edge cases that are rare in real data occur often.

Values are drawn from short lists to produce key collisions, tied rules, offsetting amounts, and
dates on both sides of every boundary. Sampling is heavily skewed toward each list's first value.
"""

import random
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.types import ArrayType, DateType, DecimalType, StructType

from ledgerloom.codes import POSITION_ACCOUNTS, RULE_ATTRIBUTES
from ledgerloom.sources.schemas import SCHEMAS
from tests.support import write_table

AMOUNT_VALUES = "100.00 -100.00 0.01 -0.01 0.00 0.05 0.50 1200.00 33.33 85.00 115.00 2500.00 12500.01"
DATE_VALUES = """
    2024-10-01 2024-10-31 2024-09-30 2024-11-01 2024-11-30 2024-12-01 2024-12-03 2024-12-04
    2024-02-29 2023-07-01 2025-11-30 2025-12-01 2026-11-30 2026-12-01
"""
BATCH_TIMES = """
    2024-10-01T00:00 2024-10-31T23:59:59.999999 2024-11-01T00:00 2024-09-30T23:30 2024-10-08T01:00
    2024-10-09T00:10 2024-05-01T00:00 2024-05-31T23:00 2023-07-01T00:00 2023-06-30T23:59
    2024-11-03T01:30 2024-11-04T02:00 2024-10-04T12:00 2024-10-05T12:00 2024-09-04T12:00
    2024-09-05T12:00 2024-12-03T23:59 2024-12-04T00:00 2023-12-31T08:00 2024-03-10T02:30
    2024-07-31T08:00 2024-08-01T08:00
"""
CREATION_TIMES = """
    2022-08-15T10:00 2022-11-30T00:00 2022-11-30T00:00:01 2020-03-01T09:00 2021-03-01T09:00
    2023-03-01T09:00 2024-12-31T00:00 2024-12-31T08:00 2025-01-31T00:00 2025-01-31T00:01
"""
INVALID_DATE_STRINGS = [
    "",
    "TBD",
    "20220931",
    "2021-08-01",
    "00000101",
    "20220701\n",
    "２０２１0101",
]

VALUES_BY_COLUMN = {
    "logical_acnt": [
        "UNBILLED",
        "AR",
        "AR",
        "AR",
        "TAX-LIAB",
        "TAX-LIAB",
        "TAX-LIAB",
        "CASH",
    ],
    "activity_type": ["CHGR", "CHGW", "TAXC", "PYMT"],
    "activity_sub_type": [None, "", " ", "MAN ", 'a,"b"\r\nc', "\\N"],
    "cr_dr_ind": ["DR", "CR", "CR", "CR", "CR", "dr"],
    "charging_type": ["ACC", "LFC", " RCK", "ADV", "NULL"],
    "reason_code": [None, "SCRV", "SCSA", "SCTX", "SCADJ", ""],
    "product_type": ["Y", "V", "R", "B ", "O", " ", "Q "],
    "record_id": [
        "C100",
        "T100",
        "C200",
        "T200",
        "T300",
        "",
        "C",
        "X" + "9" * 20,
        None,
    ],
    "cr_dr_type": ["CHG", "ADJ", "TAX"],
    "product_code": ["P1", "P2", "P3", "P9"],
    "issue_num": [1, 2, 3],
    "udac": ["QD1", "KW2", "qd1", ""],
    "community_name": ["Ash", "ash", "Äsh, St. ", "UNK"],
    "file_status": ["LC", "LF", "IP"],
    "version_num": [1, 2, 2, 3, 5],
    "invoice_id": ["INV1", "INV2", "NAT1", "IN", ""],
    "last_version_ind": ["Y", "N", "y"],
    "record_type": ["CHG", "ADJ"],
    "version": [2, 1, 3],
    "billing_cycle": [12, 1, 13],
    "isdeleted": [0, 0, 1],
    "source": ["KGEN", "SFDC", "SFDC", "SFDC", "sfdc"],
    "order_id": ["R1", "R2"],
    "item_id": ["I1", "I2", "I3", "i1", "É", ""],
    "status": ["A", "A", "A", "X"],
    "status_name": ["Completed", "Completed - Cancelled"],
    "transaction_type": ["N", "R", "U", "C"],
    "contract_term": [12, 12, 6],
    "is_coupon": [None, None, "N", "Y"],
    "batch_prog_id": ["LOAD", "LOAD", "BCUPDT"],
    "autorenew_ind": ["N", "N", "Y"],
    "autorenew": [None, None, "A"],
    "alloc_map": ["O", "O", "C"],
    "txn_status_code": [None, "NO", "AM"],
    "revenue_start": [
        "20220701",
        *["20210101", "20220731", "20220930"] * 6,
        *INVALID_DATE_STRINGS,
    ],
    "revenue_end": [
        "20230630",
        *["20221014", "20230227", "20201231"] * 4,
        *INVALID_DATE_STRINGS,
    ],
    "collection_code": ["20241001-20240331", "other"],
    "ssp_use_flg": [0, 1],
    "exclude_n": [None, None, "Y"],
    "source_reason": [None, "", "Checked", " "],
    "book": ["STD", "ASC606_ME"],
    "book_no": [5, 5, 1],
    "group_type": ["O", "C"],
    "bundle_status": ["A", "A", "X"],
    "forecast_no": [1, 2],
    "excluded": ["N", "Y", None],
    "remaining_pct": [None, Decimal("50.0000"), Decimal("33.3333"), Decimal("0.0000")],
    "entry_type": ["D", "C", "C", "C", "C", "X"],
    "acct_type": ["SALES", "DR", "DR", "DR", "AR"],
    "acct_str": [*POSITION_ACCOUNTS, "DS999-41000-1", "DS8", ""],
    "period_code": ["202407", "202312", "9"],
    "fiscal_year": [2024, 2023],
    "period_month": [7, 8, 1, 12],
    "period_start": [date(2024, 11, 1), date(2024, 11, 30), date(2024, 12, 1)],
    "period_end": [date(2024, 11, 30), date(2024, 11, 29), date(2024, 12, 31)],
}


class _Generator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, values):
        return values[0] if self.random.random() < 0.35 else self.random.choice(values)

    def any_of(self, values):
        return lambda: self.pick(values)

    def value(self, field):
        data_type = field.dataType
        if self.random.random() < 0.04:
            return None
        if field.name in VALUES_BY_COLUMN:
            return self.pick(VALUES_BY_COLUMN[field.name])
        if field.name.endswith("_deleted"):
            return self.pick(["N"] * 15 + ["Y"])
        if isinstance(data_type, ArrayType):
            indices = range(self.random.choice([0, 1, 1, 2, 2, 3, 5]))
            return [
                {child.name: self.value(child) for child in data_type.elementType}
                for _ in indices
            ]
        if isinstance(data_type, DecimalType):
            return Decimal(self.pick(AMOUNT_VALUES.split()))
        if isinstance(data_type, DateType):
            return date.fromisoformat(self.pick(DATE_VALUES.split()))
        return self.pick(
            ["A", "B", "", "NULL"]
            if data_type.simpleString() == "string"
            else [1, 2, 3]
        )

    def rows(self, table, count, **factories):
        """Generate rows, numbering the first column from 1. `factories` override columns by name."""
        id_field, *other_fields = StructType.fromDDL(SCHEMAS[table])
        rows = []
        for row_id in range(1, count + 1):
            row = {id_field.name: row_id} | {
                field.name: self.value(field) for field in other_fields
            }
            rows.append(row | {name: factory() for name, factory in factories.items()})
        return rows

    def with_copies(self, rows):
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [rows[0]] * (len(rows) // 5)
        )
        self.random.shuffle(rows)
        return rows


def generate_edge_case_tables(seed):
    """Return a mapping from each table name to its generated rows, as dicts."""
    generator = _Generator(seed)
    any_of = generator.any_of
    pick_account_id = any_of(range(1, 13))
    pick_element_id = any_of([*range(1, 130), None])
    pick_item_id = any_of(range(1, 310))
    pick_serial_id = any_of([None, *range(1, 200)])
    pick_batch_ts = any_of(
        [datetime.fromisoformat(text) for text in BATCH_TIMES.split()]
    )
    pick_created_ts = any_of(
        [datetime.fromisoformat(text) for text in CREATION_TIMES.split()]
    )

    elements = generator.rows(
        "ar_elements",
        120,
        account_id=pick_account_id,
        taxable_element_id=pick_element_id,
    )
    account_by_element = {
        row["element_id"]: row["account_id"] for row in elements[:110]
    }
    journal_lines = generator.rows(
        "journal_lines",
        2500,
        trans_id=any_of(range(900)),
        ar_entity_id=pick_element_id,
        batch_ts=pick_batch_ts,
    )
    for line in journal_lines:
        line["account_id"] = (
            account_by_element.get(line["ar_entity_id"]) or pick_account_id()
        )

    pick_expiry_date = any_of(
        [date(2099, 1, 1)] * 4 + [date(2024, 12, 5), date(2024, 12, 4), None]
    )
    rules = generator.rows(
        "gl_rules",
        200,
        logical_acnt=any_of(["UNBILLED", "UNBILLED", "AR", "TAX-LIAB", "SPARE"]),
        gl_physical_acnt=any_of(
            ["40000", "12125", "12125", "23000", "UNASSIGNED", "", None]
        ),
        effective_to=pick_expiry_date,
    )
    for rule in rules:
        rule.update(
            dict.fromkeys(
                generator.random.sample(RULE_ATTRIBUTES, generator.pick([7, 8, 6])), "*"
            )
        )
        for priority in rule["priorities"] or []:
            priority.update(
                {
                    name: generator.pick([1, 2, 3, 0, None, 11])
                    for name in RULE_ATTRIBUTES
                }
            )
            priority["effective_to"] = pick_expiry_date()

    issue_keys = [
        (code, number)
        for code in ("P1", "P2", "P3", None)
        for number in (1, 2, 3, None)
    ]
    issues = generator.rows("product_issues", len(issue_keys))
    for issue, (code, number) in zip(issues, issue_keys):
        issue.update(product_code=code, issue_num=number)
    issues[0]["versions"] = [
        {"version": 2, "billing_cycle": cycle} for cycle in (12, 13)
    ]

    pick_order_code = any_of(
        [f"ORD{n // 2}~{'NR'[n % 2]}-O" for n in range(400)] + ["abc", "X~N-O ", None]
    )
    revenue_items = generator.rows(
        "revenue_items",
        300,
        code=lambda: generator.pick(
            [
                str(pick_item_id()),
                f"{pick_item_id()}.1",
                f"0{pick_item_id()}",
                ".",
                None,
            ]
        ),
        product_type=any_of(["V", "R", "Y", None]),
    )
    for item in revenue_items:
        for link in item["group_links"] or []:
            link["ext_id"] = pick_order_code()
        for allocation in item["allocations"] or []:
            allocation["bundle_id"] = generator.pick([*range(1, 60), None])

    invoice_lines = generator.rows(
        "invoice_lines",
        500,
        file_seq_num=any_of(range(1, 24)),
        version_num=any_of(VALUES_BY_COLUMN["version_num"]),
        invoice_id=any_of(VALUES_BY_COLUMN["invoice_id"]),
        account_id=pick_account_id,
        entity_id=pick_element_id,
    )
    for line in invoice_lines:
        offset = generator.pick([1] * 30 + [0, -1, -1, 7, None])
        line["related_entity_id"] = (
            None if offset is None else (line["entity_id"] or 0) + offset
        )

    return {
        "journal_lines": generator.with_copies(journal_lines),
        "gl_rules": rules,
        "ar_elements": elements,
        "billing_accounts": generator.rows("billing_accounts", 10),
        "invoice_files": generator.with_copies(
            generator.rows(
                "invoice_files",
                60,
                file_seq_num=any_of(range(1, 20)),
                version_num=any_of(VALUES_BY_COLUMN["version_num"]),
                created_ts=lambda: generator.pick(
                    [datetime(2024, 11, 30, 23), pick_batch_ts()]
                ),
            )
        ),
        "invoice_lines": invoice_lines,
        "product_issues": issues,
        "contract_versions": generator.with_copies(
            generator.rows(
                "contract_versions",
                700,
                source=any_of(VALUES_BY_COLUMN["source"]),
                status=any_of(["P", "P", "P", "E", None]),
                item_id=any_of(
                    [
                        *VALUES_BY_COLUMN["item_id"] * 9,
                        None,
                        *(f"J{n}" for n in range(250)),
                    ]
                ),
                serial_id=any_of([None, *range(1, 600)]),
                created_ts=pick_created_ts,
            )
        ),
        "obligations": generator.rows(
            "obligations",
            1500,
            order_code=pick_order_code,
            account_id=any_of([*range(1, 200), None]),
            serial_id=pick_serial_id,
            status=any_of(["C", "C", "C", "N", None]),
            created_ts=pick_created_ts,
        ),
        "revenue_items": revenue_items,
        "forecast_lines": generator.rows(
            "forecast_lines",
            900,
            rev_item_id=pick_item_id,
            forecast_no=any_of([1, 2, 3]),
            actual_date=any_of([None, date(2024, 10, 31)]),
            status=any_of(["P", "JE", "JE", "H", None]),
        ),
        "accounting_entries": generator.rows(
            "accounting_entries",
            2500,
            rev_item_id=any_of([*range(1, 310), None]),
            forecast_line_id=any_of([None, *range(1, 950)]),
        ),
    }


def write_edge_case_tables(output_dir, seed):
    for name, rows in generate_edge_case_tables(seed).items():
        write_table(output_dir, name, rows)
