"""Test the tables that stateful jobs persist across interruptions, reruns and incremental loads."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from ledgerloom.plans.contracts.autorenewals import (
    cumulative_exclusion_merge,
    flag_autorenewals,
)
from ledgerloom.plans.contracts.history import contract_upsert, merge_contract_extract
from ledgerloom.plans.contracts.obligations import obligation_validation
from ledgerloom.plans.invoices.loads import invoice_reload_merge
from ledgerloom.plans.journal.load import load_journal_extracts
from ledgerloom.plans.ledger.extracts import gl_posting_export
from ledgerloom.plans.ledger.history import gl_monthly_backfill
from ledgerloom.plans.revenue.inquiries import look_up_order, order_inquiry_table
from ledgerloom.plans.revenue.releases import revenue_recognition_run
from ledgerloom.sources.delimited import CORRUPT_RECORD_COLUMN, write_delimited
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.store import Draft, Store
from ledgerloom.sources.tables import read_table
from ledgerloom.sqltext import load_sql
from tests.rows import (
    make_catch_all_rule,
    make_contract_version,
    make_invoice_line,
    journal_line,
    make_obligation,
)
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    frame,
    record_writes,
    count_scanned_rows,
    settings,
    stop_before_commit,
    write_table,
)


def test_contract_upsert_resumes_after_interruption(spark, awkward_dir, tmp_path):
    with stop_before_commit(2):
        contract_upsert(spark, awkward_dir, output_dir=tmp_path)
    assert len(Store(spark, tmp_path).progress) == 1

    resumed_df = contract_upsert(spark, awkward_dir, output_dir=tmp_path)
    assert_matches_sql(resumed_df, load_sql("contract_upsert"), awkward_dir)
    rerun_df = contract_upsert(spark, awkward_dir, output_dir=tmp_path)
    assert rerun_df.inputFiles() == resumed_df.inputFiles()


def test_contract_merge_handles_out_of_order_and_overlapping_extracts(
    spark, awkward_dir
):
    versions_df = read_table(spark, awkward_dir, "contract_versions")
    store = Store(spark)
    for predicate in ("contract_id > 400", "contract_id < 500", "contract_id < 100"):
        with store.commit() as txn:
            merge_contract_extract(txn, versions_df.filter(predicate))
    assert_matches_sql(
        store.read("contracts"), load_sql("contract_upsert"), awkward_dir
    )


def test_invoice_reload_replaces_file_unless_version_is_older(spark, tmp_path):
    lines = [
        make_invoice_line(1, 7, 1),
        make_invoice_line(2, 7, 1),
        make_invoice_line(3, 7, 2),
    ]
    lines += [
        make_invoice_line(4, 8, 1),
        make_invoice_line(5, 9, 1),
        make_invoice_line(6, 9, 2),
    ]
    write_table(tmp_path, "invoice_lines", lines)
    initial_ts = datetime(2023, 1, 1)
    reload_ts = datetime(2024, 11, 1)

    def merge_and_get_line_ids(loads):
        write_table(tmp_path, "invoice_files", loads)
        invoice_reload_merge(spark, tmp_path, output_dir=tmp_path / "out")
        stored_df = Store(spark, tmp_path / "out").read("lines")
        assert stored_df.columns == read_table(spark, tmp_path, "invoice_lines").columns
        return sorted(row.line_id for row in stored_df.collect())

    loads = [
        (7, 1, "LC", initial_ts),
        (8, 1, "LC", initial_ts),
        (9, 2, "LC", initial_ts),
    ]
    assert merge_and_get_line_ids(loads) == [1, 2, 4, 6]
    loads += [
        (7, 2, "LC", reload_ts),
        (7, 3, "LF", reload_ts),
        (8, 2, "LC", reload_ts),
        (9, 1, "LC", reload_ts),
    ]
    assert merge_and_get_line_ids(loads) == [3, 6]


def test_backfill_resumes_and_restates_only_requested_months(spark, tmp_path):
    lines = [
        journal_line(month, batch_ts=datetime(2024, month, 5)) for month in (1, 2, 3)
    ]
    write_table(tmp_path, "journal_lines", lines)
    write_table(tmp_path, "gl_rules", [make_catch_all_rule("old")])

    def run_backfill(**options):
        stored_df = gl_monthly_backfill(
            spark, tmp_path, output_dir=tmp_path / "out", **options
        )
        return sorted(
            (row.journal_id, row.gl_physical_acnt) for row in stored_df.collect()
        )

    with stop_before_commit(2):
        run_backfill(months_per_commit=2)
    committed_files = set(Store(spark, tmp_path / "out").files("assignments"))
    assert run_backfill() == [(1, "old"), (2, "old"), (3, "old")]
    assert committed_files < set(Store(spark, tmp_path / "out").files("assignments"))

    write_table(tmp_path, "journal_lines", lines[:2])
    write_table(tmp_path, "gl_rules", [make_catch_all_rule("new")])
    assert run_backfill(first_month="2024-02", last_month="2024-03") == [
        (1, "old"),
        (2, "new"),
    ]
    assert run_backfill() == [(1, "new"), (2, "new")]


def test_backfill_reprocesses_only_month_with_corrected_amount(spark, tmp_path):
    def run_backfill(amount):
        january_line = journal_line(1, batch_ts=datetime(2024, 1, 5))
        write_table(
            tmp_path,
            "journal_lines",
            [january_line, journal_line(2, activity_amt=amount)],
        )
        return gl_monthly_backfill(spark, tmp_path, output_dir=tmp_path / "out")

    write_table(tmp_path, "gl_rules", [make_catch_all_rule("12000")])
    initial_files = set(run_backfill(10).inputFiles())
    assert set(run_backfill(10).inputFiles()) == initial_files
    corrected_df = run_backfill(20)
    assert sorted(row.signed_amount for row in corrected_df.collect()) == [10, 20]
    assert len(initial_files & set(corrected_df.inputFiles())) == 1


def test_rerun_overwrites_monthly_export(spark, tmp_path):
    write_table(tmp_path, "gl_rules", [make_catch_all_rule("12000")])
    for days in ([1, 2], [2, 2, 3]):
        lines = [
            journal_line(n, batch_ts=datetime(2024, 10, day))
            for n, day in enumerate(days)
        ]
        write_table(tmp_path, "journal_lines", lines)
        gl_posting_export(spark, tmp_path, output_dir=tmp_path / "out")

    store = Store(spark, tmp_path / "out" / "2024-10")
    partition_dirs = [Path(file).parent.name for file in store.files("postings")]
    assert partition_dirs == ["je_date=2024-10-02", "je_date=2024-10-03"]
    totals = [
        (row["je_date"], row["line_count"], row["debit_amount"], row["credit_amount"])
        for file in store.files("control_totals")
        for row in csv.DictReader(Path(file).read_text().splitlines())
    ]
    assert sorted(totals) == [
        ("2024-10-02", "1", "20.00", "0.00"),
        ("2024-10-03", "1", "10.00", "0.00"),
    ]


def test_flagging_preserves_other_columns_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    flag_cols = flag_autorenewals(spark, awkward_dir, output_dir=tmp_path).columns[1:]
    stored_df = Store(spark, tmp_path).read("obligations")
    source_df = read_table(spark, awkward_dir, "obligations")
    assert stored_df.filter("source_reason LIKE '%; Autorenewal'").count() > 0
    assert_same_rows(
        stored_df.drop(*flag_cols).collect(), source_df.drop(*flag_cols).collect()
    )

    flag_autorenewals(spark, awkward_dir, output_dir=tmp_path)
    assert_same_rows(
        Store(spark, tmp_path).read("obligations").collect(), stored_df.collect()
    )


def test_flags_accumulate_across_years_and_new_obligations_are_inserted(
    spark, tmp_path
):
    def make_line(obligation_id, year):
        return make_obligation(
            obligation_id,
            order_code=f"G{obligation_id}",
            serial_id=5,
            revenue_start=f"{year}0101",
        )

    write_table(
        tmp_path,
        "contract_versions",
        [make_contract_version(1, serial_id=5, autorenew="A")],
    )
    write_table(tmp_path, "obligations", [make_line(1, 2021), make_line(2, 2022)])
    flag_autorenewals(spark, tmp_path, output_dir=tmp_path / "out")
    write_table(
        tmp_path,
        "obligations",
        [make_line(1, 2021), make_line(3, 2022), make_line(4, 2023)],
    )
    flags_df = flag_autorenewals(
        spark, tmp_path, year=2022, output_dir=tmp_path / "out"
    )
    expected_flagged = [
        (obligation_id, "Y", "Y", "Autorenewal") for obligation_id in (1, 2, 3)
    ]
    assert_same_rows(flags_df.collect(), [*expected_flagged, (4, None, None, None)])


def test_reviews_resume_from_previous_review_state(spark, tmp_path):
    fields_2022 = {
        "serial_id": 5,
        "created_ts": datetime(2022, 6, 1),
        "revenue_start": "20220101",
    }
    lines = [
        make_obligation(1, serial_id=5),
        make_obligation(2, amount=-120, **fields_2022),
    ]
    write_table(tmp_path, "obligations", lines)
    write_table(
        tmp_path,
        "contract_versions",
        [make_contract_version(1, serial_id=5, autorenew="A")],
    )

    def run_reviews():
        output_dir = tmp_path / "out"
        return cumulative_exclusion_merge(
            spark, tmp_path, years=[2021, 2022], output_dir=output_dir
        )

    with stop_before_commit(2):
        run_reviews()
    resumed_df = run_reviews()
    expected = [(1, 2021, "Y", "Y", "Autorenewal"), (2, 2022, "Y", "Y", "Autorenewal")]
    assert_same_rows(resumed_df.collect(), expected)
    assert run_reviews().inputFiles() == resumed_df.inputFiles()


def test_additional_reviews_do_not_rescan_inputs(spark, awkward_dir, monkeypatch):
    scanned_tables = record_writes(
        monkeypatch, lambda df: {Path(f).stem for f in df.inputFiles()}
    )
    result_df = cumulative_exclusion_merge(spark, awkward_dir)
    assert sum("contract_versions" in tables for tables in scanned_tables) == 1
    # Two writes scan obligations: the first review's open lines and the persisted copy.
    assert sum("obligations" in tables for tables in scanned_tables) == 2
    assert_matches_sql(result_df, load_sql("cumulative_exclusion_merge"), awkward_dir)


def test_incremental_reviews_match_single_run_with_duplicate_and_null_ids(
    spark, tmp_path
):
    line_2022 = make_obligation(
        2, order_code="G2", item_id="I2", revenue_start="20220101"
    )
    lines = [
        make_obligation(1, serial_id=5),
        line_2022,
        line_2022,
        make_obligation(None, order_code=None),
    ]
    item_match = make_contract_version(
        2, item_id="I2", autorenew_ind="Y", created_ts=datetime(2022, 6, 1)
    )
    serial_match = make_contract_version(
        1, serial_id=5, udac=None, batch_prog_id="BCUPDT"
    )
    write_table(tmp_path, "obligations", lines)
    write_table(tmp_path, "contract_versions", [serial_match, item_match, item_match])

    def run_reviews(years, output_dir=None):
        return cumulative_exclusion_merge(
            spark, tmp_path, years=years, output_dir=output_dir
        ).collect()

    run_reviews([2021], tmp_path / "out")
    single_run_rows = run_reviews([2021, 2022, 2021])
    assert_same_rows(single_run_rows, run_reviews([2021, 2022], tmp_path / "out"))
    assert {row[:2] for row in single_run_rows} == {(1, 2021), (2, 2022), (None, None)}


def test_recognition_run_posts_exactly_once_after_interruption(
    spark, awkward_dir, tmp_path
):
    with stop_before_commit(2):
        revenue_recognition_run(spark, awkward_dir, output_dir=tmp_path)
    postings_df = revenue_recognition_run(spark, awkward_dir, output_dir=tmp_path)
    assert_matches_sql(postings_df, load_sql("revenue_recognition_run"), awkward_dir)


def test_order_lookup_reads_single_file(spark, awkward_dir, tmp_path):
    order_inquiry_table(spark, awkward_dir, buckets=2, output_dir=tmp_path)
    rows = order_inquiry_table(spark, awkward_dir, output_dir=tmp_path).collect()
    store = Store(spark, tmp_path)
    order_df = look_up_order(store, "ORD0~N-O")
    assert_same_rows(
        order_df.collect(), [row for row in rows if row.order_code == "ORD0~N-O"]
    )
    assert (len(order_df.inputFiles()), len(store.files("order_items"))) == (1, 16)
    assert look_up_order(store, "unknown").isEmpty() and not order_df.isEmpty()


def test_every_obligation_is_valid_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    obligation_validation(spark, awkward_dir, output_dir=tmp_path)
    store = Store(spark, tmp_path)
    source_df = read_table(spark, awkward_dir, "obligations")
    valid_rows = store.read("sound").collect()
    assert valid_rows and all(
        date.min <= row.revenue_start <= row.revenue_end for row in valid_rows
    )
    valid_ids = {row.obligation_id for row in valid_rows}
    assert len(valid_ids) == len(valid_rows)
    assert_same_rows(
        store.read("quarantine").drop("failed_checks").collect(),
        [row for row in source_df.collect() if row.obligation_id not in valid_ids],
    )


def test_extracts_load_once_and_invalid_rows_are_quarantined(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def run_load(filename=None, lines=(), malformed_text=""):
        if filename:
            with open(landing_dir / filename, "w", newline="") as file:
                columns = make_arrow_table(SCHEMAS["journal_lines"], []).column_names
                writer = csv.DictWriter(file, columns, lineterminator="\n")
                writer.writeheader()
                writer.writerows(lines)
                file.write(malformed_text)
        summary_df = load_journal_extracts(
            spark, landing_dir, output_dir=tmp_path / "out"
        )
        return dict(summary_df.groupBy("outcome").sum("line_count").collect())

    valid = journal_line(1)
    null_amount = journal_line(2, activity_amt=None)
    # Two deliberately malformed records: one truncated, one with a non-numeric ID.
    malformed_text = "3,3,1\nseven" + "," * 22 + "\n"
    first_counts = run_load(
        "a.csv",
        [valid, valid, valid, null_amount, journal_line(4, cr_dr_ind="dr")],
        malformed_text,
    )
    assert first_counts == {
        "loaded": 1,
        "repeat": 2,
        "no_amount": 1,
        "bad_indicator": 1,
        "unparsable": 2,
    }
    assert run_load() == first_counts
    second_counts = run_load("b.csv", [valid, null_amount, journal_line(3)])
    assert second_counts == first_counts | {"loaded": 2, "repeat": 4}

    store = Store(spark, tmp_path / "out")
    assert sorted(
        row.journal_id for row in store.read("lines", ["2024-10"]).collect()
    ) == [1, 3]
    corrupt_records = {
        row[CORRUPT_RECORD_COLUMN] for row in store.read("quarantine").collect()
    } - {None}
    assert {text.strip() for text in corrupt_records} == set(malformed_text.split())
    with pytest.raises(ValueError, match="b.csv"):
        run_load("b.csv", [valid, null_amount, journal_line(3, activity_amt="20.00")])


def test_lines_and_quarantine_writes_each_scan_records_once(
    spark, tmp_path, monkeypatch
):
    lines = [
        *map(journal_line, range(100)),
        journal_line(1),
        journal_line(100, activity_amt=None),
    ]
    write_delimited(frame(spark, SCHEMAS["journal_lines"], lines), tmp_path / "inbox")
    scanned_row_counts = {}
    original_append = Draft.append

    def spy_append(txn, table, df, *partition_by):
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            scanned_row_counts[table] = count_scanned_rows(df)
        return original_append(txn, table, df, *partition_by)

    monkeypatch.setattr(Draft, "append", spy_append)
    load_journal_extracts(spark, tmp_path / "inbox")
    assert scanned_row_counts == {"lines": 101, "quarantine": 101}


def test_load_summary_counts_duplicate_invalid_lines_and_all_months(spark, tmp_path):
    months = [datetime(2015 + n // 12, 1 + n % 12, 5) for n in range(40)]
    lines = [
        journal_line(n, batch_ts=day, activity_sub_type="")
        for n, day in enumerate(months)
    ]
    invalid = [
        journal_line(50, cr_dr_ind=None),
        journal_line(None),
        journal_line(51, batch_ts=None),
    ]
    write_delimited(
        frame(spark, SCHEMAS["journal_lines"], lines + invalid * 3), tmp_path / "inbox"
    )
    assert_same_rows(
        load_journal_extracts(spark, tmp_path / "inbox").collect(),
        [
            *((f"{day:%Y-%m}", "loaded", 1, 10, 0) for day in months),
            ("2024-10", "bad_indicator", 1, 10, 1),
            ("2024-10", "repeat", 2, 20, 2),
            ("2024-10", "unparsable", 3, 30, 3),
            (None, "unparsable", 3, 30, 3),
        ],
    )
