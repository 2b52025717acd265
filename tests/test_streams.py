"""Streams across restarts, late rows and redelivery."""

from datetime import datetime
from decimal import Decimal

import pytest

from ledgerloom.codes import POSITION_ACCOUNTS
from ledgerloom.sources import store
from ledgerloom.sources.files import create_text
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sources.store import Draft, Store
from ledgerloom.sources.tables import read_table
from ledgerloom.sqltext import load_sql
from ledgerloom.streaming.contracts import stream_autorenewal_watch
from ledgerloom.streaming.invoices import stream_invoice_loads
from ledgerloom.streaming.journal import (
    ingest_lines,
    stream_charge_tax_pairs,
    stream_gl_totals,
    stream_journal_ingest,
    with_batch_month,
)
from ledgerloom.streaming.positions import stream_order_positions
from ledgerloom.streaming.runner import append_new_rows, start
from tests.rows import make_catch_all_rule, make_invoice_line, journal_line
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_table_file,
    frame,
    count_scanned_rows,
    settings,
    stop_before_commit,
    write_table,
)


def test_a_stop_before_a_commit_loses_no_line(spark, awkward_dir, tmp_path):
    with stop_before_commit(3):
        stream_journal_ingest(spark, awkward_dir, output_dir=tmp_path)
    assert Store(spark, tmp_path).progress["batch"] == 0

    totals = stream_journal_ingest(spark, awkward_dir, output_dir=tmp_path)
    assert_matches_sql(totals, load_sql("stream_journal_ingest"), awkward_dir)
    assert_same_rows(
        Store(spark, tmp_path).read("lines").drop("batch_month", "batch_day").collect(),
        set(read_table(spark, awkward_dir, "journal_lines").collect()),
    )


@pytest.mark.parametrize("job", [stream_order_positions, stream_autorenewal_watch])
def test_a_stop_just_after_a_commit_doubles_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    def create_then_stop(spark, path, text):
        create_text(spark, path, text)
        if '"batch": 1' in text:
            raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(store, "create_text", create_then_stop)
        job(spark, awkward_dir, output_dir=tmp_path)
    result = job(spark, awkward_dir, output_dir=tmp_path)
    assert_matches_sql(result, load_sql(job.__name__), awkward_dir)


def test_late_lines_count_and_unassigned_ones_go_to_suspense_once(spark, tmp_path):
    write_table(tmp_path, "gl_rules", [make_catch_all_rule("12000")])
    cash = journal_line(2, logical_acnt="CASH")
    very_late = datetime(2019, 1, 1)
    for lines in (
        [journal_line(1), cash, cash],
        [cash, journal_line(3, batch_ts=very_late)],
    ):
        append_table_file(tmp_path, "journal_lines", lines)
        totals = stream_gl_totals(spark, tmp_path, output_dir=tmp_path / "out")
    assert_same_rows(
        totals.collect(),
        [
            ("2024-10", "12000", 1, 10),
            ("2024-10", "UNASSIGNED", 1, 10),
            ("2019-01", "12000", 1, 10),
        ],
    )
    suspense = Store(spark, tmp_path / "out").read("suspense")
    assert [row.journal_id for row in suspense.collect()] == [2]


def test_either_side_of_a_pair_waits_through_restarts(spark, tmp_path):
    write_table(tmp_path, "ar_elements", [(1, 1, None, "C77"), (2, 1, 1, "T77")])

    def charge(number):
        return journal_line(
            number, logical_acnt="UNBILLED", activity_type="CHGR", ar_entity_id=1
        )

    def tax(number):
        return journal_line(number, logical_acnt="TAX-LIAB", ar_entity_id=2)

    def pairs_after(lines):
        append_table_file(tmp_path, "journal_lines", lines)
        pairs = stream_charge_tax_pairs(spark, tmp_path, output_dir=tmp_path / "out")
        return sorted(row[:2] for row in pairs.collect())

    assert pairs_after([tax(20)]) == []
    assert pairs_after([charge(10), tax(20)]) == [(10, 20)]
    assert pairs_after([charge(10), tax(21)]) == [(10, 20), (10, 21)]


def test_a_position_leaves_at_zero_and_comes_back(spark, tmp_path):
    link = {"group_type": "O", "ext_id": "G1~N-O", "status": "A"}
    link |= {"link_deleted": "N", "group_deleted": "N"}
    item = {"rev_item_id": 1, "row_deleted": "N"}
    write_table(tmp_path, "revenue_items", [item | {"group_links": [link]}])
    posting = item | {"book_no": 5, "acct_str": POSITION_ACCOUNTS[0]}
    posting |= {
        "transactional_amt": Decimal(40),
        "je_deleted": "N",
        "period_deleted": "N",
    }

    def positions_after(number, side):
        entry = posting | {"entry_id": number, "entry_type": side}
        append_table_file(tmp_path, "accounting_entries", [entry])
        return stream_order_positions(
            spark, tmp_path, output_dir=tmp_path / "out"
        ).collect()

    assert positions_after(1, "C") == [("G1", "Liability", -40)]
    assert positions_after(2, "D") == []
    assert positions_after(3, "D") == [("G1", "Asset", 40)]


def test_a_newer_invoice_version_retracts_the_older(spark, tmp_path):
    def totals_after(lines):
        if lines:
            append_table_file(tmp_path, "invoice_lines", lines)
        return stream_invoice_loads(
            spark, tmp_path, output_dir=tmp_path / "out"
        ).collect()

    (tmp_path / "invoice_lines.parquet").mkdir()
    assert totals_after([]) == []
    assert totals_after([make_invoice_line(1, 7, 1, "NAT1")]) == [
        (7, "NAT", 1, 1, 1, 10)
    ]
    assert totals_after([make_invoice_line(2, 7, 2, "INV1")]) == [
        (7, "INV", 2, 1, 1, 10)
    ]
    stragglers = [
        make_invoice_line(3, 7, 1, "NAT1"),
        make_invoice_line(4, 7, 2, "INV1"),
    ]
    assert totals_after(stragglers) == [(7, "INV", 2, 2, 1, 20)]


def test_a_replaced_input_file_is_refused(spark, tmp_path):
    write_table(tmp_path, "invoice_lines", [make_invoice_line(1, 7, 1)])
    for _ in range(2):
        assert (
            stream_invoice_loads(spark, tmp_path, output_dir=tmp_path / "out").count()
            == 1
        )
    write_table(tmp_path, "invoice_lines", [make_invoice_line(1, 8, 1)])
    with pytest.raises(ValueError, match="no longer the file"):
        stream_invoice_loads(spark, tmp_path, output_dir=tmp_path / "out")


def test_a_batch_does_not_read_the_earlier_days_of_its_month(spark):
    def append(day, numbers):
        lines = [
            journal_line(number, batch_ts=datetime(2024, 10, day)) for number in numbers
        ]
        batch = with_batch_month(frame(spark, SCHEMAS["journal_lines"], lines))
        places = batch.select("batch_month", "batch_day", "journal_id")
        with tables.commit() as draft:
            return append_new_rows(draft, "lines", batch, ["journal_id"], places)

    tables = Store(spark)
    for day in (1, 2, 3):
        append(day, range(100 * day, 100 * day + 50))
    added, searched = append(3, [349, 350])
    assert [row.journal_id for row in added.collect()] == [350]
    assert count_scanned_rows(searched) == 50


def ingest(tables, lines):
    """Apply the lines as one micro-batch."""
    with tables.commit() as draft:
        ingest_lines(
            draft,
            with_batch_month(frame(tables.spark, SCHEMAS["journal_lines"], lines)),
        )


@pytest.fixture
def shuffled(monkeypatch):
    """For each append of the test, how many rows go into each shuffle of whole journal lines."""
    appends, append = [], Draft.append

    def counts(node):
        if node.nodeName().endswith("QueryStage"):
            yield from counts(node.plan())
        if node.nodeName() == "Exchange" and "channel_code" in node.output().toString():
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for number in range(node.children().size()):
            yield from counts(node.children().apply(number))

    def recording(draft, table, rows, partition_by):
        rows.collect()
        appends.append(
            list(counts(rows._jdf.queryExecution().executedPlan().executedPlan()))
        )
        return append(draft, table, rows, partition_by)

    monkeypatch.setattr(Draft, "append", recording)
    return appends


def test_arriving_lines_are_shuffled_once_and_stored_in_order(spark, shuffled):
    tables = Store(spark)
    lines = [journal_line(n, batch_ts=datetime(2024, 10, 1 + n % 5)) for n in range(60)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ingest(tables, lines[:40] * 2)
        ingest(tables, lines[30:] * 2)
    assert [len(shuffles) for shuffles in shuffled] == [1, 1]
    assert sorted(row.journal_id for row in tables.read("lines").collect()) == list(
        range(60)
    )
    for file in tables.files("lines"):
        stored = spark.read.parquet(file).select("batch_day", "journal_id").collect()
        assert stored == sorted(stored)


def test_a_flood_of_copies_is_dropped_before_it_meets_in_one_task(spark, shuffled):
    tables = Store(spark)
    for number in (2, 3):
        ingest(tables, [journal_line(1)] * 5000 + [journal_line(number)])
        assert max(shuffled[-1]) < 1000
    assert sorted(row.journal_id for row in tables.read("lines").collect()) == [1, 2, 3]


def test_only_equal_lines_are_copies_but_a_stored_id_is_not_stored_again(spark):
    tables = Store(spark)
    next_day = datetime(2024, 10, 8)
    unequal = [
        journal_line(1),
        journal_line(1, reason_code=""),
        journal_line(1, reason_code=" "),
    ]
    no_id = journal_line(None)
    no_time = journal_line(3, batch_ts=None, logical_acnt=None)
    first = [*unequal, journal_line(2), no_id, no_time]
    altered = [journal_line(1, activity_amt=None), journal_line(2, batch_ts=next_day)]
    for lines in ([], first * 2, [], [*altered, no_id, journal_line(4)]):
        ingest(tables, lines)
    assert_same_rows(
        tables.read("lines").drop("batch_month", "batch_day").collect(),
        frame(
            spark, SCHEMAS["journal_lines"], [*first, no_id, journal_line(4)]
        ).collect(),
    )


def test_a_store_that_lost_its_stream_checkpoint_is_refused(spark, tmp_path):
    append_table_file(tmp_path, "invoice_lines", [make_invoice_line(1, 7, 1)])
    with Store(spark, tmp_path / "out").commit() as draft:
        draft.progress["batch"] = 4
    with pytest.raises(FileNotFoundError, match="_stream"):
        stream_invoice_loads(spark, tmp_path, output_dir=tmp_path / "out")


def test_a_continuous_stream_still_knows_its_lines_after_their_files_are_merged(
    spark, tmp_path
):
    def run(*deliveries):
        lines = spark.readStream.schema(SCHEMAS["journal_lines"]).parquet(str(inbox))
        query = start(
            with_batch_month(lines), tables, ingest_lines, processingTime="1 second"
        )
        try:
            for numbers in deliveries:
                append_table_file(
                    tmp_path,
                    "journal_lines",
                    [journal_line(number) for number in numbers],
                )
                # The first wait may end on a listing that began before the delivery.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()

    inbox = tmp_path / "journal_lines.parquet"
    tables = Store(spark, tmp_path / "out")
    inbox.mkdir()
    run([1, 2], [2, 3])
    with tables.commit() as draft:
        draft.replace(
            "lines", draft.read("lines").hint("rebalance", "batch_month"), "batch_month"
        )
    assert len(tables.files("lines")) == 1
    run([1, 4])
    assert sorted(row.journal_id for row in tables.read("lines").collect()) == [
        1,
        2,
        3,
        4,
    ]
