"""Tests for table I/O, reports, delimited files, scratch storage and the transactional store."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans.invoices.loads import invoice_file_status
from ledgerloom.sources.delimited import (
    CORRUPT_RECORD_COLUMN,
    read_delimited,
    write_delimited,
)
from ledgerloom.sources.reports import write_report
from ledgerloom.sources.scratch import materialize, scratch_folder, working_tables
from ledgerloom.sources.store import (
    COMPACTION_FILE_THRESHOLD,
    COMPACTION_WRITE_THRESHOLD,
    Store,
)
from ledgerloom.sources.tables import (
    SchemaMismatch,
    check_tables,
    ingest_table,
    read_table,
)
from ledgerloom.sqltext import load_sql
from ledgerloom.streaming.invoices import stream_invoice_loads
from tests.support import assert_matches_sql, assert_same_rows, frame, settings

PAIRS_SCHEMA = "key string, number bigint"


def add_up(rows):
    return (
        rows.groupBy("key").agg(F.sum("number").alias("number")).filter("number <> 0")
    )


def test_delimited_round_trip_preserves_values(spark, tmp_path):
    # Edge cases for null handling, whitespace, quoting and escaping.
    texts = [None, "", " ", " a ", "NULL", "\\N", '"', '""', "a,b"]
    texts += ["a\nb", "a\r\nb", "a\r", "é\\", "#"]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    amount = Decimal("-9999999999999999.01")
    rows = [(text, timestamp, amount, text) for text in texts] + [(None,) * 4]
    schema = "first string, at timestamp_ntz, amount decimal(18,2), last string"
    write_delimited(frame(spark, schema, rows), tmp_path / "text")
    result_df = read_delimited(spark, [str(tmp_path / "text")], schema)
    assert result_df.columns[-1] == CORRUPT_RECORD_COLUMN
    assert_same_rows(result_df.collect(), [(*row, None) for row in rows])


def test_read_delimited_accepts_crlf_and_rejects_swapped_columns(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(b"a,b\r\nx,y\r\n")
    (tmp_path / "swapped.csv").write_bytes(b"b,a\nx,y\n")

    def read_csv(filename):
        return read_delimited(
            spark, [str(tmp_path / filename)], "a string, b string"
        ).collect()

    assert read_csv("good.csv") == [("x", "y", None)]
    with pytest.raises(Exception, match="swapped.csv"):
        read_csv("swapped.csv")


def test_ingest_table_enforces_declared_schema(spark, tmp_path):
    schema = "x int, created_ts string, file_status string, version_num bigint, file_seq_num int"
    source_df = frame(spark, schema, [(0, "2024-11-02 03:04:05", "LC", 2, 7)])
    ingest_table(source_df, tmp_path, "invoice_files")
    check_tables(spark, tmp_path, ["invoice_files"])
    ingested_df = read_table(spark, tmp_path, "invoice_files")
    assert_same_rows(
        ingested_df.collect(), [(7, 2, "LC", datetime(2024, 11, 2, 3, 4, 5))]
    )
    with pytest.raises(SchemaMismatch, match="lacks file_status"):
        ingest_table(source_df.drop("file_status"), tmp_path / "other", "invoice_files")


def test_check_tables_reports_all_schema_mismatches(spark, tmp_path):
    invalid_df = frame(
        spark, "file_seq_num bigint, version_num string, file_status string", []
    )
    invalid_df.write.parquet(str(tmp_path / "invoice_files.parquet"))
    with pytest.raises(
        SchemaMismatch, match="version_num should be int.*created_ts.*is missing"
    ):
        check_tables(spark, tmp_path, ["invoice_files"])


def test_jobs_read_catalog_tables_and_views(spark, awkward_dir):
    spark.sql("CREATE DATABASE finance")
    read_table(spark, awkward_dir, "invoice_lines").write.saveAsTable(
        "finance.invoice_lines", format="orc", partitionBy="version_num"
    )
    read_table(spark, awkward_dir, "invoice_files").write.saveAsTable(
        "finance.load_log"
    )
    spark.sql("""CREATE VIEW finance.invoice_files AS
        SELECT created_ts, bigint(version_num) AS VERSION_NUM, file_status, file_seq_num, 1 AS extra
        FROM finance.load_log""")
    check_tables(spark, "catalog:finance", ["invoice_lines", "invoice_files"])
    for job in (invoice_file_status, stream_invoice_loads):
        assert_matches_sql(
            job(spark, "catalog:finance"), load_sql(job.__name__), awkward_dir
        )


def test_write_report_does_not_overwrite_existing_report(spark, tmp_path):
    report_df = write_report(frame(spark, PAIRS_SCHEMA, [("a", 1)]), tmp_path)
    with pytest.raises(FileExistsError):
        write_report(frame(spark, PAIRS_SCHEMA, [("b", 2)]), tmp_path)
    assert_same_rows(report_df.collect(), [("a", 1)])


def test_scratch_folder_is_unique_and_on_shared_storage():
    def make_stub_session(conf):
        context = SimpleNamespace(getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_stub_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "step").startswith("hdfs:///shared/ledgerloom/step-")
    assert scratch_folder(session, "step") != scratch_folder(session, "step")
    fallback_session = make_stub_session(
        {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    )
    assert scratch_folder(fallback_session, "step").startswith("hdfs:///warehouse/")


def test_working_tables_clean_up_only_their_own_files(spark):
    materialized_df = materialize(spark.range(3), "step")
    with working_tables(spark, "step") as write_temp:
        files = [
            Path(urlparse(uri).path) for uri in write_temp(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert materialized_df.count() == 3


def test_failed_transaction_rolls_back(spark, tmp_path):
    store = Store(spark, tmp_path / "with space")
    with store.commit() as txn:
        txn.append("numbers", frame(spark, PAIRS_SCHEMA, [("a", 1)]))
    with pytest.raises(InterruptedError), store.commit() as txn:
        txn.replace("numbers", frame(spark, PAIRS_SCHEMA, [("b", 2)]))
        txn.append("more", frame(spark, PAIRS_SCHEMA, [("c", 3)]))
        txn.progress["step"] = 2
        raise InterruptedError
    for snapshot in (store, Store(spark, store.root)):
        assert_same_rows(snapshot.read("numbers").collect(), [("a", 1)])
        assert "more" not in snapshot and snapshot.progress == {}


def test_store_reads_from_snapshot_and_rejects_stale_writer(spark, tmp_path):
    with Store(spark, tmp_path).commit() as txn:
        txn.replace("numbers", frame(spark, PAIRS_SCHEMA, [("a", 1)]))
    stale_store = Store(spark, tmp_path)
    with Store(spark, tmp_path).commit() as txn:
        txn.replace("numbers", frame(spark, PAIRS_SCHEMA, [("a", 2)]))
    assert_same_rows(stale_store.read("numbers").collect(), [("a", 1)])
    with pytest.raises(FileExistsError), stale_store.commit() as txn:
        txn.replace("numbers", frame(spark, PAIRS_SCHEMA, [("a", 3)]))
    assert_same_rows(Store(spark, tmp_path).read("numbers").collect(), [("a", 2)])


def test_store_reads_and_replaces_individual_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit() as txn:
        txn.append(
            "numbers",
            frame(spark, PAIRS_SCHEMA, [("01", 1), ("02", 2), ("03", 3)]),
            "key",
        )
        txn.replace_partitions(
            "numbers", frame(spark, PAIRS_SCHEMA, [("01", 9)]), "key", ["01", "02"]
        )
    assert_same_rows(store.read("numbers").collect(), [("01", 9), ("03", 3)])
    assert_same_rows(store.read("numbers", ["02", "03"]).collect(), [("03", 3)])


def test_upsert_and_replace_keys_rewrite_only_affected_files(spark, tmp_path):
    file_count = COMPACTION_FILE_THRESHOLD + 6
    key_col = F.nullif(F.col("id").cast("string"), F.lit("0")).alias("key")
    store = Store(spark, tmp_path)
    with store.commit() as txn:
        ids_df = spark.range(file_count, numPartitions=file_count)
        txn.append("numbers", ids_df.select(key_col, F.col("id").alias("number")))
    original_files = set(store.files("numbers"))
    with store.commit() as txn:
        updates_df = frame(spark, PAIRS_SCHEMA, [(None, 7), ("1", -1), ("new", 4)])
        txn.upsert("numbers", updates_df, ["key"], add_up)
        keys_df = frame(spark, "key string", [("2",), ("3",)])
        txn.replace_keys(
            "numbers", keys_df, frame(spark, PAIRS_SCHEMA, [("2", 20), ("2", 21)])
        )

    assert len(original_files & set(store.files("numbers"))) == file_count - 4
    unchanged_rows = [(str(number), number) for number in range(4, file_count)]
    changed_rows = [(None, 7), ("new", 4), ("2", 20), ("2", 21)]
    assert_same_rows(store.read("numbers").collect(), unchanged_rows + changed_rows)
    assert all(Path(file).exists() for file in original_files)


def test_upsert_of_narrow_key_range_rewrites_few_files(spark, tmp_path):
    def upsert_range(start, end):
        key_col = F.format_string("%05d", "id").alias("key")
        with store.commit() as txn:
            updates_df = spark.range(start, end).select(
                key_col, F.col("id").alias("number")
            )
            txn.upsert("numbers", updates_df, ["key"], add_up)
        return set(store.files("numbers"))

    store = Store(spark, tmp_path)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": "32"}):
        original_files = upsert_range(1, 20_001)
    assert len(original_files) == 32
    assert len(original_files & upsert_range(7000, 7200)) >= 30
    assert store.read("numbers").filter("number = 2 * int(key)").count() == 200


def test_small_files_are_compacted_after_many_writes(spark, tmp_path):
    rows = [("01", number) for number in range(COMPACTION_WRITE_THRESHOLD + 2)]
    for row in rows:
        with Store(spark, tmp_path).commit() as txn:
            txn.append("numbers", frame(spark, PAIRS_SCHEMA, [row]), "key")
            txn.merge_small_files("numbers", ["key", "number"], "key")
    store = Store(spark, tmp_path)
    assert len(store.files("numbers")) == 3
    assert_same_rows(store.read("numbers", ["01"]).collect(), rows)
