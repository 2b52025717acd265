"""Tests for writing and reading WARC archives."""

import base64
import hashlib
import io

import pytest
import zstandard

from ledgerloom.llm.queries import warc_round_trip
from ledgerloom.llm.seekable import SeekableReader, SeekableWriter
from ledgerloom.llm.warc import read_archive, write_archive
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, frame

# Synthetic pages, including payloads and URLs that mimic WARC syntax.
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ),
    (
        40,
        "http://example.org/a b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (41, None, "a shared page"),
    (42, "http://example.org/é", "a shared page"),
    (42, "http://example.org/é", "a shared page"),
    (None, "", "a shared page"),
    (43, "http://example.org/short", "one"),
]


def pages(spark, rows):
    return with_conflicting_columns(
        frame(spark, "page_id long, url string, html string", rows)
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    options = {"min_revisit_bytes": 5, "frame_bytes": 1500, "bundle_bytes": 1500}
    write_archive(pages(spark, PAGES), str(archive_dir), **options)
    return archive_dir


def test_round_trip_preserves_all_payloads(spark, archive):
    records = {
        row.record_id: row for row in read_archive(spark, str(archive)).collect()
    }
    restored = [
        (row.page_id, records[row.refers_to_record or row.record_id].payload)
        for row in records.values()
    ]
    assert_same_rows(
        restored, [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    )
    revisits = [row for row in records.values() if row.record_type == "revisit"]
    references = [
        (row.page_id, records[row.refers_to_record].page_id) for row in revisits
    ]
    assert_same_rows(references, [(41, 42), (42, 42), (None, 42)])
    urls = {row.page_id: row.url for row in records.values()}
    assert (urls[40], urls[41]) == (
        "http://example.org/a%20b%0D%0AWARC-Type:%20x",
        "about:blank",
    )


def test_bundles_are_valid_zstandard_streams_of_warc_records(archive):
    bundles = list(archive.glob("bundles/*.warc.zst"))
    record_count = 0
    for bundle in bundles:
        stream = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        remaining = stream.read()
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            length = int(header.partition(b"\r\nContent-Length: ")[2].split()[0])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            remaining = remaining[length + 4 :]
            record_count = record_count + 1
    assert len(bundles) > 1
    assert record_count == len(PAGES)


def test_reads_record_by_id_and_ignores_orphaned_bundles(spark, tmp_path):
    index_df = write_archive(pages(spark, PAGES[:8]), str(tmp_path), frame_bytes=1000)
    (tmp_path / "bundles" / "from-a-lost-task.warc.zst").write_bytes(b"unfinished")
    record_ids_df = index_df.filter("page_id = 5").select("record_id")
    assert [
        row.payload
        for row in read_archive(spark, str(tmp_path), record_ids_df).collect()
    ] == [b"one"]
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, PAGES), str(tmp_path))


def test_corrupt_frame_raises_and_other_frames_remain_readable():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, frame_bytes=10)
    positions = [
        writer.add(record)
        for record in (b"first", b"next", b"a longer record", b"last")
    ]
    writer.finish()
    assert positions == [(0, 0), (0, 5), (1, 0), (2, 0)]
    stream.getbuffer()[12] ^= 1
    reader = SeekableReader(stream)
    assert (reader.frame_count, reader.frame(2), reader.frame(1)) == (
        3,
        b"last",
        b"a longer record",
    )
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(stream.getvalue()[:-1]))


def test_round_trip_handles_empty_input(spark, tmp_path):
    write_archive(pages(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 0


def test_warc_round_trip_query_matches_reference(spark, sample_dir, tmp_path):
    rows = [tuple(row.values()) for row in read_sample_rows(sample_dir, "pages")]
    rows += [(1000 + i, "u", html) for i, html in enumerate([None, "", rows[0][2]] * 2)]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    response_page_ids = {html or "": page_id for page_id, _, html in rows}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        response_page_id = response_page_ids[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None)
            if response_page_id == page_id
            else ("revisit", response_page_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert_same_rows(warc_round_trip(spark, str(tmp_path)).collect(), expected)
