"""Web archives: WARC 1.1 records in seekable Zstandard bundles, indexed by record id.

    <folder>/bundles/<name>.warc.zst
    <folder>/index/    Parquet: record_id, page_id, url, bundle, frame, offset, length

Each task attempt writes uniquely named bundles, and Spark commits the index rows of only one
attempt. The index therefore defines which bundles belong to the archive, making retries after
executor loss safe. Executors access the folder through PyArrow file systems.
"""

import base64
import hashlib
import math
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.documents import text_or_empty
from ledgerloom.llm.runtime import Batches, map_batches, workspace
from ledgerloom.llm.seekable import SeekableReader, SeekableWriter
from ledgerloom.operators.joins import join_aggregated_lookup
from ledgerloom.sources.files import join_path, list_names, resolve_hadoop_path
from ledgerloom.sources.scratch import Materializer

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 1 << 30
READ_BYTES_PER_TASK = 256 << 20
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

INDEX_SCHEMA = "record_id string, page_id long, url string, bundle string, frame int, offset long, length long"
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, captured_at string, "
    "payload_digest string, refers_to_record string, payload binary"
)
# WARC profile for a revisit record whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime = UNKNOWN_TIME,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Write a WARC record for each row of `page_id`, `url` and `html`, and return the index.

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are
    deduplicated: the row with the largest `page_id` becomes a response, and its duplicates become
    revisits that refer to it and have no payload. Smaller payloads are always written as responses.
    The folder must be new or empty.

    Null HTML becomes an empty payload. A record larger than `frame_bytes` gets its own frame. Null
    ids sort lowest, and ties are broken by the greatest URL. Duplicate rows each get a record. A
    null or empty URL is written as `about:blank`, and characters that are invalid in a URI are
    percent-encoded. Empty input produces an archive with no bundles.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty; choose a new archive folder")
    bundles_uri = _bundles_uri(spark, folder)
    index_schema = _arrow_schema(INDEX_SCHEMA)
    archive_id = uuid.uuid4()
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_bundles(batches: Batches) -> Batches:
        fs, bundles_dir = FileSystem.from_uri(bundles_uri)
        captures = _iter_rows(batches)
        for first_capture in captures:
            name, entries = f"{uuid.uuid4().hex}.warc.zst", []
            fs.create_dir(bundles_dir)
            with fs.open_output_stream(
                f"{bundles_dir}/{name}", compression=None
            ) as stream:
                writer = SeekableWriter(stream, frame_bytes)
                for capture in chain([first_capture], captures):
                    record_id, record = _format_record(capture, archive_id, warc_date)
                    location = name, *writer.add(record), len(record)
                    entries.append(
                        (record_id, capture["page_id"], capture["url"], *location)
                    )
                    if stream.tell() >= bundle_bytes:
                        break
                writer.finish()
            yield pa.record_batch(list(map(list, zip(*entries))), schema=index_schema)

    with workspace(spark, "archive") as materialize:
        captures = _plan_records(pages, min_revisit_bytes, materialize)
        map_batches(captures, write_bundles, INDEX_SCHEMA).write.parquet(
            join_path(folder, "index")
        )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of record locations: `bundle`, `frame`, `offset` in the frame and `length`."""
    return spark.read.schema(INDEX_SCHEMA).parquet(join_path(folder, "index"))


def read_archive(
    spark: SparkSession, folder: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Read the archive's records with `RECORD_SCHEMA`. Revisit records have a null payload.

    If given, `keys_df` filters the records by `record_id`, `page_id` or `url`, and only matching
    frames are read. The read fails if a payload does not match its digest.
    """
    index = read_index(spark, folder)
    if keys_df is not None:
        index = index.join(keys_df, keys_df.columns, "semi")
    bundles_uri = _bundles_uri(spark, folder)
    record_schema = _arrow_schema(RECORD_SCHEMA)

    def read_records(batches: Batches) -> Batches:
        fs, bundles_dir = FileSystem.from_uri(bundles_uri)
        for name, bundle_entries in groupby(_iter_rows(batches), itemgetter("bundle")):
            with fs.open_input_file(f"{bundles_dir}/{name}") as file:
                reader = SeekableReader(file)
                for frame_index, entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    spans = map(itemgetter("offset", "length"), entries)
                    records = [
                        _parse_record(frame[start : start + size])
                        for start, size in spans
                    ]
                    yield pa.RecordBatch.from_pylist(records, record_schema)

    # Index rows are tiny, so derive the partition count from the size of the referenced records.
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / READ_BYTES_PER_TASK),
    )
    locations = index.select("bundle", "frame", "offset", "length")
    partitioned = locations.repartitionByRange(num_partitions, "bundle", "frame")
    return map_batches(
        partitioned.sortWithinPartitions(*locations.columns),
        read_records,
        RECORD_SCHEMA,
    )


def _plan_records(
    pages: DataFrame, min_revisit_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return one row per record: `payload` for responses; `original`, `sha1`, `size` for revisits.

    Payloads are deduplicated by SHA-256, since SHA-1 collisions can be forged. Each task shuffles
    only one copy of a payload, and revisits are computed without shuffling any payloads.
    """
    payload = text_or_empty("html").cast("binary").alias("payload")
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", payload
    )
    is_large = F.length("payload") >= min_revisit_bytes
    large_pages = rows.where(is_large).withColumn("content", F.sha2("payload", 256))
    latest = F.max(F.struct("page_id", "url", "payload")).alias("latest")
    responses = large_pages.groupBy("content").agg(latest).select("content", "latest.*")

    page = F.struct(
        "page_id", "url", F.monotonically_increasing_id().alias("row")
    ).alias("page")
    digests = F.sha1("payload").alias("sha1"), F.length("payload").alias("size")
    visits = materialize(large_pages.select("content", page, *digests))
    originals = (
        visits.groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("visits"))
        .where(F.col("visits") > 1)
    )
    revisits = (
        join_aggregated_lookup(visits, originals, ["content"])
        .where(F.col("page.row") != F.col("original.row"))
        .select("content", "page.page_id", "page.url", "sha1", "size", "original")
    )
    records = responses.unionByName(revisits, allowMissingColumns=True)
    if min_revisit_bytes > 0:
        records = records.unionByName(rows.where(~is_large), allowMissingColumns=True)
    return records


def _format_record(
    capture: dict, archive_id: uuid.UUID, warc_date: str
) -> tuple[str, bytes]:
    """Serialize a capture and return its record id and bytes.

    A deduplicated response's id is derived from its payload hash, so revisits can compute it too.
    """
    payload = capture["payload"] or b""
    original = capture["original"]
    sha256 = capture["content"]
    response_id = (uuid.uuid5(archive_id, sha256) if sha256 else uuid.uuid4()).urn
    record_id = uuid.uuid4().urn if original else response_id
    sha1 = (
        bytes.fromhex(capture["sha1"]) if original else hashlib.sha1(payload).digest()
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": capture["size"] if original else len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": f"<{response_id}>",
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Truncated": "length",
        }
    return record_id, _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    record_id = fields["WARC-Record-ID"].strip("<>")
    digest = fields["WARC-Payload-Digest"]
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if (
            f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
            != digest
        ):
            raise ValueError(f"the payload of {record_id} does not match its digest")
    return {
        "record_id": record_id,
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "captured_at": fields["WARC-Date"],
        "payload_digest": digest.removeprefix("sha1:"),
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "payload": payload,
    }


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _bundles_uri(spark: SparkSession, folder: str) -> str:
    """Return the bundles folder's URI as resolved by Spark, with a PyArrow-compatible scheme."""
    fs, path = resolve_hadoop_path(spark, join_path(folder, "bundles"))
    scheme, _, rest = fs.makeQualified(path).toUri().toASCIIString().partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"
