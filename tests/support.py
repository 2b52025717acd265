"""Helpers for building inputs and comparing results."""

import itertools
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources import scratch, store
from ledgerloom.sources.files import create_text
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.sqltext import load_sql

_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(rows, arrow_schema)


def frame(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(data_dir, name, rows):
    """Write the rows as a single Parquet file."""
    pq.write_table(
        make_arrow_table(SCHEMAS[name], rows), Path(data_dir, f"{name}.parquet")
    )


def append_table_file(data_dir, name, rows):
    """Atomically add a file to a table directory, so running streams never see a partial file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(make_arrow_table(SCHEMAS[name], rows), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"part-{part_number}.parquet")


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(name, data_dir):
    """Run one of the library's SQL queries in DuckDB and return its rows."""
    return connect_duckdb(data_dir).execute(load_sql(name)).fetchall()


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to 11 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(normalize(value) for value in row) for row in rows)


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus, like {extra[:2]}; {len(missing)} missing, like {missing[:2]}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's schema and rows match the SQL result. Return the row count."""
    expected = connect_duckdb(data_dir).execute(sql)
    sql_types = [(name, str(dtype).lower()) for name, dtype, *_ in expected.description]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in sql_types
    ]
    rows = df.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration within a `with` block."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stop_before_commit(number):
    """Fail the n-th commit after its files are written, and assert that the block raises."""
    commit_counter = itertools.count(1)

    def create_or_fail(*args):
        if next(commit_counter) >= number:
            raise InterruptedError("stopped by the test")
        create_text(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, "create_text", create_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def count_scanned_rows(df):
    """Count the rows output by file scans after data skipping. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def record_writes(monkeypatch, describe):
    """Return a list that captures `describe(df)` for every write to a store or scratch table."""
    writes = []
    original_store_write = store.Draft._write
    original_scratch_write = scratch._write

    def write_to_store(transaction, table, df, *args):
        writes.append(describe(df))
        return original_store_write(transaction, table, df, *args)

    def write_to_scratch(df, *args):
        writes.append(describe(df))
        return original_scratch_write(df, *args)

    monkeypatch.setattr(store.Draft, "_write", write_to_store)
    monkeypatch.setattr(scratch, "_write", write_to_scratch)
    return writes


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
