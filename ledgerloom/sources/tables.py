"""Read, ingest and validate the input tables.

`data_dir` is usually a directory with one Parquet file or directory per table, `<name>.parquet`.
It can also be `catalog:<database>`, for tables and views of any format in the session's catalog.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.sources.files import join_path
from ledgerloom.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in an input directory."""
    return join_path(data_dir, f"{name}.parquet")


def catalog_name(data_dir: str, name: str) -> str | None:
    """Return the qualified table name if `data_dir` is a database, or None for a directory."""
    if str(data_dir).startswith(CATALOG_PREFIX):
        return f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"
    return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if qualified_name := catalog_name(data_dir, name):
        return conform_to_schema(spark.table(qualified_name), name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the table's declared columns in schema order and cast them to their declared types."""
    schema = StructType.fromDDL(SCHEMAS[name])
    actual_cols = {column.lower() for column in df.columns}
    missing_cols = [column for column in schema.names if column not in actual_cols]
    if missing_cols:
        raise SchemaMismatch(f"{name} lacks {', '.join(missing_cols)}")
    return df.select(
        [df[field.name].cast(field.dataType).alias(field.name) for field in schema]
    )


def ingest_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a copy of a remote table, such as a JDBC read, to an input directory.

    An existing table is not overwritten.
    """
    conform_to_schema(df, name).write.parquet(table_path(data_dir, name))


def check_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise `SchemaMismatch` unless the tables can be read with their declared schemas.

    A Parquet read with an explicit schema returns nulls for a missing column, so the month-end
    close calls this first. Extra columns are allowed.
    """
    errors = []
    for name in names:
        if catalog_name(data_dir, name):
            dtypes = dict(read_table(spark, data_dir, name).dtypes)
        else:
            dtypes = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected = field.dataType.simpleString()
            actual = dtypes.get(field.name, "missing")
            if actual != expected:
                errors.append(
                    f"{name}.{field.name} should be {expected} but is {actual}"
                )
    if errors:
        raise SchemaMismatch("; ".join(errors))
