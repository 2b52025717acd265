"""CSV I/O that preserves nulls, empty strings, whitespace, newlines and microsecond precision.

Files are comma-separated with a header row, and quotes are escaped by doubling. A null is an empty
field; an empty string is a pair of quotes. NUL is the only character that does not round-trip.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CORRUPT_RECORD_COLUMN = "unparsed_text"

_DIALECT = {"header": "true", "escape": '"'}
WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Spark reads empty fields and fields equal to `nullValue` as null. The default (an empty string)
# would also turn quoted empty strings into nulls, so use a sentinel that no extract contains.
READ_OPTIONS = {**_DIALECT, "multiLine": "true", "nullValue": "\x00null\x00"}


def write_delimited(
    df: DataFrame, output_dir: str, rows_per_file: int = 1_000_000
) -> None:
    """Write CSV to a new directory, capping rows per file because each is read by a single task."""
    df.write.options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        str(output_dir)
    )


def read_delimited(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read CSV files with an explicit schema.

    Malformed records are captured in `CORRUPT_RECORD_COLUMN`. A header that does not match the
    schema is an error, because values could be loaded into the wrong columns.
    """
    reader = spark.read.schema(f"{schema}, {CORRUPT_RECORD_COLUMN} string").options(
        **READ_OPTIONS
    )
    return reader.csv(
        list(paths),
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
