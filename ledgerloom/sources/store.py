"""Output table storage with atomic commits.

Plain Parquet directories cannot be updated atomically. Each write therefore goes to a new
directory, and a small, numbered JSON commit record lists the current files and the job's progress:

    <root>/<table>/write=<id>/[<column>=<value>/]part-*.parquet
    <root>/_commits/0000000007.json

A job that stops before writing its commit record makes no visible changes. Files are never modified
or deleted, so readers keep a consistent snapshot while a job runs. Each root supports only one
writer at a time.
"""

import bisect
import copy
import json
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.joins import join_aggregated_lookup, prefilter_by_values
from ledgerloom.sources import delimited
from ledgerloom.sources.files import (
    create_text,
    exists,
    join_path,
    read_text,
    get_file_stats,
)
from ledgerloom.sources.scratch import scratch_folder

# Tables with at most this many files are rewritten in full, without file pruning.
COMPACTION_FILE_THRESHOLD = 8
# Compact a partition once more than this many writes have left small files in it.
COMPACTION_WRITE_THRESHOLD = 8
SMALL_FILE_BYTES = 32 << 20
TARGET_FILE_BYTES = 128 << 20


class Snapshot:
    """A view of the tables under a root directory as of one commit."""

    def __init__(self, spark: SparkSession, root: str, record: dict):
        self.spark = spark
        self.root = root
        self._record = record

    @property
    def progress(self) -> dict:
        """The job's progress metadata. Values must be JSON-serializable."""
        return self._record["progress"]

    def __contains__(self, table: str) -> bool:
        return table in self._record["tables"]

    def files(self, table: str) -> list[str]:
        """Return the paths of the table's current files, for consumers outside Spark."""
        metadata = self._record["tables"][table]
        return [join_path(self.root, table, file) for file in metadata["files"]]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table's current rows, optionally limited to the given partition values."""
        files = self._record["tables"][table]["files"]
        if partitions is not None:
            files = [
                file for file in files if _parse_partition_value(file) in partitions
            ]
        return self._scan(table, files)

    def new_folder(self, table: str) -> str:
        """Return a unique write directory for the table. Readers ignore it until committed."""
        return join_path(self.root, table, f"write=w{uuid.uuid4().hex}")

    def _scan(self, table: str, files: Collection[str]) -> DataFrame:
        metadata = self._record["tables"][table]
        schema = StructType.fromJson(metadata["schema"])
        base_path = join_path(self.root, table)
        reader = self.spark.read.format(metadata["format"]).schema(schema)
        if metadata["format"] == "csv":
            reader = reader.options(**delimited.READ_OPTIONS)
        paths = [join_path(base_path, file) for file in files]
        return reader.option("basePath", base_path).load(paths).select(schema.names)


class Draft(Snapshot):
    """Changes staged for a commit. Reads within the transaction see its uncommitted writes."""

    def publish(self, table: str, staged_df: DataFrame) -> None:
        """Replace the table with the Parquet files that `staged_df` reads from a `new_folder`."""
        self._set(table, staged_df, "parquet", _get_input_files(staged_df))

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._write(table, df, [], partition_by, file_format)

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append `df` to the table and return the written rows."""
        return self._write(table, df, self._current(table), partition_by)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, partitions: Collection[str]
    ) -> None:
        """Overwrite the given partitions with `df`, which may leave some of them empty."""
        retained_files = [
            file
            for file in self._current(table)
            if _parse_partition_value(file) not in partitions
        ]
        self._write(table, df, retained_files, partition_by)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert `df` into the table, rewriting only the files that may contain its keys.

        `merge_fn` receives the union of the new rows and the rows in those files, and returns the
        rows to store for each key. Keys that it omits are deleted. Rows are sorted by key, so an
        update to adjacent keys reads and rewrites few files.
        """
        affected_files, retained_files = self._split(table, df.select(*keys))
        if affected_files:
            df = df.unionByName(self._scan(table, affected_files).select(df.columns))
        self._write(table, merge_fn(df).orderBy(*keys), retained_files)
        self.merge_small_files(table, keys)

    def replace_keys(self, table: str, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete all rows whose key is in `keys_df`, and insert `df`.

        Rows are sorted by key; the rows of a skewed key can span several files.
        """
        affected_files, retained_files = self._split(table, keys_df)
        if affected_files:
            existing_df = self._scan(table, affected_files)
            unmatched_df = join_aggregated_lookup(
                existing_df,
                keys_df.distinct(),
                keys_df.columns,
                "anti",
                match_nulls=True,
            )
            df = df.unionByName(unmatched_df)
        self._write(table, df.orderBy(*keys_df.columns, df.columns[0]), retained_files)
        self.merge_small_files(table, keys_df.columns)

    def merge_small_files(
        self, table: str, sort_cols: Sequence[str], partition_by: str | None = None
    ) -> None:
        """Compact the small files that accumulate in a frequently written table.

        When many writes have left small files in a partition, all but those of the largest write
        are rewritten into a few sorted files. The file count then scales with the table's size.
        """
        files = self._current(table)
        small_files = {
            file: size for file, size in files.items() if size < SMALL_FILE_BYTES
        }
        write_sizes = defaultdict(Counter)
        for file, size in small_files.items():
            write_sizes[_parse_partition_value(file)][file.rpartition("/")[0]] += size
        fragmented = (
            sizes
            for sizes in write_sizes.values()
            if len(sizes) > COMPACTION_WRITE_THRESHOLD
        )
        folders = {
            folder for sizes in fragmented for folder, _ in sizes.most_common()[1:]
        }
        if to_compact := [
            file for file in small_files if file.rpartition("/")[0] in folders
        ]:
            num_partitions = math.ceil(
                sum(map(small_files.get, to_compact)) / TARGET_FILE_BYTES
            )
            df = self._scan(table, to_compact).repartitionByRange(
                num_partitions, *sort_cols
            )
            retained_files = files.keys() - to_compact
            self._write(
                table, df.sortWithinPartitions(*sort_cols), retained_files, partition_by
            )

    def withdraw(self, table: str) -> None:
        """Drop the table from the store if it exists, without deleting its files."""
        self._record["tables"].pop(table, None)

    def _current(self, table: str) -> dict[str, int]:
        """Return the table's current files, mapped to their sizes in bytes."""
        return self._record["tables"][table]["files"] if table in self else {}

    def _split(self, table: str, keys_df: DataFrame) -> tuple[list[str], list[str]]:
        """Split the table's files into those that may contain one of the keys and the rest."""
        files = list(self._current(table))
        if len(files) <= COMPACTION_FILE_THRESHOLD:
            return files, []
        existing_df = self._scan(table, files).select(
            *keys_df.columns, F.col("_metadata.file_name")
        )
        for column in keys_df.columns:
            existing_df = prefilter_by_values(existing_df, keys_df, column)
        matched_df = join_aggregated_lookup(
            existing_df, keys_df.distinct(), keys_df.columns, "semi", match_nulls=True
        )
        file_names = {
            row.file_name for row in matched_df.select("file_name").distinct().collect()
        }
        affected_files = [
            file for file in files if file.rpartition("/")[2] in file_names
        ]
        return affected_files, sorted(set(files) - set(affected_files))

    def _write(
        self,
        table: str,
        df: DataFrame,
        retained_files: Collection[str],
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        folder = self.new_folder(table)
        options = delimited.WRITE_OPTIONS if file_format == "csv" else {}
        df.write.save(folder, format=file_format, partitionBy=partition_by, **options)
        added_files = _get_input_files(
            self.spark.read.load(folder, format=file_format, schema=df.schema)
        )
        self._set(table, df, file_format, [*retained_files, *added_files])
        return self._scan(table, added_files)

    def _set(
        self, table: str, df: DataFrame, file_format: str, files: list[str]
    ) -> None:
        known_sizes = self._current(table)
        new_stats = get_file_stats(
            self.spark, join_path(self.root, table), set(files) - known_sizes.keys()
        )
        sizes = {
            file: new_stats[file][0] if file in new_stats else known_sizes[file]
            for file in sorted(files)
        }
        metadata = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "files": sizes,
        }
        self._record["tables"][table] = metadata


class Store(Snapshot):
    """The latest committed state under `root`, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = str(root or scratch_folder(spark, "store"))
        super().__init__(spark, root, {"number": 0, "progress": {}, "tables": {}})
        # Commit numbers have no gaps, so exponential search finds the latest without a listing.
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        if latest_commit := bisect.bisect_left(
            range(1, upper_bound), True, key=self._lacks
        ):
            self._record = json.loads(
                read_text(spark, self._record_path(latest_commit))
            )

    @contextmanager
    def commit(self) -> Iterator[Draft]:
        """Yield a transaction, and atomically commit its table and `progress` changes on success.

        Raises `FileExistsError` if another writer has committed since this store was opened.
        """
        record = copy.deepcopy(self._record)
        yield Draft(self.spark, self.root, record)
        record["number"] += 1
        create_text(self.spark, self._record_path(record["number"]), json.dumps(record))
        self._record = record

    def _record_path(self, number: int) -> str:
        return join_path(self.root, "_commits", f"{number:010d}.json")

    def _lacks(self, number: int) -> bool:
        return not exists(self.spark, self._record_path(number))


def _get_input_files(df: DataFrame) -> list[str]:
    """Return the DataFrame's input files, relative to their table directory."""
    return sorted(path[path.rindex("/write=") + 1 :] for path in df.inputFiles())


def _parse_partition_value(file: str) -> str:
    return file.split("/")[1].partition("=")[2]
