"""Fingerprints for detecting input changes when a job resumes."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnLike, fill_null
from ledgerloom.sources.files import is_folder, get_file_stats
from ledgerloom.sources.tables import catalog_name, read_table, table_path


def content_fingerprint(*columns: ColumnLike) -> Column:
    """Aggregate rows into a checksum string sensitive to values and duplicates, but not order."""
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return fill_null(F.sum(row_hash.cast("decimal(20,0)")).cast("string"), "empty")


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Fingerprint a table by file paths, sizes and modification times, without reading its data.

    A catalog table may not be backed by files, so its rows are hashed instead.
    """
    path = table_path(data_dir, name)
    if catalog_name(data_dir, name):
        df = read_table(spark, data_dir, name).select(
            F.to_json(F.struct("*")).alias("row")
        )
    elif is_folder(spark, path):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        df = reader.load(path).select("path", "length", "modificationTime")
    else:
        ((size, mtime),) = get_file_stats(
            spark, data_dir, [path.rpartition("/")[2]]
        ).values()
        return f"{path} {size} {mtime}"
    return df.agg(content_fingerprint(*df.columns)).first()[0]
