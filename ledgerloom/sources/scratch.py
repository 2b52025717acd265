"""Scratch storage in the cluster's shared checkpoint directory."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import join_path, resolve_hadoop_path

Materializer = Callable[[DataFrame], DataFrame]


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A path that nothing has used yet, under `spark.checkpoint.dir`.

    A session without a checkpoint folder uses its warehouse, which executors share as well.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or join_path(spark.conf.get("spark.sql.warehouse.dir"), "scratch-space")
    )
    return join_path(root, "ledgerloom", f"{label}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to a scratch table and return a DataFrame that reads it.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    return _write(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary tables, deleted on exit."""
    folder = scratch_folder(spark, label)
    try:
        yield lambda rows: _write(rows, join_path(folder, uuid.uuid4().hex))
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def _write(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
