"""Cluster runtime helpers: shipping code to executors, bounding batch sizes, and scratch tables."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib.util import find_spec
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import create_file
from ledgerloom.sources.scratch import Materializer, scratch_folder, working_tables

Batches = Iterator[pa.RecordBatch]

# Small enough that the arrays derived from a batch of text roughly fit in the CPU cache.
BATCH_BYTES = 1 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package via the shared scratch folder if the executors cannot import it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc not in _contexts_with_library and not _is_importable_on_executors(
        spark, package_dir.name
    ):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        path = f"{scratch_folder(spark, 'library')}.zip"
        create_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
    _contexts_with_library.add(sc)


def _is_importable_on_executors(spark: SparkSession, package: str) -> bool:
    # Nested so that it is pickled by value and runs without this package installed.
    def check_importable(batches: Batches) -> Batches:
        for _ in batches:
            yield pa.record_batch({"found": [find_spec(package) is not None]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_importable, "found boolean")
        .collect()[0]
        .found
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this package available on the executors."""

    def run_with_cleanup(batches: Batches) -> Batches:
        release_memory()
        yield from func(batches)
        release_memory()

    ship_library(df.sparkSession)
    return df.mapInArrow(run_with_cleanup, schema)


def release_memory() -> None:
    """Release unused Arrow memory, so reused Python workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def byte_ranges(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of at most `max_bytes` each, not counting their last string."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Batches:
    """Split the input into non-empty batches of up to roughly `max_bytes` of `text`."""
    for batch in batches:
        for row_slice in byte_ranges(batch["text"], max_bytes):
            yield batch[row_slice]


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Open `working_tables` with eager shuffle file cleanup, for multi-step jobs.

    A step's shuffle files are never read after its table is materialized, but by default Spark
    retains them until the next garbage collection.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with working_tables(spark, label) as materialize:
            yield materialize
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
