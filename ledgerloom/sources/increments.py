"""Resumable incremental loading of a table into a store, batched by calendar period."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_number
from ledgerloom.sources.fingerprints import content_fingerprint
from ledgerloom.sources.store import Draft, Store


def apply_in_increments(
    df: DataFrame,
    id_column: str,
    months_per_increment: int,
    store: Store,
    apply_batch: Callable[[Draft, DataFrame], None],
) -> None:
    """Call `apply_batch` for each `created_ts` period, oldest first, and commit after each batch.

    Each commit records a fingerprint of the batch's IDs and timestamps. Later runs skip batches
    whose fingerprint is unchanged and reprocess the rest in full, so `apply_batch` must ignore rows
    it has already processed. The ID range filter enables data skipping to the extent that IDs
    increase with time.
    """
    if months_per_increment < 1:
        raise ValueError("months_per_increment must be at least 1")
    batch_key = F.floor(month_number("created_ts") / months_per_increment)
    fingerprint_agg = content_fingerprint(id_column, "created_ts")
    batches = (
        df.groupBy(batch_key)
        .agg(fingerprint_agg, F.min(id_column), F.max(id_column))
        .collect()
    )
    # Process one empty batch for an empty input so that readable tables are still created.
    for batch_no, fingerprint, min_id, max_id in sorted(batches) or [
        (0, "empty", 0, 0)
    ]:
        year, month_index = divmod(batch_no * months_per_increment, 12)
        progress_key = (
            f"{months_per_increment} months from {year:04d}-{month_index + 1:02d}"
        )
        if store.progress.get(progress_key) != fingerprint:
            in_batch = (batch_key == batch_no) & F.col(id_column).between(
                min_id, max_id
            )
            with store.commit() as txn:
                apply_batch(txn, df.filter(in_batch))
                txn.progress[progress_key] = fingerprint
