"""Bin packing of tokenised documents into fixed-capacity sequences, without unnecessary splits."""

import bisect
import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import select_valid_utf8_text
from ledgerloom.llm.runtime import (
    Batches,
    map_batches,
    ship_library,
    rebatch_by_text_size,
    workspace,
)
from ledgerloom.llm.tokens import ENCODER_BATCH_BYTES, ChunkEncoder
from ledgerloom.sources.scratch import materialize

PIECES_PER_SHARD = 50_000
# Stop the local search after this many consecutive sweeps that fail to empty a bin.
MAX_STALLED_SWEEPS = 25
# (outgoing, incoming) piece counts per swap: a move, one for one, two for one and one for two.
SWAP_SIZES = ((0, 1), (1, 1), (2, 1), (1, 2))

Bin = list[int]


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each row, append `end_id` and split into pieces of `capacity` plus any remainder.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `token_ids` (binary, little-endian uint32).

    A null or empty text produces one piece containing only `end_id`. Null ids pass through,
    duplicate rows each produce their own pieces, and empty input returns no rows.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        ChunkEncoder(tokenizer_path)
    )

    def encode_and_split(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, ENCODER_BATCH_BYTES):
            ids, counts = encoder.value.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4", copy=False)
            rows = np.repeat(np.arange(len(batch)), counts // capacity + 1)
            piece_indices = np.arange(len(rows)) - np.searchsorted(rows, rows)
            lengths = np.minimum(counts[rows] + 1 - piece_indices * capacity, capacity)
            offsets = (ids.itemsize * np.append(0, np.cumsum(lengths))).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "token_ids": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
                }
            )

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_batches(select_valid_utf8_text(documents), encode_and_split, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and a contiguous, zero-based `offset`.

    Full-capacity pieces get their own sequences. The rest are hash-partitioned into shards so that
    each shard follows the corpus's length distribution, then packed with `pack_lengths`. Sharding
    costs about one extra sequence per shard.

    Equal and duplicate rows are treated as separate pieces. Existing `sequence_id` and `offset`
    columns are replaced. A null length counts as 0, and a length above `capacity` raises an error.
    """
    ship_library(pieces.sparkSession)

    def pack_shard(shard: pa.Table) -> pa.Table:
        items_by_length = defaultdict(list)
        for item, length in sorted(
            zip(shard["item"].to_pylist(), shard["size"].to_pylist())
        ):
            items_by_length[length].append(item)
        rows = []
        for lengths in pack_lengths(shard["size"].to_pylist(), capacity):
            sequence_id = items_by_length[lengths[0]][-1]
            offset = 0
            for length in lengths:
                rows.append((items_by_length[length].pop(), sequence_id, offset))
                offset += length
        return pa.table(dict(zip(("item", "sequence_id", "offset"), zip(*rows))))

    with workspace(pieces.sparkSession, "packing") as checkpoint:
        items = checkpoint(
            pieces.drop("sequence_id", "offset").select(
                F.monotonically_increasing_id().alias("item"),
                F.coalesce("length", F.lit(0)).alias("size"),
                F.struct("*").alias("row"),
            )
        )
        partial_items = items.filter(F.col("size") != capacity).select("item", "size")
        num_shards = max(1, math.ceil(partial_items.count() / pieces_per_shard))
        assignments = (
            partial_items.withColumn("shard", F.pmod(F.xxhash64("item"), num_shards))
            .repartition(2 * num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(pack_shard, "item long, sequence_id long, offset long")
        )
        packed = items.join(assignments, "item", "left").select(
            "row.*",
            F.coalesce("sequence_id", "item").alias("sequence_id"),
            F.coalesce("offset", F.lit(0)).alias("offset"),
        )
        return materialize(packed, "packed")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `token_ids` per `sequence_id`, with the `doc_ids` and `offsets` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("token_ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def pack_lengths(lengths: list[int], capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing, then swap pieces between underfull bins to eliminate bins.

    A swap must increase the sum of squared loads, which concentrates free space in the least
    loaded bins. The local search stops when the bin count reaches its lower bound, no improving
    swap remains, or `MAX_STALLED_SWEEPS` consecutive sweeps fail to empty a bin.
    """
    bins, min_bins = best_fit_decreasing(lengths, capacity), math.ceil(
        sum(lengths) / capacity
    )
    stalled_sweeps = 0
    while (
        len(bins) > min_bins
        and stalled_sweeps < MAX_STALLED_SWEEPS
        and _run_swap_sweep(bins, capacity)
    ):
        stalled_sweeps = stalled_sweeps + 1 if all(bins) else 0
        bins = [bin_ for bin_ in bins if bin_]
    return bins


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Assign each piece, longest first, to the fullest bin that can hold it."""
    bins = []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        if not 0 <= length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a capacity of {capacity}"
            )
        best_index = bisect.bisect_left(free_spaces, length)
        if best_index < len(free_spaces):
            free_space = free_spaces.pop(best_index)
            target_bin = bins_by_free_space[free_space].pop()
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bisect.insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(target_bin)
    return bins


def _run_swap_sweep(bins: list[Bin], capacity: int) -> bool:
    """Apply the best swap for each underfull bin, fullest first. Return whether any bin changed."""
    underfull = sorted(
        (bin_ for bin_ in bins if sum(bin_) < capacity), key=sum, reverse=True
    )
    swap_index, changed = _Offers(), False
    for donor in underfull:
        swap_index.add(donor)
    for receiver in underfull:
        swap_index.withdraw(receiver)
        if best := max(
            _find_candidate_swaps(receiver, swap_index, capacity),
            key=itemgetter(0),
            default=None,
        ):
            _, donor, outgoing, incoming = best
            for source, target, subset in (
                (receiver, donor, outgoing),
                (donor, receiver, incoming),
            ):
                for length in subset:
                    source.remove(length)
                    target.append(length)
            swap_index.add(donor)
            changed = True
        if sum(receiver) < capacity:
            swap_index.add(receiver)
    return changed


def _find_candidate_swaps(
    receiver: Bin, swap_index: "_Offers", capacity: int
) -> Iterator[tuple]:
    """Yield each outgoing subset's tightest improving swap as (gain, donor, outgoing, incoming)."""
    load = sum(receiver)
    for num_out, num_in in SWAP_SIZES:
        for outgoing in _distinct_combinations(receiver, num_out):
            for donor, incoming in swap_index.between(
                num_in, sum(outgoing), sum(outgoing) + capacity - load
            ):
                delta = sum(incoming) - sum(outgoing)
                if (gain := delta * (load + delta - sum(donor))) > 0:
                    yield gain, donor, outgoing, incoming
                    break


def _distinct_combinations(pieces: Bin, count: int) -> Iterator[tuple[int, ...]]:
    """Yield the distinct combinations of `count` lengths (at most two) from a bin."""
    distinct = set(pieces)
    yield from combinations(distinct, count)
    if count == 2 and len(distinct) < len(pieces):
        yield from (
            (length, length) for length, copies in Counter(pieces).items() if copies > 1
        )


class _Offers:
    """Index of the single pieces and pairs available for swapping, keyed by total length."""

    def __init__(self):
        self._heaps = defaultdict(list)
        self._total_bits = {1: 0, 2: 0}
        self._editions = 0
        self._current = {}

    def add(self, donor: Bin) -> None:
        """Index the bin's current contents, invalidating its previous entries."""
        self._editions += 1
        self._current[id(donor)], load = self._editions, sum(donor)
        for count in self._total_bits:
            for subset in _distinct_combinations(donor, count):
                entry = load, self._editions, subset, donor
                heapq.heappush(self._heaps[count, sum(subset)], entry)
                self._total_bits[count] |= 1 << sum(subset)

    def withdraw(self, donor: Bin) -> None:
        self._current[id(donor)] = None

    def between(
        self, count: int, lower: int, upper: int
    ) -> Iterator[tuple[Bin, tuple[int, ...]]]:
        """Yield the least loaded bin and its subset per total in (lower, upper], largest first."""
        while (
            total := (self._total_bits[count] & (2 << upper) - 1).bit_length() - 1
        ) > lower:
            heap, upper = self._heaps[count, total], total - 1
            while heap:
                _, version, subset, donor = heap[0]
                if version == self._current[id(donor)]:
                    yield donor, subset
                    break
                heapq.heappop(heap)
            else:
                self._total_bits[count] ^= 1 << total
