"""Byte-level BPE as a tree reduction: encode each half of a text, then join the encodings.

Encodings of adjacent spans form a monoid under `join`, which re-encodes a window around the
boundary and expands it until the tokens outside cannot change. This can be detected because a
token sequence is the encoding of its text if and only if two local conditions hold:

1. Every boundary between matches of the split pattern is also a token boundary. Whether a position
   is a match boundary depends on at most four characters before it and two after it.
2. Any two adjacent tokens within a match are the BPE encoding of their concatenated bytes
   (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

If the encodings of two overlapping spans have the same token at the same offset, with at least that
much context inside the overlap, splicing them at that token satisfies both conditions everywhere.
The ranks must come from BPE training, so that every token is the result of merging its own bytes.
"""

import base64
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from ledgerloom.llm.documents import select_valid_utf8_text
from ledgerloom.llm.runtime import (
    BATCH_BYTES,
    Batches,
    byte_ranges,
    map_batches,
    rebatch_by_text_size,
)

# GPT-2's pre-tokenization pattern, and the maximum context it needs around a boundary, in bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LOOKBEHIND_BYTES = 16
LOOKAHEAD_BYTES = 8

LEAF_SIZE = 2048
INITIAL_WINDOW_SIZE = 40
# At this size the window slides instead of growing, which bounds the bytes encoded per call.
MAX_WINDOW_STEP = 1 << 16


class EncodedSpan(NamedTuple):
    """Token IDs for the byte range [`start`, `stop`), encoded as a standalone text."""

    start: int
    stop: int
    ids: list[int]


class TreeCodec:
    """BPE encoder and decoder that uses the merge ranks from a `.tiktoken` file.

    Leaves hold at most `leaf_size` bytes or token IDs. `tiktoken` applies the BPE merges within
    each leaf and window.
    """

    def __init__(self, ranks_path: str, leaf_size: int = LEAF_SIZE):
        if leaf_size < 8:
            raise ValueError(
                "leaf_size must be at least 8, so that each half holds a character"
            )
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._leaf_size = leaf_size

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "leaves",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _widths(self) -> dict[int, int]:
        return {rank: len(token) for token, rank in self._ranks.items()}

    def encode(
        self, text: bytes, start: int = 0, stop: int | None = None
    ) -> EncodedSpan:
        """Encode UTF-8 text, or a span of it aligned to character boundaries."""
        stop = len(text) if stop is None else stop
        if stop - start <= self._leaf_size:
            return self._leaf(text, start, stop)
        middle = _find_char_start(text, (start + stop) // 2)
        return self.join(
            text, self.encode(text, start, middle), self.encode(text, middle, stop)
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token IDs to bytes."""
        if len(ids) <= self._leaf_size:
            return self._merger.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, text: bytes, left: EncodedSpan, right: EncodedSpan) -> EncodedSpan:
        """Combine the encodings of two adjacent spans, re-encoding around their boundary."""
        window_size = INITIAL_WINDOW_SIZE
        while left.stop < right.stop:
            stop = _find_char_start(text, min(left.stop + window_size, right.stop))
            left = self._extend(text, left, stop)
            if joined := self._splice(left, right):
                return joined
            window_size = min(2 * window_size, MAX_WINDOW_STEP)
        return left

    def _leaf(self, text: bytes, start: int, stop: int) -> EncodedSpan:
        return EncodedSpan(
            start, stop, self._merger.encode_ordinary(text[start:stop].decode())
        )

    def _extend(self, text: bytes, span: EncodedSpan, stop: int) -> EncodedSpan:
        """Extend the span to `stop`, re-encoding as much of its suffix as needed."""
        min_overlap = INITIAL_WINDOW_SIZE
        for start, _ in self._token_ends(span):
            if (
                span.stop - start >= min_overlap
                and _find_char_start(text, start) == start
            ):
                if extended := self._splice(span, self._leaf(text, start, stop)):
                    return extended
                min_overlap = 2 * (span.stop - start)
        return self._leaf(text, span.start, stop)

    def _splice(self, left: EncodedSpan, right: EncodedSpan) -> EncodedSpan | None:
        """Splice two spans at a shared token far enough inside their overlap, or return None."""
        token_counts = {}
        for end, count in self._token_ends(left):
            if end < right.start + LOOKBEHIND_BYTES:
                break
            token_counts[end, left.ids[count - 1]] = count
        end = right.start
        for consumed, token_id in enumerate(right.ids, 1):
            end += self._widths[token_id]
            if end > left.stop - LOOKAHEAD_BYTES:
                break
            if count := token_counts.get((end, token_id)):
                return EncodedSpan(
                    left.start, right.stop, left.ids[:count] + right.ids[consumed:]
                )
        return None

    def _token_ends(self, span: EncodedSpan) -> Iterator[tuple[int, int]]:
        """Yield each token's end offset and cumulative token count, in reverse order."""
        end, token_lengths = span.stop, self._widths
        for count in range(len(span.ids), 0, -1):
            yield end, count
            end -= token_lengths[span.ids[count - 1]]


def _find_char_start(text: bytes, offset: int) -> int:
    while offset < len(text) and text[offset] & 0xC0 == 0x80:
        offset -= 1
    return offset


def encode_documents(
    documents: DataFrame, ranks_path: str, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Tokenize each row, returning `doc_id` and binary `token_ids` packed as little-endian uint32.

    The token IDs match `tiktoken`'s output for the full text without special tokens, regardless of
    leaf size. No shuffle is required.

    Null text is treated as empty and yields no tokens. Longer texts produce a deeper tree. Null
    document IDs and duplicate rows are preserved, and empty input yields empty output.
    """
    codec = documents.sparkSession.sparkContext.broadcast(
        TreeCodec(ranks_path, leaf_size)
    )

    def encode_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            spans = map(codec.value.encode, batch["text"].cast(pa.binary()).to_pylist())
            packed_ids = [np.array(span.ids, "<u4").tobytes() for span in spans]
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": packed_ids})

    return map_batches(
        select_valid_utf8_text(documents),
        encode_batches,
        "doc_id long, token_ids binary",
    )


def decode_documents(
    encoded: DataFrame, ranks_path: str, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Decode each row, returning `doc_id`, `token_ids` and the `decoded` bytes.

    The output is binary because a token sequence may end mid-character. Null `token_ids` decode to
    empty bytes, and an out-of-vocabulary ID raises an error.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(
        TreeCodec(ranks_path, leaf_size)
    )

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in byte_ranges(batch["token_ids"], BATCH_BYTES):
                packed_ids = batch["token_ids"][row_slice].to_pylist()
                texts = [
                    codec.value.decode(np.frombuffer(ids or b"", "<u4"))
                    for ids in packed_ids
                ]
                yield batch[row_slice].append_column("decoded", pa.array(texts))

    tokens_df = encoded.select(encoded["doc_id"].cast("bigint"), "token_ids")
    return map_batches(
        tokens_df, decode_batches, "doc_id long, token_ids binary, decoded binary"
    )
