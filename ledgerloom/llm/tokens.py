"""Token counting and encoding with the `tokenizers` and `sentencepiece` libraries.

Most tokenizers never merge across a single space between two other characters. Texts are split at
these safe boundaries, so the tokenizer receives short chunks regardless of text length and encodes
a frequent chunk once instead of at every occurrence.
"""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm.documents import select_valid_utf8_text
from ledgerloom.llm.runtime import (
    Batches,
    byte_ranges,
    map_batches,
    release_memory,
    rebatch_by_text_size,
)
from ledgerloom.llm.words import get_string_buffers, segment_sums

# Bytes of text per chunk lookup batch, and bytes per tokenizer call.
ENCODER_BATCH_BYTES = 6 << 20
TOKENIZER_CALL_BYTES = 4 << 10
# Capacity of each worker's LRU cache of token ids. Only short chunks are cached.
REMEMBERED_CHUNKS = 600_000
MAX_CACHED_CHUNK_BYTES = 32

_SPACE_MARK = "\u2581"
# Non-ASCII Unicode whitespace, plus the SentencePiece space marker.
_UNICODE_SPACES = (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000" + _SPACE_MARK
)
_SEPARATOR = " ~"
_PROBE_TEXT = (
    " One of the  words, in the U.S. isn't 1 2 3 . . . \n Été\tà la 中 文 <s> end "
)
_ID_LISTS = pa.list_(pa.uint32())


class _SentencePieceModel:
    """Wraps a `.model` file. SentencePiece prepends a space, so each chunk's own is stripped."""

    lead = " "

    def __init__(self, model_bytes: bytes):
        self._model = SentencePieceProcessor(model_proto=model_bytes)

    def encode(self, chunks: list[str]) -> list[list[int]]:
        return self._model.encode([chunk[1:] for chunk in chunks], num_threads=1)

    encode_cut = encode

    def stops_at_spaces(self) -> bool:
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        return not any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)


class _JsonModel:
    """Wraps a `.json` file from the `tokenizers` library."""

    lead = ""

    def __init__(self, model_bytes: bytes):
        # A task has one core, but by default the library starts a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_buffer(model_bytes)
        self._model.no_truncation()
        self._model.no_padding()
        self._separator_ids = self._ids(_SEPARATOR)

    def _ids(self, text: str) -> list[int]:
        return self._model.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_cut(self, chunks: list[str]) -> list[list[int]]:
        """Like `encode`, but twice as fast for chunks that begin and end at safe boundaries.

        Those chunks are joined with a separator and encoded as one text. Falls back to `encode` if
        the separator is not a single token or a chunk also produces that token.
        """
        is_joinable = [
            chunk[:1] == " " and chunk[1:].split() == [chunk[1:]] for chunk in chunks
        ]
        joinable_chunks = list(compress(chunks, is_joinable))
        ids = self._ids(_SEPARATOR.join([*joinable_chunks, ""]))
        ends = [
            index
            for index, token_id in enumerate(ids)
            if token_id in self._separator_ids
        ]
        if len(self._separator_ids) != 1 or len(ends) != len(joinable_chunks):
            return self.encode(chunks)
        joined_ids = (
            ids[prev_end + 1 : end] for prev_end, end in pairwise([-1, *ends])
        )
        other_ids = iter(
            self.encode([c for c, joined in zip(chunks, is_joinable) if not joined])
        )
        return [next(joined_ids if joined else other_ids) for joined in is_joinable]

    def encode(self, chunks: list[str]) -> list[list[int]]:
        encoding = self._model.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        ids = [[] for _ in chunks]
        for chunk_index, token_id in zip(encoding.word_ids, encoding.ids):
            ids[chunk_index].append(token_id)
        return ids

    def stops_at_spaces(self) -> bool:
        splitter = self._model.pre_tokenizer
        added = self._model.get_added_tokens_decoder()
        if splitter is None or any(
            " " in tok.content or tok.rstrip for tok in added.values()
        ):
            return False
        return all(
            len(splitter.pre_tokenize_str(f"{a} {b}")) > 1 for a in "a1." for b in "a1."
        )


class ChunkEncoder:
    """Encodes texts in chunks, giving the same ids as whole-text encoding without special tokens.

    Splitting is disabled if the tokenizer may merge across spaces or fails a check on a probe text.
    The encoder holds the tokenizer file's bytes, so executors do not need access to the path.
    """

    def __init__(self, path: str):
        backends = {".model": _SentencePieceModel, ".json": _JsonModel}
        if Path(path).suffix not in backends:
            raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
        self._kind = backends[Path(path).suffix]
        self._content = Path(path).read_bytes()
        self._memory = pa.schema(
            {"chunk": pa.large_string(), "ids": _ID_LISTS}
        ).empty_table()
        self.cuts_texts = self._model.stops_at_spaces()
        (expected,) = self._model.encode([self._kind.lead + _PROBE_TEXT])
        self.cuts_texts &= self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected
        del self._model

    @cached_property
    def _model(self) -> _SentencePieceModel | _JsonModel:
        return self._kind(self._content)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, offsets = self._cut(texts)
        lengths = [
            ids.value_lengths().take(codes) for ids, codes in self._look_up(chunks)
        ]
        return segment_sums(np.concatenate(lengths), offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count of each text."""
        chunks, offsets = self._cut(texts)
        ids = pa.concat_arrays(
            [ids.take(codes) for ids, codes in self._look_up(chunks)]
        )
        return ids.flatten().to_numpy(), segment_sums(
            ids.value_lengths().to_numpy(), offsets
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks, returning the chunks and each text's offset into them."""
        if self._kind.lead:
            texts = pc.binary_replace_slice(texts, 0, 0, self._kind.lead)
        data, offsets = get_string_buffers(texts)
        bounds = offsets
        if self.cuts_texts:
            bounds = np.sort(
                np.concatenate([offsets, _find_safe_boundaries(data, offsets)])
            )
        buffers = pa.py_buffer(bounds), pa.py_buffer(data)
        chunks = pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers)
        return chunks, np.searchsorted(bounds, offsets)

    def _look_up(self, chunks: pa.Array) -> Iterator[tuple[pa.ListArray, pa.Array]]:
        """Yield, per batch, the distinct chunks' token ids and each chunk's dictionary index."""
        for batch in byte_ranges(
            chunks, ENCODER_BATCH_BYTES + ENCODER_BATCH_BYTES // 4
        ):
            release_memory()
            encoded = chunks[batch].dictionary_encode()
            yield self._ids_of(encoded.dictionary), encoded.indices

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        indices = pc.index_in(self._memory["chunk"], distinct_chunks)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_chunks)), hits)
        chunks = distinct_chunks.take(misses)
        batches = (
            chunks[span].to_pylist()
            for span in byte_ranges(chunks, TOKENIZER_CALL_BYTES)
        )
        encode = self._model.encode_cut if self.cuts_texts else self._model.encode
        ids = [pa.array(encode(batch), _ID_LISTS) for batch in batches]
        new_entries = pa.table(
            {"chunk": chunks, "ids": pa.chunked_array(ids, _ID_LISTS)}
        )
        entries = pa.concat_tables(
            [self._memory.filter(indices.is_valid()), new_entries]
        )

        is_short = pc.less_equal(
            pc.binary_length(entries["chunk"]), MAX_CACHED_CHUNK_BYTES
        )
        cache = pa.concat_tables(
            [entries.filter(is_short), self._memory.filter(indices.is_null())]
        )
        self._memory = cache[:REMEMBERED_CHUNKS].combine_chunks()
        return (
            entries["ids"]
            .combine_chunks()
            .take(np.argsort(np.concatenate([hits, misses])))
        )


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets of spaces that follow non-whitespace and precede more of their text."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_single_space = (data[1:-1] == 0x20) & (data[:-2] > 0x20) & (data[2:] > 0x20)
    is_boundary[1 : 1 + len(is_single_space)] = is_single_space
    is_boundary[offsets] = is_boundary[offsets - 1] = False
    bounds = np.flatnonzero(is_boundary)

    multibyte = np.flatnonzero(data[bounds - 1] >= 0x80)
    tails = sum(
        data[bounds[multibyte] - lag].astype(int) << 8 * (lag - 1) for lag in (1, 2, 3)
    )
    spaces = [int.from_bytes(space.encode()) for space in _UNICODE_SPACES]
    return np.delete(
        bounds, multibyte[np.isin(tails, spaces) | np.isin(tails & 0xFFFF, spaces)]
    )


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 text size) and `n_tokens` for each row.

    `tokenizer_path` points to a `.json` or `.model` file. No shuffle is needed, and the Python
    workers return only counts, not tokens.

    Null text is treated as empty and has no tokens. Long texts are not truncated. Null ids and
    duplicate rows are preserved, and empty input produces no rows.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        ChunkEncoder(tokenizer_path)
    )

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, ENCODER_BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": encoder.value.count(batch["text"]),
                }
            )

    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_batches(select_valid_utf8_text(documents), count_batch_tokens, schema)
