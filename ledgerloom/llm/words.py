"""Vectorized word splitting and n-gram hashing for batches of texts.

A word is a run of characters other than ASCII whitespace.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class WordBatch(NamedTuple):
    """Dictionary-encoded words, in order: word i is `spellings[codes[i]]`, in text `rows[i]`."""

    spellings: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split non-null texts into words. The words of text r span `offsets[r]:offsets[r + 1]`."""
    split_texts = pc.ascii_split_whitespace(texts)
    parts = split_texts.flatten()
    encoded = parts.dictionary_encode()
    is_word = pc.binary_length(parts).to_numpy() > 0
    rows = np.repeat(np.arange(len(texts)), split_texts.value_lengths().to_numpy())[
        is_word
    ]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], rows, offsets
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values + _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hash(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the corresponding element of `following`."""
    return mix64(hashes * _GOLDEN_GAMMA + following)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between consecutive offsets. Segments may be empty."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def hash_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return segment_sums(mix64(((positions << 8) | data).view(np.uint64)), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    return hash_bytes(*get_string_buffers(strings))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is several times faster than `numpy.unique` on hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
