"""Tests for splitting documents into pieces and bin-packing them into sequences."""

import math
import random
import struct
import zlib
from collections import defaultdict
from itertools import combinations, permutations, product

import pytest

from ledgerloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_lengths,
    pack_pieces,
)
from ledgerloom.llm.queries import best_fit_packing
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import assert_same_rows, frame

TOKENIZER_FILE = "word_bpe_49k.json"


def expected_pieces(rows, capacity):
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(TOKENIZER_FILE, [text for _, text in rows])
    ):
        ids = [*ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that every sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_swaps_save_one_bin_over_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    assert len(best_fit_decreasing(lengths, 10)) == 3
    assert sorted(map(sorted, pack_lengths(lengths, 10))) == [[3, 3, 4], [3, 3, 4]]


def test_local_search_saves_bins_and_leaves_no_improving_swap():
    rng, lengths = random.Random(1), []
    for _ in range(300):
        first = rng.randint(380, 490)
        second = rng.randint(250, 255)
        lengths += [first, second, 1000 - first - second]
    bins = pack_lengths(lengths, 1000)
    assert len(bins) - 300 < (len(best_fit_decreasing(lengths, 1000)) - 300) / 2
    for target, source in permutations(
        [items for items in bins if sum(items) < 1000], 2
    ):
        for n_out, n_in in ((0, 1), (1, 1), (2, 1), (1, 2)):
            for removed, added in product(
                combinations(target, n_out), combinations(source, n_in)
            ):
                new_load = sum(target) - sum(removed) + sum(added)
                assert not max(sum(target), sum(source)) < new_load <= 1000


@pytest.mark.parametrize("longest", [1, 7, 40, 100])
def test_packing_preserves_pieces_and_respects_capacity(longest):
    rng = random.Random(longest)
    for _ in range(50):
        lengths = [
            rng.randint(longest // 4, longest) for _ in range(rng.randrange(120))
        ]
        bins = pack_lengths(lengths, 100)
        assert sorted(length for items in bins for length in items) == sorted(lengths)
        assert all(items and sum(items) <= 100 for items in bins)
        assert len(bins) <= len(best_fit_decreasing(lengths, 100))


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        pack_lengths([11], 10)


def test_sharded_packing_preserves_token_ids_of_edge_case_rows(spark):
    pieces_df = split_into_pieces(
        documents(spark, make_edge_case_rows()),
        tokenizer_file(TOKENIZER_FILE),
        64,
        end_id=0,
    )
    packed_df = pack_pieces(pieces_df, 64, pieces_per_shard=6)
    rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in rows], expected_pieces(make_edge_case_rows(), 64)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(rows, 64)
    for row in rows:
        assert (
            sequences[row.sequence_id]
            .token_ids[4 * row.offset :]
            .startswith(row.token_ids)
        )


def test_handles_equal_lengths_null_lengths_and_conflicting_columns(spark):
    pieces_df = with_conflicting_columns(
        frame(spark, "length long", [(5,)] * 40 + [(10,), (None,)])
    )
    assert validate_and_count_sequences(pack_pieces(pieces_df, 10).collect(), 10) == 21


def test_handles_empty_input(spark):
    pieces_df = split_into_pieces(
        documents(spark, []), tokenizer_file(TOKENIZER_FILE), 64, end_id=0
    )
    assert pack_pieces(pieces_df, 64).count() == 0


def test_query_sequence_count_is_within_one_of_lower_bound(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 2048)
    ]
    packed_rows = best_fit_packing(spark, sample_dir).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )
