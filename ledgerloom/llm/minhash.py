"""Near-duplicate document detection with bottom-k MinHash.

1. Hash each document's shingles with a single hash function; the k smallest hashes are its sketch.
   Documents with identical shingle sets are collapsed into one node.
2. Build an inverted index from hash values to sketches. Similar sketches share enough values to
   co-occur in a rare value's posting list, so the most frequent are skipped (prefix filtering).
3. Estimate each candidate pair's Jaccard similarity from the k smallest values of the union of
   its sketches. Drop pairs whose estimate is far below the threshold.
4. Verify the remaining pairs exactly, using the word shingles of their full texts.

Posting lists are processed in two passes to avoid generating all pairs of a large near-duplicate
cluster. The first compares each member of a list with its leader, which merges most of such a
cluster into one component. The second compares the remaining members, but only across components.
For hot (very long) lists it uses blocked matrix multiplication, which computes exact intersection
sizes without materializing the pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    select_id_and_text,
    filter_kept_documents,
    text_key,
    filter_by_text_keys,
)
from ledgerloom.llm.runtime import Batches, map_batches, rebatch_by_text_size, workspace
from ledgerloom.llm.tiles import (
    TILE_KEY,
    replicate_to_tiles,
    find_local_roots,
    get_tile_block_indices,
)
from ledgerloom.llm.words import (
    WordBatch,
    extend_hash,
    hash_strings,
    sorted_distinct,
    split_words,
)
from ledgerloom.operators.graphs import connected_components, with_component
from ledgerloom.operators.joins import join_aggregated_lookup, with_group_aggregates
from ledgerloom.sources.scratch import Materializer, materialize

# Allow sketch overlap to fall this many standard deviations below its expected value at the
# threshold. The false negative rate for a pair at the threshold is then under one in a million.
MARGIN_STD_DEVS = 6
# Short posting lists are fully compared in the first pass; hot ones are compared in blocks.
MAX_SHORT_LIST_LENGTH = 8
CROWDED_LIST = 64
SETS_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 400_000
SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Similarity:
    """Documents match if their word shingles have a Jaccard similarity of `min_percent` or more."""

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64

    def least_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum intersection size for sets of these sizes to match."""
        return F.ceil((size + other_size) * self.min_percent / (100 + self.min_percent))

    def least_hits(self, population: Column, successes: Column) -> Column:
        """Return a high-confidence hypergeometric lower bound on the successes in a sketch."""
        draws = F.least(population, F.lit(self.sketch_size))
        rate = successes / population
        variance = draws * rate * (1 - rate) * (1 - draws / population)
        lower_bound = F.floor(draws * rate - MARGIN_STD_DEVS * F.sqrt(variance))
        return F.greatest(lower_bound, draws - (population - successes))


def near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `text_key` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. `component_id` is the smallest id
    in the connected component of matches, and the document with that id is kept.

    A text shorter than the shingle width forms one shingle. Null texts and texts without words
    have no shingles and match nothing. Long texts are not truncated. Duplicate rows get the same
    result, and rows that share an id are matched on text alone. A row with a null id is kept only
    if every id in its component is null. Empty input returns no rows.
    """
    with workspace(documents.sparkSession, "minhash") as checkpoint:
        sketches = checkpoint(_sketch(documents, similarity))
        sets = checkpoint(
            sketches.filter(F.col("size") > 0)
            .groupBy("digest", "size")
            .agg(F.min("doc_id"), F.min("text_key"), F.first("sketch"))
            .toDF("digest", "size", "first_id", "text_key", "sketch")
            .withColumn("node", F.monotonically_increasing_id())
        )
        labels = _find_components(sets, documents, similarity, checkpoint)
        nodes = with_component(
            sets.select("digest", "node", "first_id"), "node", labels
        )
        min_ids = with_group_aggregates(
            nodes, ["component"], F.min("first_id").alias("smallest")
        )
        component_id = F.when(F.col("size") > 0, F.col("smallest")).otherwise(
            F.col("doc_id")
        )
        result = sketches.join(
            min_ids.select("digest", "smallest"), "digest", "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            "text_key",
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents kept by `near_duplicates`, with all columns and no duplicate rows."""
    return filter_kept_documents(documents, near_duplicates(documents, similarity))


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    return _build_shingle_sets(
        words, hash_strings(words.spellings)[words.codes], width, extend_hash
    )


def shingle_ids(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Like `shingle_hashes`, but return collision-free ids that are valid only for this batch."""

    def extend_ids(shingles: np.ndarray, next_words: np.ndarray) -> np.ndarray:
        return np.unique(shingles << 32 | next_words, return_inverse=True)[1]

    words = split_words(pc.ascii_lower(texts))
    return _build_shingle_sets(
        words, words.codes.astype(np.int64) + 1, width, extend_ids
    )


def _build_shingle_sets(
    words: WordBatch, values: np.ndarray, width: int, extend: Callable
) -> list:
    shingles = values
    for shift in range(1, width):
        next_words = np.zeros_like(values)
        next_words[:-shift] = values[shift:] * (
            words.rows[shift:] == words.rows[:-shift]
        )
        shingles = extend(shingles, next_words)
    return [
        sorted_distinct(
            shingles[start:stop][: max(1, stop - start - width + 1)].view(np.int64)
        )
        for start, stop in pairwise(words.offsets.tolist())
    ]


def _find_components(
    sets: DataFrame,
    documents: DataFrame,
    similarity: Similarity,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the `component` of each `node` (distinct shingle set) that has a match."""

    def load_texts(*key_dfs: DataFrame) -> DataFrame:
        keys = checkpoint(reduce(DataFrame.union, key_dfs).toDF("text_key").distinct())
        return checkpoint(
            filter_by_text_keys(documents, keys).select("text_key", "text").distinct()
        )

    postings = checkpoint(_build_prefix_postings(sets, similarity))
    members = checkpoint(
        _get_unresolved_posting_lists(postings.withColumn("component", F.col("node")))
    )
    is_pivot = F.col("is_leader") | (F.col("length") <= MAX_SHORT_LIST_LENGTH)
    pivots = members.filter(is_pivot)
    pairs = checkpoint(
        _plausible(_find_candidate_pairs(pivots, members, similarity), sets, similarity)
    )
    texts = load_texts(pairs.select("src_key"), pairs.select("dst_key"))
    edges = checkpoint(_verify_pairs(pairs, texts, similarity))
    labels = connected_components(edges)

    postings = members.filter(~is_pivot).select(postings.columns)
    members = checkpoint(
        _get_unresolved_posting_lists(with_component(postings, "node", labels))
    )
    if members.isEmpty():
        return labels
    is_hot = F.col("length") > CROWDED_LIST
    non_hot = members.filter(~is_hot)
    non_main = non_hot.filter(F.col("component") != F.col("main"))
    pairs = checkpoint(
        _plausible(
            _find_candidate_pairs(non_main, non_hot, similarity), sets, similarity
        )
    )
    hot_groups = (
        members.filter(is_hot).select("main", "component", "node", "size").distinct()
    )
    hot_groups = checkpoint(hot_groups.join(sets.select("node", "text_key"), "node"))
    texts = load_texts(
        pairs.select("src_key"), pairs.select("dst_key"), hot_groups.select("text_key")
    )
    new_edges = _verify_pairs(pairs, texts, similarity).union(
        _find_hot_group_edges(hot_groups, texts, similarity)
    )
    return connected_components(edges.union(new_edges))


def _sketch(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the `size`, 128-bit `digest` and bottom-k `sketch` of each row's shingle set."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            sets = shingle_hashes(batch["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "size": [len(hashes) for hashes in sets],
                    "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                    "sketch": [hashes[: similarity.sketch_size] for hashes in sets],
                }
            )

    schema = "doc_id long, text_key long, size long, digest binary, sketch array<long>"
    return map_batches(
        select_id_and_text(documents).select("*", text_key()), sketch_batches, schema
    )


def _build_prefix_postings(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build the inverted index, keeping postings that could be a match's rarest shared value.

    `room` counts the sketch's values that are at least as frequent as this one. It is an upper
    bound on the overlap with another sketch when this is their rarest shared value.
    """
    postings = sets.select("node", "size", F.explode("sketch").alias("value"))
    value_counts = postings.groupBy("value").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "value")
    size = F.col("size")
    percent = similarity.min_percent
    smallest_match_hits = similarity.least_hits(size, F.ceil(size * percent / 100))
    largest_match_hits = similarity.least_hits(F.floor(size * 100 / percent), size)
    return (
        join_aggregated_lookup(postings, value_counts, ["value"])
        .select(
            "value", "node", "size", F.row_number().over(frequency_window).alias("room")
        )
        .filter(F.col("room") >= F.least(smallest_match_hits, largest_match_hits))
    )


def _get_unresolved_posting_lists(postings: DataFrame) -> DataFrame:
    """Return the members of posting lists that span multiple components, with the list `length`.

    `main` is the list's largest component. The leader is the member with the fewest rarer values,
    which tends to be the original document in a near-duplicate cluster.
    """
    # Add a hash as a tie-breaker so that all lists of a cluster resolve ties the same way.
    score = F.col("room") + _uniform_hash("node")
    weight = F.col("members") + _uniform_hash("component")
    component_stats = postings.groupBy("value", "component").agg(
        F.count("*").alias("members"),
        F.max(score).alias("merit"),
        F.max_by("node", score).alias("leader"),
    )
    list_stats = component_stats.groupBy("value").agg(
        F.count("*").alias("components"),
        F.sum("members").alias("length"),
        F.max_by("component", weight).alias("main"),
        F.max_by("leader", "merit").alias("leader"),
    )
    return join_aggregated_lookup(
        postings, list_stats.filter(F.col("components") > 1), ["value"]
    ).select(
        *postings.columns,
        "length",
        "main",
        (F.col("node") == F.col("leader")).alias("is_leader"),
    )


def _uniform_hash(column: str) -> Column:
    """Hash each value to a deterministic, uniformly distributed number in [0, 1)."""
    return F.pmod(F.xxhash64(column), 2**40) / 2**40


def _find_candidate_pairs(
    pivots: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each posting list's few pivots with the members they could match, as (`src`, `dst`)."""
    pivot = F.struct("node", "size", "room", "component").alias("p")
    sizes = F.col("size"), F.col("p.size")
    min_overlap = similarity.least_overlap(*sizes)
    return (
        members.join(pivots.select("value", pivot), "value")
        .filter(
            (F.col("component") != F.col("p.component"))
            & (F.least(*sizes) >= min_overlap)
        )
        .filter(
            F.least("room", "p.room")
            >= similarity.least_hits(F.greatest(*sizes), min_overlap)
        )
        .select(
            F.least("node", "p.node").alias("src"),
            F.greatest("node", "p.node").alias("dst"),
        )
        .distinct()
    )


def _plausible(pairs: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep pairs whose union sketch has enough shared values, and attach their text keys."""
    for side in ("src", "dst"):
        details = sets.select("node", "size", "sketch", "text_key")
        pairs = pairs.join(
            details.toDF(side, f"{side}_size", f"{side}_sketch", f"{side}_key"), side
        )
    sketches = ("src_sketch", "dst_sketch")
    sizes = (F.col("src_size"), F.col("dst_size"))
    union_sketch = F.slice(
        F.sort_array(F.array_union(*sketches)), 1, similarity.sketch_size
    )
    hits = F.size(F.array_intersect(union_sketch, F.array_intersect(*sketches)))
    min_overlap = similarity.least_overlap(*sizes)
    min_hits = similarity.least_hits(sizes[0] + sizes[1] - min_overlap, min_overlap)
    return pairs.filter(hits >= min_hits).select("src", "dst", "src_key", "dst_key")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep pairs whose exact Jaccard similarity, on unhashed shingles, meets the threshold."""

    def verify_batches(batches: Batches) -> Batches:
        @lru_cache(maxsize=4)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            shifted = (words[start:] for start in range(similarity.shingle_words))
            return set(zip(*shifted)) or {tuple(words)}

        def is_match(text: pa.Scalar, other_text: pa.Scalar) -> bool:
            first = get_shingles(text.as_py())
            second = get_shingles(other_text.as_py())
            overlap = len(first & second)
            return 100 * overlap >= similarity.min_percent * (
                len(first) + len(second) - overlap
            )

        for batch in batches:
            match_mask = list(map(is_match, batch["src_text"], batch["dst_text"]))
            yield batch.select(["src", "dst"]).filter(pa.array(match_mask, pa.bool_()))

    texts = texts.select("text_key", F.col("text").cast("binary"))
    for side in ("src", "dst"):
        pairs = pairs.join(texts.toDF(f"{side}_key", f"{side}_text"), f"{side}_key")
    text_pairs = pairs.select("src", "dst", "src_text", "dst_text")
    return map_batches(text_pairs, verify_batches, "src long, dst long")


def _find_hot_group_edges(
    hot_groups: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges with the same connectivity as the matches between a hot group's components.

    A hot group holds the members of all hot posting lists that share a main component. Blocks of
    that component are compared only with non-main blocks, and each tile emits a spanning forest.
    """

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        # Sort so that a retried task produces the same forest.
        tile = tile.sort_by("node")
        sets = shingle_ids(tile["text"].combine_chunks(), similarity.shingle_words)
        (left, right), sizes = get_tile_block_indices(tile), np.array(
            [len(ids) for ids in sets]
        )
        overlaps = _intersection_sizes(sets, left, right)
        union_sizes = sizes[left, None] + sizes[right] - overlaps
        src, dst = np.nonzero(100 * overlaps >= similarity.min_percent * union_sizes)
        components = tile["component"].to_numpy()
        roots = components[find_local_roots(len(tile), left[src], right[dst])]
        return pa.table({"src": components, "dst": roots}).filter(components != roots)

    def count_blocks(condition: Column) -> Column:
        load = F.greatest(F.col("size") / SHINGLES_PER_BLOCK, F.lit(1 / SETS_PER_BLOCK))
        return F.greatest(F.ceil(F.sum(F.when(condition, load))), F.lit(1))

    in_main = F.col("component") == F.col("main")
    other_blocks = F.col("outer")
    main_blocks = F.col("inner")
    block_counts = count_blocks(~in_main).alias("outer"), count_blocks(in_main).alias(
        "inner"
    )
    members = with_group_aggregates(hot_groups, ["main"], *block_counts).join(
        texts, "text_key"
    )
    node_hash = F.xxhash64("node")
    block = F.when(in_main, other_blocks + F.pmod(node_hash, main_blocks)).otherwise(
        F.pmod(node_hash, other_blocks)
    )
    return (
        replicate_to_tiles(
            members,
            block,
            F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks),
        )
        .groupBy("main", *TILE_KEY)
        .applyInArrow(build_spanning_forest, "src long, dst long")
    )


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the left sets and the right sets."""
    rows = np.repeat(np.arange(len(sets)), [len(ids) for ids in sets])
    shingles = np.concatenate(sets)
    is_shared = np.bincount(shingles) > 1
    rows = rows[is_shared[shingles]]
    columns = np.cumsum(is_shared)[shingles[is_shared[shingles]]]
    chunk_ids, offsets = np.divmod(columns, SHINGLES_PER_PRODUCT)
    overlaps = np.zeros((len(left), len(right)))
    for chunk_id in sorted_distinct(chunk_ids):
        incidence = np.zeros((len(sets), SHINGLES_PER_PRODUCT), np.float32)
        incidence[rows[chunk_ids == chunk_id], offsets[chunk_ids == chunk_id]] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps
