"""A hashed maximum-entropy language model for scoring the likelihood of a text.

The softmax is class-factored (Goodman, 2001): it predicts a word's class, then its subclass, then
its leaf. Each frequent word has its own leaf. Rare words that sort between two frequent words share
a leaf with one unknown word, and split its probability in proportion to their smoothed counts.

Each prediction adds n-gram and skip-gram feature weights, hashed into a fixed-size table (Mikolov
et al., 2011), to the unigram odds. Training uses iterative parameter mixing: corpus shards take
gradient steps in parallel and their updates are averaged, over a few rounds that make up one epoch.

Word counts are exact and grow with the corpus, so they stay in a DataFrame. Only the counts of the
most frequent words are broadcast; the rest are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import select_id_and_text
from ledgerloom.llm.runtime import Batches, map_batches, rebatch_by_text_size, workspace
from ledgerloom.llm.softmax import (
    BRANCHES,
    END_LEAF,
    LEAVES,
    WEIGHT_ROWS,
    FactoredSoftmax,
)
from ledgerloom.llm.words import WordBatch, get_string_buffers, split_words
from ledgerloom.sources.scratch import materialize

# The end-of-text token is the empty string, which cannot collide with a real word.
END_TOKEN = ""
PSEUDO_COUNT = 0.5
BROADCAST_WORDS = 1 << 18
BROADCAST_WORD_BYTES = 48
COUNTING_BATCH_BYTES = 6 << 20

# A shard should be large enough to amortize sending its weights, but still cheap to retry.
MIN_TOKENS_PER_SHARD = 2_000_000
MAX_TOKENS_PER_SHARD = 200_000_000
ROWS_PER_BLOCK = 8192
_UPDATE = np.dtype([("row", "<u4"), ("visits", "<f4"), ("change", "<f2", BRANCHES)])
_UPDATE_SCHEMA = "block long, updates binary"


class WordClasses:
    """Maps words to softmax leaves. Leaves are in alphabetical order, so classes group by prefix."""

    def __init__(self, words_by_frequency: pa.Array):
        self._frequent = words_by_frequency[: END_LEAF // 2].sort()
        self._keys = _sort_keys(self._frequent)
        self.shared_leaves = 2 * np.arange(len(self._frequent) + 1)

    def leaves(self, words: pa.Array) -> np.ndarray:
        """Return the leaf index of each word."""
        frequent_index = pc.index_in(words, self._frequent).fill_null(-1).to_numpy()
        insertion_index = np.searchsorted(self._keys, _sort_keys(words))
        return np.where(
            frequent_index >= 0, 2 * frequent_index + 1, 2 * insertion_index
        )

    def sequences(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf of every token, including end-of-text, and each text's start offset."""
        leaves = np.insert(
            self.leaves(words.spellings)[words.codes], words.offsets[1:], END_LEAF
        )
        return leaves, words.offsets[:-1] + np.arange(len(words.offsets) - 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `counts` holds the `word` and `count` of each training token."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    texts: int
    frequent: pa.Table
    classes: WordClasses
    softmax: FactoredSoftmax


def train_language_model(
    documents: DataFrame, *, mixing_steps: int = 4
) -> LanguageModel:
    """Train for one epoch over the documents, split into `mixing_steps` rounds of averaging.

    Tokens are the words, with A-Z lowercased, plus one end-of-text token per text. Null or empty
    text contributes only that token, and duplicate rows are each counted. Empty input produces a
    model with an empty vocabulary.
    """
    texts = select_id_and_text(documents)
    with workspace(documents.sparkSession, "language-model"):
        counts = materialize(_count_tokens(texts), "token-counts")
        end_count = F.sum(F.when(F.col("word") == END_TOKEN, F.col("count")))
        totals = counts.agg(F.sum("count"), F.count("*"), end_count).first()
        n_tokens, vocab_size, n_texts = (total or 0 for total in totals)
        frequent_words = _get_most_frequent_words(counts)
        classes = WordClasses(frequent_words["word"].combine_chunks())
        softmax = FactoredSoftmax(_compute_leaf_masses(counts, classes, n_texts))

        step_tokens = n_tokens // mixing_steps
        cores = texts.sparkSession.sparkContext.defaultParallelism
        preferred_shards = min(step_tokens // MIN_TOKENS_PER_SHARD, cores)
        n_shards = max(preferred_shards, step_tokens // MAX_TOKENS_PER_SHARD, 1)
        for step in range(mixing_steps):
            step_texts = texts.filter(
                F.pmod(F.xxhash64("doc_id", "text"), mixing_steps) == step
            )
            _train_and_average(
                step_texts.select("text").coalesce(n_shards), classes, softmax
            )
    return LanguageModel(
        counts, n_tokens, vocab_size, n_texts, frequent_words, classes, softmax
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    `score` is the model's log10 probability of the whole text. `base_score` is the same under a
    unigram model with add-0.5 smoothing over the vocabulary and one unknown token. `n_known` counts
    the tokens seen in training.

    Null or empty text is scored on its end-of-text token alone. Null ids and duplicate rows pass
    through, and empty input returns no rows.
    """
    with workspace(documents.sparkSession, "language-scores") as checkpoint:
        scored = _score_with_frequent_words(documents, model)
        scored = checkpoint(scored.withColumn("row", F.monotonically_increasing_id()))
        rare_word_corrections = (
            scored.select("row", F.explode("rare_words").alias("word"))
            .join(model.counts, "word")
            .groupBy("row")
            .agg(F.count("*"), F.sum(F.log10(F.col("count") / PSEUDO_COUNT + 1)))
            .toDF("row", "rare_known", "rare_gain")
        )
        log_counts = F.col("log_counts") + F.zeroifnull("rare_gain")
        log_total = np.log10(
            model.tokens + PSEUDO_COUNT * (model.distinct_tokens + 1)
        ).item()
        result = scored.join(rare_word_corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_odds")).alias("score"),
        )
        return materialize(result, "language-scores")


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, COUNTING_BATCH_BYTES):
            words = split_words(pc.ascii_lower(batch["text"]))
            counts = np.bincount(words.codes, minlength=len(words.spellings))
            yield pa.record_batch({"word": words.spellings, "count": counts})
            yield pa.record_batch({"word": [END_TOKEN], "count": [len(batch)]})

    partial_counts = map_batches(
        texts.select("text"), count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _get_most_frequent_words(counts: DataFrame) -> pa.Table:
    """Return the most frequent short words. A histogram cutoff limits the rows that tasks send."""
    short_words = counts.filter(F.octet_length("word").between(1, BROADCAST_WORD_BYTES))
    histogram = short_words.groupBy(F.length(F.bin("count"))).count().collect()
    min_count, n_words = 1, 0
    for bit_length, bucket_size in sorted(histogram, reverse=True):
        if n_words < BROADCAST_WORDS:
            min_count = 1 << (bit_length - 1)
            n_words = n_words + bucket_size
    top_words = short_words.filter(F.col("count") >= min_count).orderBy(
        F.desc("count"), "word"
    )
    return top_words.limit(BROADCAST_WORDS).toArrow().combine_chunks()


def _compute_leaf_masses(
    counts: DataFrame, classes: WordClasses, n_texts: int
) -> np.ndarray:
    """Sum the smoothed token counts for each leaf."""

    def sum_by_leaf(batches: Batches) -> Batches:
        masses = np.zeros(LEAVES)
        for batch in batches:
            smoothed = batch["count"].to_numpy() + PSEUDO_COUNT
            np.add.at(masses, classes.leaves(batch["word"]), smoothed)
        yield pa.record_batch({"leaf": np.arange(LEAVES), "mass": masses}).filter(
            masses > 0
        )

    partial_sums = map_batches(
        counts.filter(F.col("word") != END_TOKEN), sum_by_leaf, "leaf long, mass double"
    )
    masses = np.zeros(LEAVES)
    masses[classes.shared_leaves], masses[END_LEAF] = (
        PSEUDO_COUNT,
        n_texts + PSEUDO_COUNT,
    )
    for leaf, mass in partial_sums.groupBy("leaf").sum("mass").collect():
        masses[leaf] += mass
    return masses


def _train_and_average(
    shards: DataFrame, classes: WordClasses, softmax: FactoredSoftmax
) -> None:
    """Train a model replica on each partition and apply the averaged deltas to `softmax` in place.

    Each replica's delta is weighted by how often it used that weight row. Executors average block
    by block, so the driver collects only one weight table regardless of the number of shards.
    """
    softmax_bc = shards.sparkSession.sparkContext.broadcast(softmax)

    def train_partition(batches: Batches) -> Batches:
        initial = softmax_bc.value
        replica = softmax_bc.value.copy()
        for batch in rebatch_by_text_size(batches):
            replica.learn(
                *classes.sequences(split_words(pc.ascii_lower(batch["text"])))
            )
        replica.weights -= initial.weights
        yield from _pack_updates(replica.weights, replica.visits - initial.visits)

    def average_updates(batches: Batches) -> Batches:
        deltas = np.zeros((WEIGHT_ROWS, BRANCHES), np.float32)
        visits = np.zeros(WEIGHT_ROWS)
        for updates in _unpack_updates(batches):
            rows = updates["row"]
            visits[rows] += updates["visits"]
            mixing_weights = (updates["visits"] / visits[rows]).astype(np.float32)[
                :, None
            ]
            deltas[rows] += mixing_weights * (updates["change"] - deltas[rows])
        yield from _pack_updates(deltas, visits)

    updates_by_block = map_batches(shards, train_partition, _UPDATE_SCHEMA).repartition(
        "block"
    )
    averaged = map_batches(updates_by_block, average_updates, _UPDATE_SCHEMA).toArrow()
    softmax_bc.destroy()
    for updates in _unpack_updates(averaged.to_batches()):
        softmax.weights[updates["row"]] += updates["change"]
        softmax.visits[updates["row"]] += updates["visits"]


def _pack_updates(deltas: np.ndarray, visits: np.ndarray) -> Batches:
    for block, start in enumerate(range(0, WEIGHT_ROWS, ROWS_PER_BLOCK)):
        rows = start + np.flatnonzero(visits[start : start + ROWS_PER_BLOCK])
        if len(rows):
            updates = np.empty(len(rows), _UPDATE)
            updates["row"], updates["visits"], updates["change"] = (
                rows,
                visits[rows],
                deltas[rows],
            )
            yield pa.record_batch({"block": [block], "updates": [updates.tobytes()]})


def _unpack_updates(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        for packed in batch["updates"]:
            yield np.frombuffer(packed.as_buffer(), _UPDATE)


def _score_with_frequent_words(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores treating `rare_words` as unseen; a later counts join corrects them.

    A token's probability is its smoothed count times its odds, where the odds are its leaf's
    probability divided by the leaf's mass.
    """
    model_parts = model.frequent, model.classes, model.softmax, model.texts
    model_bc = documents.sparkSession.sparkContext.broadcast(model_parts)

    def score_partition(batches: Batches) -> Batches:
        frequent_words, classes, softmax, end_count = model_bc.value
        for batch in rebatch_by_text_size(batches, COUNTING_BATCH_BYTES // 2):
            words = split_words(pc.ascii_lower(batch["text"]))
            leaves, starts = classes.sequences(words)
            word_counts = _lookup_word_counts(frequent_words, words.spellings)[
                words.codes
            ]
            counts = np.insert(word_counts, words.offsets[1:], end_count)
            rare_indices = np.flatnonzero(word_counts == 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(words.offsets) + 1,
                    "known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "log_counts": np.add.reduceat(
                        np.log10(counts + PSEUDO_COUNT), starts
                    ),
                    "log_odds": np.add.reduceat(
                        softmax.log_odds(leaves, starts), starts
                    ),
                    "rare_words": pa.ListArray.from_arrays(
                        np.searchsorted(rare_indices, words.offsets),
                        words.spellings.take(words.codes[rare_indices]),
                    ),
                }
            )

    schema = (
        "doc_id long, n_tokens long, known long, log_counts double, log_odds double, "
        "rare_words array<string>"
    )
    return map_batches(select_id_and_text(documents), score_partition, schema)


def _lookup_word_counts(frequent_words: pa.Table, words: pa.Array) -> np.ndarray:
    """Return the count of each distinct word, or 0 if it is not in `frequent_words`.

    Arrow builds a hash table on every call, so use the smaller batch vocabulary as the build side.
    """
    indices = pc.index_in(frequent_words["word"], words)
    counts = np.zeros(len(words), np.int64)
    counts[indices.drop_null().to_numpy()] = (
        frequent_words["count"].filter(indices.is_valid()).to_numpy()
    )
    return counts


def _sort_keys(words: pa.Array) -> np.ndarray:
    """Encode the first eight bytes of each word as an order-preserving integer sort key."""
    content, offsets = get_string_buffers(words)
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(content, (0, 8)), 8)
    prefixes = windows[offsets[:-1]] * (np.arange(8) < np.diff(offsets)[:, None])
    return prefixes.view(">u8").ravel().astype(np.uint64)
