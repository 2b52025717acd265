"""A text-quality classifier: a support vector machine on Naive Bayes features (NBSVM).

Hashed n-gram indicators are scaled by their log-count ratio between the classes (Wang and
Manning, 2012), and a linear model with hinge loss is fitted by dual coordinate descent (Hsieh et
al., 2008). Each task trains on its own partition and the results are averaged after each sweep
(Jaggi et al., 2014). A sigmoid fitted on a holdout set calibrates margins into scores.

Each text has two equally weighted feature groups: words, and word shapes such as `Aa,` or `A!!`.
Shapes generalise to words and languages that the labelled data does not cover.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    broadcast_if_small,
    select_id_and_text,
    text_or_empty,
)
from ledgerloom.llm.runtime import (
    BATCH_BYTES,
    Batches,
    byte_ranges,
    map_batches,
    release_memory,
    ship_library,
    rebatch_by_text_size,
    workspace,
)
from ledgerloom.llm.words import (
    extend_hash,
    hash_bytes,
    hash_strings,
    get_string_buffers,
    sorted_distinct,
    split_words,
)

MAX_EXAMPLES = 50_000
MIN_SCORE = 0.7
# Each shard emits one copy of the weights per sweep, in blocks that are summed on the executors.
BLOCKS = 32
MAX_SHARDS = 8
EXAMPLES_PER_SHARD = 4000
PASSES_PER_SWEEP = 3
HOLDOUT_FOLDS = 5

VIEW_BITS = 19
FEATURES = 2 << VIEW_BITS
MAX_WORD_NGRAM = 2
MAX_SHAPE_NGRAM = 3

_LETTERS = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_SHAPES = bytes.maketrans(
    _LETTERS + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * len(_LETTERS) + b"A" * 26 + b"0" * 10,
)
_REPEATED_WORD_MARKER = 1


class SparseIndicators(NamedTuple):
    """Binary features in CSR layout: text r has `features[offsets[r]:offsets[r + 1]]`."""

    features: np.ndarray
    offsets: np.ndarray

    def scaled(self, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and values, L2-normalised per feature group and then scaled."""
        rows = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        groups = 2 * rows + (self.features >> VIEW_BITS)
        return (
            rows,
            ratios[self.features]
            / np.sqrt(np.bincount(groups)).astype(np.float32)[groups],
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size does not depend on the data."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 2.0
    intercept: float = 0.0

    def margins(self, indicators: SparseIndicators) -> np.ndarray:
        """Return the linear model's raw output for each text."""
        rows, values = indicators.scaled(self.ratios)
        terms = values * self.weights[indicators.features]
        return np.bincount(rows, terms, len(indicators.offsets) - 1) + self.bias

    def score(self, spark: SparkSession, text: str = "text") -> Column:
        """Return the predicted probability of label 1, computed on the full text.

        Null is treated as empty text, and a text without words is scored from the bias alone.
        """
        ship_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            margins = np.empty(len(texts))
            for rows in byte_ranges(texts, BATCH_BYTES):
                margins[rows] = model.margins(ngram_indicators(texts[rows]))
            release_memory()
            return pa.array(_sigmoid(model.slope * margins + model.intercept))

        return quality_score(text_or_empty(text))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    cost: float = 1.0,
    sweeps: int = 4,
) -> QualityModel:
    """Fit the classifier on documents whose `quality` in `labels` is 0 or 1.

    At most `max_examples` labelled documents are used, sampled by a hash of their id. `cost` is the
    penalty for margin violations (the SVM's C parameter).

    Labels with a null id, or a null or non-binary value, are ignored. Duplicate ids resolve to the
    minimum label and the maximum text. If there are no negative examples, every text scores 1; if
    there are only negative examples, every text scores 0.
    """
    with workspace(documents.sparkSession, "quality") as checkpoint:
        sample = broadcast_if_small(checkpoint(_sample_labels(labels, max_examples)))
        labelled = select_id_and_text(documents).join(sample, "doc_id")
        deduplicated = labelled.groupBy("doc_id", "label").agg(
            F.max("text").alias("text")
        )
        examples = checkpoint(_featurize_examples(deduplicated))
        label_table = examples.select("doc_id", "label").toArrow().sort_by("doc_id")
        ids = label_table["doc_id"].to_numpy()
        classes = label_table["label"].to_numpy()
        zeros = np.zeros(FEATURES, np.float32)
        if classes.all() or not classes.any():
            intercept = math.inf if classes.all() else -math.inf
            return QualityModel(zeros, zeros, intercept=intercept)

        num_shards = min(math.ceil(len(ids) / EXAMPLES_PER_SHARD), MAX_SHARDS)
        is_holdout = F.pmod(F.hash("doc_id", F.lit("calibration")), HOLDOUT_FOLDS) == 0
        training = examples.filter(~is_holdout).coalesce(num_shards)
        model, duals = QualityModel(_log_count_ratios(training), zeros), np.zeros(
            len(ids)
        )
        for sweep in range(sweeps):
            model, duals = _descend(training, model, ids, duals, cost, sweep)
        return _calibrate_model(model, examples.filter(is_holdout).coalesce(num_shards))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return documents scoring at least `min_score`, preserving all columns and duplicate rows."""
    return documents.filter(model.score(documents.sparkSession) >= min_score)


def ngram_indicators(texts: pa.Array) -> SparseIndicators:
    """Return the hashed word and word-shape n-grams present in each text."""
    words = split_words(texts)
    word_hashes = hash_strings(pc.ascii_lower(words.spellings))[words.codes]
    shapes = _shape_hashes(words.spellings)[words.codes]
    shapes[1:][
        (np.diff(words.codes) == 0) & (np.diff(words.rows) == 0)
    ] = _REPEATED_WORD_MARKER
    keys = []
    groups = ((word_hashes, MAX_WORD_NGRAM), (shapes, MAX_SHAPE_NGRAM))
    for group, (unigrams, max_order) in enumerate(groups):
        ngrams = unigrams
        prefixes = (2 * words.rows + group) << VIEW_BITS
        for shift in range(max_order):
            if shift:
                ngrams = extend_hash(ngrams[:-1], unigrams[shift:])
            buckets = (ngrams >> np.uint64(64 - VIEW_BITS)).view(np.int64)
            keys.append(
                (prefixes[shift:] | buckets)[
                    prefixes[shift:] == prefixes[: len(ngrams)]
                ]
            )
    distinct_keys = sorted_distinct(np.concatenate(keys))
    offsets = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) * FEATURES)
    return SparseIndicators(distinct_keys & (FEATURES - 1), offsets)


def _shape_hashes(words: pa.Array) -> np.ndarray:
    """Hash word shapes, collapsing each run of lowercase, uppercase or digits to one character."""
    content, offsets = get_string_buffers(words)
    shapes = np.frombuffer(_SHAPES, np.uint8)[content]
    keep_mask = np.ones(len(shapes) + 1, bool)
    keep_mask[1:-1] = (shapes[1:] != shapes[:-1]) | ~np.isin(shapes[1:], list(b"aA0"))
    keep_mask[offsets] = True
    return hash_bytes(shapes[keep_mask[:-1]], np.cumsum(keep_mask)[offsets] - 1)


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), 2**40) / 2**40
    # Downsample first so the row count that tasks send to the final limit is near the sample size.
    downsampled = valid_labels.filter(
        sample_key * valid_labels.count() <= 2 * max_examples
    )
    deduplicated = downsampled.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    return deduplicated.orderBy(sample_key, "doc_id").limit(max_examples)


def _featurize_examples(labelled: DataFrame) -> DataFrame:
    def featurize_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            features, offsets = ngram_indicators(batch["text"])
            packed = [
                row.tobytes() for row in np.split(features.astype("<u4"), offsets[1:-1])
            ]
            yield batch.select(["doc_id", "label"]).append_column(
                "features", pa.array(packed)
            )

    return map_batches(
        labelled, featurize_batches, "doc_id long, label int, features binary"
    )


def _unpack_examples(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, SparseIndicators]]:
    """Yield the ids, labels and indicators of stored examples in chunks of a few megabytes."""
    for batch in batches:
        for rows in byte_ranges(batch["features"], 4 * BATCH_BYTES):
            content, offsets = get_string_buffers(batch["features"][rows])
            indicators = SparseIndicators(
                content.view("<u4").astype(np.int64), offsets // 4
            )
            yield batch["doc_id"][rows].to_numpy(), batch["label"][
                rows
            ].to_numpy(), indicators


def _sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Sum the vectors that `partition_fn` returns per partition, collecting only the total."""

    def emit_blocks(batches: Batches) -> Batches:
        for block, part in enumerate(
            np.array_split(partition_fn(batches).astype(np.float32), BLOCKS)
        ):
            yield pa.record_batch({"block": [block], "part": [part.tobytes()]})

    def sum_block(parts: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(part.as_buffer(), np.float32) for part in parts["part"]
        )
        return pa.table({"block": parts["block"][:1], "part": [total.tobytes()]})

    schema = "block long, part binary"
    by_block = (
        map_batches(df, emit_blocks, schema)
        .repartition(BLOCKS, "block")
        .groupBy("block")
    )
    totals = by_block.applyInArrow(sum_block, schema).toArrow().sort_by("block")
    return get_string_buffers(totals["part"].combine_chunks())[0].view(np.float32)


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Return each feature's log-count ratio of label 1 to label 0, with add-one smoothing."""

    def count_features(batches: Batches) -> np.ndarray:
        counts = np.zeros(2 * FEATURES, np.int32)
        for _, labels, (features, offsets) in _unpack_examples(batches):
            flat_indices = np.repeat(labels, np.diff(offsets)) * FEATURES + features
            np.add.at(counts, flat_indices, np.int32(1))
        return counts

    counts = _sum_over_partitions(examples, count_features).reshape(2, FEATURES) + 1
    negative, positive = counts / counts.sum(axis=1, keepdims=True)
    return np.log(positive / negative)


def _descend(
    examples: DataFrame,
    model: QualityModel,
    ids: np.ndarray,
    duals: np.ndarray,
    cost: float,
    seed: int,
) -> tuple[QualityModel, np.ndarray]:
    """Run one dual coordinate descent sweep per shard and return the size-weighted average."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast((model, ids, duals))

    def train_partition(batches: Batches) -> np.ndarray:
        initial_model, all_ids, initial_duals = broadcast_state.value
        weights = initial_model.weights.copy()
        bias = initial_model.bias
        alphas = initial_duals.copy()
        rng, num_examples = np.random.default_rng(seed), 0
        for doc_ids, labels, indicators in _unpack_examples(batches):
            split_points = indicators.offsets[1:-1]
            num_examples = num_examples + len(labels)
            features = np.split(indicators.features, split_points)
            values = np.split(indicators.scaled(initial_model.ratios)[1], split_points)
            dual_indices = np.searchsorted(all_ids, doc_ids)
            signs = (2 * labels - 1).tolist()
            for row in rng.permutation(PASSES_PER_SWEEP * len(labels)) % len(labels):
                x = values[row]
                alpha = float(alphas[dual_indices[row]])
                gradient = signs[row] * (float(weights[features[row]] @ x) + bias) - 1
                if gradient < 0 or alpha > 0:
                    delta = (
                        min(max(alpha - gradient / (float(x @ x) + 1), 0), cost) - alpha
                    )
                    weights[features[row]] += delta * signs[row] * x
                    bias += delta * signs[row]
                    alphas[dual_indices[row]] += delta
        return num_examples * np.concatenate(
            [[1, bias], weights, alphas], dtype=np.float32
        )

    totals = _sum_over_partitions(examples, train_partition)
    broadcast_state.destroy()
    _, (bias,), weights, duals = np.split(
        totals / max(totals[0], 1), [1, 2, 2 + FEATURES]
    )
    return replace(model, weights=weights, bias=float(bias)), duals


def _calibrate_model(model: QualityModel, holdout: DataFrame) -> QualityModel:
    """Fit the sigmoid by Newton's method. A weak prior on the defaults stabilises small samples."""
    broadcast_model = holdout.sparkSession.sparkContext.broadcast(model)

    def compute_margins(batches: Batches) -> Batches:
        for _, labels, indicators in _unpack_examples(batches):
            yield pa.record_batch(
                {"margin": broadcast_model.value.margins(indicators), "label": labels}
            )

    scored = map_batches(holdout, compute_margins, "margin double, label int").toArrow()
    broadcast_model.destroy()
    inputs = np.column_stack([scored["margin"].to_numpy(), np.ones(len(scored))])
    params = prior = np.array([model.slope, model.intercept])
    for _ in range(50):
        probabilities = _sigmoid(inputs @ params)
        gradient = (
            inputs.T @ (probabilities - scored["label"].to_numpy())
            + (params - prior) / 4
        )
        hessian = (
            inputs.T * (probabilities * (1 - probabilities)) @ inputs + np.eye(2) / 4
        )
        step = np.linalg.solve(hessian, gradient)
        params = params - step / max(1, np.linalg.norm(step))
    return replace(model, slope=float(params[0]), intercept=float(params[1]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
