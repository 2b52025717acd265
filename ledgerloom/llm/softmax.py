"""Task-local language model training and scoring: a class-factored softmax over hashed features."""

import copy
from typing import Self

import numpy as np

from ledgerloom.llm.words import mix64

BRANCHES = 16
LEVELS = 3
LEAVES = BRANCHES**LEVELS
END_LEAF = LEAVES - 1

# Each feature kind has its own range of weight rows, so sparse kinds do not collide with others.
FEATURE_KINDS = ("class_bigram", "bigram", "trigram", "skip")
ROWS_PER_KIND = 1 << 17
WEIGHT_ROWS = len(FEATURE_KINDS) * ROWS_PER_KIND

# Small enough that the weight rows used by one step fit in the CPU cache.
TOKENS_PER_STEP = 512
# Row indices and learning rates do not depend on the weights, so precompute them for many steps.
TOKENS_PER_PLAN = 64 * TOKENS_PER_STEP
LEARNING_RATE = 1.0
# Pseudo-count added to each row's visits, so that a single token cannot cause a large update.
PRIOR_VISITS = 16
LOGIT_LIMIT = 40

_ROW_DTYPE = np.dtype((np.void, 4 * BRANCHES))
_ROWS_PER_STEP = len(FEATURE_KINDS) * LEVELS * TOKENS_PER_STEP
_BRANCH_OFFSETS = BRANCHES * np.arange(LEVELS * TOKENS_PER_STEP)
_PAIRS_PER_ROW = BRANCHES // 2
_PAIR_INDICES = np.tile(np.arange(_PAIRS_PER_ROW), LEVELS * TOKENS_PER_STEP)
_LEAVES_PER_BRANCH = BRANCHES ** np.arange(LEVELS)[::-1, None]
_LEVEL_OFFSETS = (BRANCHES ** np.arange(LEVELS)[:, None] - 1) // (BRANCHES - 1)
# Root-to-leaf paths, indexed by level and leaf: the node visited and the branch taken.
_PATH_NODES = _LEVEL_OFFSETS + np.arange(LEAVES) // (_LEAVES_PER_BRANCH * BRANCHES)
_PATH_BRANCHES = np.arange(LEAVES) // _LEAVES_PER_BRANCH % BRANCHES


class FactoredSoftmax:
    """Predicts the next leaf from the previous two. An untrained model predicts the prior `masses`.

    Methods take the concatenated `leaves` of a batch of texts, and each text's offset in `starts`.
    """

    def __init__(self, masses: np.ndarray):
        self.masses = masses
        sizes = _LEAVES_PER_BRANCH.ravel()
        masses_by_level = [
            masses.reshape(-1, BRANCHES, size).sum(axis=2) for size in sizes
        ]
        branches = np.concatenate(masses_by_level) + np.finfo(np.float32).tiny
        self._priors = np.log(branches / branches.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        self.weights = _aligned_zeros(WEIGHT_ROWS)
        self.visits = np.zeros(WEIGHT_ROWS)

    def __setstate__(self, state: dict) -> None:
        """Give a copied or unpickled model its own visit counts and cache-aligned weights."""
        vars(self).update(
            state, weights=_aligned_zeros(WEIGHT_ROWS), visits=state["visits"].copy()
        )
        self.weights[:] = state["weights"]

    def copy(self) -> Self:
        """Return a copy that can be trained independently."""
        return copy.copy(self)

    def log_odds(self, leaves: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return log10(P(leaf | context) / prior mass of the leaf) for each token.

        Each distinct trigram is scored once, in sorted order so that neighbours share weight rows.
        """
        prev1, prev2 = _previous_leaves(leaves, starts)
        keys = (prev1 * LEAVES + leaves) * LEAVES + prev2
        trigrams, inverse = np.unique(keys, return_inverse=True)
        log_odds = np.empty(len(trigrams))
        for batch in _batch_slices(len(trigrams), TOKENS_PER_PLAN):
            log_odds[batch] = self._trigram_log_odds(trigrams[batch])
        return log_odds[inverse]

    def learn(self, leaves: np.ndarray, starts: np.ndarray) -> None:
        """Run one epoch of mini-batch gradient descent over the shuffled tokens."""
        order = np.random.default_rng(len(leaves)).permutation(len(leaves))
        prev1, prev2 = _previous_leaves(leaves, starts)
        buffer = _aligned_zeros(_ROWS_PER_STEP)
        for batch in _batch_slices(len(order), TOKENS_PER_PLAN):
            indices = order[batch]
            contexts, targets = (
                _context_rows(prev1[indices], prev2[indices]),
                leaves[indices],
            )
            steps = _batch_slices(len(indices), TOKENS_PER_STEP)
            step_inputs = [
                _nodes_and_rows(contexts[:, step], targets[step]) for step in steps
            ]
            plan = self._visit([rows for _, rows in step_inputs])
            for step, (nodes, rows), (rates, is_duplicate) in zip(
                steps, step_inputs, plan
            ):
                weights = self._read(rows, buffer)
                gradient, normalizers = self._predict(nodes, weights)
                gradient /= _repeat_per_branch(-normalizers)
                gradient.ravel()[_target_branch_indices(targets[step])] += 1
                for feature_args in zip(rows, weights, rates, is_duplicate):
                    self._descend(gradient, *feature_args)

    def _trigram_log_odds(self, trigrams: np.ndarray) -> np.ndarray:
        prev1, leaves, prev2 = np.unravel_index(trigrams, (LEAVES,) * 3)
        contexts = _context_rows(prev1, prev2)
        buffer = _aligned_zeros(_ROWS_PER_STEP)
        probs = np.empty(len(leaves))
        for step in _batch_slices(len(leaves), TOKENS_PER_STEP):
            nodes, rows = _nodes_and_rows(contexts[:, step], leaves[step])
            scores, normalizers = self._predict(nodes, self._read(rows, buffer))
            branch_probs = (
                scores.take(_target_branch_indices(leaves[step])) / normalizers
            )
            probs[step] = branch_probs.reshape(LEVELS, -1).prod(axis=0, dtype=float)
        return np.log10(probs / self.masses[leaves])

    def _visit(
        self, rows_by_step: list[np.ndarray]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Update row visit counts and return each step's learning rates and duplicate mask.

        The mask flags all but the last occurrence of a row within a step. A row's learning rate
        decays with the square root of its total visits and with its count in the current step, so
        that a text repeating one phrase cannot destabilize its weights.
        """
        last_position_by_row = np.empty(WEIGHT_ROWS, np.int16)
        plan = []
        all_positions = np.arange(_ROWS_PER_STEP, dtype=np.int16)
        for rows_by_kind in rows_by_step:
            rows = rows_by_kind.ravel()
            pos = all_positions[: rows_by_kind.size]
            last_position_by_row[rows] = pos
            last_pos = last_position_by_row.take(rows)
            step_counts = np.bincount(last_pos).astype(float).take(last_pos)
            visits = self.visits.take(rows) + step_counts
            self.visits[rows] = visits
            rates = 1 / (np.sqrt(visits + PRIOR_VISITS) / LEARNING_RATE + step_counts)
            shape = rows_by_kind.shape
            plan.append(
                (
                    rates.astype(np.float32).reshape(shape),
                    (last_pos != pos).reshape(shape),
                )
            )
        return plan

    def _descend(
        self,
        gradient: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        rates: np.ndarray,
        is_duplicate: np.ndarray,
    ) -> None:
        """Apply a gradient update to `rows`, whose current values are `weights`.

        Whole-row assignment is fast but applies only the last update to a duplicated row. The rest
        are scatter-added afterwards, viewed as complex numbers to update two weights at a time.
        """
        updates = _repeat_per_branch(rates)
        updates *= gradient
        weights += updates
        self.weights.view(_ROW_DTYPE).ravel()[rows] = weights.view(_ROW_DTYPE).ravel()
        (duplicates,) = is_duplicate.nonzero()
        pair_indices = (rows.take(duplicates) * _PAIRS_PER_ROW).repeat(_PAIRS_PER_ROW)
        pair_indices += _PAIR_INDICES[: len(pair_indices)]
        remaining_updates = updates.take(duplicates, axis=0).view(np.complex64)
        np.add.at(
            self.weights.view(np.complex64).ravel(),
            pair_indices,
            remaining_updates.ravel(),
        )

    def _read(self, rows: np.ndarray, buffer: np.ndarray) -> np.ndarray:
        """Gather weight rows into `buffer`. Clip mode avoids the copy made for bounds checking."""
        out = buffer[: rows.size].reshape(*rows.shape, BRANCHES)
        return self.weights.take(rows, axis=0, out=out, mode="clip")

    def _predict(
        self, nodes: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unnormalized branch probabilities and their sum for each node."""
        scores = self._priors.take(nodes, axis=0)
        for feature_weights in weights:
            scores += feature_weights
        np.exp(scores.clip(-LOGIT_LIMIT, LOGIT_LIMIT, out=scores), out=scores)
        return scores, np.einsum("ij->i", scores)


def _aligned_zeros(num_rows: int) -> np.ndarray:
    """Allocate zeroed rows of one cache line each. With NumPy's alignment, each would span two."""
    buffer = np.zeros((num_rows + 1) * _ROW_DTYPE.itemsize, np.uint8)
    offset = -buffer.ctypes.data % _ROW_DTYPE.itemsize
    return np.ndarray((num_rows, BRANCHES), np.float32, buffer, offset)


def _repeat_per_branch(values: np.ndarray) -> np.ndarray:
    """Repeat each value once per branch, which is faster than broadcasting on rows this short."""
    return values.repeat(BRANCHES).reshape(-1, BRANCHES)


def _batch_slices(length: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]


def _nodes_and_rows(
    contexts: np.ndarray, leaves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens' path nodes in level order, and their weight rows per feature kind."""
    nodes = _PATH_NODES.take(leaves, axis=1)
    return nodes.ravel(), (contexts[:, None, :] ^ nodes).reshape(len(contexts), -1)


def _target_branch_indices(leaves: np.ndarray) -> np.ndarray:
    """Return the index of each path node's target branch in the flattened scores."""
    return (
        _BRANCH_OFFSETS[: LEVELS * len(leaves)]
        + _PATH_BRANCHES.take(leaves, axis=1).ravel()
    )


def _previous_leaves(
    leaves: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves one and two positions before each token. `END_LEAF` precedes each text."""
    leaves = leaves.astype(np.int64, copy=False)
    prev1 = np.roll(leaves, 1)
    prev2 = np.roll(leaves, 2)
    prev2[starts] = END_LEAF
    return prev1, prev2


def _context_rows(prev1: np.ndarray, prev2: np.ndarray) -> np.ndarray:
    """Hash each token's context to one weight row per feature kind."""
    features = {
        "class_bigram": prev1 // BRANCHES,
        "bigram": prev1,
        "trigram": prev1 * LEAVES + prev2,
        "skip": prev2,
    }
    rows = np.empty((len(features), len(prev1)), np.intp)
    for kind, name in enumerate(FEATURE_KINDS):
        rows[kind] = mix64(features[name].astype(np.uint64)) & np.uint64(
            ROWS_PER_KIND - 1
        )
        rows[kind] += kind * ROWS_PER_KIND
    return rows
