"""Bayesian pruning of MinHash candidates (BayesLSH-Lite; Satuluri and Parthasarathy, 2012), and exact overlaps."""

from math import comb

import numpy as np

from shelftally.llm import ragged

_PAIR_BATCH_SIZE = 1 << 15
_COLUMN_BATCH_SIZE = 2048


def posterior_tail_probability(
    threshold: float, matches: int, n_compared: int
) -> float:
    """Return the posterior probability that the similarity is at least `threshold`, under a uniform prior.

    The posterior is Beta(matches + 1, n_compared - matches + 1), whose upper tail is a binomial sum.
    """
    trials = n_compared + 1
    return sum(
        comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


def pruning_schedule(
    threshold: float, tolerance: float, n_hashes: int, step: int
) -> list[tuple[int, int]]:
    """Return (hashes compared, minimum matches to retain a pair) after every `step` MinHash values."""
    return [
        (
            n_compared,
            sum(
                posterior_tail_probability(threshold, k, n_compared) < tolerance
                for k in range(n_compared)
            ),
        )
        for n_compared in range(step, n_hashes + 1, step)
    ]


def prune(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    schedule: list[tuple[int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that pass the pruning schedule, skipping the remaining hashes once a pair is pruned."""
    retained_pairs = [np.empty((2, 0), np.int64)]
    for pair_start in range(0, len(left), _PAIR_BATCH_SIZE):
        a = left[pair_start : pair_start + _PAIR_BATCH_SIZE]
        b = right[pair_start : pair_start + _PAIR_BATCH_SIZE]
        matches, offset = np.zeros(len(a), np.int64), 0
        for n_compared, min_matches in schedule:
            matches += np.count_nonzero(
                signatures[a, offset:n_compared] == signatures[b, offset:n_compared],
                axis=1,
            )
            keep_mask = matches >= min_matches
            a = a[keep_mask]
            b = b[keep_mask]
            matches = matches[keep_mask]
            offset = n_compared
        retained_pairs.append(np.stack([a, b]))
    return tuple(np.concatenate(retained_pairs, axis=1))


def intersection_sizes(
    elements: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size for each pair of sets.

    Elements that occur in multiple sets are packed into bitsets, so one AND compares 64 elements of a pair.
    """
    _, column, frequency = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = frequency > 1
    set_idx = ragged.parent_indices(offsets)[is_shared[column]]
    column = (np.cumsum(is_shared) - 1)[column[is_shared[column]]]

    sizes = np.zeros(len(left), np.int64)
    for column_start in range(0, int(is_shared.sum()), _COLUMN_BATCH_SIZE):
        in_batch = (column >= column_start) & (
            column < column_start + _COLUMN_BATCH_SIZE
        )
        bit_positions = column[in_batch] - column_start
        membership = np.zeros(
            (len(offsets) - 1, int(bit_positions.max()) // 64 * 64 + 64), bool
        )
        membership[set_idx[in_batch], bit_positions] = True
        bitsets = np.packbits(membership, axis=1).view(np.uint64)
        for pair_start in range(0, len(left), _PAIR_BATCH_SIZE):
            pairs = slice(pair_start, pair_start + _PAIR_BATCH_SIZE)
            sizes[pairs] += np.bitwise_count(
                bitsets[left[pairs]] & bitsets[right[pairs]]
            ).sum(axis=1, dtype=np.int64)
    return sizes
