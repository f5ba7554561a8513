"""Plan which chunk lengths share a sequence, using only a histogram of lengths.

The plan repeats each pattern as often as the counts allow, so its cost depends on the sequence
capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]


class SumIndex:
    """Index of the remaining chunks by the sums of one, two and three of their lengths.

    The index is a perfect hash: `_ways[k][total]` counts the ordered ways to write `total` as a sum of
    `k` available lengths. When a length is exhausted, its terms are removed from all three tables in linear time.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(3):
            self._ways.append(
                np.convolve(self._ways[-1], self.counts > 0)[: capacity + 1]
            )

    def longest(self, max_length: int, reserved: Pattern = ()) -> int:
        """Return the longest available length up to `max_length`, excluding `reserved` chunks, or 0 if none."""
        return int(
            np.flatnonzero(self._free(reserved)[: max_length + 1]).max(initial=0)
        )

    def complement(self, gap: int, reserved: Pattern) -> Pattern | None:
        """Return the fewest lengths (at most three) that sum to `gap`, excluding `reserved` chunks, or None.

        Ties go to the most balanced combination, which saves the short chunks that are easiest to place.
        """
        available = self._free(reserved)
        return next(
            (
                pattern
                for n_terms in range(4)
                if (pattern := self._sum_of(n_terms, gap, gap, available)) is not None
            ),
            None,
        )

    def consume(self, pattern: Pattern) -> int:
        """Consume the pattern's chunks as many times as the counts allow and return the number of repeats."""
        required_counts = Counter(pattern)
        repeats = min(
            int(self.counts[length]) // required
            for length, required in required_counts.items()
        )
        for length, required in required_counts.items():
            self.counts[length] -= repeats * required
            if not self.counts[length]:
                self._forget(length)
        return repeats

    def _sum_of(
        self, n_terms: int, total: int, max_length: int, available: np.ndarray
    ) -> Pattern | None:
        if not self._ways[n_terms][total]:
            return None
        if n_terms == 0:
            return ()
        candidates = np.arange(-(-total // n_terms), min(total, max_length) + 1)
        for length in candidates[
            (available[candidates] > 0)
            & (self._ways[n_terms - 1][total - candidates] > 0)
        ].tolist():
            available[length] -= 1
            rest = self._sum_of(n_terms - 1, total - length, length, available)
            available[length] += 1
            if rest is not None:
                return (length, *rest)
        return None

    def _free(self, reserved: Pattern) -> np.ndarray:
        return self.counts - np.bincount(
            np.array(reserved, np.int64), minlength=len(self.counts)
        )

    def _forget(self, length: int) -> None:
        """Remove `length` by updating the powers of the generating polynomial S to those of S - x**length."""
        identity, single, pair, triple = self._ways

        def shift(coeffs: np.ndarray, multiple: int) -> np.ndarray:
            return np.concatenate([np.zeros(multiple * length, np.int64), coeffs])[
                : len(coeffs)
            ]

        triple -= 3 * shift(pair, 1) - 3 * shift(single, 2) + shift(identity, 3)
        pair -= 2 * shift(single, 1) - shift(identity, 2)
        single -= shift(identity, 1)


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return (length pattern, sequence count) pairs that together cover every chunk in `counts`.

    Start each sequence with the longest chunk, then look up at most three more that fill it exactly.
    If there is no such combination, add the longest chunk that fits and retry with the remaining space.
    Starting chunks that lead to no exact fill fall back to best-fit decreasing.
    """
    index = SumIndex(counts, capacity)
    plan = []
    residuals = {}
    while first_length := index.longest(capacity):
        pattern = (first_length,)
        while (
            complement := index.complement(capacity - sum(pattern), pattern)
        ) is None:
            if not (next_length := index.longest(capacity - sum(pattern), pattern)):
                break
            pattern += (next_length,)
        if complement is None:
            residuals[first_length] = index.consume((first_length,))
        else:
            plan.append((pattern + complement, index.consume(pattern + complement)))
    return plan + best_fit(residuals, capacity)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Pack chunks using best-fit decreasing, filling all sequences with the same pattern in one step."""
    groups: list[tuple[int, Pattern, int]] = []
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            best_idx = bisect_left(groups, (length,))
            gap, pattern, n_sequences = (
                groups.pop(best_idx)
                if best_idx < len(groups)
                else (capacity, (), remaining)
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                groups,
                (
                    gap - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if pattern and n_filled < n_sequences:
                insort(groups, (gap, pattern, n_sequences - n_filled))
            remaining -= per_sequence * n_filled
    return [(pattern, n_sequences) for _, pattern, n_sequences in groups]
