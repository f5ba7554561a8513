"""A suffix array over one shard of training text, with vectorized search for many test suffixes.

Texts are arrays of word ids. `SEPARATOR_ID` terminates every text and matches nothing, not even itself.
"""

from collections.abc import Iterator

import numpy as np

from shelftally.llm import ragged

SEPARATOR_ID = 0

_OCCURRENCE_BATCH_SIZE = 1 << 20


class SuffixArray:
    """The suffixes of `text` that begin with a word, sorted lexicographically up to the next separator."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self.suffixes = _sort_suffixes(text)

    def maximal_matches(self, query: np.ndarray, min_lengths: np.ndarray) -> np.ndarray:
        """Return (text start, query start, length) rows for all matches that cannot be extended on either side.

        `min_lengths` gives the minimum match length for each query start. Every query suffix tracks
        the range of text suffixes that match it so far. Each additional word narrows all ranges by
        binary search, and the suffixes that drop out of a range are right-maximal matches.
        """
        starts = np.flatnonzero(query != SEPARATOR_ID)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.suffixes))
        matches, depth = [np.empty((0, 3), np.int64)], 0
        while len(starts):
            words = query[starts + depth]
            next_low = self._first_not_below(words, depth, low, high)
            next_high = np.where(
                words == SEPARATOR_ID,
                next_low,
                self._first_not_below(words + 1, depth, next_low, high),
            )
            long_enough = depth >= min_lengths[starts]
            for begin, end in ((low, next_low), (next_high, high)):
                matches += self._left_maximal(
                    query,
                    starts[long_enough],
                    begin[long_enough],
                    end[long_enough],
                    depth,
                )
            active = next_low < next_high
            starts = starts[active]
            low = next_low[active]
            high = next_high[active]
            depth = depth + 1
        return np.concatenate(matches)

    def _first_not_below(
        self, words: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            mid = (low[pending] + high[pending]) // 2
            is_less = self.text[self.suffixes[mid] + depth] < words[pending]
            low[pending[is_less]] = mid[is_less] + 1
            high[pending[~is_less]] = mid[~is_less]
            pending = pending[low[pending] < high[pending]]
        return low

    def _left_maximal(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        begin: np.ndarray,
        end: np.ndarray,
        length: int,
    ) -> Iterator[np.ndarray]:
        counts = end - begin
        for batch in ragged.batch_slices(counts, _OCCURRENCE_BATCH_SIZE):
            text_starts = self.suffixes[
                ragged.concat_ranges(begin[batch], counts[batch])
            ]
            query_starts = np.repeat(starts[batch], counts[batch])
            is_maximal = (query[query_starts - 1] == SEPARATOR_ID) | (
                query[query_starts - 1] != self.text[text_starts - 1]
            )
            yield np.column_stack(
                [text_starts, query_starts, np.full(len(text_starts), length)]
            )[is_maximal]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only the groups still tied (Larsson and Sadakane, 2007)."""
    positions = np.flatnonzero(text != SEPARATOR_ID)
    separator_positions = np.flatnonzero(text == SEPARATOR_ID)
    words_left = np.repeat(
        separator_positions, np.diff(separator_positions, prepend=-1)
    ) - np.arange(len(text))

    # The first sort key packs as many words as fit in 63 bits.
    bits = max(int(text.max()).bit_length(), 1)
    depth = 63 // bits
    keys = np.zeros(len(positions), np.int64)
    ends = positions + words_left[positions]
    for step in range(depth):
        keys = keys << bits | text[np.minimum(positions + step, ends)]

    suffixes = positions.copy()
    ranks = np.zeros(len(text), np.int64)
    slots = np.arange(len(positions))
    while len(positions):
        order = np.argsort(keys)
        positions = positions[order]
        is_group_start = ragged.run_starts(keys[order])
        suffixes[slots] = positions
        ranks[positions] = np.maximum.accumulate(np.where(is_group_start, slots + 1, 0))
        tied = ~(is_group_start & np.append(is_group_start[1:], True)) & (
            words_left[positions] >= depth
        )
        positions, slots = positions[tied], slots[tied]
        keys = ranks[positions] * (len(text) + 1) + ranks[positions + depth]
        depth *= 2
    return suffixes
