"""Deobfuscate leetspeak, inserted separators and repeated characters with a noisy-channel model.

Each character has a few candidates, each with a channel cost: keep it, substitute a letter, or
delete it. Viterbi decoding finds the path through this lattice that minimizes the sum of channel
costs and character 4-gram model costs. All costs are negative natural logarithms.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftally.llm import ragged
from shelftally.llm.columns import valid_text
from shelftally.llm.texts import (
    letter_mask,
    lower_code_points,
    make_text_udf,
    text_slices,
)

# Candidate letters for each leetspeak character.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Separators inserted into a word to obfuscate it.
JOINERS = "*-._~"

_SUBSTITUTION_COST = 1.0
_SYMBOL_IN_WORD_COST = 4.0
_LIKELY_DROP_COST = 0.5
_UNLIKELY_DROP_COST = 6.0
# A single space or doubled letter is a deletion candidate only near a character with at least this surprisal.
_SURPRISAL_THRESHOLD = 9.0

# The model has 32 symbols: 0 for non-letters, a-z, and five buckets for all other letters.
_ORDER, _SYMBOL_BITS = 4, 5
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_ORDER - 1)
_PADDING = "\n" * _ORDER
_DELETION_SENTINEL = 0xFFFFFFFF
_MAX_SEGMENT_LENGTH = 512

_LEET_LETTERS = (
    np.array([LEET.get(chr(code), "") for code in range(128)], "<U2")
    .view("<u4")
    .reshape(-1, 2)
)
_IS_LEET = _LEET_LETTERS[:, 0] > 0
_IS_JOINER = np.array([chr(code) in JOINERS for code in range(128)])


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram model: the cost of each symbol given the previous three, in a flat 4 MB array."""

    costs: np.ndarray

    def restored(self, text: Column) -> Column:
        """Return the most likely deobfuscated text, lowercased. Null becomes an empty string."""
        return make_text_udf(self.restore, "string")(text)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate one batch of texts within a task. This is the UDF body of `restored`."""
        characters, offsets = lower_code_points(texts, _PADDING)
        is_letter = letter_mask(characters)
        ngrams = _ngram_ids(_encode_symbols(characters, is_letter))
        positions, candidates, costs = _build_lattice(
            characters, is_letter, self.costs[ngrams] >= _SURPRISAL_THRESHOLD
        )

        # All paths merge after three unambiguous characters, so segments can be decoded in parallel.
        is_run_start = ragged.run_starts(positions - np.arange(len(positions)))
        index_in_run = (
            np.arange(len(positions))
            - np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
        )
        starts = np.flatnonzero(index_in_run % _MAX_SEGMENT_LENGTH == 0)
        contexts = ngrams[positions[starts] - 1] % _NUM_CONTEXTS
        best_choices = self._viterbi(
            np.append(starts, len(positions)), contexts, candidates, costs
        )

        decoded = characters.copy()
        decoded[positions] = candidates[np.arange(len(positions)), best_choices]
        offsets = offsets - np.searchsorted(
            positions[decoded[positions] == _DELETION_SENTINEL], offsets
        )
        joined = decoded[decoded != _DELETION_SENTINEL].tobytes().decode("utf-32-le")
        pad_len = len(_PADDING)
        return pa.array(
            [
                joined[start + pad_len : stop - pad_len]
                for start, stop in pairwise(offsets)
            ],
            pa.string(),
        )

    def _viterbi(
        self,
        bounds: np.ndarray,
        contexts: np.ndarray,
        candidates: np.ndarray,
        costs: np.ndarray,
    ) -> np.ndarray:
        """Return the index of the best candidate at each position. A path's state is its last three symbols."""
        lengths = np.diff(bounds)
        is_deletion = candidates == _DELETION_SENTINEL
        code_points = np.where(is_deletion, 0, candidates).ravel()
        symbols = _encode_symbols(code_points, letter_mask(code_points)).reshape(
            candidates.shape
        )
        segment = np.arange(len(lengths))
        state = contexts.astype(np.int64)
        path_cost = np.zeros(len(lengths))
        backpointers = []
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths[segment] > step)
            path, choice = np.nonzero(costs[bounds[segment[active]] + step] < np.inf)
            parent = active[path]
            segment, state = segment[parent], state[parent]
            pos = bounds[segment] + step
            ngram = state << _SYMBOL_BITS | symbols[pos, choice]
            deleted = is_deletion[pos, choice]
            path_cost = (
                path_cost[parent]
                + costs[pos, choice]
                + np.where(deleted, 0, self.costs[ngram])
            )
            # The state is irrelevant at a segment's last step, so collapse it to keep only the best path.
            state = np.where(deleted, state, ngram % _NUM_CONTEXTS) * (
                lengths[segment] > step + 1
            )
            key = segment * _NUM_CONTEXTS + state
            order = np.lexsort((path_cost, key))
            best = order[ragged.run_starts(key[order])]
            segment = segment[best]
            state = state[best]
            path_cost = path_cost[best]
            backpointers.append(
                (
                    pos[best],
                    choice[best],
                    parent[best],
                    np.flatnonzero(lengths[segment] == step + 1),
                )
            )

        best_choices = np.zeros(len(candidates), np.int64)
        paths = np.empty(0, np.int64)
        for pos, choice, parent, finished in reversed(backpointers):
            paths = np.append(paths, finished)
            best_choices[pos[paths]] = choice[paths]
            paths = parent[paths]
        return best_choices


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character 4-gram model on the full texts, smoothed with Witten-Bell interpolation.

    Null and empty texts contribute no letters, duplicate rows are counted each time, and an empty
    DataFrame yields a uniform model.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_SYMBOLS**_ORDER, np.int64)
        for texts in (batch["text"].drop_null() for batch in batches):
            for row_slice in text_slices(texts):
                characters, _ = lower_code_points(texts[row_slice], _PADDING)
                np.add.at(
                    counts,
                    _ngram_ids(_encode_symbols(characters, letter_mask(characters))),
                    1,
                )
        observed_ids = np.flatnonzero(counts)
        yield pa.record_batch([observed_ids, counts[observed_ids]], ["ngram", "n"])

    partial_counts = docs.select(valid_text().alias("text")).mapInArrow(
        count_ngrams, "ngram long, n long"
    )
    ngram_counts = partial_counts.groupBy("ngram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_NUM_SYMBOLS**_ORDER)
    counts[ngram_counts["ngram"].to_numpy()] = ngram_counts["n"].to_numpy()

    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for order in range(1, _ORDER + 1):
        table = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
        num_successors = np.maximum(np.count_nonzero(table, axis=-1, keepdims=True), 1)
        probabilities = (table + num_successors * probabilities) / (
            table.sum(axis=-1, keepdims=True) + num_successors
        )
    return CharacterModel(-np.log(probabilities).astype(np.float32).ravel())


def _encode_symbols(characters: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    symbols = (characters.astype(np.uint8) & (_NUM_SYMBOLS - 1)) * is_letter
    non_ascii = np.flatnonzero(is_letter & (characters > 127))
    symbols[non_ascii] = 27 + characters[non_ascii] % 5
    return symbols


def _ngram_ids(symbols: np.ndarray) -> np.ndarray:
    """Return the id of the 4-gram ending at each position."""
    ngrams = symbols.astype(np.int32)
    for offset in range(1, _ORDER):
        ngrams[offset:] |= symbols[:-offset].astype(np.int32) << _SYMBOL_BITS * offset
    return ngrams


def _build_lattice(
    characters: np.ndarray, is_letter: np.ndarray, is_rare: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the positions where paths can differ, with candidates (keep, delete, two substitutions) and costs."""

    def lag(mask: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(mask, offset)

    def lead(mask: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(mask, -offset)

    codes = np.minimum(characters, 127).astype(np.uint8)
    is_leet_char = _IS_LEET[codes]
    is_word_char = is_letter | is_leet_char
    is_separator = (
        ~is_word_char & lag(is_word_char) & lead(is_word_char) & (codes != ord("\n"))
    )
    is_isolated = is_word_char & ~lag(is_word_char) & ~lead(is_word_char)
    is_spacer = is_separator & lag(is_isolated) & lead(is_isolated)
    splits_word = (is_spacer & (lag(is_spacer, 2) | lead(is_spacer, 2))) | (
        is_separator & _IS_JOINER[codes]
    )

    # Only treat characters as leetspeak in words that contain a letter, so numbers are preserved.
    run_positions = np.flatnonzero(is_leet_char | splits_word)
    run_ids = np.cumsum(
        ragged.run_starts(run_positions - np.arange(len(run_positions)))
    )
    in_word = np.zeros(len(characters), bool)
    in_word[run_positions] = (
        np.bincount(
            run_ids, is_letter[run_positions - 1] | is_letter[run_positions + 1]
        )[run_ids]
        > 0
    )
    is_leet = is_leet_char & in_word

    is_repeat = (is_letter | is_leet) & (characters == lag(characters))
    likely_drop = (splits_word & in_word) | (
        is_repeat & (lag(is_repeat) | lead(is_repeat))
    )
    unlikely_drop = (is_repeat | is_separator) & (
        is_rare | lag(is_rare) | lead(is_rare) | lead(is_rare, 2)
    )

    is_ambiguous = is_leet | likely_drop | unlikely_drop
    pos = np.flatnonzero(
        np.logical_or.reduce([lag(is_ambiguous, offset) for offset in range(_ORDER)])
    )
    deletions = np.full(len(pos), _DELETION_SENTINEL, np.uint32)
    candidates = np.column_stack(
        [characters[pos], deletions, _LEET_LETTERS[codes[pos]]]
    )
    costs = np.full(candidates.shape, np.inf, np.float32)
    is_digit = (codes[pos] >= ord("0")) & (codes[pos] <= ord("9"))
    costs[:, 0] = _SYMBOL_IN_WORD_COST * (
        is_leet[pos] & (is_digit | is_letter[pos + 1] & (codes[pos] != ord("(")))
    )
    costs[unlikely_drop[pos], 1] = _UNLIKELY_DROP_COST
    costs[likely_drop[pos], 1] = _LIKELY_DROP_COST
    costs[:, 2:][is_leet[pos, None] & (candidates[:, 2:] > 0)] = _SUBSTITUTION_COST
    return pos, candidates, costs
