"""Batches of texts as NumPy arrays of words, word hashes and characters, for use inside Spark tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelftally.llm import ragged

# Arrays derived from this much text stay in the processor's cache, and bound a task's memory.
SLICE_BYTES = 1 << 19

# Byte tables that lower-case A-Z and turn every separator into 0. A word is a run of ASCII letters,
# digits and non-ASCII characters; a token is a run of anything but white space and control codes.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
TOKEN_BYTES = bytes(byte if byte > 32 else 0 for byte in range(256)).lower()

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_LETTER = np.array([chr(code).isalpha() for code in range(1 << 16)])


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Stretches of whole texts with about `slice_bytes` in each."""
    return ragged.batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, slice_bytes
    )


def make_text_udf(
    compute: Callable[..., pa.Array], returns: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Make a column function of one that maps Arrow arrays, texts first, to an array with a value per row.

    `compute` sees one slice of a batch at a time, with null texts made empty.
    """

    def by_slice(*columns: pa.Array) -> pa.Array:
        texts, *others = columns
        return pa.concat_arrays(
            [
                compute(texts[rows].fill_null(""), *[column[rows] for column in others])
                for rows in text_slices(texts, slice_bytes)
            ]
        )

    by_slice.__name__ = compute.__name__
    return arrow_udf(by_slice, returns)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values one-to-one (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each place, a hash of the `size` values from there on; values past the end count as 0."""
    padded = np.concatenate([hashes, np.zeros(size - 1, np.uint64)])
    rolled = hashes.copy()
    for step in range(1, size):
        rolled *= _GOLDEN_RATIO_64
        rolled += padded[step : step + len(hashes)]
    return mix64(rolled)


def gram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Per list of word hashes, the hashes of all runs of `size` words in order, with their offsets."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return rolling_hashes(hashes, size)[
        ragged.concat_ranges(offsets[:-1], counts)
    ], ragged.lengths_to_offsets(counts)


@dataclass(frozen=True)
class Words:
    """The words of some texts: word `i` has `lengths[i]` bytes from `data[starts[i]]`; `offsets` has each text's."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes = WORD_BYTES) -> "Words":
        """Split texts, none of them null, where `table` maps a byte to 0."""
        raw, bounds = _concat_padded_texts(texts, " ")
        data = np.frombuffer(raw.translate(table) + bytes(8), np.uint8)
        inside = data != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts = np.ascontiguousarray(edges[::2])
        return cls(data, starts, edges[1::2] - starts, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """The bytes of every word, for exact comparisons."""
        buffers = [
            None,
            pa.py_buffer(ragged.lengths_to_offsets(self.lengths)),
            pa.py_buffer(self.data[self.data != 0]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def heads(self, size: int = 8) -> np.ndarray:
        """The first `size` bytes of every word, eight at most, as one number."""
        return self._read(self.starts, np.minimum(self.lengths, size))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every whole word."""
        hashes = mix64(self.heads())
        long = np.flatnonzero(self.lengths > 8)
        blocks = (self.lengths[long] - 1) // 8
        word = np.repeat(long, blocks)
        skipped = 8 * ragged.concat_ranges(np.ones_like(blocks), blocks)
        rest = self._read(
            self.starts[word] + skipped, np.minimum(self.lengths[word] - skipped, 8)
        )
        np.add.at(
            hashes, word, mix64(rest + skipped.astype(np.uint64) * _GOLDEN_RATIO_64)
        )
        return hashes

    def _read(self, places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        overlapping = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return overlapping[places] & _LOW_BYTE_MASKS[sizes]


def lower_code_points(texts: pa.Array, margin: str) -> tuple[np.ndarray, np.ndarray]:
    """The characters of the lower-cased texts, each with `margin` on both sides, and their offsets."""
    texts = pc.utf8_lower(texts)
    raw, _ = _concat_padded_texts(texts, margin)
    lengths = pc.utf8_length(texts).to_numpy() + 2 * len(margin)
    return np.frombuffer(
        raw.decode().encode("utf-32-le"), "<u4"
    ), ragged.lengths_to_offsets(lengths)


def letter_mask(code_points: np.ndarray) -> np.ndarray:
    """Marks the characters that Unicode classes as letters."""
    letters = _IS_LETTER.take(code_points, mode="clip")
    rare = np.flatnonzero(code_points >= len(_IS_LETTER))
    letters[rare] = np.char.isalpha(code_points[rare].view("<U1"))
    return letters


def _concat_padded_texts(texts: pa.Array, margin: str) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of the texts, each between two margins, and where each begins."""
    framed = pc.binary_join_element_wise(margin, texts.cast(pa.string()), margin, "")
    bounds = np.frombuffer(framed.buffers()[1], np.int32, len(framed) + 1)
    return framed.buffers()[2][: int(bounds[-1])].to_pybytes(), bounds
