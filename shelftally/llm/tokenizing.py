"""Encode whole texts as token ids using a tokenizer file from the `tokenizers` library.

Throughout this package, a text's token ids are stored as one binary value of little-endian unsigned
32-bit integers, which `numpy.frombuffer(ids, "<u4")` reads without a copy.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain
from operator import attrgetter
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelftally.llm import ragged
from shelftally.llm.texts import text_slices

ID_TYPE = np.dtype("<u4")

_WORD_TABLE_BYTES = 6 << 20
_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_BATCH = 1 << 17

# Tokenizer settings that guarantee a token boundary at whitespace and after each run of letters.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Letters that those normalizers map to a single letter: ASCII, Latin-1 and basic Cyrillic.
_PLAIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, [*range(0xC0, 0x100), *range(0x400, 0x460)]))
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors for use with `get_worker_encoder`."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_worker_encoder(broadcast: Broadcast) -> "Encoder":
    """Return this Python worker's encoder, cached in its copy of the broadcast value for reuse across tasks."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
    return broadcast.value["encoder"]


def to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list of token ids as one binary value."""
    buffers = [
        (offsets * ID_TYPE.itemsize).astype(np.int32),
        np.ascontiguousarray(ids, ID_TYPE),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


class Encoder:
    """Batch encoder that produces exactly the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    If the tokenizer encodes words independently, each distinct word in a batch is encoded only
    once, and a bounded cache reuses results in later batches, which is about ten times faster.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_word_by_word = _is_word_by_word(json.loads(definition))
        self._forget_stems()

    def encode(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, token ids, offsets) batches, appending `end_id` to each text. Null is treated as empty."""
        texts, n_encoded = texts.fill_null(""), 0
        for ids, offsets in (
            self._by_word(texts) if self._is_word_by_word else self._by_text(texts)
        ):
            rows = slice(n_encoded, n_encoded := n_encoded + len(offsets) - 1)
            yield rows, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )

    def _by_text(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in text_slices(texts, 1 << 16):
            encodings = self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
            )
            yield ids, ragged.lengths_to_offsets(
                [len(encoding) for encoding in encodings]
            )

    def _by_word(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in text_slices(texts, _WORD_TABLE_BYTES):
            # Arrow would otherwise retain memory freed by earlier batches and jobs, on top of NumPy's allocations.
            pa.default_memory_pool().release_unused()
            words = pc.ascii_split_whitespace(texts[rows].cast(pa.string()))
            word_offsets = words.offsets.to_numpy()
            words = words.flatten().dictionary_encode()
            table, table_offsets = self._word_table(words.dictionary)
            word_indices = words.indices.to_numpy()
            lengths = np.diff(table_offsets)
            for batch in ragged.batch_slices(np.diff(word_offsets), _WORDS_PER_BATCH):
                bounds = word_offsets[batch.start : batch.stop + 1]
                table_indices = word_indices[bounds[0] : bounds[-1]]
                counts = lengths[table_indices]
                yield table[
                    ragged.concat_ranges(table_offsets[table_indices], counts)
                ], ragged.lengths_to_offsets(counts)[bounds - bounds[0]]

    def _word_table(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for distinct words, encoding stems (leading letters) and suffixes separately."""
        stems, suffixes = _split_after_letters(words)
        stems = pc.ascii_lower(stems).dictionary_encode()
        suffixes = suffixes.dictionary_encode()
        stem_indices = self._remember_stems(stems.dictionary)[stems.indices.to_numpy()]
        table, offsets = ragged.concatenate(
            [self._stem_ids, *self._by_text(suffixes.dictionary)]
        )
        table_indices = np.column_stack(
            [stem_indices, suffixes.indices.to_numpy() + len(self._stems)]
        ).ravel()
        counts = np.diff(offsets)[table_indices]
        return (
            table[ragged.concat_ranges(offsets[table_indices], counts)],
            ragged.lengths_to_offsets(counts)[::2].copy(),
        )

    def _remember_stems(self, stems: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct stems, encoding and caching any that are missing."""
        if self._stems.nbytes > _MAX_CACHE_BYTES:
            self._forget_stems()
        # This argument order builds the hash table over the few input stems rather than the whole cache.
        input_indices = pc.index_in(self._stems, stems).fill_null(-1).to_numpy()
        cache_indices = np.full(len(stems), -1)
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[cache_hits]] = cache_hits
        is_new = cache_indices < 0
        cache_indices = np.where(
            is_new, len(self._stems) + np.cumsum(is_new) - 1, cache_indices
        )
        new_stems = stems.filter(is_new)
        self._stem_ids = ragged.concatenate([self._stem_ids, *self._by_stem(new_stems)])
        self._stems = pa.concat_arrays([self._stems, new_stems])
        return cache_indices

    def _forget_stems(self) -> None:
        self._stems, self._stem_ids = pa.array([], pa.string()), (
            np.empty(0, ID_TYPE),
            np.zeros(1, np.int64),
        )

    def _by_stem(self, stems: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode stems directly with the model, since plain letters normalize independently and are never pre-split."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        translation_table = str.maketrans(
            {letter: pre_tokenize(normalize(letter))[0][0] for letter in _PLAIN_LETTERS}
        )
        for rows in text_slices(stems, 1 << 12):
            normalized = " ".join(stems[rows].to_numpy(zero_copy_only=False)).translate(
                translation_table
            )
            tokens = list(map(self._tokenizer.model.tokenize, normalized.split(" ")))
            ids = np.fromiter(
                map(attrgetter("id"), chain.from_iterable(tokens)), ID_TYPE
            )
            yield ids, ragged.lengths_to_offsets(list(map(len, tokens)))


def _split_after_letters(
    words: pa.StringArray,
) -> tuple[pa.StringArray, pa.StringArray]:
    """Split each word into a stem of leading plain letters and a suffix. The stem is empty unless the rest is ASCII."""
    suffixes = pc.utf8_ltrim(words, _PLAIN_LETTERS)
    can_split = pc.string_is_ascii(suffixes).to_numpy(zero_copy_only=False)
    offsets = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] = np.where(
        can_split, offsets[1:] - pc.binary_length(suffixes).to_numpy(), offsets[:-1]
    )
    parts = pa.Array.from_buffers(
        pa.string(),
        2 * len(words),
        [None, pa.py_buffer(split_offsets), words.buffers()[2]],
    )
    return parts[::2], parts[1::2]


def _is_word_by_word(definition: dict) -> bool:
    """Return whether the tokenizer is known to give a word the same ids regardless of context."""
    return (
        not definition["model"].get("dropout")
        and (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and all(
            token["content"][0] == "<"
            and token["content"].split() == [token["content"]]
            and not token["single_word"]
            for token in definition["added_tokens"]
        )
    )
