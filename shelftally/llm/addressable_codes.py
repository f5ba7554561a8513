"""Token shard file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

A token's code is the index of its id in the shard's vocabulary, sorted by descending frequency. Codes
are split into one-byte chunks, least significant first. Level 0 stores the first chunk of every token,
and each later level stores the next chunk of the tokens that have one. Each level's continuation bitmap
flags those tokens. A token's index in the next level is the number of set bits before its own, computed
from the rank directory and a single bitmap block.

All numbers are little-endian, and the sections are contiguous with no padding:

    magic      8 bytes
    header     7 x int64: document count, vocabulary size, level count, then chunk counts for four levels
    doc_ids    int64 per document, then a null mask with one byte per document (1 = null id)
    offsets    int64 per document giving the index of its first token, plus a final end offset
    ids        uint32 token id per code
    per level  one byte per chunk; then, except in the last level, the bitmap in 512-bit blocks
               (least significant bit first) and a uint32 per block counting the set bits before it
"""

import numpy as np
import pyarrow as pa

from shelftally.llm.tokenizing import ID_TYPE

MAGIC = b"TOKDAC01"

_CHUNK_BITS = 8
_MAX_LEVELS = 4
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
_HEADER_FIELDS = 3 + _MAX_LEVELS


def write_shard(
    sink: pa.NativeFile, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> None:
    """Encode `token_ids` and write them as a shard, with document boundaries given by `offsets`."""
    encoded = pa.array(token_ids).dictionary_encode()
    dictionary_indices = encoded.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(dictionary_indices), kind="stable")
    codes = np.argsort(frequency_order).astype(np.uint32)[dictionary_indices]

    level_sections, sizes = [], []
    while len(codes):
        sizes.append(len(codes))
        level_sections.append(codes.astype(np.uint8))
        codes >>= _CHUNK_BITS
        has_next_chunk = codes > 0
        codes = codes[has_next_chunk]
        if len(codes):
            bitmap = np.packbits(
                np.pad(has_next_chunk, (0, -len(has_next_chunk) % _BLOCK_BITS)),
                bitorder="little",
            )
            popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
            level_sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")]

    header = [
        len(doc_ids),
        len(frequency_order),
        len(sizes),
        *sizes,
        *[0] * (_MAX_LEVELS - len(sizes)),
    ]
    sink.write(MAGIC)
    for section in (
        np.array(header, "<i8"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        offsets.astype("<i8"),
        encoded.dictionary.to_numpy()[frequency_order].astype(ID_TYPE),
        *level_sections,
    ):
        sink.write(section.tobytes())


class Shard:
    """Random-access reader for a shard file. Each method reads only the bytes it needs."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        header = source.read_at(len(MAGIC) + 8 * _HEADER_FIELDS, 0)
        if not header.startswith(MAGIC):
            raise ValueError("not a token shard")
        n_docs, vocab_size, self._levels, *sizes = np.frombuffer(
            header, "<i8", offset=len(MAGIC)
        ).tolist()
        self.n_tokens = sizes[0]

        layout = [
            ("doc_ids", "<i8", n_docs),
            ("null_ids", "?", n_docs),
            ("offsets", "<i8", n_docs + 1),
            ("ids", ID_TYPE, vocab_size),
        ]
        for level, size in enumerate(sizes[: self._levels]):
            n_blocks = -(-size // _BLOCK_BITS) if level + 1 < self._levels else 0
            layout += [
                (("chunks", level), "u1", size),
                (("bitmap", level), "u1", n_blocks * _BLOCK_BYTES),
                (("ranks", level), "<u4", n_blocks),
            ]
        self._sections, byte_offset = {}, len(header)
        for name, dtype, count in layout:
            self._sections[name] = byte_offset, np.dtype(dtype), count
            byte_offset += np.dtype(dtype).itemsize * count
        if byte_offset != source.size():
            raise ValueError(
                f"the token shard has {source.size()} bytes, but its header promises {byte_offset}"
            )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        return pa.array(self._read("doc_ids"), mask=self._read("null_ids")), self._read(
            "offsets"
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [start, stop). A single-token lookup reads a few bytes per level."""
        if not 0 <= start < stop <= self.n_tokens:
            raise IndexError(f"tokens {start} to {stop} of {self.n_tokens}")
        codes = self._codes(0, int(start), int(stop))
        min_code = int(codes.min())
        return self._read("ids", min_code, int(codes.max()) + 1)[codes - min_code]

    def _codes(self, level: int, start: int, stop: int) -> np.ndarray:
        codes = self._read(("chunks", level), start, stop).astype(np.uint32)
        if level + 1 == self._levels:
            return codes
        block, bit_offset = divmod(start, _BLOCK_BITS)
        bits = np.unpackbits(
            self._read(("bitmap", level), block * _BLOCK_BYTES, -(-stop // 8)),
            bitorder="little",
        )
        continuation_idx = np.flatnonzero(
            bits[bit_offset : bit_offset + len(codes)].view(bool)
        )
        if len(continuation_idx):
            rank = int(self._read(("ranks", level), block, block + 1)[0]) + int(
                bits[:bit_offset].sum()
            )
            codes[continuation_idx] |= (
                self._codes(level + 1, rank, rank + len(continuation_idx))
                << _CHUNK_BITS
            )
        return codes

    def _read(
        self, section: str | tuple[str, int], start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        byte_offset, dtype, count = self._sections[section]
        count = (count if stop is None else stop) - start
        return np.frombuffer(
            self._source.read_at(
                count * dtype.itemsize, byte_offset + start * dtype.itemsize
            ),
            dtype,
        )
