"""Integer sets stored as delta-encoded varints (seven bits per byte) to reduce shuffle size.

The high bit marks the last byte of each delta. Functions that run on executors are nested so they
are serialized with the job and executors do not need this package installed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, sort_array

# Process sets in small chunks so that task memory does not depend on the Arrow batch size.
_SETS_PER_CHUNK = 64


def pack_set(array_col: str) -> Column:
    """Encode a non-empty array of distinct non-negative integers. Closely spaced values take 1-2 bytes each."""

    def pack(sets: pa.Array) -> list[bytes]:
        values = sets.flatten().to_numpy()
        sizes = sets.value_lengths().to_numpy()
        set_offsets = sizes.cumsum() - sizes
        deltas = np.diff(values, prepend=0)
        deltas[set_offsets] = values[set_offsets]
        widths = 1 + np.searchsorted(1 << np.arange(7, 63, 7), deltas, "right")
        byte_offsets = widths.cumsum() - widths
        byte_positions = np.arange(widths.sum()) - byte_offsets.repeat(widths)
        data = (deltas.repeat(widths) >> 7 * byte_positions & 127).astype(np.uint8)
        data[byte_offsets + widths - 1] |= 128
        return [
            encoded.tobytes()
            for encoded in np.split(data, byte_offsets[set_offsets[1:]])
        ]

    @arrow_udf("binary")
    def pack_udf(sets: pa.Array) -> pa.Array:
        chunks = (
            sets.slice(offset, _SETS_PER_CHUNK)
            for offset in range(0, len(sets), _SETS_PER_CHUNK)
        )
        return pa.array(
            [encoded for chunk in chunks for encoded in pack(chunk)], pa.binary()
        )

    return pack_udf(sort_array(col(array_col).cast("array<bigint>")))


def intersection_size(left_col: str, right_col: str) -> Column:
    """Return the size of the intersection of two sets encoded by `pack_set`."""

    def unpack(sets: list[bytes]) -> list[np.ndarray]:
        data = np.frombuffer(b"".join(sets), np.uint8)
        end_offsets = np.flatnonzero(data >= 128)
        widths = np.diff(end_offsets, prepend=-1)
        deltas = (data[end_offsets] & 127).astype(np.int64)
        for bytes_from_end in range(1, widths.max()):
            incomplete = np.flatnonzero(widths > bytes_from_end)
            deltas[incomplete] = (
                deltas[incomplete] << 7 | data[end_offsets[incomplete] - bytes_from_end]
            )
        set_offsets = np.searchsorted(
            end_offsets, np.cumsum([0, *map(len, sets)])
        ).tolist()
        return [
            deltas[start:end].cumsum()
            for start, end in zip(set_offsets, set_offsets[1:])
        ]

    @arrow_udf("long")
    def intersection_size_udf(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        counts = []
        for offset in range(0, len(left_sets), _SETS_PER_CHUNK):
            unpacked = (
                unpack(sets.slice(offset, _SETS_PER_CHUNK).to_pylist())
                for sets in (left_sets, right_sets)
            )
            counts += [
                np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a)
                for a, b in zip(*unpacked)
            ]
        return pa.array(counts, pa.int64())

    return intersection_size_udf(left_col, right_col)
