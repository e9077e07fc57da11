"""Text columns as NumPy arrays: UTF-8 bytes, words and word hashes.

Words are runs of bytes other than ASCII white space (space and U+0009 to
U+000D).  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32

MIX = np.uint64(0x9E3779B97F4A7C15)
# Words longer than this are hashed one by one.
LANE_BYTES = 64


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, followed by eight zeros, and the row boundaries in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    padded = np.zeros(last - first + 8, dtype=np.uint8)
    if last > first:
        padded[:-8] = np.frombuffer(data, dtype=np.uint8)[first:last]
    return padded, offsets - first


def binary_column(data: np.ndarray, offsets: np.ndarray, kind=None) -> pa.Array:
    """Rows of ``data`` cut at ``offsets`` as an Arrow binary or string column."""
    kind = kind or pa.binary()
    made = pa.Array.from_buffers(
        pa.large_string() if pa.types.is_string(kind) else pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    )
    return made.cast(kind)


def words(data: np.ndarray, offsets: np.ndarray, is_gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the word boundaries of the rows.  ``is_gap`` marks the bytes between words."""
    n = int(offsets[-1])
    inside = ~is_gap[data[:n]]
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | first[:n]))
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def lanes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one little-endian integer (padding included)."""
    return np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int = LANE_BYTES) -> np.ndarray:
    """A 64-bit hash of the bytes of each word, or other span; those over ``longest`` bytes take a slower path."""
    eight, lengths = lanes(data), ends - starts
    out = lengths.astype(np.uint64)
    left, at, rows = lengths, starts, None
    for _ in range(-(-longest // 8)):
        if not len(at):
            break
        cut = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
        value = (eight[at] << cut) >> cut
        if rows is None:
            out = mixed(out * MIX ^ value)
            rows = np.flatnonzero(left > 8)
            at, left = at[rows] + 8, left[rows] - 8
        else:
            out[rows] = mixed(out[rows] * MIX ^ value)
            more = left > 8
            rows, at, left = rows[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > longest):
        out[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    return out


def parts(column: pa.Array, most: int = 1 << 22) -> Iterator[pa.Array]:
    """The column in slices of about ``most`` bytes of text, or of one longer text."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < len(column):
        before = ends[first] - lengths[first]
        after = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield column.slice(first, after - first)
        first = after
