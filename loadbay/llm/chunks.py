"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last 16 bytes decides where a chunk ends, so an insertion or
deletion moves only the boundaries around it.  The rule is normalised: boundaries are
rare up to the usual chunk length and frequent after it, which keeps lengths alike.  A
fingerprint is the set of the chunks' digests, each with the chunk's length as weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.text import binary_column, mixed, utf8, word_hashes

WINDOW = 16
LEAST, USUAL, MOST = 16, 48, 192
# A boundary needs these bits of the gear hash to be zero.
RARE, FREQUENT = np.uint32(0x7F << 20), np.uint32(0x0F << 20)
GEAR = mixed(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
PART_BYTES = 1 << 22


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear values of the last 16 bytes, shifted by their distance."""
    value, span = GEAR[data], 1
    while span < WINDOW:
        value[span:] += value[:-span] << np.uint32(span)
        span *= 2
    return value


def chunk_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every chunk; all texts advance by one chunk at a time."""
    gear = gear_hashes(data)
    # A chunk ends after a matching byte.
    rare = np.append(np.flatnonzero((gear & RARE) == 0) + 1, len(data) + MOST)
    frequent = np.append(np.flatnonzero((gear & FREQUENT) == 0) + 1, len(data) + MOST)
    texts = np.flatnonzero(np.diff(offsets))
    at, stop, found = offsets[texts], offsets[texts + 1], []
    while len(at):
        early = rare[np.searchsorted(rare, at + LEAST)]
        late = np.minimum(frequent[np.searchsorted(frequent, at + USUAL)], at + MOST)
        end = np.minimum(np.where(early <= at + USUAL, early, late), stop)
        found.append((at, end, texts))
        more = end < stop
        at, stop, texts = end[more], stop[more], texts[more]
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def chunk_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted distinct chunks (digest in the upper 56 bits, length in the lower 8) and their boundaries."""
    starts, ends, texts = chunk_bounds(data, offsets)
    digests = word_hashes(data, starts, ends, MOST)
    values = (digests & ~np.uint64(0xFF)) | (ends - starts).astype(np.uint64)
    order = np.lexsort((values, texts))
    values, texts = values[order], texts[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])
    return values[new], np.searchsorted(texts[new], np.arange(len(offsets)))


def fingerprint(text: Column) -> Column:
    """A text's chunk set in hexadecimal, 16 digits a chunk; empty for an empty or null text."""

    @F.arrow_udf("string")
    def fingerprints(column: pa.Array) -> pa.Array:
        data, offsets = utf8(column)
        out, first = [], 0
        while first < len(column):
            # As many texts as fit in a part, or one long text.
            after = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PART_BYTES, "right")) - 1)
            part = offsets[first:after + 1] - offsets[first]
            values, bounds = chunk_sets(data[offsets[first]:offsets[after] + 8], part)
            digits = np.frombuffer(values.astype(">u8").tobytes().hex().encode(), dtype=np.uint8)
            out.append(binary_column(digits, bounds * 16, pa.string()))
            first = after
        return pa.concat_arrays(out) if out else pa.array([], pa.string())

    return fingerprints.asNondeterministic()(text)


def containment(left: Column, right: Column) -> Column:
    """How much of the smaller fingerprint's text is also in the other, from 0 to 1.

    Two empty fingerprints are alike (1), an empty and another one are not (0); null if one is null.
    """

    def chunks(value: str) -> np.ndarray:
        return np.frombuffer(bytes.fromhex(value), dtype=">u8").astype(np.uint64)

    def weight(values: np.ndarray) -> int:
        return int((values & np.uint64(0xFF)).sum())

    def likeness(a: str | None, b: str | None) -> float | None:
        if a is None or b is None:
            return None
        if a == b:
            return 1.0
        one, other = chunks(a), chunks(b)
        return weight(np.intersect1d(one, other, assume_unique=True)) / max(1, min(weight(one), weight(other)))

    @F.arrow_udf("double")
    def contained(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([likeness(a.as_py(), b.as_py()) for a, b in zip(one, other)], pa.float64())

    return contained(left, right)


def compared(df: DataFrame, text_column: str, other_columns: dict[str, str]) -> DataFrame:
    """Fingerprint a text column and others, and compare each other one with it.

    Adds ``fingerprint``, and for each entry ``name: column`` of ``other_columns``
    ``name_fingerprint`` and ``near_name``, which replace input columns of those names.
    """
    added = df.withColumn("fingerprint", fingerprint(F.col(f"`{text_column}`")))
    added = added.withColumns({f"{n}_fingerprint": fingerprint(F.col(f"`{c}`")) for n, c in other_columns.items()})
    return added.withColumns({f"near_{n}": containment(F.col("fingerprint"), F.col(f"{n}_fingerprint")) for n in other_columns})
