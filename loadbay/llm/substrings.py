"""Removing byte strings that an earlier document already holds.

Candidate suffixes are sorted by bucket-pointer refinement: buckets of equal first
eight bytes are refined by the bucket numbers of the suffixes that start where the
compared part ends, so each round doubles the depth with the numbers of the last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.blocks import added_schema, with_columns
from loadbay.llm.repeats import CROWDED_RUNS, Symbols, without_repeats
from loadbay.llm.text import MIX, binary_column, lanes, utf8

REPEATED_BYTES = 50
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
RESULT = "kept binary, n_removed long, n_spans long"


def byte_symbols(column: pa.Array, width: int) -> Symbols:
    data, offsets = utf8(column)
    parts = max(1, min(len(ODD), width // 16))
    eight = lanes(data)

    def hashes(lo: int, hi: int) -> np.ndarray:
        value = eight[lo:hi] * ODD[0]
        for k in range(1, parts):
            value += eight[lo + 8 * k:hi + 8 * k] * ODD[k]
        return (value ^ (value >> np.uint64(31))) * MIX

    return Symbols(offsets, offsets, 8 * parts, hashes, None, None, data)


def buckets(data: np.ndarray, left: np.ndarray, depth: int) -> np.ndarray:
    """Number the suffixes so that equal numbers mean equal first ``depth`` bytes.

    ``data`` ends in eight spare bytes; ``left`` is how many bytes each suffix has.
    Numbers of suffixes shorter than ``depth`` mean nothing.
    """
    number = np.unique(lanes(data)[:len(left)], return_inverse=True)[1]
    reached = 8
    while reached < depth:
        step = min(reached, depth - reached)
        size = int(number.max()) + 1
        open_ = np.flatnonzero((np.bincount(number)[number] > 1) & (left >= reached + step))
        if not len(open_):
            break
        finer = np.unique(number[open_] * size + number[open_ + step], return_inverse=True)[1]
        number = number.copy()
        number[open_] = size + finer
        reached += step
    return number


def judge_bytes(texts: list[bytes], smallest: list[int], groups: list[list[int]], width: int) -> dict[int, np.ndarray]:
    """Windows of each string that also start in a string of an earlier document."""
    which = np.array([i for group in groups for i in group])
    lengths = np.array([len(texts[i]) for i in which])
    data = np.frombuffer(b"".join(texts[i] for i in which) + bytes(8), dtype=np.uint8)
    ends = np.cumsum(lengths)
    string = np.repeat(np.arange(len(which)), lengths)
    place = np.arange(ends[-1])
    left = ends[string] - place
    starts = np.flatnonzero(left >= width)
    number = buckets(data, left, width)[starts]
    document = np.array([smallest[i] for i in which])[string[starts]]
    first = np.full(int(number.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, number, document)
    found = starts[first[number] < document]
    cuts = np.searchsorted(found, ends)
    begins = ends - lengths
    return {
        int(which[k]): found[a:b] - begins[k]
        for k, (a, b) in enumerate(zip(np.concatenate([[0], cuts[:-1]]).tolist(), cuts.tolist())) if b > a
    }


def remaining_bytes(documents: pa.StructArray, symbols: Symbols, covered: np.ndarray) -> pa.Table:
    offsets = symbols.offsets
    removed = np.concatenate([[0], np.cumsum(covered)])[offsets]
    opens = covered.copy()
    opens[1:] &= ~covered[:-1]
    inner = offsets[offsets < len(covered)]
    opens[inner] = covered[inner]
    spans = np.concatenate([[0], np.cumsum(opens)])[offsets]
    return with_columns(documents, {
        "kept": binary_column(symbols.data[:len(covered)][~covered], offsets - removed),
        "n_removed": pa.array(np.diff(removed), pa.int64()),
        "n_spans": pa.array(np.diff(spans), pa.int64()),
    })


def without_repeated_bytes(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = REPEATED_BYTES, crowded: int = CROWDED_RUNS
) -> DataFrame:
    """Cut every byte covered by a ``width``-byte string that also starts in a document with a smaller id.

    Adds ``kept`` (the remaining bytes; cuts may split a character), ``n_removed`` and
    ``n_spans`` (maximal removed runs), which replace input columns of those names.
    Overlaps count, and strings are judged on the input.  A null text is empty; a null
    id comes after all others; rows with one id never remove each other's text.
    ``width`` is at least 8; ``crowded`` is explained in :func:`~loadbay.llm.repeats.without_repeats`.
    """
    if width < 8:
        raise ValueError("width must be at least 8 bytes")
    return without_repeats(
        df, id_column, text_column, width,
        lambda column: byte_symbols(column, width),
        lambda texts, smallest, groups: judge_bytes(texts, smallest, groups, width),
        remaining_bytes, added_schema(df.schema, RESULT), crowded,
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document's bytes once 50-byte strings of earlier documents are gone."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = without_repeated_bytes(documents)
    return kept.select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
