"""Removing passages of words that an earlier document already holds.

Reference strings are sharded by the keys of :mod:`loadbay.llm.repeats`, so a string
meets every earlier string that could share a window with it.  Each shard's strings
form a suffix automaton; a string streams through it, and its matching statistics (how
many words up to here occur together in the automaton) reveal the shared windows.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.blocks import added_schema, with_columns
from loadbay.llm.repeats import Symbols, without_repeats
from loadbay.llm.text import MIX, binary_column, utf8, word_hashes, words

REPEATED_WORDS = 50
# All windows under shared keys are asked about one by one.  A question takes fewer bytes than a word, and
# automata then get no texts that merely share a phrase, whose number grows faster than the corpus.
CROWDED_RUNS = 1
RESULT = "kept string, n_words long, n_removed long"


class SuffixAutomaton:
    """All word sequences that occur in the strings added so far."""

    def __init__(self):
        self.arcs: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def state(self, length: int, arcs: dict, link: int) -> int:
        self.length.append(length)
        self.arcs.append(arcs)
        self.link.append(link)
        return len(self.length) - 1

    def split(self, source: int, word, target: int) -> int:
        """The state for the longest sequence that reaches ``target`` from ``source`` by ``word``."""
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self.state(self.length[source] + 1, dict(self.arcs[target]), self.link[target])
        self.link[target] = copy
        while source >= 0 and self.arcs[source].get(word) == target:
            self.arcs[source][word] = copy
            source = self.link[source]
        return copy

    def add(self, string: list) -> None:
        last = 0
        for word in string:
            target = self.arcs[last].get(word)
            if target is not None:
                last = self.split(last, word, target)
                continue
            new, source = self.state(self.length[last] + 1, {}, 0), last
            while source >= 0 and word not in self.arcs[source]:
                self.arcs[source][word] = new
                source = self.link[source]
            if source >= 0:
                self.link[new] = self.split(source, word, self.arcs[source][word])
            last = new

    def matches(self, string: list):
        """For each word, the length of the longest known sequence that ends with it."""
        state = length = 0
        for word in string:
            while state and word not in self.arcs[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.arcs[state]:
                state = self.arcs[state][word]
                length += 1
            else:
                length = 0
            yield length


def word_symbols(column: pa.Array, width: int) -> Symbols:
    data, offsets = utf8(column)
    starts, ends, rows = words(data, offsets)
    gram = max(1, width // 8)
    hashed = word_hashes(data, starts, ends)

    def hashes(lo: int, hi: int) -> np.ndarray:
        value = hashed[lo:hi].copy()
        for k in range(1, gram):
            value = value * MIX + hashed[lo + k:hi + k]
        return (value ^ (value >> np.uint64(31))) * MIX

    return Symbols(rows, offsets, gram, hashes, starts, ends, data)


def judge_words(texts: list[bytes], smallest: list[int], groups: list[list[int]], width: int) -> dict[int, np.ndarray]:
    """Windows of each string that also start in a string of an earlier document."""
    found = {}
    for group in groups:
        known = SuffixAutomaton()
        for _, equal in groupby(sorted(group, key=smallest.__getitem__), smallest.__getitem__):
            strings = [(i, texts[i].split()) for i in equal]
            for i, string in strings:
                hits = [k - width + 1 for k, length in enumerate(known.matches(string)) if length >= width]
                if hits:
                    found[i] = np.array(hits)
            for _, string in strings:
                known.add(string)
    return found


def remaining_words(documents: pa.StructArray, symbols: Symbols, covered: np.ndarray) -> pa.Table:
    rows, size = symbols.offsets, int(symbols.byte_offsets[-1])
    stay = np.flatnonzero(~covered)
    starts, ends = symbols.starts[stay], symbols.ends[stay]
    places = np.searchsorted(stay, rows)
    # The byte after a word is white space, unless the word ends its document.
    spaced = np.ones(len(stay), dtype=bool)
    spaced[places[1:][np.diff(places) > 0] - 1] = False
    data = symbols.data[:size].copy()
    data[ends[spaced]] = 32
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends + spaced, minlength=size + 1)
    taken = np.cumsum(steps[:size]) > 0
    offsets = np.concatenate([[0], np.cumsum(taken)])[symbols.byte_offsets]
    n_words = np.diff(rows)
    return with_columns(documents, {
        "kept": binary_column(data[taken], offsets, pa.string()),
        "n_words": pa.array(n_words, pa.int64()),
        "n_removed": pa.array(n_words - np.diff(places), pa.int64()),
    })


def without_repeated_passages(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = REPEATED_WORDS, crowded: int = CROWDED_RUNS
) -> DataFrame:
    """Cut every word covered by ``width`` words that also start in a document with a smaller id.

    Adds ``kept`` (the remaining words, joined by one space), ``n_words`` (before the cut)
    and ``n_removed``, which replace input columns of those names.  Overlaps count, and
    passages are judged on the input.  A null text has no words; a null id comes after all
    others; rows with one id never remove each other's text.  ``crowded`` is explained in
    :func:`~loadbay.llm.repeats.without_repeats`.
    """
    return without_repeats(
        df, id_column, text_column, width,
        lambda column: word_symbols(column, width),
        lambda texts, smallest, groups: judge_words(texts, smallest, groups, width),
        remaining_words, added_schema(df.schema, RESULT), crowded,
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document's words once 50-word passages of earlier documents are gone."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = without_repeated_passages(documents)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
