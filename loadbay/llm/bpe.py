"""Byte-level BPE encoding and decoding with a vocabulary file of the ``tokenizers`` library.

Text is split into added tokens and pieces; a piece's bytes are merged pair by pair in
the order of the vocabulary's merge list.  A short piece is one row of its parts and one
of the ranks of adjacent pairs: the smallest rank is found by a scan, its boundary
deleted and the neighbouring ranks refreshed, for many pieces at once.  A long piece uses
a heap, as repeated scans would take quadratic time.
"""

from __future__ import annotations

import heapq
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"
# How byte-level BPE splits text: contractions, letters, digits, other marks, white space.
SPACES = r"\t-\r \x85\xa0  -     　"
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
SHORT_BYTES = 32
# Pieces whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 250_000
NO_MERGE = np.iinfo(np.int32).max


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary(dict):
    """Packed 32-bit ids of pieces of text, remembered."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        ids, suffix = described["model"]["vocab"], described["model"].get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.added = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.tokens = {i: t.encode() for t, i in self.added.items()}
        for token, i in ids.items():
            if i not in self.tokens:
                self.tokens[i] = bytes(letters[c] for c in token.removesuffix(suffix))
        # One id per byte, and one per byte that ends a word where the vocabulary tells them apart.
        self.first = np.zeros(256, dtype=np.int64)
        self.last = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.first[byte], self.last[byte] = ids[letter], ids[letter + suffix]
        merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) + ids[b] for a, b in merges], dtype=np.int64)
        self.made = np.array([ids[a.removesuffix(suffix) + b if suffix else a + b] for a, b in merges], dtype=np.int64)
        self.rank_of = np.argsort(pairs)
        self.pairs = pairs[self.rank_of]
        self.ranks = dict(zip(pairs.tolist(), range(len(pairs))))
        # The ranks of all pairs of bytes, and of those that end a word.
        self.byte_ranks = self.ranked(self.first[:, None], self.first[None, :])
        self.last_ranks = self.ranked(self.first[:, None], self.last[None, :])
        self.pieces = regex.compile(PIECES)
        names = sorted(self.added, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def ranked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank_of[at], NO_MERGE).astype(np.int32)

    def learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces."""
        if len(self) + len(pieces) > REMEMBERED:
            self.clear()
        pieces = pieces - self.keys()
        by_size: dict[int, list[bytes]] = {}
        for data in map(str.encode, pieces):
            by_size.setdefault(len(data), []).append(data)
        for size, group in by_size.items():
            if size <= SHORT_BYTES:
                ids = self.merged_short(group, size)
            else:
                ids = [np.array(self.merged_long(data), dtype="<u4").tobytes() for data in group]
            self.update(zip(map(bytes.decode, group), ids))

    def merged_short(self, group: list[bytes], size: int) -> list[bytes]:
        """The ids of pieces of ``size`` bytes: a row each of its parts, and of the ranks of adjacent pairs."""
        if not size:
            return [b""] * len(group)
        data = np.frombuffer(b"".join(group), dtype=np.uint8).reshape(-1, size)
        parts = self.first[data].astype(np.int32)
        parts[:, -1] = self.last[data[:, -1]]
        ranks = np.full(parts.shape, NO_MERGE, dtype=np.int32)
        if size > 1:
            ranks[:, :-1] = self.byte_ranks[data[:, :-1], data[:, 1:]]
            ranks[:, -2] = self.last_ranks[data[:, -2], data[:, -1]]
        done, length, rows = parts.copy(), np.full(len(group), size), np.arange(len(group))
        # In each turn every row merges one pair, so all rows have the same number of parts.
        while True:
            at = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            least = ranks[each, at]
            stop = least == NO_MERGE
            if stop.any():
                done[rows[stop], :parts.shape[1]] = parts[stop]
                length[rows[stop]] = parts.shape[1]
                go = ~stop
                rows, parts, ranks, at, least = rows[go], parts[go], ranks[go], at[go], least[go]
                each = each[:len(rows)]
            if not len(rows):
                break
            # The boundary inside the merged pair goes.
            keep = np.ones(parts.shape, dtype=bool)
            keep[each, at + 1] = False
            parts, ranks = parts[keep].reshape(len(rows), -1), ranks[keep].reshape(len(rows), -1)
            parts[each, at] = self.made[least]
            ranks[each, at] = NO_MERGE
            inner = np.flatnonzero(at > 0)
            ranks[inner, at[inner] - 1] = self.ranked(parts[inner, at[inner] - 1].astype(np.int64), parts[inner, at[inner]])
            inner = np.flatnonzero(at + 1 < parts.shape[1])
            ranks[inner, at[inner]] = self.ranked(parts[inner, at[inner]].astype(np.int64), parts[inner, at[inner] + 1])
        packed, step = done.astype("<u4").tobytes(), 4 * size
        return [packed[a:a + 4 * n] for a, n in zip(range(0, len(packed), step), length.tolist())]

    def merged_long(self, data: bytes) -> list[int]:
        """The ids of a long piece, found with a heap of pairs over linked parts."""
        n = len(data)
        parts = self.first[np.frombuffer(data, dtype=np.uint8)].tolist()
        parts[-1] = int(self.last[data[-1]])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int]] = []

        def push(a: int) -> None:
            b = after[a]
            if a >= 0 and b < n and (rank := self.ranks.get((parts[a] << 32) + parts[b])) is not None:
                heapq.heappush(heap, (rank, a, parts[a], parts[b]))

        for a in range(n):
            push(a)
        while heap:
            rank, a, left, right = heapq.heappop(heap)
            b = after[a]
            if parts[a] != left or b >= n or parts[b] != right:
                continue
            parts[a], parts[b] = int(self.made[rank]), -1
            after[a] = after[b]
            if after[a] < n:
                before[after[a]] = a
            push(a)
            if before[a] >= 0:
                push(before[a])
        return [i for i in parts if i >= 0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = []
        for text in texts:
            parts = self.specials.split(text) if self.specials else [text]
            split.append([(part, None if part in self.added else self.pieces.findall(part)) for part in parts])
        self.learn({piece for parts in split for _, pieces in parts for piece in pieces or ()})
        return [
            b"".join(
                b"".join(map(self.__getitem__, pieces)) if pieces is not None else self.added[part].to_bytes(4, "little")
                for part, pieces in parts
            )
            for parts in split
        ]


def portions(column: pa.Array, most: int = 1 << 21):
    """Consecutive parts of a text column of about ``most`` bytes, as lists; nulls are empty."""
    texts, size = [], 0
    for value in column:
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= most:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encoded(text: Column, path: str) -> Column:
    """Token ids of a text, as ``array<int>``; added tokens in the text become their own ids.

    An empty text has no ids, a null one is null.
    """

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        known = vocabulary(path)
        ids = [x for texts in portions(column) for x in known.encode(texts)]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
        flat = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
        return pa.ListArray.from_arrays(offsets, flat, mask=column.is_null())

    # Else Spark would encode once more for each column that reads the ids.
    return encode.asNondeterministic()(text)


def decoded(ids: Column, path: str) -> Column:
    """The text of token ids; bytes that are no UTF-8 become U+FFFD, and unknown or null ids are left out."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        tokens = vocabulary(path).tokens
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        flat = column.flatten()
        known = not flat.null_count and (not len(flat) or 0 <= pc.min(flat).as_py() <= pc.max(flat).as_py() < len(table))
        token = table.__getitem__ if known else lambda i: tokens.get(i, b"")
        out = []
        for row in column:
            if not row.is_valid:
                out.append(None)
                continue
            numbers = row.values.to_numpy().tolist() if known else row.values.to_pylist()
            out.append(b"".join(map(token, numbers)).decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return decode(ids)


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ids = documents.select("doc_id", encoded(F.coalesce("text", F.lit("")), path).alias("ids"))
    return ids.select("doc_id", "ids", decoded(F.col("ids"), path).alias("decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
