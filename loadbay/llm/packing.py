"""Packing tokenised documents into training sequences by best fit.

Documents and gaps are matched in sweeps over their lengths, longest first: all
documents of one length go to the smallest gaps that hold them, the k-th document to
the k-th gap, and the gaps shrink before the next sweep.  Equal lengths are
interchangeable, so a sweep handles them as counts: the state is a table of at most
one entry per length, whatever the size of the corpus, and Spark ranks the documents
of each length and places them.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.llm.bpe import Vocabulary, portions
from loadbay.session import shared_table

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# How the vocabulary splits lower-cased text; white space drops out.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+|\n"
# Parts the ids of chunks that are encoded together; no two neighbouring ids hold these bytes.
BETWEEN = b"\xff" * 4
# Text of these characters only is split here, other text by the tokenizers library.
PLAIN = regex.compile("[\n\x21-\x7e\xa1-\xac\xae-įı-ɏ]*")
REMEMBERED = 250_000


class Tokenizer(dict):
    """Packed 32-bit ids of text without white space, remembered."""

    def __init__(self, path: str):
        import tokenizers

        self.vocabulary, self.words = Vocabulary(path), regex.compile(WORDS)
        self.library = tokenizers.Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()

    def learn(self, chunks: set[bytes]) -> None:
        """Remember the ids of new chunks of text."""
        if len(self) + len(chunks) > REMEMBERED:
            self.clear()
        new = list(chunks - self.keys())
        text = b"\n".join(new).decode()
        if not PLAIN.fullmatch(text) or "<|" in text:
            plain = []
            for chunk in new:
                text = chunk.decode()
                if PLAIN.fullmatch(text) and "<|" not in text:
                    plain.append(chunk)
                else:
                    self[chunk] = np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
            new, text = plain, b"\n".join(plain).decode()
        if not new:
            return
        words = self.words.findall(text.lower())
        self.vocabulary.learn(set(words) - {"\n"})
        self.vocabulary["\n"] = BETWEEN
        self.update(zip(new, b"".join(map(self.vocabulary.__getitem__, words)).split(BETWEEN)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text.  White space always separates tokens, so each chunk between it stands alone."""
        split = [text.encode().split() for text in texts]
        self.learn({chunk for chunks in split for chunk in chunks})
        return [b"".join(map(self.__getitem__, chunks)) for chunks in split]


@lru_cache(maxsize=1)
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


def token_pieces(text: Column, path: str, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT) -> Column:
    """A text's ids and the id ``end``, cut into pieces of ``capacity``: an array of little-endian 32-bit ids.

    A null text is an empty one.
    """

    @F.arrow_udf("array<binary>")
    def pieces(column: pa.Array) -> pa.Array:
        known, closing, size = tokenizer(path), np.array([end], dtype="<u4").tobytes(), 4 * capacity
        out, counts = [], [0]
        for texts in portions(column):
            for ids in known.encode(texts):
                ids += closing
                out.extend(ids[i:i + size] for i in range(0, len(ids), size))
                counts.append(len(out))
        return pa.ListArray.from_arrays(np.array(counts, dtype=np.int32), pa.array(out, pa.binary()))

    return pieces.asNondeterministic()(text)


def sweeps(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the documents of each length go: rows of length, first rank, first sequence, offset.

    From its first rank on, a row places one document in each following sequence,
    up to the next row's first rank.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    placed, opened = [], 0

    def leave(size: int, first: int, count: int) -> None:
        if size and count:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, count))

    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            k = bisect_left(sizes, length)
            if k == len(sizes):
                new = -(-(counts[length] - rank) // (capacity // length))
                leave(capacity, opened, new)
                opened += new
                continue
            size = sizes[k]
            first, count = gaps[size].pop()
            taken = min(count, counts[length] - rank)
            placed.append((length, rank, first, capacity - size))
            rank += taken
            leave(size, first + taken, count - taken)
            leave(size - length, first, taken)
            if not gaps[size]:
                del gaps[size]
                sizes.remove(size)
    return np.array(sorted(placed), dtype=np.int64).reshape(-1, 4)


def best_fit(df: DataFrame, length_column: str = "length", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place each row in a sequence of at most ``capacity`` by best fit.

    Adds ``sequence_id`` and ``offset``, which replace input columns of those names;
    places in a sequence follow each other without gaps from 0.  Both are null for a
    length that is null, below 1 or above ``capacity``.
    """
    # Ranks must not change when a lost task runs again, so the rows are stored first.
    rows = shared_table(df.drop("sequence_id", "offset"))
    length = F.col(f"`{length_column}`")
    fits = length.between(1, capacity)
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [F.col(f"`{c}`") for c in rows.columns]
    # One length may fill much of the table: its rows are ranked in hashed groups.
    group = F.pmod(F.xxhash64(*columns), F.lit(buckets))
    sizes = rows.where(fits).groupBy(length.alias("_length"), group.alias("_group")).count()
    before = F.sum("count").over(Window.partitionBy("_length").orderBy("_group")) - F.col("count")
    counted = sizes.groupBy("_length").sum("count").collect()
    plan = sweeps({n: count for n, count in counted}, capacity)
    # Length and rank in one sortable number.
    starts = (plan[:, 0] << 40) + plan[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        good = ranks.is_valid().to_numpy(zero_copy_only=False)
        rank = pc.fill_null(ranks, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        key = (pc.fill_null(lengths.cast(pa.int64()), 0).to_numpy(zero_copy_only=False) << 40) + rank
        if not len(plan):
            return pa.nulls(len(lengths), pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())]))
        row = plan[np.maximum(np.searchsorted(starts, key, "right") - 1, 0)]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 2] + rank - row[:, 1], mask=~good), pa.array(row[:, 3], mask=~good)], ["sequence_id", "offset"]
        )

    number = F.row_number().over(Window.partitionBy("_length", "_group").orderBy(*[F.col(f"_row.`{c}`") for c in rows.columns]))
    ranked = (
        rows.select(F.struct(*columns).alias("_row"), F.when(fits, length).alias("_length"), group.alias("_group"))
        .withColumn("_number", number)
        .join(sizes.withColumn("_before", before).drop("count"), ["_length", "_group"], "left")
        .select("_row", "_length", (F.col("_before") + F.col("_number") - 1).alias("_rank"))
    )
    return ranked.select("_row", place("_length", "_rank").alias("_place")).select("_row.*", "_place.*")


def pieces_of(documents: DataFrame, id_column: str, text_column: str, path: str) -> DataFrame:
    """One row per piece of each document: its number, first token, length, and the ids' CRC-32."""
    pieces = documents.select(F.col(id_column), token_pieces(F.col(text_column), path).alias("pieces"))
    ids = F.col("ids")
    return pieces.select(id_column, F.posexplode("pieces").alias("piece", "ids")).select(
        id_column, "piece", (F.col("piece").cast("long") * SEQUENCE_TOKENS).alias("start"),
        (F.octet_length(ids) / 4).cast("long").alias("length"), F.crc32(ids).alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens, placed in as few sequences of 4096 as best fit finds."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return best_fit(pieces_of(documents, "doc_id", "text", path))
