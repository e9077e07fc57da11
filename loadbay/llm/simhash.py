"""Near-duplicate documents by SimHash, with covering locality-sensitive hashing.

For a radius r each of the 64 bits gets a non-zero code of r + 1 bits, and each of the
2^(r+1) - 1 non-zero codes v makes a table, whose mask keeps the bits with an odd number
of ones in common with v.  Any r differing bits have some v without such a bit, so two
fingerprints within the radius agree on at least one mask: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.blocks import ANSWERS, answers_table, by_block, documents_of, packed, stored_blocks
from loadbay.operators.components import components
from loadbay.session import shared_table

SHINGLE_WORDS = 3
MOST_BITS = 3
# Shingles of a long text that are hashed at once.
HASHED = 1 << 16


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one text as a signed integer."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    last = ends[min(shingle, len(found)) - 1:]
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(last)]
    del found
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(last), HASHED):
        spans = zip(starts[i:i + HASHED].tolist(), last[i:i + HASHED].tolist())
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in spans])
        counts += np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(last)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a long; 0 for a text without words.

    A-Z are lower-cased, words are joined by one space, repeats count, and a text with
    fewer words is one shingle.  A shingle's hash is XXH64 with seed 42.
    """

    @F.arrow_udf("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([simhash((t.as_py() or "").encode(), shingle) for t in column], pa.int64())

    return fingerprints(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``radius`` agree on at least one."""
    codes = range(1, 1 << (radius + 1))
    masks = [sum(1 << bit for bit in range(64) if (codes[bit % len(codes)] & v).bit_count() % 2) for v in codes]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join whatever is connected within ``radius``; what has been reached is not compared again."""
    while len(prints) > 1:
        reached, prints = [prints[0]], prints[1:]
        while reached and len(prints):
            one = reached.pop()
            # Of a signed value, bitwise_count counts the bits of its absolute value.
            near = np.bitwise_count((prints ^ one).view(np.uint64)) <= radius
            if near.any():
                found, prints = prints[near], prints[~near]
                yield np.full(len(found), one), found
                reached.extend(found)


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits."""
    tables = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(covering_masks(radius))])
    keyed = prints.select("fingerprint", F.explode(tables).alias("_table")).select("fingerprint", "_table.*")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((0, 3), dtype=np.int64)
        for batch in batches:
            rows = np.column_stack([batch[c].to_numpy() for c in ("mask", "key", "fingerprint")])
            rows = np.concatenate([rest, rows])
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            yield linked(rows[:cuts[-1]] if len(cuts) else rows[:0], cuts)
            # The last group may go on in the next batch.
            rest = rows[cuts[-1]:] if len(cuts) else rows
        yield linked(rest, np.zeros(0, dtype=np.int64))

    def linked(rows: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        bounds = np.unique(np.concatenate([[0], cuts, [len(rows)]]))
        found = [pair for k in np.flatnonzero(np.diff(bounds) > 1) for pair in spanning(rows[bounds[k]:bounds[k + 1], 2], radius)]
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        return pa.record_batch({"a": pa.array(a), "b": pa.array(b)})

    sorted_ = keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")
    return sorted_.mapInArrow(near, "a long, b long")


def grouped(prints: DataFrame, id_column: str, radius: int = MOST_BITS) -> DataFrame:
    """Add ``component_id`` to rows with an id and a ``fingerprint``: the smallest id reachable over links.

    Two fingerprints are linked if at most ``radius`` bits differ.  Null ids are never the
    smallest; a group of such rows alone has a null ``component_id``.
    """
    least = shared_table(prints.groupBy("fingerprint").agg(F.min(id_column).alias("_least")))
    reached = components(links(least, radius)).withColumnRenamed("node", "fingerprint")
    rooted = least.join(reached, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("_least").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")


def one_of_each_group(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE_WORDS, radius: int = MOST_BITS
) -> DataFrame:
    """Keep one row of each group of near-duplicate texts: that with the smallest id, or the first row of equal ids."""
    blocks = stored_blocks(df)
    prints = shared_table(blocks.select(
        "block", "row", F.col("doc").getField(id_column).alias("_id"), fingerprint(F.col("doc").getField(text_column), shingle).alias("fingerprint")
    ))
    first = F.min(F.struct(F.col("_id").isNull(), "_id", "row", "block")).alias("first")
    # Rows are numbered across the table, so the group's key may be any value that all its rows share.
    least = shared_table(prints.groupBy("fingerprint").agg(first))
    reached = components(links(least, radius)).withColumnRenamed("node", "fingerprint")
    kept = least.join(reached, "fingerprint", "left").groupBy(F.coalesce("root", "fingerprint")).agg(F.min("first").alias("first")).select("first.block", "first.row")

    def rows(table: pa.Table) -> pa.Table:
        return answers_table([(table["block"][0].as_py(), 0, packed(table["row"].to_numpy()))])

    def chosen(table: pa.Table, answers: dict) -> pa.Table:
        keep = np.isin(np.sort(table["row"].to_numpy()), answers.get(0, []))
        return pa.Table.from_struct_array(documents_of(table).filter(pa.array(keep)))

    return by_block(blocks, kept.groupBy("block").applyInArrow(rows, ANSWERS), chosen, df.schema)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest document that near-duplicate links reach from it."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    prints = shared_table(documents.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")))
    return grouped(prints, "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
