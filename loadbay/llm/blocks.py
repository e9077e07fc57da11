"""Two-way exchange between blocks of documents and hash-partitioned owners of keys.

Finding what documents share needs every occurrence of a key in one place, yet a
row for each occurrence would shuffle many times the corpus.  Here documents are
stored in *blocks*; a block asks each *owner* of a slice of the key space once
about all its distinct keys, packed into arrays, and gets one packed answer back.
A key that fills a third of the corpus is one entry per block.

The stored blocks are bucketed by block, so the passes that apply the answers read
them without shuffling the text again.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.session import checkpoint_dir

BLOCK_ROWS = 2_000
LONG_BYTES = 1 << 16
# Stored, compressed bytes of documents for each owner.
OWNER_BYTES = 32 << 20
ANSWERS = "block long, owner int, payload binary"


def row_block(size: Column) -> Column:
    """A block number: at most BLOCK_ROWS consecutive rows of one partition, or one row alone if its ``size`` is above LONG_BYTES.

    So a block holds no more than BLOCK_ROWS * LONG_BYTES bytes, or a single row.
    """
    row = F.monotonically_increasing_id()
    within = row.bitwiseAND(F.lit((1 << 33) - 1))
    return F.when(size > LONG_BYTES, row * 2 + 1).otherwise((row - within % BLOCK_ROWS) * 2)


def stored_blocks(df: DataFrame) -> DataFrame:
    """``df`` in blocks: columns ``block``, ``row`` and ``doc``, a struct of all its columns.

    The table lies below the session's checkpoint folder, bucketed by ``block``.
    """
    spark = df.sparkSession
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 100_000)
    name = f"blocks_{uuid.uuid4().hex}"
    row = F.monotonically_increasing_id().alias("row")
    texts = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)).cast("long") for c, kind in df.dtypes if kind in ("string", "binary")]
    docs = df.select(row_block(sum(texts, F.lit(0))).alias("block"), row, F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("doc"))
    (
        docs.write.bucketBy(buckets, "block").sortBy("block")
        .option("path", f"{checkpoint_dir(spark)}/{name}").option("compression", "zstd").saveAsTable(name)
    )
    stored = spark.table(name)
    # The frame keeps the files' location; only the catalog entry goes.
    spark.sql(f"DROP TABLE {name}")
    return stored


def documents_of(table: pa.Table) -> pa.StructArray:
    """A block's documents in the order of their rows, which each pass must find unchanged."""
    documents, rows = table["doc"].combine_chunks(), table["row"].to_numpy()
    if isinstance(documents, pa.ChunkedArray):
        documents = pa.concat_arrays(documents.chunks)
    return documents if (rows[1:] > rows[:-1]).all() else documents.take(pa.array(np.argsort(rows)))


def packed(value) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(value, protocol=5))


def unpacked(payload: pa.Scalar):
    return pickle.loads(zstandard.ZstdDecompressor().decompress(payload.as_buffer()))


def answers_table(rows: Iterable[tuple[int, int, bytes]]) -> pa.Table:
    block, owner, payload = list(zip(*rows)) or ((), (), ())
    return pa.table({
        "block": pa.array(block, pa.int64()), "owner": pa.array(owner, pa.int32()), "payload": pa.array(payload, pa.binary()),
    })


def owners_for(blocks: DataFrame) -> int:
    """A power of two of owners, so that each owner's share stays the same as the documents grow.

    There is one for every OWNER_BYTES of the stored files, but not fewer than shuffle partitions.
    """
    files = blocks.select("_metadata.file_path", "_metadata.file_size").distinct()
    stored = files.agg(F.sum("file_size")).first()[0] or 0
    partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return 1 << (max(partitions, 8, -(-stored // OWNER_BYTES)) - 1).bit_length()


def ask(blocks: DataFrame, question: Callable, answers: DataFrame | None = None) -> DataFrame:
    """One row per block and owner with what ``question`` asks.

    ``question(documents, earlier)`` gets the block's Arrow struct column and a
    dictionary of earlier answers by owner, and yields ``(owner, value)``.
    """

    def asked(table: pa.Table, earlier: dict) -> pa.Table:
        block = table["block"][0].as_py()
        return answers_table((block, owner, packed(value)) for owner, value in question(documents_of(table), earlier))

    if answers is None:
        return blocks.groupBy("block").applyInArrow(lambda table: asked(table, {}), ANSWERS)
    return by_block(blocks, answers, asked, ANSWERS)


def answer(asked: DataFrame, reply: Callable[[list], list]) -> DataFrame:
    """Let each owner answer all blocks: ``reply`` maps the list of questions to a list of answers."""

    def answered(table: pa.Table) -> pa.Table:
        values = reply([unpacked(x) for x in table["payload"]])
        owner = table["owner"][0].as_py()
        return answers_table((block.as_py(), owner, packed(value)) for block, value in zip(table["block"], values))

    return asked.groupBy("owner").applyInArrow(answered, ANSWERS)


def by_block(blocks: DataFrame, answers: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``function(block_table, {owner: answer})`` to every block that has documents."""

    def applied(table: pa.Table, answered: pa.Table) -> pa.Table:
        found = {o.as_py(): unpacked(x) for o, x in zip(answered["owner"], answered["payload"])}
        return function(table, found)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(applied, schema)


def with_columns(documents: pa.StructArray, added: dict[str, pa.Array]) -> pa.Table:
    """The documents' own columns and the added ones, which replace those of the same name."""
    kept = {f.name: documents.field(i) for i, f in enumerate(documents.type) if f.name not in added}
    return pa.table(kept | added)


def added_schema(df_schema: StructType, added: str) -> StructType:
    """``df_schema`` with the columns of the DDL text ``added``, which replace those of the same name."""
    new = StructType.fromDDL(added)
    return StructType([f for f in df_schema if f.name not in new.names] + list(new))


def order_keys(column: pa.Array) -> np.ndarray:
    """Document ids as int64, nulls after all others."""
    return pc.fill_null(column.cast(pa.int64()), np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
