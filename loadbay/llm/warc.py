"""Writing web captures as WARC archives, and reading them back through a two-level index.

Archives hold one gzip member per record, so any record can be read by its byte range.
Index lines are sorted by reversed-host URL key and stored in compressed blocks; a sparse
directory keeps each block's first key.  A look-up searches the directory, then the block,
then reads the record's range.

Files are written and read with Arrow's file systems, which covers mounted folders and
object stores; HDFS needs its native library on the executors.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.session import checkpoint_dir, shared_table

REVISIT_BYTES = 1000
BLOCK_LINES = 2000
LEVEL = 3
# Pages come without a capture time; the format wants one.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINES = "url_key string, line string"
BLOCKS = "first_key string, last_key string, lines binary"
PLACES = "block long, url_key string"
RECORD = "record_id string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def url_key(url: str | None) -> str:
    """The URL with its host reversed: ``com,example,www)/path?query``, lower-cased, without scheme and fragment."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port and parts.port not in (80, 443) else ""
    except ValueError:
        return quote(url.lower(), safe=":/?&=%")
    path = quote((parts.path or "/") + (f"?{parts.query}" if parts.query else ""), safe="/?&=%,;:@+$!~*'()-._")
    # Index lines end their key at the first space, so none may stay in a host either.
    return (quote(",".join(reversed(host.split("."))), safe=",:[]~") + port + ")" + path).lower()


def located(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


def record(url: str | None, record_id: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header only."""
    target = quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~-._")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    named = f"WARC-Refers-To: <{refers_to}>\r\nWARC-Profile: {SAME_PAYLOAD}\r\n" if refers_to else ""
    head = (
        f"WARC/1.1\r\nWARC-Type: {'revisit' if refers_to else 'response'}\r\nWARC-Record-ID: <{record_id}>\r\n"
        f"WARC-Target-URI: {target}\r\nWARC-Date: {UNKNOWN_DATE}\r\n{named}"
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(body)}\r\n\r\n"
    )
    return head.encode() + body + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The fields of a record; one whose lengths or payload digest don't hold is an error.

    A revisit has no payload, so its payload's length and digest are those it states.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    whole = rest[len(body):] == b"\r\n\r\n" and len(body) == int(fields["Content-Length"])
    if fields["WARC-Type"] == "response":
        whole = whole and (len(payload), hashlib.sha1(payload).hexdigest()) == (size, digest)
    if not whole:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


@dataclass(frozen=True)
class Archive:
    """WARC files in ``folder`` with their index blocks, one numbered row each, sorted by key."""

    folder: str
    blocks: DataFrame

    def records(self) -> DataFrame:
        """Every record, read by its range."""
        folder = self.folder

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lines in batch["lines"]:
                    yield from read_lines(folder, unzipped(lines.as_py()))

        return self.blocks.select("lines").mapInArrow(read, RECORD)

    def directory(self) -> list[str]:
        """Each block's first key: one entry per :data:`BLOCK_LINES` captures."""
        return [r.first_key for r in self.blocks.select("first_key").orderBy("first_key").collect()]

    def find(self, url: str, directory: list[str]) -> DataFrame:
        """The captures of one URL."""
        key, folder = url_key(url), self.folder
        # Captures of one key may begin in the block before the first that starts with it.
        start = max(0, bisect_left(directory, key) - 1)
        near = self.blocks.where((F.col("first_key") <= key) & (F.col("last_key") >= key))
        near = near.where(F.col("first_key") >= directory[start]) if directory else near

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch["lines"]:
                    yield from read_lines(folder, lines_of(block.as_py(), [key]))

        return near.select("lines").mapInArrow(read, RECORD)

    def find_all(self, urls: DataFrame) -> DataFrame:
        """The captures of all URLs in the column ``url``, each capture once.

        The directory names the blocks that may hold a key, and each block is searched for its keys.
        """
        folder, partitions = self.folder, int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        directory = self.blocks.select("first_key", "last_key", "block").orderBy("first_key", "last_key").collect()
        firsts, lasts, numbers = ([r[k] for r in directory] for k in range(3))

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch({"url_key": pa.array([url_key(u.as_py()) for u in batch["url"]], pa.string())})

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(n, k) for k in batch["url_key"].to_pylist() for n in numbers[bisect_left(lasts, k):bisect_right(firsts, k)]]
                yield pa.record_batch({"block": pa.array([n for n, _ in found], pa.int64()), "url_key": pa.array([k for _, k in found], pa.string())})

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, wanted in zip(batch["lines"], batch["keys"]):
                    yield from read_lines(folder, lines_of(block.as_py(), wanted.as_py()))

        placed = urls.select("url").mapInArrow(keys, "url_key string").distinct().mapInArrow(places, PLACES)
        wanted = placed.groupBy("block").agg(F.collect_list("url_key").alias("keys"))
        # Index blocks are small beside the records they name, so they are spread by number, not by size.
        return self.blocks.join(wanted, "block").select("lines", "keys").repartition(partitions).mapInArrow(read, RECORD)


def unzipped(block: bytes) -> list[str]:
    return zlib.decompress(block).decode().split("\n")


def lines_of(block: bytes, keys: Iterable[str]) -> list[str]:
    """The lines of a compressed index block that have one of the keys."""
    lines = unzipped(block)
    return [line for key in keys for line in lines[bisect_left(lines, f"{key} "):bisect_left(lines, f"{key}!")]]


def read_lines(folder: str, lines: Iterable[str]) -> Iterator[pa.RecordBatch]:
    """The records that index lines name, file by file in order of their place."""
    store, root = located(folder)
    places = sorted((x["file"], x["offset"], x["length"]) for x in (json.loads(line.split(" ", 1)[1]) for line in lines))
    rows, size, name, file = [], 0, None, None
    schema = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string()) for n in
                        ("record_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload")])
    for path, offset, length in places:
        if path != name:
            name, file = path, store.open_input_file(f"{root}/{path}")
        rows.append(parsed(zlib.decompress(file.read_at(length, offset), 31)))
        size += rows[-1]["payload_bytes"]
        if size > 1 << 24:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def write_archive(pages: DataFrame, folder: str) -> Archive:
    """Write a record per row of ``record_id``, ``url``, ``payload`` (binary), ``digest`` (hex SHA-1) and ``refers_to``.

    A row that refers to another record becomes a revisit without payload.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = located(folder)
        # A repeated task writes a file of its own; the index names the one that counts.
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                keys, lines = [], []
                for row in zip(*(batch[c] for c in ("url", "record_id", "payload", "digest", "refers_to"))):
                    url, *rest = (x.as_py() for x in row)
                    packer = zlib.compressobj(LEVEL, wbits=31)
                    data = packer.compress(record(url, *rest)) + packer.flush()
                    out.write(data)
                    keys.append(url_key(url))
                    lines.append(json.dumps({"file": name, "offset": offset, "length": len(data)}))
                    offset += len(data)
                yield pa.record_batch({"url_key": pa.array(keys, pa.string()), "line": pa.array(lines, pa.string())})

    store, root = located(folder)
    store.create_dir(root, recursive=True)
    lines = shared_table(pages.mapInArrow(write, LINES))

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK_LINES):
                keys = batch["url_key"].slice(i, BLOCK_LINES).to_pylist()
                text = "\n".join(f"{k} {x}" for k, x in zip(keys, batch["line"].slice(i, BLOCK_LINES).to_pylist()))
                yield pa.record_batch({
                    "first_key": pa.array([keys[0]]), "last_key": pa.array([keys[-1]]), "lines": pa.array([zlib.compress(text.encode())]),
                })

    # The place breaks ties, so that one URL captured very often still spreads over blocks.
    ordered = lines.repartitionByRange("url_key", "line").sortWithinPartitions("url_key", "line")
    return Archive(folder, shared_table(ordered.mapInArrow(block, BLOCKS).withColumn("block", F.monotonically_increasing_id())))


def with_revisits(pages: DataFrame) -> DataFrame:
    """From ``page_id``, ``url`` and ``payload``, rows for :func:`write_archive`.

    Of the pages with one payload of at least :data:`REVISIT_BYTES`, those with the largest
    id hold it and the others refer to them.  Null ids are never the largest.
    """
    ids = F.concat(F.lit("urn:capture:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")))
    digests = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    large = digests.where(F.col("size") >= REVISIT_BYTES)
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(repeated, "digest").where(~F.col("page_id").eqNullSafe(F.col("latest"))).select("page_id", "digest", "latest")
    revisits = revisits.distinct().withColumnRenamed("page_id", "_id").withColumnRenamed("digest", "_digest")
    rows = pages.withColumn("digest", F.sha1("payload"))
    joined = rows.join(revisits, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
    refers_to = F.concat(F.lit("urn:capture:"), F.col("latest").cast("string"))
    return joined.select(ids.alias("record_id"), "url", "payload", "digest", refers_to.alias("refers_to"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, then look up all pages' URLs in the index and read their records back."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    archive = write_archive(with_revisits(pages), f"{checkpoint_dir(spark)}/captures-{uuid.uuid4().hex}")
    page_id, refers_to = (F.regexp_extract(c, r"urn:capture:(-?\d+)", 1).try_cast("long") for c in ("record_id", "refers_to"))
    return archive.find_all(pages).select(
        page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to")
    )
