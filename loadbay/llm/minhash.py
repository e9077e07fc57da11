"""Near-duplicate documents by MinHash, sketched with fast similarity sketching.

A sketch has COORDINATES places.  In each of the first rounds every shingle is thrown into one
place by a fresh hash; in the later rounds round k throws all shingles into place k.  A place
keeps the smallest hash of the first round that reached it, so every place fills, most texts need
few rounds, and two sketches agree in about as many places as their sets are alike.

Candidates share a band of BAND places.  They are settled in two steps, both checked on full sets:

1. In each bucket, all members are compared with one or two leaders.  This joins even a very
   large group of near copies without forming its pairs.
2. In buckets that still hold several groups, members of different groups are compared with
   each other, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.blocks import ANSWERS, answers_table, by_block, packed, stored_blocks
from loadbay.operators.components import components
from loadbay.llm.text import MIX, TO_LOWER, mixed, parts, utf8, word_hashes, words
from loadbay.session import shared_table

SHINGLE_WORDS = 2
# Texts are linked if 100 * shared shingles >= LIKE * all shingles of both.
LIKE = 80
# With 48 bands of 5, a pair that is just alike enough shares none with a chance of 5 in a billion.
COORDINATES, BAND = 240, 5
# Fewer equal places than this have a chance of 1 in a hundred million for linked texts.
LEAST_EQUAL = 150
# Members of one bucket that are compared with as many others in one task.
TOGETHER = 1024
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
SKETCH = "struct<n_shingles: bigint, content: binary, sketch: binary>"


def shingle_sets(column: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted distinct shingle hashes, and their boundaries; fewer words are one shingle."""
    data, offsets = utf8(column)
    data = TO_LOWER[data]
    starts, ends, rows = words(data, offsets)
    hashes, texts = word_hashes(data, starts, ends), np.repeat(np.arange(len(column)), np.diff(rows))
    joined = np.full(len(hashes), np.uint64(shingle))
    left = rows[texts + 1] - np.arange(len(hashes))
    for k in range(shingle):
        # Texts with fewer words take in what they have.
        has = np.flatnonzero(left > k)
        joined[has] = mixed(joined[has] * MIX ^ hashes[has + k])
    first = np.arange(len(hashes)) == rows[texts]
    whole = (left >= shingle) | first
    joined, texts = joined[whole], texts[whole]
    order = np.lexsort((joined, texts))
    joined, texts = joined[order], texts[order]
    new = np.ones(len(joined), dtype=bool)
    new[1:] = (joined[1:] != joined[:-1]) | (texts[1:] != texts[:-1])
    return joined[new], np.searchsorted(texts[new], np.arange(len(column) + 1))


def sketches(hashes: np.ndarray, bounds: np.ndarray, places: int = COORDINATES) -> np.ndarray:
    """One row of ``places`` 16-bit values for each set; those of an empty set are all equal."""
    out = np.full((len(bounds) - 1, places), EMPTY)
    flat, sizes = out.reshape(-1), np.diff(bounds)
    sets = np.repeat(np.arange(len(sizes)), sizes)
    open_ = np.flatnonzero(sizes)
    for k in range(2 * places):
        if not len(open_):
            break
        value = mixed(hashes ^ mixed(np.array([k + 1], dtype=np.uint64)))
        place = ((value >> np.uint64(32)) * np.uint64(places) >> np.uint64(32)).astype(np.int64) if k < places else k - places
        np.minimum.at(flat, sets * places + place, np.uint64(k) << np.uint64(32) | value & np.uint64(0xFFFFFFFF))
        full = (out[open_] != EMPTY).all(axis=1)
        if full.any():
            open_ = open_[~full]
            left = np.zeros(len(sizes), dtype=bool)
            left[open_] = True
            keep = left[sets]
            hashes, sets = hashes[keep], sets[keep]
    return mixed(out).astype(np.uint16)


def sketched(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """``n_shingles``, a digest ``content`` of the whole shingle set, and its ``sketch``."""

    @F.arrow_udf(SKETCH)
    def made(column: pa.Array) -> pa.Array:
        sizes, digests, prints = [], [], []
        for part in parts(column):
            hashes, bounds = shingle_sets(part, shingle)
            sizes.append(np.diff(bounds))
            digests += [xxhash.xxh3_128_digest(hashes[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
            prints += [row.tobytes() for row in sketches(hashes, bounds)]
        n = pa.array(np.concatenate(sizes) if sizes else [], pa.int64())
        return pa.StructArray.from_arrays([n, pa.array(digests, pa.binary()), pa.array(prints, pa.binary())], ["n_shingles", "content", "sketch"])

    return made(text)


def shingles(column: pa.Array, shingle: int) -> pa.Array:
    """Each text's sorted distinct shingle hashes as bytes."""
    out = []
    for part in parts(column):
        hashes, bounds = shingle_sets(part, shingle)
        out += [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.array(out, pa.binary())


def alike(one: Column, other: Column, least: int) -> Column:
    """Whether two shingle sets share at least ``least`` hundredths of their union."""

    @F.arrow_udf("boolean")
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True)) if 100 * min(len(a), len(b)) >= least * max(len(a), len(b)) else 0
            out.append(100 * shared >= least * (len(a) + len(b) - shared))
        return pa.array(out, pa.bool_())

    return compared(one, other)


def full_sets(nodes: DataFrame, sets: DataFrame, blocks: DataFrame, shingle: int) -> DataFrame:
    """``node`` and the whole ``shingles`` of some nodes.

    The stored blocks are told which of their texts are needed, so that no text is shuffled.
    """
    needed = nodes.distinct().join(sets.select("node", "block"), "node")

    def asked(table: pa.Table) -> pa.Table:
        return answers_table([(table["block"][0].as_py(), 0, packed(table["node"].to_numpy()))])

    def hashed(table: pa.Table, answers: dict) -> pa.Table:
        table = table.filter(pa.array(np.isin(table["row"].to_numpy(), answers.get(0, []))))
        texts = pa.concat_arrays([c.field("text") for c in table["doc"].chunks]) if table.num_rows else pa.array([], pa.string())
        return pa.table({"node": table["row"], "shingles": shingles(texts, shingle)})

    return shared_table(by_block(blocks, needed.groupBy("block").applyInArrow(asked, ANSWERS), hashed, "node long, shingles binary"))


def leader_links(members: DataFrame, sets: DataFrame, blocks: DataFrame, shingle: int, least: int) -> DataFrame:
    """Links ``a``, ``b`` between members of a bucket and its leader whose full sets are alike."""
    pairs = members.where("leader <> node").select(F.greatest("leader", "node").alias("a"), F.least("leader", "node").alias("b"))
    pairs = shared_table(pairs.distinct())
    found = full_sets(pairs.select(F.col("a").alias("node")).union(pairs.select("b")), sets, blocks, shingle)
    right = pairs.join(found.select(F.col("node").alias("b"), F.col("shingles").alias("_right")), "b")
    both = right.join(found.select(F.col("node").alias("a"), F.col("shingles").alias("_left")), "a")
    return both.where(alike(F.col("_left"), F.col("_right"), least)).select("a", "b")


def buckets(sets: DataFrame) -> DataFrame:
    """``sets`` once for each band of its sketch, with the ``band`` number and a ``key`` that equal bands share."""
    bands = sets.select("*", F.explode(F.sequence(F.lit(0), F.lit(COORDINATES // BAND - 1))).alias("band"))
    return bands.withColumn("key", F.xxhash64("band", F.substring("sketch", 2 * BAND * F.col("band") + 1, F.lit(2 * BAND))))


def crowded(sets: DataFrame) -> DataFrame:
    """The members of all buckets with more than one, each with the bucket's ``leader``.

    Leaders follow one of two orders, so most buckets of a group agree on them.
    """
    members = buckets(sets.select("node", "sketch")).select("key", "node", "band")
    order = F.xxhash64("node", F.col("band") % 2)
    leaders = members.groupBy("key").agg(F.min(F.struct(order.alias("order"), "node")).alias("first"), F.count("*").alias("members"))
    return members.join(leaders.where("members > 1").select("key", F.col("first.node").alias("leader")), "key")


def candidates(table: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """In one block of a bucket: each row of side 0, and the rows of side 1 in other groups that may be linked with it.

    Sketches must be alike, and this band the first in which they agree.
    """
    group, side = table["group"].to_numpy(), table["side"].to_numpy()
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, COORDINATES)
    others, band = np.flatnonzero(side == 1), table["band"][0].as_py()
    for i in np.flatnonzero(side == 0).tolist():
        rest = others[group[others] != group[i]]
        equal = sketch[rest] == sketch[i]
        near = equal.sum(axis=1) >= LEAST_EQUAL
        rest, equal = rest[near], equal[near]
        yield i, rest[equal.reshape(len(rest), COORDINATES // BAND, BAND).all(axis=2).argmax(axis=1) == band]


def with_candidates(table: pa.Table) -> pa.Table:
    """The rows of a block that have any candidate."""
    keep = np.zeros(table.num_rows, dtype=bool)
    for i, rest in candidates(table):
        keep[rest] = True
        keep[i] |= len(rest) > 0
    return table.drop_columns("sketch").filter(pa.array(keep))


def links_in_block(table: pa.Table, least: int) -> pa.Table:
    """Links ``a``, ``b`` between rows whose full sets are alike, at most one from a row to each other group."""
    node, group = table["node"].to_numpy(), table["group"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
    found = [np.zeros((0, 2), dtype=np.int64)]
    for i, rest in candidates(table):
        if not len(rest):
            continue
        own, sizes, others = sets[i], np.array([len(sets[k]) for k in rest]), np.concatenate([sets[k] for k in rest])
        same = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
        shared = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes) - sizes)
        linked = rest[100 * shared >= least * (len(own) + sizes - shared)]
        linked = linked[np.unique(group[linked], return_index=True)[1]]
        found.append(np.column_stack([np.full(len(linked), node[i]), node[linked]]))
    a, b = np.concatenate(found).T
    return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def links_between_groups(
    members: DataFrame, groups: DataFrame, sets: DataFrame, blocks: DataFrame, shingle: int, least: int
) -> DataFrame:
    """Links ``a``, ``b`` that join groups which share a bucket.

    ``groups`` gives a ``node`` its ``root``.  In a bucket the members outside its largest group
    (side 0) meet all members (side 1).  Both sides are cut into blocks of about TOGETHER rows, and
    pairs never leave a block: first only rows with candidates stay, then these bring their full sets.
    """
    members = members.join(groups, "node", "left").select("key", "band", "node", F.coalesce("root", "node").alias("group"))
    sizes = members.groupBy("key", "group").agg(F.count("*").alias("size"))
    several = sizes.groupBy("key").agg(F.count("*").alias("n"), F.max_by("group", F.struct("size", "group")).alias("main"), F.max("size").alias("most"), F.sum("size").alias("all"))
    several = several.where("n > 1").select(
        "key", "main", F.ceil((F.col("all") - F.col("most")) / TOGETHER).cast("int").alias("outer"), F.ceil(F.col("all") / TOGETHER).cast("int").alias("inner")
    )
    placed = members.join(several, "key")
    own = F.xxhash64("node", "key")
    ones = placed.where("group <> main").select("*", F.lit(0).alias("side"), F.pmod(own, "outer").cast("int").alias("i"), F.explode(F.sequence(F.lit(0), F.col("inner") - 1)).alias("j"))
    others = placed.select("*", F.lit(1).alias("side"), F.explode(F.sequence(F.lit(0), F.col("outer") - 1)).alias("i"), F.pmod(own, "inner").cast("int").alias("j"))
    columns = ["key", "band", "i", "j", "side", "node", "group"]
    dealt = ones.select(columns).union(others.select(columns)).join(sets.select("node", "sketch"), "node").select(*columns, "sketch")
    schema = "key long, band int, i int, j int, side int, node long, group long"
    likely = shared_table(dealt.groupBy("key", "i", "j").applyInArrow(with_candidates, schema))
    found = full_sets(likely.select("node"), sets, blocks, shingle)
    whole = likely.join(sets.select("node", "sketch").join(found, "node"), "node")
    return whole.groupBy("key", "i", "j").applyInArrow(lambda table: links_in_block(table, least), "a long, b long").distinct()


def grouped(
    df: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE_WORDS, least: int = LIKE
) -> DataFrame:
    """Ids with ``n_shingles``, ``component_id`` (the smallest id that links reach) and ``kept`` (whether that is its own).

    Words are runs without ASCII white space, A-Z lower-cased; a text's set holds its distinct
    shingles, or all its words as one if they are fewer.  Null and empty texts have an empty set and
    no link.  Every input row gives a row; null ids are never the smallest, and a group of such rows
    alone has a null ``component_id`` and is kept.  The sketches' bands are laid out for a ``least``
    of LIKE or more.
    """
    blocks = stored_blocks(df.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")))
    stored = shared_table(blocks.select("block", F.col("row").alias("node"), "doc.id", sketched(F.col("doc.text"), shingle).alias("_s")).select("block", "node", "id", "_s.*"))
    first = F.min_by(F.struct("node", "block", "sketch"), "node").alias("first")
    sets = stored.where("n_shingles > 0").groupBy("content").agg(F.min("id").alias("least"), first)
    sets = shared_table(sets.select("content", "least", "first.*"))
    members = shared_table(crowded(sets))
    links = shared_table(leader_links(members, sets, blocks, shingle, least))
    more = shared_table(links_between_groups(members, components(links), sets, blocks, shingle, least))
    roots = components(links.union(more))
    rooted = sets.join(roots, "node", "left").select("content", "least", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = stored.select("id", "n_shingles", "content").join(rooted.join(smallest, "root").select("content", "component_id"), "content", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id")).withColumn("kept", F.col(f"`{id_column}`").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share most of their word pairs, grouped under the smallest id."""
    return grouped(spark.read.parquet(f"{sf_dir}/documents.parquet"))
