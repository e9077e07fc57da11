"""Approximate nearest neighbours by inner product, with a pruned graph per shard.

Vectors are dealt to shards of bounded size.  In a shard each vector is linked to
neighbours that a greedy search proposes; relaxed pruning drops a candidate when a kept
neighbour is clearly nearer to it, so edges point in diverse directions.  A query beams
through every shard's graph, and the shards' best are merged.

The largest inner product is turned into the smallest distance by one more coordinate,
which gives all vectors the same length.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.session import shared_table


SHARD_VECTORS = 8192
QUERY_BLOCK = 4096
DEGREE = 32
BEAM = 64
RELAXED = 1.2
TOGETHER = 1024
EXPANDED = 4


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """For each query the ``beam`` nearest vectors found, nearest first; -1 fills up."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    near = np.full((n, beam), -1)
    near[:, 0] = start
    distance = np.full((n, beam), np.inf, dtype=np.float32)
    distance[:, 0] = ((queries - vectors[start]) ** 2).sum(axis=1)
    open_ = near >= 0
    seen = np.zeros((n, len(vectors) + 1), dtype=bool)
    seen[:, start] = seen[:, -1] = True
    while open_.any():
        # The nearest candidates not expanded yet come first in each row.
        pick = np.argsort(np.where(open_, distance, np.inf), axis=1, kind="stable")[:, :EXPANDED]
        chosen = np.where(open_[rows, pick], near[rows, pick], -1)
        open_[rows, pick] = False
        next_ = np.where(chosen[:, :, None] >= 0, graph[chosen], -1).reshape(n, -1)
        next_ = np.sort(next_, axis=1)
        next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
        next_[seen[rows, next_]] = -1
        seen[rows, next_] = True
        far = ((vectors[next_] - queries[:, None, :]) ** 2).sum(axis=2)
        far[next_ < 0] = np.inf
        near, distance = np.hstack([near, next_]), np.hstack([distance, far])
        open_ = np.hstack([open_, next_ >= 0])
        best = np.argsort(distance, axis=1, kind="stable")[:, :beam]
        near, distance, open_ = near[rows, best], distance[rows, best], open_[rows, best]
    return near


def pruned(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, relaxed: float) -> np.ndarray:
    """Up to DEGREE diverse neighbours of each node among its row of candidates; -1 fills up."""
    candidates = np.sort(np.where(candidates == nodes[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    distance = ((vectors[candidates] - vectors[nodes][:, None, :]) ** 2).sum(axis=2)
    distance[candidates < 0] = np.inf
    order = np.argsort(distance, axis=1, kind="stable")
    rows = np.arange(len(nodes))
    candidates, distance = candidates[rows[:, None], order], distance[rows[:, None], order]
    points, out = vectors[candidates], np.full((len(nodes), DEGREE), -1)
    for k in range(DEGREE):
        first = distance.argmin(axis=1)
        left = np.isfinite(distance[rows, first])
        if not left.any():
            break
        out[left, k] = candidates[rows, first][left]
        between = ((points - points[rows, first][:, None, :]) ** 2).sum(axis=2)
        distance[relaxed * relaxed * between <= distance] = np.inf
        distance[rows, first] = np.inf
    return out


def built_graph(vectors: np.ndarray, seed: int = 1) -> tuple[np.ndarray, int]:
    """Neighbours of each vector, and the vector where searches start."""
    n, random = len(vectors), np.random.default_rng(seed)
    graph = random.integers(0, n, (n, DEGREE))
    graph[graph == np.arange(n)[:, None]] = -1
    start = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    for relaxed in (1.0, RELAXED):
        order = random.permutation(n)
        for i in range(0, n, TOGETHER):
            nodes = order[i:i + TOGETHER]
            found = beam_search(vectors, graph, start, vectors[nodes], BEAM)
            graph[nodes] = pruned(vectors, nodes, np.hstack([found, graph[nodes]]), relaxed)
            # Each new edge is also offered to its target.
            sources, targets = np.repeat(nodes, DEGREE), graph[nodes].ravel()
            sources, targets = sources[targets >= 0], targets[targets >= 0]
            by_target = np.argsort(targets, kind="stable")
            sources, targets = sources[by_target], targets[by_target]
            changed, first, counts = np.unique(targets, return_index=True, return_counts=True)
            for j in range(0, len(changed), TOGETHER):
                part = slice(j, j + TOGETHER)
                width = int(counts[part].max())
                place = first[part, None] + np.arange(width)
                offered = np.where(np.arange(width) < counts[part, None], sources[np.minimum(place, len(sources) - 1)], -1)
                graph[changed[part]] = pruned(vectors, changed[part], np.hstack([graph[changed[part]], offered]), relaxed)
    return graph, start


def vector_rows(column: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def shard_index(ids: np.ndarray, rows: np.ndarray, most: int) -> dict:
    """A shard's graph over its distinct vectors, each with its ``most`` smallest ids."""
    distinct, which = np.unique(rows, axis=0, return_inverse=True)
    order = np.lexsort((ids, which.ravel()))
    ids, which = ids[order], which.ravel()[order]
    rank = np.arange(len(ids)) - np.searchsorted(which, which)
    lengths = (distinct ** 2).sum(axis=1)
    points = np.column_stack([distinct, np.sqrt(np.maximum(lengths.max() - lengths, 0))]).astype(np.float32)
    graph, start = built_graph(points)
    return {"vectors": distinct, "points": points, "graph": graph, "start": start, "ids": ids[rank < most], "which": which[rank < most]}


def search_shard(index: dict, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best vectors of a shard for each query, without the query's own row, by exact inner product."""
    parts = []
    bounds = np.searchsorted(index["which"], np.arange(len(index["vectors"]) + 1))
    lengths = np.sqrt((queries ** 2).sum(axis=1, keepdims=True))
    # Any positive scale of a query gives the same order; the points' own scale suits the graph.
    scale = np.sqrt((index["points"][0].astype(np.float64) ** 2).sum())
    beam = max(BEAM, 2 * k)
    for i in range(0, len(queries), TOGETHER):
        part = slice(i, i + TOGETHER)
        scaled = np.column_stack([queries[part] / lengths[part] * scale, np.zeros(len(queries[part]))]).astype(np.float32)
        found = beam_search(index["points"], index["graph"], index["start"], scaled, beam)
        for query_id, query, nodes in zip(query_ids[part], queries[part], found):
            nodes = nodes[nodes >= 0]
            counts = bounds[nodes + 1] - bounds[nodes]
            places = np.repeat(bounds[nodes] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            ids, scores = index["ids"][places], np.repeat(index["vectors"][nodes] @ query, counts)
            other = ids != query_id
            ids, scores = ids[other], scores[other]
            best = np.lexsort((ids, -scores))[:k]
            parts.append((np.full(len(best), query_id), ids[best], scores[best]))
    query_id, vec_id, score = (np.concatenate(x) for x in zip(*parts))
    return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``.  A query's own ``vec_id`` is left out, ties go to
    the smaller id, and vectors of other lengths, or that are not :func:`usable`, take no part.
    Rows: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """
    good = usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    size = F.size("embedding").alias("size")
    vectors = vectors.where(good).select(F.col("vec_id").cast("long"), "embedding", size)
    queries = queries.where(good).select(F.col("vec_id").cast("long"), "embedding", size)
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def build(table: pa.Table) -> pa.Table:
        index = shard_index(table["vec_id"].to_numpy(), vector_rows(table["embedding"]), k + 1)
        return pa.table({"size": table["size"][:1], "shard": table["shard"][:1], "index": pa.array([pickle.dumps(index, 5)], pa.binary())})

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    indexes = shared_table(dealt.groupBy("size", "shard").applyInArrow(build, "size int, shard int, index binary"))

    def pack(table: pa.Table) -> pa.Table:
        packed = pickle.dumps((table["vec_id"].to_numpy(), vector_rows(table["embedding"])), 5)
        return pa.table({"size": table["size"][:1], "block": table["block"][:1], "queries": pa.array([packed], pa.binary())})

    blocks = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
    blocks = blocks.groupBy("size", "block").applyInArrow(pack, "size int, block int, queries binary")
    asked = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(table: pa.Table) -> pa.Table:
        return search_shard(pickle.loads(table["index"][0].as_buffer()), *pickle.loads(table["queries"][0].as_buffer()), k)

    found = asked.join(indexes, ["size", "shard"]).groupBy("size", "shard", "block").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)
