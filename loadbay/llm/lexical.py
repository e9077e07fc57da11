"""Ranked search for the words of a set of items, over a tree of documents.

Only words of the items matter, so each document shrinks to the counts of those.  Sorted by how many
documents hold them, the words of similar documents start alike, and a batch of documents forms a
prefix tree.  A node knows how often each word occurs at most in a document below it and the smallest
length factor there, which bounds every item's score.  The search goes down depth first and leaves out
subtrees that can't reach an item's best documents so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.llm.blocks import order_keys
from loadbay.llm.text import TO_LOWER, parts, utf8, word_hashes, words
from loadbay.session import shared_table

BEST = 50
# Items searched for in one pass over the documents; their words go to every task.
ITEMS = 2048
# Subtrees of this size are scored document by document.
LEAF = 16
# The first merge of the tasks' results runs in this many groups an item.
MERGES = 64

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
IS_GAP = np.ones(256, dtype=bool)
IS_GAP[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, A-Z lower-cased, and the texts' boundaries."""
    data, offsets = utf8(column)
    data = TO_LOWER[data]
    starts, ends, rows = words(data, offsets, IS_GAP)
    return word_hashes(data, starts, ends), rows


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]`` on."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``id``, the number ``n`` of all terms, and the places and counts of those in the sorted ``vocabulary``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in parts(batch["text"]):
                hashes, rows = terms(part)
                places = np.searchsorted(vocabulary, hashes)
                places[places == len(vocabulary)] = 0
                known = vocabulary[places] == hashes
                texts = np.repeat(np.arange(len(part)), np.diff(rows))
                found, counts = np.unique(texts[known] * len(vocabulary) + places[known], return_counts=True)
                bounds = pa.array(np.searchsorted(found, np.arange(len(part) + 1) * len(vocabulary)), pa.int32())
                yield pa.record_batch({
                    "id": batch["id"].slice(first, len(part)),
                    "n": pa.array(np.diff(rows), pa.int64()),
                    "terms": pa.ListArray.from_arrays(bounds, pa.array(found % len(vocabulary), pa.int32())),
                    "counts": pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32())),
                })
                first += len(part)

    return documents.mapInArrow(counted, "id long, n long, terms array<int>, counts array<int>")


class Best:
    """The best documents of every item so far: highest score, then smallest id."""

    def __init__(self, items: int, most: int):
        self.most, self.rows, self.new = most, [np.zeros(0, np.int64)] * 3, []
        self.pending, self.limit = 0, items * most
        # What a document must beat.
        self.score, self.id = np.zeros(items), np.full(items, np.iinfo(np.int64).min)

    def open(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return (scores > self.score) | ((scores == self.score) & (ids < self.id))

    def add(self, items: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.new.append((items, ids, scores.astype(np.int64)))
        self.pending += len(items)
        if self.pending > self.limit:
            self.settle()

    def settle(self) -> None:
        items, ids, scores = (np.concatenate(x) for x in zip(self.rows, *self.new))
        order = np.lexsort((ids, -scores, items))
        items, ids, scores = items[order], ids[order], scores[order]
        rank = np.arange(len(items)) - np.searchsorted(items, items)
        last = rank == self.most - 1
        self.score[items[last]], self.id[items[last]] = scores[last], ids[last]
        keep = rank < self.most
        self.rows, self.new, self.pending = [items[keep], ids[keep], scores[keep]], [], 0


class Tree:
    """A batch of documents, sorted so that those with equal first terms are neighbours."""

    def __init__(self, ids: np.ndarray, factors: np.ndarray, terms: np.ndarray, counts: np.ndarray, bounds: np.ndarray):
        sizes = np.diff(bounds)
        order = np.lexsort((terms, np.repeat(np.arange(len(ids)), sizes)))
        terms, counts = terms[order], counts[order]
        paths, edges = terms.astype(">u4").tobytes(), (4 * bounds).tolist()
        documents = np.array(sorted(np.flatnonzero(sizes).tolist(), key=lambda i: paths[edges[i]:edges[i + 1]]), dtype=np.int64)
        sizes = sizes[documents]
        entries = spans(bounds[documents], sizes)
        self.ids, self.factors, self.terms, self.counts = ids[documents], factors[documents], terms[entries], counts[entries]
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        # How many first terms each document shares with the one before it.
        place = np.arange(len(entries)) - np.repeat(self.bounds[:-1], sizes)
        before = np.repeat(np.concatenate([[0], sizes])[:-1], sizes)
        earlier = np.arange(len(entries)) - before
        same = (place < before) & (self.terms[earlier] == self.terms)
        first = np.where(same, np.iinfo(np.int64).max, place)
        self.shared = np.minimum(np.minimum.reduceat(first, self.bounds[:-1]), sizes) if len(sizes) else sizes

    def children(self, lo: int, hi: int) -> list[tuple[int, int]]:
        """The branches below the longest common path; small neighbours stay together."""
        shared = self.shared[lo + 1:hi]
        cuts = (np.flatnonzero(shared == shared.min()) + lo + 1).tolist()
        out, start = [], lo
        for a, b in zip([lo, *cuts], [*cuts, hi]):
            if b - start > LEAF and a > start:
                out.append((start, a))
                start = a
        return [*out, (start, hi)]


class Items:
    """Which items ask for a term, and the term's weight."""

    def __init__(self, owners: np.ndarray, terms: np.ndarray, weights: np.ndarray, items: int):
        order = np.argsort(terms, kind="stable")
        self.owners, self.items, self.weights = owners[order], items, weights
        self.bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def scores(self, terms: np.ndarray, counts: np.ndarray, factors: np.ndarray, rows: np.ndarray, height: int) -> np.ndarray:
        """One row of item scores for each of ``height`` documents; all values are whole and exact in doubles."""
        gains = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * factors))
        asked = self.bounds[terms + 1] - self.bounds[terms]
        cells = np.repeat(rows * self.items, asked) + self.owners[spans(self.bounds[terms], asked)]
        return np.bincount(cells, np.repeat(gains, asked), height * self.items).reshape(height, -1)


def search(tree: Tree, items: Items, best: Best) -> None:
    """Go through the tree depth first and add the documents that may be among an item's best."""
    stack = [(0, len(tree.ids))] if len(tree.ids) else []
    while stack:
        lo, hi = stack.pop()
        part = slice(tree.bounds[lo], tree.bounds[hi])
        terms, counts, factors, ids = tree.terms[part], tree.counts[part], tree.factors[lo:hi], tree.ids[lo:hi]
        if hi - lo > LEAF:
            most = np.zeros(len(items.weights), dtype=np.int64)
            np.maximum.at(most, terms, counts)
            below = np.flatnonzero(most)
            bound = items.scores(below, most[below], factors.min(), np.zeros(len(below), np.int64), 1)[0]
            if best.open(bound, ids.min()).any():
                stack += reversed(tree.children(lo, hi))
            continue
        rows = np.repeat(np.arange(hi - lo), np.diff(tree.bounds[lo:hi + 1]))
        scores = items.scores(terms, counts, factors[rows], rows, hi - lo)
        row, item = np.nonzero(best.open(scores, ids[:, None]))
        if len(row):
            best.add(item, ids[row], scores[row, item])


def ranked(documents: DataFrame, items: list, most: int) -> DataFrame:
    """The best documents of a block of items, each an id and a list of texts."""
    hashes, rows = terms(pa.array([t for i in items for t in i["texts"]], pa.string()))
    owners = np.repeat(np.repeat(np.arange(len(items)), [len(i["texts"]) for i in items]), np.diff(rows))
    vocabulary, places = np.unique(hashes, return_inverse=True)
    names = pa.array([i["item"] for i in items], pa.int64())
    if not len(vocabulary):
        return documents.sparkSession.createDataFrame([], "item long, id long, score long")
    owners, places = np.unique(np.column_stack([owners, places]), axis=0).T
    counted = shared_table(term_counts(documents, vocabulary))
    size, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    # Terms are renumbered so that the most frequent come first.
    by_frequency = np.argsort(-holding, kind="stable")
    number = np.argsort(by_frequency)
    weights = np.array([math.floor(1000 * math.log((2 * size + 2) / (2 * d + 1))) for d in holding[by_frequency].tolist()], dtype=np.int64)
    asked = Items(owners, number[places], weights, len(items))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), most)
        for batch in batches:
            factors = 50 + 50 * batch["n"].to_numpy() * size // max(length, 1)
            bounds = batch["terms"].offsets.to_numpy().astype(np.int64)
            found, counts = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            search(Tree(order_keys(batch["id"]), factors, number[found], counts, bounds - bounds[0]), asked, best)
        best.settle()
        item, id_, score = best.rows
        yield pa.record_batch({"item": names.take(pa.array(item)), "id": pa.array(id_), "score": pa.array(score)})

    return counted.mapInArrow(searched, "item long, id long, score long")


def top_documents(
    documents: DataFrame, items: DataFrame, most: int = BEST, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """The ``most`` documents with the highest score above 0 for each item: item, ``rank``, document and ``score``.

    An item's distinct terms count once; rows with one item id are one item, and nulls add no terms.
    Rare terms weigh more, repeats in a document add less each time, and long documents need more of
    them.  Equal scores are ranked by document id, null ids last; repeated rows are ranked one by one.
    The items are a stated set of queries: their words are sent to all tasks, ITEMS items at a time.
    """
    texts = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    asked = items.groupBy(F.col(f"`{item_column}`").cast("long").alias("item")).agg(F.collect_list("text").alias("texts"))
    rows, found = asked.toLocalIterator(), documents.sparkSession.createDataFrame([], "item long, id long, score long")
    while block := list(islice(rows, ITEMS)):
        found = found.union(ranked(texts, block, most))
    # Many tasks each have a best list, so lists are merged in groups first.
    for group in (["item", F.pmod(F.hash("id"), F.lit(MERGES))], ["item"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    no_id = F.col("id") == F.lit((1 << 63) - 1)
    return found.select(F.col("item").alias(item_column), "rank", F.when(~no_id, F.col("id")).alias(id_column), "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return top_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
