"""Scoring text with a smoothed word model of the whole corpus.

The model is an automaton: every known word and every known pair of words is a state, with
an arc for each word that has followed it.  A failure arc leads from a pair to its last word,
and from a word to the root, which has an arc for every known word and one for all unknown
ones.  With c(u) visits to state u and the weights p of the state that its failure arc leads
to, the arc for w weighs (c(u, w) + PRIOR p(w)) / (c(u) + PRIOR) and the failure arc
PRIOR / (c(u) + PRIOR), so the weights of a state add up to one.  A text is scored in one pass
from left to right.

Counts cover all training text.  Blocks of documents send their counts to the owners of the
words and of runs of two and three, and get back the totals of just those that occur in them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.blocks import added_schema, answer, ask, by_block, documents_of, owners_for, stored_blocks, with_columns
from loadbay.llm.text import MIX, TO_LOWER, mixed, utf8, word_hashes, words

END = np.uint64(0x5851F42D4C957F2D)
# How many visits the distribution behind a failure arc counts for in each state.
PRIOR = 10.0
# What each known word gives up for unknown ones.
DISCOUNT = 0.5
RESULT = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words with an end after each text, and the texts' boundaries."""
    data, offsets = utf8(column)
    data = TO_LOWER[data]
    starts, ends, rows = words(data, offsets)
    tokens = np.full(len(starts) + len(column), END)
    texts = np.repeat(np.arange(len(column)), np.diff(rows))
    tokens[np.arange(len(starts)) + texts] = word_hashes(data, starts, ends)
    return tokens, rows + np.arange(len(rows))


def arcs(tokens: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before it, or the end before a text, then of each with the two before it."""
    pairs = mixed(np.concatenate([[END], tokens[:-1]]) * MIX + tokens)
    return np.concatenate([pairs, mixed(np.roll(pairs, 1) * MIX + tokens)])


def by_owner(hashes: np.ndarray, weights: np.ndarray, bits: int, rest: int):
    """Distinct hashes cut to ``rest`` bits beside the owner's, summed weights, each hash's place, owners' boundaries."""
    codes, places = np.unique(hashes >> np.uint64(64 - min(64, bits + rest)), return_inverse=True)
    bounds = np.searchsorted(codes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(min(64, bits + rest) - bits))
    return codes, np.bincount(places, weights, len(codes)).astype(np.int64), places, [*bounds.tolist(), len(codes)]


def count_question(column: pa.Array, training: np.ndarray, bits: int):
    """To each owner: the block's words and arcs, and how often its training texts have them."""
    tokens, rows = token_hashes(column)
    weights = np.repeat(training, np.diff(rows))
    known, counts, _, bounds = by_owner(tokens, weights, bits, 64)
    # 32 bits beside the owner's tell arcs apart; a rare chance agreement adds a count.
    pairs, pair_counts, _, pair_bounds = by_owner(arcs(tokens), np.tile(weights, 2), bits, 32)
    for owner in range(1 << bits):
        a, b, c, d = bounds[owner], bounds[owner + 1], pair_bounds[owner], pair_bounds[owner + 1]
        yield owner, (known[a:b], counts[a:b], pairs[c:d].astype(np.uint32), pair_counts[c:d].astype(np.uint32))


def totals(questions: list) -> list:
    """For each block: the corpus counts of its words and arcs, and the owner's tokens and distinct words."""

    def summed(keys: list, counts: list) -> tuple[np.ndarray, np.ndarray]:
        values, places = np.unique(np.concatenate(keys), return_inverse=True)
        return places, np.bincount(places, np.concatenate(counts), len(values)).astype(np.int64)

    places, counts = summed([q[0] for q in questions], [q[1] for q in questions])
    pair_places, pair_counts = summed([q[2] for q in questions], [q[3] for q in questions])
    out, at, pair_at = [], 0, 0
    for known, _, pairs, _ in questions:
        own, own_pairs = places[at:at + len(known)], pair_places[pair_at:pair_at + len(pairs)]
        at, pair_at = at + len(known), pair_at + len(pairs)
        arc_counts = pair_counts[own_pairs]
        # Most counts are small, so they travel in the narrowest type that holds them all.
        narrow = np.min_scalar_type(int(arc_counts.max(initial=0)))
        out.append((counts[own], arc_counts.astype(narrow), int(counts.sum()), int((counts > 0).sum())))
    return out


def scores(column: pa.Array, answers: dict, bits: int) -> dict[str, pa.Array]:
    """Walk every text through the automaton."""
    tokens, rows = token_hashes(column)
    none = np.zeros(len(tokens))
    *_, places, _ = by_owner(tokens, none, bits, 64)
    *_, pair_places, _ = by_owner(arcs(tokens), np.tile(none, 2), bits, 32)
    owners = [answers[o] for o in range(1 << bits)]
    count = np.concatenate([o[0] for o in owners])[places].astype(np.float64)
    follow, follow_pair = np.split(np.concatenate([o[1] for o in owners])[pair_places].astype(np.float64), 2)
    size, distinct = sum(o[2] for o in owners), sum(o[3] for o in owners)
    base = np.log10((count + 1) / (size + distinct + 1))
    ends = float(count[rows[1] - 1])
    visits = np.concatenate([[ends], count[:-1]])
    first = rows[:-1]
    if size:
        root = np.where(count > 0, count - DISCOUNT, DISCOUNT * distinct) / size
        follow = np.minimum(follow, np.minimum(visits, count))
        after_word = (follow + PRIOR * root) / (visits + PRIOR)
        # A text's first token has no pair before it.
        pair_visits = np.concatenate([[0.0], follow[:-1]])
        pair_visits[first] = 0
        follow_pair = np.minimum(follow_pair, np.minimum(pair_visits, follow))
        score = np.log10((follow_pair + PRIOR * after_word) / (pair_visits + PRIOR))
    else:
        score = base
    return {
        "n_tokens": pa.array(np.diff(rows), pa.int64()),
        "n_known": pa.array(np.add.reduceat((count > 0).astype(np.int64), first)),
        "train_tokens": pa.array(np.full(len(first), size, dtype=np.int64)),
        "base_score": pa.array(np.add.reduceat(base, first)),
        "score": pa.array(np.add.reduceat(score, first)),
    }


def scored(df: DataFrame, training_column: str, text_column: str = "text") -> DataFrame:
    """Learn from the texts whose boolean ``training_column`` is true and score all.

    Adds ``n_tokens`` (lower-cased words and one end), ``n_known`` (those found in training
    text), ``train_tokens`` (all tokens of training text), ``base_score`` (log10 probability
    by add-one word counts) and ``score`` (that by the model); these replace input columns
    of the same names.  A null text is empty; a null in ``training_column`` counts as false.
    Without training text both scores are 0.
    """
    blocks = stored_blocks(df)
    bits = owners_for(blocks).bit_length() - 1

    def question(documents: pa.StructArray, _):
        training = pc.fill_null(documents.field(training_column), False).to_numpy(zero_copy_only=False)
        return count_question(documents.field(text_column), training, bits)

    def finished(table: pa.Table, answers: dict) -> pa.Table:
        documents = documents_of(table)
        return with_columns(documents, scores(documents.field(text_column), answers, bits))

    return by_block(blocks, answer(ask(blocks, question), totals), finished, added_schema(df.schema, RESULT))


def corpus_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a seventh of them, chosen by their id's checksum, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    result = scored(documents.withColumn("training", ~F.col("held_out")), "training")
    return result.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
