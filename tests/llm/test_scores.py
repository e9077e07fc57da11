"""Language model and quality scores."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loadbay.llm.language_model import PRIOR, DISCOUNT, scored, totals
from loadbay.llm.quality import accepted, tree_paths


def test_scores_equal_counted_probabilities(documents_of, odd_rows):
    rows = scored(documents_of(odd_rows).withColumn("training", F.col("doc_id") < 7), "training").collect()
    split = lambda t: [*(t or "").encode().lower().split(), None]
    training = [split(t) for i, t in odd_rows if i is not None and i < 7]
    words = Counter(w for text in training for w in text)
    pairs = Counter(p for text in training for p in zip([None, *text], text))
    triples = Counter(p for text in training for p in zip([None, *text], text, text[1:]))
    n, v = sum(words.values()), len(words)

    def model(text):
        total = 0.0
        for k, (before, state, word) in enumerate(zip([None, None, *text], [None, *text], text)):
            weight = (words[word] - DISCOUNT if words[word] else DISCOUNT * v) / n
            weight = (pairs[state, word] + PRIOR * weight) / (words[state] + PRIOR)
            if k:
                weight = (triples[before, state, word] + PRIOR * weight) / (pairs[before, state] + PRIOR)
            total += math.log10(weight)
        return total

    assert len(rows) == len(odd_rows)
    for row in rows:
        text = split(row.text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(text), sum(words[w] > 0 for w in text), n)
        assert math.isclose(row.base_score, sum(math.log10((words[w] + 1) / (n + v + 1)) for w in text), rel_tol=1e-9)
        assert math.isclose(row.score, model(text), rel_tol=1e-9)


def test_counts_beyond_32_bits_are_whole():
    key, count = np.array([7], dtype=np.uint64), np.array([3_000_000_000])
    question = (key, count, key.astype(np.uint32), count.astype(np.uint32))
    assert [(q[0].tolist(), q[1].tolist(), *q[2:]) for q in totals([question, question])] == [([6_000_000_000], [6_000_000_000], 6_000_000_000, 1)] * 2


def test_no_training_text(documents_of, odd_rows):
    rows = scored(documents_of(odd_rows).withColumn("training", F.lit(None).cast("boolean")), "training").collect()
    assert {r.score for r in rows} == {0.0}


def test_tree_paths():
    printed = "Model\n  If (feature 2 <= 0.5)\n   If (feature 0 <= 1.5)\n    Predict: 0.0\n   Else (feature 0 > 1.5)\n    Predict: 1.0\n  Else (feature 2 > 0.5)\n   Predict: 1.0\n"
    low, high = (2, False, 0.5), (2, True, 0.5)
    assert tree_paths(printed) == {(low,), (high,), ((0, False, 1.5), low), ((0, True, 1.5), low)}


def test_classifier_separates_marked_text(spark):
    # Made-up texts: plain words, and the same words with symbols after each.
    plain = [(k, " ".join(f"w{k * j % 97}" for j in range(40))) for k in range(300)]
    rows = [(k, t if k % 2 else t.replace(" ", "%% ")) for k, t in plain] + [(1000, None), (1001, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(0, 200)] + [(5, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in accepted(documents, labels).collect()}
    assert {k for k in range(300) if k % 2} == {k for k in kept if k < 300}
    assert accepted(documents.limit(0), labels.limit(0)).count() == 0
