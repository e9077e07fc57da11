import math
import random
import re
from collections import Counter

import pytest

from loadbay.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def counted(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def by_scoring_all(documents, items, most):
    """Every document scored for every item."""
    counts = [(i, counted(t)) for i, t in documents]
    size, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * size // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * size + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in counted(text) if t in c
            )
            scored.append((-score, i is None, i))
        best = [(-s, i) for s, _, i in sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0)) if s < 0][:most]
        out += [(item, k + 1, i, s) for k, (s, i) in enumerate(best)]
    return sorted(out)


def found(spark, documents_of, documents, items, most):
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(tuple(r) for r in lexical.top_documents(documents_of(documents), items, most).collect())


@pytest.mark.parametrize("together", [2048, 3])
def test_best_documents_equal_those_of_scoring_all(spark, documents_of, odd_rows, monkeypatch, together):
    monkeypatch.setattr(lexical, "ITEMS", together)
    random.seed(2)
    # Made-up words, some far more frequent than others, with copies and ties.
    words = [f"t{int(random.paretovariate(0.6))}" for _ in range(3000)]
    texts = [" ".join(random.choices(words, k=random.choice([1, 5, 40]))) for _ in range(400)]
    documents = [(i, random.choice(texts[:50] + texts)) for i in range(900)] + odd_rows
    items = [(k, " ".join(random.choices(words, k=12))) for k in range(9)] + [(20, None), (21, ""), (22, "nowhere"), (23, "Short; WORD1, short")]
    assert found(spark, documents_of, documents, items, 7) == by_scoring_all(documents, items, 7)


def test_terms_end_at_ascii_signs_only(spark, documents_of):
    documents = [(1, "naïve-Approach_x"), (2, "approach"), (3, "NAÏVE"), (4, "x y")]
    assert [r[2] for r in found(spark, documents_of, documents, [(0, "APPROACH")], 5)] == [2, 1]
    # Only A-Z are lower-cased, and a no-break space is part of a term.
    assert found(spark, documents_of, documents, [(0, "naïve")], 5)[0][2] == 1
    assert found(spark, documents_of, documents, [(0, "y")], 5) == []


def test_empty_tables(spark, documents_of):
    assert found(spark, documents_of, [], [(1, "word")], 5) == found(spark, documents_of, [(1, "word")], [], 5) == []
