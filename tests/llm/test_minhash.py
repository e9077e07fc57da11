import itertools
import random
import re

import numpy as np

from loadbay.llm.minhash import COORDINATES, grouped, sketches


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {*zip(words, words[1:])} or {tuple(words)} - {()}


def by_all_pairs(rows):
    """Smallest linked id of each row, from every pair of rows."""
    sets, group = [shingle_set(t) for _, t in rows], list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            a, b = group[i], group[j]
            group = [a if g == b else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)), key=str)


def found(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in rows), key=str)


def test_groups_equal_those_of_all_pairs(documents_of):
    # Made-up texts around a few bases, with more and fewer changed words than the bar allows.
    random.seed(5)
    rows = []
    for base in range(8):
        words = [f"w{random.randrange(500)}" for _ in range(random.choice([4, 12, 80, 300]))]
        for _ in range(25):
            changed = [f"x{random.randrange(10**6)}" if random.random() < random.choice([0, 0.02, 0.05, 0.08]) else w for w in words]
            rows.append((len(rows), " ".join(changed)))
    random.shuffle(rows)
    assert found(grouped(documents_of(rows))) == by_all_pairs(rows)


def test_odd_rows(documents_of, odd_rows):
    assert found(grouped(documents_of(odd_rows))) == by_all_pairs(odd_rows)
    assert grouped(documents_of([])).count() == 0


def test_case_and_white_space_make_no_difference_but_word_order_does(documents_of):
    rows = [(4, "One two\tTHREE"), (2, "one  two three"), (3, "three two one"), (1, "É two three"), (0, "é two three")]
    assert {i: c for i, _, c in found(grouped(documents_of(rows)))} == {4: 2, 2: 2, 3: 3, 1: 1, 0: 0}


def test_sketches_agree_as_often_as_sets():
    random.seed(1)
    for size, shared in ((3, 2), (40, 30), (2000, 1500)):
        a = np.array([random.getrandbits(64) for _ in range(size)], dtype=np.uint64)
        b = np.concatenate([a[:shared], np.array([random.getrandbits(64) for _ in range(size - shared)], dtype=np.uint64)])
        one, other = sketches(np.concatenate([a, b]), np.array([0, size, 2 * size]))
        assert abs((one == other).mean() - shared / (2 * size - shared)) < 4 / COORDINATES**0.5 / 2
    assert sketches(np.zeros(0, dtype=np.uint64), np.array([0, 0])).shape == (1, COORDINATES)
