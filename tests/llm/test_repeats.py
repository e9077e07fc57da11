"""Repeat removal against a direct version of its rule."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loadbay.llm import passages
from loadbay.llm.passages import SuffixAutomaton, without_repeated_passages, word_symbols
from loadbay.llm.repeats import ask_keys, ask_windows, runs, shared_keys, strings
from loadbay.llm.substrings import without_repeated_bytes


def remaining(rows, width, split):
    """For each row: how many symbols go, and those that stay."""
    first, out = {}, []
    order = lambda i: (i is None, i or 0)
    texts = [(i, split((t or "").encode())) for i, t in rows]
    for i, symbols in texts:
        for k in range(len(symbols) - width + 1):
            window = tuple(symbols[k:k + width])
            first[window] = min(first.get(window, i), i, key=order)
    for i, symbols in texts:
        gone = set()
        for k in range(len(symbols) - width + 1):
            if order(first[tuple(symbols[k:k + width])]) < order(i):
                gone.update(range(k, k + width))
        out.append((i, len(gone), [s for k, s in enumerate(symbols) if k not in gone]))
    return out


def test_passages(documents_of, odd_rows):
    got = without_repeated_passages(documents_of(odd_rows), width=50).select("doc_id", "n_removed", "kept").collect()
    want = Counter((i, n, b" ".join(kept).decode()) for i, n, kept in remaining(odd_rows, 50, bytes.split))
    assert Counter(map(tuple, got)) == want
    assert sum(n for _, n, _ in want) > 200


@pytest.mark.parametrize("width", [8, 50, 70])
def test_bytes(documents_of, odd_rows, width):
    rows = [(i, t if t is None else t[:12_000]) for i, t in odd_rows]
    got = without_repeated_bytes(documents_of(rows), width=width).select("doc_id", "n_removed", "kept").collect()
    assert Counter((i, n, bytes(k)) for i, n, k in got) == Counter((i, n, bytes(k)) for i, n, k in remaining(rows, width, bytes))


@pytest.fixture(scope="module")
def crowded_rows():
    """Made-up rows: one passage among other words each time, a copy of a whole row, and a phrase in texts that share nothing else."""
    passage, phrase = " ".join(f"all{k}" for k in range(30)), " ".join(f"often{k}" for k in range(9))
    around = [(k, " ".join([f"a{k}x{j}" for j in range(12)] + [passage] + [f"b{k % 7}x{j}" for j in range(12)])) for k in range(60)]
    alone = [(100 + k, " ".join([f"c{k}x{j}" for j in range(25)] + [phrase] + [f"d{k}x{j}" for j in range(25)])) for k in range(40)]
    return around + alone + [(200, around[3][1]), (201, alone[5][1])]


@pytest.mark.parametrize("crowded", [1, 20])
def test_crowded_keys_change_nothing(documents_of, crowded_rows, odd_rows, crowded):
    rows = crowded_rows + [(i if i is None else i + 1000, t if t is None else t[:12_000]) for i, t in odd_rows]
    documents = documents_of(rows)
    got = without_repeated_passages(documents, width=20, crowded=crowded).select("doc_id", "n_removed", "kept").collect()
    assert Counter(map(tuple, got)) == Counter((i, n, b" ".join(k).decode()) for i, n, k in remaining(rows, 20, bytes.split))
    got = without_repeated_bytes(documents, width=50, crowded=crowded).select("doc_id", "n_removed", "kept").collect()
    assert Counter((i, n, bytes(k)) for i, n, k in got) == Counter((i, n, bytes(k)) for i, n, k in remaining(rows, 50, bytes))


def test_a_crowded_passage_sends_one_string(crowded_rows):
    text = pa.array([t for k, t in crowded_rows if k < 60])
    symbols = word_symbols(text, 20)
    first, _, keys = runs(symbols, 20)

    def reply(asked, crowded):
        return {owner: shared_keys([question], crowded)[0] for owner, question in asked}

    by_key = reply(ask_keys(symbols, first, keys, 8), 20)
    by_window = reply(ask_windows(symbols, 20, 8, by_key), 20)
    before = len(strings(symbols, 20, 8, {o: (bits, np.zeros_like(bits)) for o, (bits, _) in by_key.items()})[3])
    after = len(strings(symbols, 20, 8, by_key | {o + 8: bits for o, bits in by_window.items()})[3])
    assert before > 60 and after < before / 3


def test_texts_that_share_only_a_phrase_send_no_string(crowded_rows):
    symbols = word_symbols(pa.array([t for k, t in crowded_rows if 100 <= k < 140]), 20)
    first, _, keys = runs(symbols, 20)

    def reply(asked):
        return {owner: shared_keys([question], passages.CROWDED_RUNS)[0] for owner, question in asked}

    by_key = reply(ask_keys(symbols, first, keys, 8))
    by_window = reply(ask_windows(symbols, 20, 8, by_key))
    assert any(shared.any() for shared, _ in by_key.values())
    assert not strings(symbols, 20, 8, by_key | {o + 8: bits for o, bits in by_window.items()})[3]


def test_no_documents(documents_of):
    assert without_repeated_passages(documents_of([])).count() == 0


def test_automaton_matches():
    known = SuffixAutomaton()
    known.add(list("abcbc"))
    known.add(list("xbca"))
    assert list(known.matches(list("abcaz"))) == [1, 2, 3, 3, 0]
