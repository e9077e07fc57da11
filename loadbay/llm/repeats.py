"""Finding every fixed-width window of symbols that also starts in an earlier document.

A window is ``width`` consecutive symbols (bytes or words) of one document.  Each
window is keyed by the smallest hash among the shorter *grams* in it, so equal
windows have equal keys wherever they stand, and neighbouring windows mostly share
one key: such a *run* travels as one string.

Four passes over stored blocks settle all windows exactly:

1. Blocks ask which keys occur in more than one document; most text drops out here.
   (Four bytes of each key travel; a chance agreement only costs work.)
2. A key that very many documents hold is *crowded*: a common phrase, or a passage that
   stands among other words each time.  Blocks ask about each window under such keys by
   a hash of the whole window, so these questions spread over all owners.  Windows that
   no other document has drop out, and with them what made the strings differ.
3. Blocks send the distinct strings of the remaining runs with the smallest document
   that holds each.  The owner of a key compares the strings: a *judge* says which
   windows of a string occur in strings of earlier documents.
4. Blocks mark the symbols that such windows cover.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.blocks import answer, ask, by_block, documents_of, order_keys, owners_for, stored_blocks
from loadbay.llm.text import mixed
from loadbay.session import shared_table

STEP = 1 << 18
# Strings judged at a time, in bytes.
JUDGED_BYTES = 2_000_000
# Runs under one key beyond which its windows are asked about one by one.
CROWDED_RUNS = 1_000


@dataclass
class Symbols:
    """A block's symbols: row boundaries in symbols and bytes, gram hashes, and where words lie in the bytes."""

    offsets: np.ndarray
    byte_offsets: np.ndarray
    gram: int
    hashes: Callable[[int, int], np.ndarray]
    starts: np.ndarray | None
    ends: np.ndarray | None
    data: np.ndarray

    def cut(self, first: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes from symbol ``first`` to before symbol ``after``."""
        return (first, after) if self.starts is None else (self.starts[first], self.ends[after - 1])


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n, span = len(values) - width + 1, 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span:width - span + n])


def runs(symbols: Symbols, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, window after the last, and key of each run of windows with one key."""
    offsets, found = symbols.offsets, []
    windows = int(offsets[-1]) - width + 1
    for lo in range(0, windows, STEP):
        hi = min(lo + STEP, windows)
        key = lowest(symbols.hashes(lo, hi + width - symbols.gram), width - symbols.gram + 1)
        # A window that reaches past the end of its document is none.
        near = offsets[np.searchsorted(offsets, lo, "right"):np.searchsorted(offsets, hi + width - 1, "left")]
        crossing = np.zeros(hi - lo + 1, dtype=np.int32)
        np.add.at(crossing, np.clip(near - width + 1 - lo, 0, hi - lo), 1)
        np.add.at(crossing, np.clip(near - lo, 0, hi - lo), -1)
        valid = np.cumsum(crossing[:-1]) == 0
        differs = key[1:] != key[:-1]
        first, last = valid.copy(), valid.copy()
        first[1:] &= differs | ~valid[:-1]
        last[:-1] &= differs | ~valid[1:]
        first = np.flatnonzero(first)
        found.append((first + lo, np.flatnonzero(last) + 1 + lo, mixed(key[first])))
    if not found:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def keyed(keys: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct owner-and-key codes, each key's place among them, and the owners' boundaries."""
    codes = ((keys & np.uint64(owners - 1)) << np.uint64(32)) | (keys >> np.uint64(32))
    codes, places = np.unique(codes, return_inverse=True)
    bounds = np.searchsorted(codes, np.arange(owners + 1, dtype=np.uint64) << np.uint64(32))
    return codes, places, bounds


def rows_of(symbols: Symbols, first: np.ndarray) -> np.ndarray:
    return np.searchsorted(symbols.offsets, first, "right") - 1


def ask_keys(symbols: Symbols, first: np.ndarray, keys: np.ndarray, owners: int):
    """To each owner: the block's distinct keys, and how often each occurs if two rows share it, else 1.

    ``first`` is where each key's window, or run of windows, starts.
    """
    codes, places, bounds = keyed(keys, owners)
    rows = rows_of(symbols, first)
    lo = np.full(len(codes), np.iinfo(np.int64).max)
    hi = np.zeros(len(codes), dtype=np.int64)
    np.minimum.at(lo, places, rows)
    np.maximum.at(hi, places, rows)
    held = np.where(lo < hi, np.minimum(np.bincount(places, minlength=len(codes)), 65_535), 1).astype(np.uint16)
    for owner in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[owner], bounds[owner + 1])
        yield int(owner), ((codes[part] & np.uint64(0xFFFFFFFF)).astype(np.uint32), held[part])


def shared_keys(questions: list, crowded: int) -> list:
    """For each block's keys: are they in more than one document, and do they occur more than ``crowded`` times?"""
    values, which = np.unique(np.concatenate([keys for keys, _ in questions]), return_inverse=True)
    totals = np.bincount(which, np.concatenate([held for _, held in questions]), len(values))[which]
    parts = np.split(totals, np.cumsum([len(keys) for keys, _ in questions])[:-1])
    return [(np.packbits(part > 1), np.packbits(part > crowded)) for part in parts]


def told(answers: dict, bounds: np.ndarray, which: int) -> np.ndarray:
    """For each distinct key of a block, what its owner said: is it shared (0), is it crowded (1)?"""
    out = np.zeros(int(bounds[-1]), dtype=bool)
    for owner, bits in answers.items():
        part = slice(bounds[owner], bounds[owner + 1])
        out[part] = np.unpackbits(bits[which], count=part.stop - part.start)
    return out


def spans(first: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the given runs, and each one's run."""
    counts = after - first
    run = np.repeat(np.arange(len(first)), counts)
    return np.arange(len(run)) + (first - np.cumsum(counts) + counts)[run], run


def window_keys(symbols: Symbols, windows: np.ndarray, width: int) -> np.ndarray:
    """A hash of all symbols of each window; ``windows`` ascend."""
    keys = np.zeros(len(windows), dtype=np.uint64)
    steps = [*range(0, width - symbols.gram, symbols.gram), width - symbols.gram]
    a = 0
    while a < len(windows):
        lo = int(windows[a])
        b = int(np.searchsorted(windows, lo + STEP))
        hashes = symbols.hashes(lo, int(windows[b - 1]) + width - symbols.gram + 1)
        for step in steps:
            keys[a:b] = mixed(keys[a:b] + hashes[windows[a:b] - lo + step])
        a = b
    return keys


def ask_windows(symbols: Symbols, width: int, owners: int, shared: dict):
    """To each owner: the hashes of the block's windows under crowded keys."""
    first, after, keys = runs(symbols, width)
    _, places, bounds = keyed(keys, owners)
    crowded = told(shared, bounds, 1)[places]
    windows, _ = spans(first[crowded], after[crowded])
    yield from ask_keys(symbols, windows, window_keys(symbols, windows, width), owners)


def trimmed(symbols: Symbols, first: np.ndarray, after: np.ndarray, width: int, owners: int, shared: dict):
    """The parts of the runs whose windows are all shared: first window, window after the last, and run."""
    windows, run = spans(first, after)
    _, places, bounds = keyed(window_keys(symbols, windows, width), owners)
    stay = told(shared, bounds, 0)[places]
    windows, run = windows[stay], run[stay]
    opens = np.ones(len(windows), dtype=bool)
    opens[1:] = (np.diff(windows) != 1) | (np.diff(run) != 0)
    closes = np.append(opens[1:], True)[:len(windows)]
    return windows[opens], windows[closes] + 1, run[opens]


def strings(symbols: Symbols, width: int, owners: int, answers: dict):
    """The runs that other documents may share, each run's string, and the distinct strings by owner.

    ``answers`` holds the owners' replies about keys, and from ``owners`` on those about windows.
    """
    first, after, keys = runs(symbols, width)
    codes, places, bounds = keyed(keys, owners)
    by_key = {o: value for o, value in answers.items() if o < owners}
    by_window = {o - owners: value for o, value in answers.items() if o >= owners}
    crowded = told(by_key, bounds, 1)[places]
    plain = told(by_key, bounds, 0)[places] & ~crowded
    codes = codes[places]
    if crowded.any():
        begin, end, run = trimmed(symbols, first[crowded], after[crowded], width, owners, by_window)
        first, after = np.concatenate([first[plain], begin]), np.concatenate([after[plain], end])
        codes = np.concatenate([codes[plain], codes[crowded][run]])
    else:
        first, after, codes = first[plain], after[plain], codes[plain]
    order = np.argsort(codes, kind="stable")
    first, after, codes = first[order], after[order], codes[order]
    lo, hi = symbols.cut(first, after + width - 1)
    text, seen = symbols.data.tobytes(), {}
    number = np.fromiter(
        (seen.setdefault(text[a:b], len(seen)) for a, b in zip(lo.tolist(), hi.tolist())), dtype=np.int64, count=len(lo)
    )
    # A string has one key, so the first run that holds it tells its owner.
    _, where = np.unique(number, return_index=True)
    return first, after, number, list(seen), codes[where]


def ask_strings(symbols: Symbols, documents: np.ndarray, width: int, owners: int, shared: dict):
    """To each owner: its distinct strings in this block, each with the smallest document that holds it."""
    first, _, number, texts, codes = strings(symbols, width, owners, shared)
    smallest = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(smallest, number, documents[rows_of(symbols, first)])
    bounds = np.searchsorted(codes, np.arange(owners + 1, dtype=np.uint64) << np.uint64(32))
    for owner in np.flatnonzero(np.diff(bounds)):
        a, b = int(bounds[owner]), int(bounds[owner + 1])
        lengths = np.fromiter(map(len, texts[a:b]), dtype=np.int64, count=b - a)
        yield int(owner), (b"".join(texts[a:b]), lengths, smallest[a:b], (codes[a:b] & np.uint64(0xFFFFFFFF)).astype(np.uint32))


def settle(questions: list, judge: Callable) -> list:
    """For each block's strings: the smallest document holding them, and their windows found in earlier documents."""
    number: dict[bytes, int] = {}
    smallest: list[int] = []
    groups: dict[int, list[int]] = {}
    asked = []
    for text, lengths, documents, keys in questions:
        ends = np.cumsum(lengths).tolist()
        own, start = [], 0
        for end, document, key in zip(ends, documents.tolist(), keys.tolist()):
            string = text[start:end]
            start = end
            i = number.setdefault(string, len(smallest))
            if i == len(smallest):
                smallest.append(document)
                groups.setdefault(key, []).append(i)
            elif document < smallest[i]:
                smallest[i] = document
            own.append(i)
        asked.append(np.array(own))
    texts = list(number)
    hits: dict[int, np.ndarray] = {}
    batch: list[list[int]] = []
    size = 0
    # Strings alone under their key have nothing to be compared with.
    pending = [g for g in groups.values() if len(g) > 1]
    for k, group in enumerate(pending):
        batch.append(group)
        size += sum(len(texts[i]) for i in group)
        if size >= JUDGED_BYTES or k == len(pending) - 1:
            hits.update(judge(texts, smallest, batch))
            batch, size = [], 0
    documents = np.array(smallest)
    out = []
    for own in asked:
        found = [(k, hits[i]) for k, i in enumerate(own.tolist()) if i in hits]
        which = np.repeat(np.array([k for k, _ in found], dtype=np.int64), [len(w) for _, w in found])
        windows = np.concatenate([w for _, w in found]) if found else which
        out.append((documents[own], which, windows))
    return out


def covered(symbols: Symbols, documents: np.ndarray, width: int, owners: int, shared: dict, settled: dict) -> np.ndarray:
    """Which symbols lie in a window that also starts in an earlier document."""
    first, after, number, texts, codes = strings(symbols, width, owners, shared)
    n = int(symbols.offsets[-1])
    if not len(first):
        return np.zeros(n, dtype=bool)
    bounds = np.searchsorted(codes, np.arange(owners + 1, dtype=np.uint64) << np.uint64(32))
    smallest = np.zeros(len(texts), dtype=np.int64)
    which, windows = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for owner, (least, string, window) in settled.items():
        smallest[bounds[owner]:bounds[owner + 1]] = least
        which.append(string + bounds[owner])
        windows.append(window)
    which, windows = np.concatenate(which), np.concatenate(windows)
    own = documents[rows_of(symbols, first)]
    later = own > smallest[number]
    steps = np.bincount(first[later], minlength=n + 1) - np.bincount(after[later] - 1 + width, minlength=n + 1)
    # In the first document itself, only windows that earlier documents hold in other strings.
    order = np.argsort(which, kind="stable")
    which, windows = which[order], windows[order]
    rest = np.flatnonzero(~later)
    lo, hi = np.searchsorted(which, number[rest]), np.searchsorted(which, number[rest], "right")
    counts = hi - lo
    at = np.repeat(first[rest], counts) + windows[np.repeat(lo - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
    steps += np.bincount(at, minlength=n + 1) - np.bincount(at + width, minlength=n + 1)
    return np.cumsum(steps[:n], dtype=np.int32) > 0


def without_repeats(
    df: DataFrame, id_column: str, text_column: str, width: int, read: Callable, judge: Callable, write: Callable, schema,
    crowded: int = CROWDED_RUNS,
) -> DataFrame:
    """Run the four passes.

    ``read`` turns a text column into :class:`Symbols`; ``judge`` compares strings under
    one key; ``write(documents, symbols, covered)`` makes the result's rows.  ``crowded``
    trades one owner's memory for questions about single windows; results stay the same.
    """
    blocks = stored_blocks(df)
    owners = owners_for(blocks)

    def ids(documents: pa.StructArray) -> np.ndarray:
        return order_keys(documents.field(id_column))

    def key_question(documents: pa.StructArray, _):
        symbols = read(documents.field(text_column))
        first, _, keys = runs(symbols, width)
        return ask_keys(symbols, first, keys, owners)

    def window_question(documents: pa.StructArray, shared: dict):
        if not any(bits.any() for _, bits in shared.values()):
            return []
        return ask_windows(read(documents.field(text_column)), width, owners, shared)

    def string_question(documents: pa.StructArray, shared: dict):
        return ask_strings(read(documents.field(text_column)), ids(documents), width, owners, shared)

    def finished(table: pa.Table, answers: dict) -> pa.Table:
        documents = documents_of(table)
        symbols = read(documents.field(text_column))
        shared = {o: value for o, value in answers.items() if o < 2 * owners}
        settled = {o - 2 * owners: value for o, value in answers.items() if o >= 2 * owners}
        return write(documents, symbols, covered(symbols, ids(documents), width, owners, shared, settled))

    def numbered_from(start: int, answers: DataFrame) -> DataFrame:
        return answers.withColumn("owner", F.col("owner") + start)

    def shares(questions: list) -> list:
        return shared_keys(questions, crowded)

    by_key = shared_table(answer(ask(blocks, key_question), shares))
    by_window = shared_table(numbered_from(owners, answer(ask(blocks, window_question, by_key), shares)))
    shared = by_key.unionByName(by_window)
    settled = answer(ask(blocks, string_question, shared), lambda questions: settle(questions, judge))
    return by_block(blocks, shared.unionByName(numbered_from(2 * owners, settled)), finished, schema)
