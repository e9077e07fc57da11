"""All stages of the corpus pipeline over made-up documents whose outcome is plain."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline

# Words made up for this test.
PASSAGE = " ".join(f"w{k * 31 % 89}" for k in range(60))


def made_up(k, n=40):
    return " ".join(f"w{k * j % 97}" for j in range(n))


def test_every_stage_takes_effect(spark, scratch):
    tokenizers = pytest.importorskip("tokenizers")
    plain = {k: made_up(k) for k in range(1, 300, 2)}
    marked = {k: made_up(k).replace(" ", "%% ") for k in range(0, 300, 2)}
    shared = {1001: f"{made_up(50, 90)} {PASSAGE}", 1003: f"{made_up(52, 90)}  {PASSAGE}\n{made_up(54, 90)}"}
    long = {k: " ".join(f"w{j * j * k % 9973}" for j in range(5000)) for k in range(1005, 1025)}
    rows = [(k, t, "en", "made up", len(t)) for k, t in (plain | marked | shared | long).items()]
    folder = f"{scratch}/pipeline"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    # Long texts are labelled too, or length alone would tell the short marked texts from the rest.
    labels = [(k, k % 2, 0) for k in range(200)] + [(k, 1, 0) for k in long]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    # Marked texts go, the first of equal texts stays, and the second copy of the passage is cut.
    first = {}
    for k, text in sorted(plain.items()):
        first.setdefault(text, k)
    kept = {k: t for t, k in first.items()} | shared | long
    kept[1003] = f"{made_up(52, 90)} {made_up(54, 90)}"
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], corpus_pipeline.packing.VOCABULARY))
    want = {}
    for k, text in kept.items():
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            want[k, piece] = (start, len(part), zlib.crc32(part.tobytes()))

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert sorted({k for k, _ in want} - {p.doc_id for p in pieces}) == []
    assert len(pieces) == len(want)
    assert {(p.doc_id, p.piece): (p.start, p.length, p.ids_crc32) for p in pieces} == want
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(sequences) <= -(-sum(n for _, n, _ in want.values()) // 4096) + 1
