"""Tokenising and packing against the tokenizers library and the packing rules."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay.llm import bpe, packing

TEXTS = st.lists(st.sampled_from([" ", "  ", "\n", "The", "naïve", "'ll", "12", "<|endoftext|>", "É", "́", "Σ", "中", "\x1c", "!?", " "]) | st.characters(codec="utf-8"), max_size=20).map("".join)


@pytest.fixture(scope="module")
def library():
    tokenizers = pytest.importorskip("tokenizers")
    return lambda name: tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize("module, table", [(bpe, "vocabulary"), (packing, "tokenizer")])
def test_ids_equal_the_library(library, module, table):
    path = os.path.join(os.environ["TOKENIZER_DIR"], module.VOCABULARY)
    known, wanted = getattr(module, table)(path), library(module.VOCABULARY)

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    def same(text):
        assert np.frombuffer(known.encode([text])[0], "<u4").tolist() == wanted.encode(text, add_special_tokens=False).ids

    same()
    long = "thei" * 2000
    assert np.frombuffer(known.encode([long])[0], "<u4").tolist() == wanted.encode(long, add_special_tokens=False).ids


def test_decoding_restores_texts(documents_of, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    ids = documents_of(odd_rows).select("text", bpe.encoded(F.col("text"), path).alias("ids"))
    for text, restored in ids.select("text", bpe.decoded(F.col("ids"), path)).collect():
        assert restored == text


def test_best_fit_fills_sequences(spark):
    lengths = [4096, 4096, 3000, 1096, 2048, 2048, 1, 1, 4094, 600, 500, 500, None, 0, 5000]
    rows = packing.best_fit(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()
    assert len(rows) == len(lengths)
    sequences = defaultdict(list)
    for row in rows:
        if row.length and row.length <= 4096:
            sequences[row.sequence_id].append((row.offset, row.length))
        else:
            assert row.sequence_id is None and row.offset is None
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(sequences) == 6
