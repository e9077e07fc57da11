import itertools
import random

from loadbay.operators.components import components
from loadbay.llm.simhash import covering_masks, grouped, one_of_each_group, simhash


def test_masks_cover_every_pair_within_the_radius():
    masks = covering_masks(3)
    for bits in itertools.combinations(range(64), 3):
        assert any(not any(m >> b & 1 for b in bits) for m in masks)
    assert all(m & (2**64 - 1) for m in masks)


def test_groups_equal_those_of_all_pairs(spark):
    random.seed(3)
    prints = [random.getrandbits(64) for _ in range(60)]
    for _ in range(200):
        value = random.choice(prints)
        for bit in random.sample(range(64), random.randint(0, 5)):
            value ^= 1 << bit
        prints.append(value)
    # The sign bit alone, with one and two others, and among four, which are too many.
    for bits in ([63], [63, 0], [63, 0, 1], [63, 62, 61, 60]):
        value = random.getrandbits(64)
        prints += [value, value ^ sum(1 << bit for bit in bits)]
    group = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3:
            a, b = group[i], group[j]
            group = [min(a, b) if g in (a, b) else g for g in group]
    signed = [p - (p >> 63 << 64) for p in prints]
    rows = grouped(spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long"), "doc_id").collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))


def test_one_document_of_each_group_stays(documents_of, odd_rows):
    rows = one_of_each_group(documents_of(odd_rows)).collect()
    kept = [r.doc_id for r in rows]
    # Null and empty texts are one group, as are the two short ones and repeated rows.
    assert sorted(kept).count(3) == 1 and 1 in kept and 6 not in kept and 2 in kept and 4 not in kept
    assert rows[0].kept == "extra"


def test_fewer_words_than_a_shingle():
    assert simhash(b"", 3) == simhash(b" \n", 3) == 0
    assert simhash(b"One\ntwo", 3) == simhash(b"one two", 3) != 0


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(10, 60)] + [(1, 2), (2, 1)], "a long, b long")
    roots = {r.node: r.root for r in components(chain).collect()}
    assert roots == {k: 10 for k in range(10, 61)} | {1: 1, 2: 1}
