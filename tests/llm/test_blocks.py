"""Blocks of documents are bounded by bytes, and owners follow the size of what is stored."""

from loadbay.llm import blocks


def test_long_texts_are_blocks_of_their_own(spark):
    long = "x" * (blocks.LONG_BYTES + 1)
    rows = [(k, long if k % 10 == 3 else None if k == 5 else "short", b"y") for k in range(40)]
    stored = blocks.stored_blocks(spark.createDataFrame(rows, "id long, text string, more binary").coalesce(1))
    found = {}
    for block, key in stored.select("block", "doc.id").collect():
        found.setdefault(block, set()).add(key)
    alone = [{3}, {13}, {23}, {33}]
    assert sorted(found.values(), key=lambda ids: (len(ids), min(ids))) == [*alone, set(range(40)) - set().union(*alone)]


def test_more_stored_bytes_have_more_owners(spark, monkeypatch):
    stored = blocks.stored_blocks(spark.range(1000).selectExpr("id", "cast(sha2(cast(id as string), 512) as string) text"))
    assert blocks.owners_for(stored) == 8
    monkeypatch.setattr(blocks, "OWNER_BYTES", 1000)
    assert blocks.owners_for(stored) >= 64
    assert blocks.owners_for(blocks.stored_blocks(spark.createDataFrame([], "text string"))) == 8
