import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadbay.llm.chunks import containment, fingerprint
from loadbay.llm.vectors import nearest
from loadbay.llm.warc import parsed, record, url_key, with_revisits, write_archive


def test_archive_round_trip(spark, scratch):
    page = "<p>made-up page</p>" * 100
    rows = [(1, "http://www.a.example/x", page), (2, "http://b.example/", page), (3, None, page), (4, "http://a.example/x#y", "small"),
            (5, "http://a.example/x", "small"), (6, "bad url \r\n:", ""), (None, "http://c.example", page), (7, "http://é.example/ü", "é"),
            (8, "http://a b.example/", "space in the host"), (9, "http://[x y]/ z", "not a host")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    archive = write_archive(with_revisits(pages), f"{scratch}/archive")
    got = {r.record_id.split(":")[-1]: r for r in archive.records().collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        row = got[str(page_id).lower()]
        assert (row.payload_bytes, row.payload_digest) == (len(html.encode()), hashlib.sha1(html.encode()).hexdigest())
        again = html == page and page_id != 3
        assert row.record_type == ("revisit" if again else "response") and (row.refers_to == "urn:capture:3") == again
        assert row.payload == (None if again else html.encode())
    found = archive.find("https://a.example/x", archive.directory()).collect()
    assert sorted(r.record_id for r in found) == ["urn:capture:1", "urn:capture:4", "urn:capture:5"]
    assert [r.record_id for r in archive.find("http://a b.example/", archive.directory()).collect()] == ["urn:capture:8"]
    assert archive.find_all(pages).count() == len(rows)
    assert archive.find("http://nowhere.example/", archive.directory()).count() == 0


def test_many_urls_are_found_through_the_index(spark, scratch):
    # Made-up captures: one URL fills several index blocks, others have one capture each.
    url = F.when(F.col("id") % 2 == 0, "http://m.example/").otherwise(F.concat(F.lit("http://"), F.col("id") % 26, F.lit(".example/"), "id"))
    pages = spark.range(9000).select(F.col("id").alias("page_id"), url.alias("url"), F.col("id").cast("string").cast("binary").alias("payload"))
    archive = write_archive(with_revisits(pages), f"{scratch}/many")
    assert archive.blocks.where("first_key = 'example,m)/' or last_key = 'example,m)/'").count() > 1
    wanted = pages.where("page_id % 2 = 0 or page_id < 3000").select("url").union(spark.createDataFrame([("http://nowhere.example/",)], "url string"))
    found = [int(r.payload) for r in archive.find_all(wanted).select("payload").collect()]
    assert sorted(found) == [k for k in range(9000) if k % 2 == 0 or k < 3000]


def test_damaged_records_are_errors():
    # A made-up page, then damaged on purpose.
    page = b"<p>made-up page</p>"
    good = record("http://a.example/", "urn:capture:1", page, hashlib.sha1(page).hexdigest(), None)
    assert parsed(good)["payload"] == page
    shorter = record("http://a.example/", "urn:capture:1", page[:-1], hashlib.sha1(page).hexdigest(), None)
    for bad in (good.replace(b"made-up", b"made-uq"), good[:-9], good.replace(b"</p>", b""), shorter):
        with pytest.raises(ValueError, match="urn:capture:1"):
            parsed(bad)


def test_url_key():
    assert url_key("HTTPS://www.Shop.example.COM:8080/A?b=1#c") == "com,example,shop:8080)/a?b=1"


def test_neighbours_recall_and_order(spark):
    random = np.random.default_rng(5)
    points = random.normal(size=(3000, 16)) * random.uniform(0.5, 2, size=(3000, 1))
    points[100:400] = points[100]
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] + [1.0] * 15), (9004, []), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), 10).collect()
    hits, by_query = 0, {}
    for r in found:
        by_query.setdefault(r.query_id, {})[r.rank] = r
    assert sorted(by_query) == list(range(0, 3000, 50))
    for query, ranks in by_query.items():
        scores = points @ points[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -np.round(scores, 9)))[:10]
        hits += len(set(best) & {r.vec_id for r in ranks.values()})
        assert sorted(ranks) == list(range(1, 11))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in ranks.values())
    assert hits >= 0.9 * 10 * len(by_query)


def test_fingerprints_survive_edits(spark):
    # Made-up text; one copy has words inserted near its start.
    text = " ".join(f"{k * 7919 % 10007}" for k in range(3000))
    rows = [(text, text[:500] + " inserted words " + text[500:]), (text, text[::-1]), ("", ""), ("", "a"), (None, ""), ("same", "same")]
    frame = spark.createDataFrame(rows, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    near = [r[0] for r in frame.select(containment(F.col("a"), F.col("b"))).collect()]
    assert near[0] > 0.95 and near[1] < 0.05 and near[2:] == [1.0, 0.0, 1.0, 1.0]
