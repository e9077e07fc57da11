"""The distributed delimited scan against a file-at-a-time Python version of its rules."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from plain_rules import tokenize
from loadbay.sources.delimited import scan_delimited
from loadbay.sources.landing import LandingZone
from loadbay.spec import CsvSource, LoadDefinition, HiveTarget


def _zone_files(root: str):
    lines = pq.read_table(os.path.join(root, "file_lines.parquet")).to_pylist()
    by_file = defaultdict(list)
    for r in lines:
        by_file[r["file_id"]].append((r["line_no"], r["raw"]))
    landed = pq.read_table(os.path.join(root, "landed_files.parquet")).to_pylist()
    owner = {r["file_id"]: r["def_id"] for r in landed}
    return by_file, owner


# Lines invented for the test: quoting, trimming, padding and multi-character delimiters.
ODD_LINES = [
    ("a,b,c", ","),
    ('  1 , " x " ,', ","),
    ('2,"",   ', ","),
    ("3", ","),
    ("4,5,6,7", ","),
    ('"5,5","q\\"r","s""t"', ","),
    ('x,"b"c,d', ","),
    ('a,"open', ","),
    ("a||b|", "||"),
    ("a|b||c", "||"),
    ("x|||y", "||"),
    ("\tm\t\tn\t", "\t"),
    ("CLM1 |  M2 |  x|", "|"),
]


def test_odd_lines_against_python_tokenizer(spark):
    from loadbay.sources.delimited import delimiter_count, with_fields
    from pyspark.sql import functions as F

    df = spark.createDataFrame(ODD_LINES, "text string, delim string")
    plan = {}
    for t, d in ODD_LINES:
        plan[d] = max(plan.get(d, 0), t.count(d))
    df = df.withColumn("n", delimiter_count(F.col("text"), F.col("delim")))
    got = {(r.text, r.delim): list(r.values) for r in with_fields(df, "text", "delim", "n", plan, "values").collect()}
    for t, d in ODD_LINES:
        assert got[(t, d)] == tokenize(t, d), (t, d)


def test_first_fields_of_longer_records(spark):
    """Records with far more fields than their header keep the fields that the header names."""
    from loadbay.sources.delimited import delimiter_count, with_fields
    from pyspark.sql import functions as F

    # Made-up records: many fields, delimiters within quotes, an open quote and padding.
    lines = [
        ",".join(map(str, range(30_000))), 'a,"x,x,x,x,x,x,x,x,x,x",c', ' a , "b ""c" ,"d\\"e",,,,,,,,,,', 'a,b,"c,d,e,f,g,h,i,j,k,l', "a,b", "," * 40,
    ]
    df = spark.createDataFrame([(t, ",") for t in lines], "text string, delim string").withColumn("n", delimiter_count(F.col("text"), F.col("delim")))
    found = with_fields(df, "text", "delim", "n", {",": 2}, "values", {",": 30_000}).collect()
    for row in found:
        expected = tokenize(row.text, ",") + [None] * 3
        assert (list(row.values) + [None] * 3)[:3] == expected[:3], row.text[:50]


def test_documented_examples(spark):
    from loadbay.sources.delimited import delimiter_count, with_fields
    from pyspark.sql import functions as F

    cases = {
        '  1 , " x " ,': ["1", " x ", None],
        '2,"",   ': ["2", None, None],
        '"5,5","q\\"r","s""t"': ["5,5", 'q"r', '"s""t"'],
    }
    df = spark.createDataFrame([(k, ",") for k in cases], "text string, delim string")
    df = df.withColumn("n", delimiter_count(F.col("text"), F.col("delim")))
    got = {r.text: list(r.values) for r in with_fields(df, "text", "delim", "n", {",": 4}, "values").collect()}
    assert got == cases


def test_skip_lines_in_every_file_and_header_repeats(spark, scratch):
    """Two invented files with a preamble; the second repeats its header mid-file."""
    import pyarrow as pa

    root = os.path.join(scratch, "zone-skip")
    os.makedirs(root, exist_ok=True)
    lines = [
        (1, 1, b"report"), (1, 2, b"page 1"), (1, 3, b"id|name"), (1, 4, b"1|a"), (1, 6, b"2|b"),
        (2, 10, b"report"), (2, 11, b""), (2, 12, b"id|name"), (2, 13, b"3|c"), (2, 14, b"id|name"), (2, 15, b"4|d\r"),
        (3, 1, b"only"), (3, 2, b"preamble"),
    ]
    pq.write_table(pa.table({"file_id": [l[0] for l in lines], "line_no": [l[1] for l in lines],
                             "raw": [l[2] for l in lines]}), os.path.join(root, "file_lines.parquet"))
    zone = LandingZone(spark, root)
    files = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "file_id long, def_id long")
    d = LoadDefinition(CsvSource("|", True, "UTF-8", 2), HiveTarget("t", "t", "/x"))
    scan = scan_delimited(zone, files, {7: d})
    got = sorted((r.file_id, r.line_no, r.column_name, r.value) for r in scan.long().collect())
    assert got == [
        (1, 4, "id", "1"), (1, 4, "name", "a"), (1, 6, "id", "2"), (1, 6, "name", "b"),
        (2, 13, "id", "3"), (2, 13, "name", "c"), (2, 15, "id", "4"), (2, 15, "name", "d"),
    ]
