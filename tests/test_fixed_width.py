import os

import pyarrow as pa
import pyarrow.parquet as pq
from loadbay.sources.fixed_width import cut_long, cut_wide
from loadbay.sources.landing import LandingZone
from loadbay.spec import FixedWidthSource, HiveTarget, LoadDefinition

LAYOUT = (("id", 3), ("name", 6), ("code", 2))


def _zone(scratch, lines):
    root = os.path.join(scratch, f"zone-fw-{abs(hash(tuple(lines)))}")
    os.makedirs(root, exist_ok=True)
    pq.write_table(pa.table({"file_id": [1] * len(lines), "line_no": list(range(1, len(lines) + 1)),
                             "raw": [l.encode() for l in lines]}), os.path.join(root, "file_lines.parquet"))
    return root


def test_documented_lines(spark, scratch):
    # Lines invented for the test: short, long, tab-holding and blank records.
    lines = ["001Alice NY", "002Bob", "003Carol CAEXTRA", "  4\tDan  TX", "", "005Eve   NJ\r"]
    zone = LandingZone(spark, _zone(scratch, lines))
    d = LoadDefinition(FixedWidthSource(LAYOUT), HiveTarget("t", "t", "/x"))
    files = spark.createDataFrame([(1, 9)], "file_id long, def_id long")
    got = sorted(tuple(r) for r in cut_wide(zone, files, d).collect())
    assert got == sorted([
        ("001", "Alice", "NY"), ("002", "Bob", ""), ("003", "Carol", "CA"),
        ("4", "Dan", "TX"), ("", "", ""), ("005", "Eve", "NJ"),
    ])
    longs = cut_long(zone, files, {9: d}).collect()
    assert len(longs) == len(lines) * len(LAYOUT)
    assert all(r.value is not None for r in longs)
