import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from plain_rules import region_rows

from loadbay.functions.cells import column_letters, parse_a1, parse_range
from loadbay.plans import workbooks
from loadbay.sources.landing import LandingZone
from loadbay.sources.workbook import read_regions
from loadbay.spec import ExcelSource, HiveTarget, LoadDefinition


def test_addresses():
    assert parse_a1("B3") == (3, 2)
    assert parse_a1("AA10") == (10, 27)
    assert parse_range("B2:H47") == ((2, 2), (47, 8))
    assert [column_letters(i) for i in (1, 26, 27, 52, 702, 703)] == ["A", "Z", "AA", "AZ", "ZZ", "AAA"]


def _cells_zone(scratch, name, cells, tables=None):
    root = os.path.join(scratch, name)
    os.makedirs(root, exist_ok=True)
    cols = ["file_id", "sheet", "sheet_no", "cell", "kind", "value", "formula", "number_format"]
    pq.write_table(pa.table({c: [r[i] for r in cells] for i, c in enumerate(cols)},
                            schema=pa.schema([("file_id", pa.int64()), ("sheet", pa.string()), ("sheet_no", pa.int32()),
                                              ("cell", pa.string()), ("kind", pa.string()), ("value", pa.string()),
                                              ("formula", pa.string()), ("number_format", pa.string())])),
                   os.path.join(root, "sheet_cells.parquet"))
    tables = tables or []
    pq.write_table(pa.table({"file_id": pa.array([t[0] for t in tables], pa.int64()),
                             "table_name": pa.array([t[1] for t in tables], pa.string()),
                             "sheet": pa.array([t[2] for t in tables], pa.string()),
                             "ref": pa.array([t[3] for t in tables], pa.string()),
                             "header_rows": pa.array([t[4] for t in tables], pa.int32())}),
                   os.path.join(root, "sheet_tables.parquet"))
    return LandingZone(spark_session(), root)


def spark_session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


# A small workbook invented for the test: titles, a gap, an error, a boolean, a date and a formula.
CELLS = [
    (1, "Cover", 1, "A1", "string", "Title", None, None),
    (1, "Cover", 1, "B3", "string", "Code", None, None),
    (1, "Cover", 1, "C3", "string", "When", None, None),
    (1, "Cover", 1, "D3", "string", "Ok", None, None),
    (1, "Cover", 1, "B4", "string", "007", None, None),
    (1, "Cover", 1, "C4", "number", "45000.5", None, "mm-dd-yy"),
    (1, "Cover", 1, "D4", "boolean", "1", None, None),
    (1, "Cover", 1, "B6", "error", "#N/A", None, None),
    (1, "Cover", 1, "C6", "formula", "12.5", "C4*2", "0.00"),
    (1, "Cover", 1, "F9", "string", "note", None, None),
    (1, "My Sheet", 2, "B3", "string", "Other", None, None),
    (1, "My Sheet", 2, "B4", "blank", None, None, None),
    (1, "My Sheet", 2, "C4", "string", " x ", None, None),
]


def test_regions(spark, scratch):
    zone = _cells_zone(scratch, "zone-wb", CELLS, [(1, "T1", "Cover", "B3:D6", 1)])
    files = spark.createDataFrame([(1, 5)], "file_id long, def_id long")

    def read(src):
        d = LoadDefinition(src, HiveTarget("t", "t", "/x"))
        return sorted(tuple(r) for r in read_regions(zone, files, {5: d}).long().collect())

    open_region = read(ExcelSource("B3", True))
    assert (1, 4, 0, "Code", "007") in open_region
    assert (1, 4, 1, "When", "03-15-2023 12:00:00") in open_region
    assert (1, 4, 2, "Ok", "TRUE") in open_region
    assert (1, 6, 0, "Code", "") in open_region
    assert (1, 6, 1, "When", "12.5") in open_region
    assert {r[1] for r in open_region} == {4, 6, 9}
    assert max(r[2] for r in open_region) == 4
    bounded = read(ExcelSource("B3", True, None, "D6"))
    assert {r[1] for r in bounded} == {4, 6} and max(r[2] for r in bounded) == 2
    assert (1, 6, 2, "Ok", None) in bounded
    named = read(ExcelSource("B3", True, "My Sheet", "C4"))
    assert named == [(1, 4, 0, "Other", ""), (1, 4, 1, "_c1", " x ")]
    table = read(ExcelSource("T1[#All]", True))
    assert table == bounded
    headerless = read(ExcelSource("B3", False, None, "C4"))
    assert (1, 3, 0, "_c0", "Code") in headerless and len(headerless) == 4


def test_scan_shape_matches_plain_python(spark, small_zone):
    zone = LandingZone(spark, small_zone)
    cells = defaultdict(list)
    for r in pq.read_table(os.path.join(small_zone, "sheet_cells.parquet")).to_pylist():
        cells[r["file_id"]].append(r)
    owner = {r["file_id"]: r["def_id"] for r in pq.read_table(os.path.join(small_zone, "landed_files.parquet")).to_pylist()}
    defs = workbooks._excel_defs(zone, "plain")
    want = set()
    for fid, d in owner.items():
        if d not in defs:
            continue
        src = defs[d].source
        r0, c0 = parse_a1(src.start_cell)
        first_sheet = [c for c in cells.get(fid, []) if c["sheet_no"] == 1]
        rows, names = region_rows(first_sheet, r0, c0, has_header=src.has_header)
        for r, pos, c in rows:
            h = names.get(pos)
            name = h["value"] if (src.has_header and h is not None and h["value"]) else f"_c{pos}"
            want.add((fid, r, pos, name, c is None))
    got = {(r.file_id, r.row_no, r.column_pos, r.column_name, r.value is None)
           for r in workbooks.excel_scan(spark, small_zone).collect()}
    assert got == want
