import json
import os

import pyarrow.parquet as pq
import pytest

from loadbay.spec import CsvSource, ExcelSource, FixedWidthSource, SqlServerSource, validate

BASE_TARGET = {"jsonClass": "HiveTarget", "hiveDbName": "Db", "tableName": "Tbl", "hiveDir": "/w"}


def _d(source, target=BASE_TARGET):
    return json.dumps({"source": source, "target": target})


def test_csv_defaults_and_target_name():
    v = validate("  \n" + _d({"jsonClass": "CsvSource", "delimiter": ",", "hasHeader": True}) + "\n ")
    assert v.valid and v.source_kind == "CsvSource" and v.target_table == "db.tbl"
    assert isinstance(v.definition.source, CsvSource) and v.definition.source.charset == "UTF-8"


@pytest.mark.parametrize("source,ok", [
    ({"jsonClass": "CsvSource", "delimiter": "", "hasHeader": True}, False),
    ({"jsonClass": "CsvSource", "delimiter": ",", "hasHeader": "yes"}, False),
    ({"jsonClass": "CsvSource", "delimiter": ",", "hasHeader": True, "encoding": "utf-16le"}, True),
    ({"jsonClass": "CsvSource", "delimiter": ",", "hasHeader": True, "encoding": "EBCDIC"}, False),
    ({"jsonClass": "CsvSource", "delimiter": ",", "hasHeader": True, "skipLines": -1}, False),
    ({"jsonClass": "CsvSource", "delimiter": ",", "hasHeader": True, "skipLines": True}, False),
    ({"jsonClass": "FixedWidthSource", "columns": []}, False),
    ({"jsonClass": "FixedWidthSource", "columns": [{"name": "a", "width": 0}]}, False),
    ({"jsonClass": "FixedWidthSource", "columns": [{"name": "a", "width": 3}]}, True),
    ({"jsonClass": "ExcelSource", "excelRange": {"sheet": "S"}, "hasHeader": True}, False),
    ({"jsonClass": "ExcelSource", "excelRange": {"startCell": "T[#All]"}, "hasHeader": True}, True),
    ({"jsonClass": "SqlServerSource", "tableOrQuery": "t", "server": "s", "database": "d",
      "port": 1433, "numPartitions": 0, "fetchSize": 10}, False),
    ({"jsonClass": "ParquetSource"}, False),
])
def test_source_rules(source, ok):
    assert validate(_d(source)).valid is ok


def test_sql_must_be_a_query():
    src = {"jsonClass": "CsvSource", "delimiter": ",", "hasHeader": True}
    bad = dict(BASE_TARGET, sql="DROP TABLE x")
    good = dict(BASE_TARGET, sql="  -- keep valid rows\nSELECT * FROM tbl")
    assert not validate(_d(src, bad)).valid
    assert validate(_d(src, good)).valid


def test_truncated_and_missing_target():
    v = validate('{"source": {"jsonClass": "CsvSource", "delimiter": ",", "hasHeader": tr')
    assert not v.valid and v.source_kind is None and v.target_table is None and v.error
    v = validate(json.dumps({"source": {"jsonClass": "CsvSource", "delimiter": ",", "hasHeader": True}}))
    assert not v.valid and v.source_kind == "CsvSource" and v.target_table is None


def test_zone_definitions(small_zone):
    rows = pq.read_table(os.path.join(small_zone, "load_definitions.parquet")).to_pylist()
    kinds = {}
    for r in rows:
        v = validate(r["definition"])
        assert (v.error is None) == v.valid
        if v.valid:
            kinds[type(v.definition.source)] = kinds.get(type(v.definition.source), 0) + 1
    assert {CsvSource, FixedWidthSource, ExcelSource, SqlServerSource} <= set(kinds)


def test_validate_query_matches_python(spark, small_zone):
    from loadbay.plans.definitions import validate_load_definitions

    rows = {r["def_id"]: r["definition"] for r in pq.read_table(os.path.join(small_zone, "load_definitions.parquet")).to_pylist()}
    for r in validate_load_definitions(spark, small_zone).collect():
        v = validate(rows[r.def_id])
        assert (r.valid, r.source_kind, r.target_table, r.error is None) == (v.valid, v.source_kind, v.target_table, v.valid)
