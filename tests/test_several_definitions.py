"""Reading and loading several definitions at once, over files made up for these tests."""

import json
import re
import threading
from datetime import datetime

import pytest

from loadbay.plans import headers, reloads
from loadbay.sources.landing import LandingZone


@pytest.fixture
def root(spark, tmp_path):
    source = {"jsonClass": "CsvSource", "delimiter": ",", "hasHeader": True, "encoding": "UTF-8"}
    target = {"jsonClass": "HiveTarget", "hiveDbName": "again", "hiveDir": "/lake/again"}
    definitions = [(d, json.dumps({"source": source, "target": target | {"tableName": f"t{d}"}})) for d in reloads.RELOADED]
    tables = {
        "load_definitions": (definitions, "def_id long, definition string"),
        "landed_files": ([(d, d, datetime(2026, 11, 1)) for d in reloads.RELOADED], "file_id long, def_id long, landed_at timestamp_ntz"),
        "file_lines": ([(d, n, bytearray(b"a")) for d in reloads.RELOADED for n in range(d)], "file_id long, line_no long, raw binary"),
    }
    for table, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def test_values_are_counted_without_their_whole_record(spark, root):
    values, _ = headers.loaded_values(LandingZone(spark, root))
    plan = values._jdf.queryExecution().executedPlan().toString()
    kept = re.findall(r"Generate explode\(.*\), \[([^\]]*)\], ", plan)
    assert len(kept) == 1 and re.fullmatch(r"def_id#\d+L", kept[0])
