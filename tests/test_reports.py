"""Reports and loads over a small landing zone whose every row is written out here."""

import json
from datetime import datetime

import pytest

from loadbay.plans import definitions, headers, jobs, landing, members, reloads
from loadbay.sources.delimited import header_lines
from loadbay.sources.landing import TABLES, LandingZone

MAY = datetime(2026, 5, 1)


def delimited(table, delimiter=","):
    return json.dumps({
        "source": {"jsonClass": "CsvSource", "delimiter": delimiter, "hasHeader": True, "encoding": "UTF-8"},
        "target": {"jsonClass": "HiveTarget", "hiveDbName": "Small_Zone", "tableName": table, "hiveDir": "/lake/small"},
    })


DEFINITIONS = {
    jobs.CLAIMS_DAILY: delimited("Claims"),
    jobs.CLAIMS_DAILY_COPY: delimited("claims"),
    jobs.PROVIDER_ROSTER: delimited("roster", "|"),
    jobs.ELIGIBILITY_SPANS: delimited("spans"),
    jobs.MEMBERS_LATIN1: delimited("members", ";"),
    jobs.MEMBERS_UTF16: delimited("members_export", "\t"),
    50: delimited("colliding"),
    51: '{"source": {"jsonClass": "UnknownSource"}}',
}

# Each file's definition and lines.  The last line of file 5 is no UTF-8, on purpose.
FILES = {
    1: (jobs.CLAIMS_DAILY, [b"Claim #,Provider #,Paid Amt (USD)", b"c1,p1,10.50", b"c2,p2,unknown", b"c3,p9,1"]),
    2: (jobs.CLAIMS_DAILY, [b"Paid Amt (USD),Note,Claim #,Provider #", b"5,late,c4,p1"]),
    3: (jobs.PROVIDER_ROSTER, [b"Provider #|Practice State|Last Update", b"p1|TX|2026-01-01", b"p1| ny |2026-02-01", b"p2|CA|2026-01-01"]),
    4: (jobs.CLAIMS_DAILY_COPY, [b"other", b"z"]),
    5: (50, [b"Member #,member_num", b"a,b", b"a,b", b"ab\xff,c"]),
    6: (51, [b"x"]),
    7: (None, [b"Paid Amt (USD),Provider #,New,Claim #,Note"]),
    8: (jobs.ELIGIBILITY_SPANS, [
        b"plan_code,member_num,start_date,end_date,status",
        b"A,m1,20260101,20261231,A", b"A,m1,20260601,20260630,A", b"A,m2,20260101,20260629,A",
        b"B,m3,20260101,20261231,T", b"B,m4,unknown,20261231,A",
    ]),
    9: (jobs.MEMBERS_LATIN1, [b"Member #;First Name;City", b"m1;Ann;Old Town", b"m2;Bob;Mill", b"Member #;First Name;City"]),
    10: (jobs.MEMBERS_UTF16, [b"City\tMember #\tZip", b"New Town\tm1\t0123", b"\tm2\t", b"Nowhere\t\t1"]),
}


@pytest.fixture(scope="module")
def zone(spark, small_zone, scratch):
    root = f"{scratch}/written-out"
    rows = {
        "load_definitions": [{"def_id": k, "def_name": f"d{k}", "definition": d, "updated_at": MAY} for k, d in DEFINITIONS.items()],
        "landed_files": [
            {"file_id": k, "def_id": d, "path": f"/in/{k}.csv", "size_bytes": 1, "checksum": f"{k}", "modified_at": MAY, "landed_at": MAY}
            for k, (d, _) in FILES.items()
        ],
        "file_lines": [{"file_id": k, "line_no": n, "raw": raw} for k, (_, lines) in FILES.items() for n, raw in enumerate(lines, 1)],
    }
    for name in TABLES:
        schema = spark.read.parquet(f"{small_zone}/{name}.parquet").schema
        table = [tuple(row.get(c) for c in schema.names) for row in rows.get(name, [])]
        spark.createDataFrame(table, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def found(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)


def test_definitions(spark, zone):
    assert found(landing.unloadable_deliveries(spark, zone), "file_id", "reason") == [(6, "invalid_definition"), (7, "no_definition")]
    assert found(definitions.duplicate_targets(spark, zone), "target_table", "def_ids", "definitions") == [
        ("small_zone.claims", [jobs.CLAIMS_DAILY, jobs.CLAIMS_DAILY_COPY], 2)
    ]


def test_files_with_other_headers_are_stacked_by_name(spark, zone):
    assert found(jobs.load_claims_daily(spark, zone), "claim_num", "provider_num", "paid_amt_usd", "note") == [
        ("c1", "p1", "10.50", None), ("c2", "p2", "unknown", None), ("c3", "p9", "1", None), ("c4", "p1", "5", "late"),
    ]


def test_parquet_scan_reads_what_the_load_wrote(spark, zone):
    assert found(jobs.parquet_scan(spark, zone), "claim_num", "note") == [("c1", None), ("c2", None), ("c3", None), ("c4", "late")]


def test_profiles(spark, zone):
    assert found(jobs.column_null_profile(spark, zone), "column_name", "rows", "nulls", "empties", "distinct_values") == [
        ("claim_num", 4, 0, 0, 4), ("note", 4, 3, 0, 1), ("paid_amt_usd", 4, 0, 0, 4), ("provider_num", 4, 0, 0, 3),
    ]
    assert found(jobs.approx_column_cardinality(spark, zone), "column_name", "distinct_approx") == [
        ("claim_num", 4.0), ("note", 1.0), ("paid_amt_usd", 4.0), ("provider_num", 3.0),
    ]


def test_claims_by_latest_practice_state(spark, zone):
    got = jobs.claims_by_provider_state(spark, zone).selectExpr("practice_state", "claims", "cast(paid as string)", "providers")
    assert found(got, "*") == [("CA", 1, None, 1), ("NY", 2, "15.50", 1), (None, 1, "1.00", 0)]


def test_active_members(spark, zone):
    assert found(jobs.active_members_by_plan(spark, zone), "plan_code", "members", "spans") == [("A", 1, 2)]


def test_members_of_both_feeds_are_merged(spark, zone):
    assert found(members.current_members(spark, zone), "member_num", "first_name", "city", "zip", "gender") == [
        ("m1", "Ann", "New Town", "0123", None), ("m2", "Bob", "Mill", None, None),
    ]


def test_types_are_suggested_from_all_values(spark, zone):
    types = headers.suggest_column_types(spark, zone).where(f"def_id NOT IN ({jobs.MEMBERS_LATIN1}, {jobs.MEMBERS_UTF16})")
    assert found(types, "def_id", "column_name", "suggested_type", "filled", "misfits") == sorted([
        (jobs.CLAIMS_DAILY, "claim_num", "string", 4, 0), (jobs.CLAIMS_DAILY, "provider_num", "string", 4, 0),
        (jobs.CLAIMS_DAILY, "paid_amt_usd", "string", 4, 0), (jobs.CLAIMS_DAILY, "note", "string", 1, 0),
        (jobs.CLAIMS_DAILY_COPY, "other", "string", 1, 0),
        (jobs.PROVIDER_ROSTER, "provider_num", "string", 3, 0), (jobs.PROVIDER_ROSTER, "practice_state", "string", 3, 0),
        (jobs.PROVIDER_ROSTER, "last_update", "date", 3, 0),
        (jobs.ELIGIBILITY_SPANS, "plan_code", "string", 5, 0), (jobs.ELIGIBILITY_SPANS, "member_num", "string", 5, 0),
        (jobs.ELIGIBILITY_SPANS, "start_date", "string", 5, 0), (jobs.ELIGIBILITY_SPANS, "end_date", "date", 5, 0),
        (jobs.ELIGIBILITY_SPANS, "status", "string", 5, 0),
    ], key=repr)


def test_unassigned_file_is_matched_by_four_of_its_five_names(spark, zone):
    assert found(headers.match_unassigned_deliveries(spark, zone), "*") == [(7, "/in/7.csv", [jobs.CLAIMS_DAILY])]


def test_headers_are_looked_for_in_the_first_lines(spark, zone):
    files = {
        1: ["first,line", "second,line", "third,line", "fourth,line"],
        2: ["preamble", "", "\ufeff  ", "a,b", "\t", "1,2,3,4,5", "6,7,8,9,0"],
        3: ["short"],
    }
    rows = [(f, n, bytearray(line.encode())) for f, lines in files.items() for n, line in enumerate(lines, 1)]
    own = LandingZone(spark, zone).with_lines(spark.createDataFrame(rows, "file_id long, line_no long, raw binary"))
    first = header_lines(own, spark.createDataFrame([(f,) for f in files], "file_id long"), 1)
    assert found(first, "file_id", "line_no") == [(1, 1), (1, 2), *[(2, n) for n in range(1, 7)], (3, 1)]


def test_reloads_hold_all_files_landed_so_far(spark, zone):
    assert found(reloads.reload_after_new_deliveries(spark, zone), "*") == [(jobs.CLAIMS_DAILY, quarter, 2, 4) for quarter in (2, 3, 4)]


def test_second_load_replaces_rows_and_columns(spark, zone):
    replaced = jobs.replace_target_table(spark, zone)
    assert replaced.columns == ["other"] and found(replaced, "other") == [("z",)]
