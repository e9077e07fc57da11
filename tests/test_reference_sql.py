"""Spark jobs compared with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from loadbay.plans import database_reads, jobs, landing, providers, workbooks

TABLES = ["landed_files", "file_lines", "load_runs", "load_definitions", "sheet_cells", "registrations"]

CASES = [
    (landing.landing_log_dedup, landing.LANDING_LOG_DEDUP_SQL),
    (landing.redelivered_files, landing.REDELIVERED_FILES_SQL),
    (landing.latest_delivery_per_path, landing.LATEST_DELIVERY_PER_PATH_SQL),
    (landing.late_deliveries, landing.LATE_DELIVERIES_SQL),
    (landing.daily_landing_volume, landing.DAILY_LANDING_VOLUME_SQL),
    (landing.missing_inputs, landing.MISSING_INPUTS_SQL),
    (landing.unrequested_files, landing.UNREQUESTED_FILES_SQL),
    (workbooks.excel_error_cells, workbooks.EXCEL_ERROR_CELLS_SQL),
    (workbooks.excel_date_cells, workbooks.EXCEL_DATE_CELLS_SQL),
    (database_reads.jdbc_table_scan, database_reads.JDBC_TABLE_SCAN_SQL),
    (database_reads.jdbc_query_scan, database_reads.JDBC_QUERY_SCAN_SQL),
    (database_reads.jdbc_parallel_scan, database_reads.JDBC_PARALLEL_SCAN_SQL),
    (database_reads.registration_changes_since, database_reads.REGISTRATION_CHANGES_SINCE_SQL),
    (providers.registration_successors, providers.REGISTRATION_SUCCESSORS_SQL),
    (jobs.load_registration_fees, database_reads.JDBC_PARALLEL_SCAN_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(zone01):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(zone01, t)}.parquet')")
    return con


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, zone01, duck, query, sql):
    df = query(spark, zone01)
    want = duck.execute(sql)
    names = [d[0] for d in want.description]
    assert sorted(df.columns) == sorted(names)
    got = _bag(df.select(*names).collect())
    assert got == _bag(want.fetchall())
