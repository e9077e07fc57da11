"""Plan shape checks: JVM-only text scans, pushed filters, parallel range reads; the SQL step of a load."""

import os
from decimal import Decimal

from loadbay.plans import database_reads, jobs
from loadbay.sources.delimited import _skip_thresholds
from loadbay.sources.landing import LandingZone


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_read_has_one_branch_per_range(spark, small_zone):
    df = database_reads.jdbc_parallel_scan(spark, small_zone)
    plan = _plan(df)
    assert plan.count("GreaterThan(annual_fee,100.00)") >= 4


def test_load_with_sql_casts_and_filters(spark, small_zone, scratch):
    out = jobs.load_payments_with_sql(spark, small_zone)
    assert out.columns == ["payment_ref", "claim_id", "paid_on", "amount", "method"]
    assert dict(out.dtypes)["amount"] == "decimal(12,2)"
    rows = out.collect()
    assert rows and all(r.method is not None and r.method.upper() != "VOID" for r in rows)
    assert any(isinstance(r.amount, Decimal) for r in rows)


def test_dedup_load_is_full_load_minus_resends(spark, small_zone):
    full = jobs.load_claims_daily(spark, small_zone).count()
    dedup_table = jobs.dedup_redelivered_load(spark, small_zone)
    kept = {r.file_id for r in jobs.first_deliveries(jobs.context(spark, small_zone).zone, 1).collect()}
    from loadbay.plans.load import file_frame

    zone = LandingZone(spark, small_zone)
    per_file = file_frame(zone, 1, zone.definition(1), zone.files_of([1]).select("file_id"), with_file_id=True)
    skipped_rows = per_file.where(~per_file.file_id.isin(list(kept))).count()
    assert dedup_table.count() == full - skipped_rows


def test_scans_of_chosen_files_skip_the_others(spark, small_zone):
    zone = LandingZone(spark, small_zone)
    plan = _plan(zone.only([3, 4]).file_lines.select("line_no"))
    assert "PushedFilters: [In(file_id, [3,4])]" in plan
    assert zone.file_lines.where("file_id IN (3, 4)").count() == zone.only([3, 4]).file_lines.count()


def test_preamble_ends_at_its_last_line(spark):
    # File 1 has gaps and a repeated line, file 2 is shorter than its preamble, file 3 has none.
    lines = [(1, 7), (1, 2), (1, 2), (1, 9), (1, 30), (2, 1), (2, 2), (3, 1)]
    keys = spark.createDataFrame(lines, "file_id long, line_no long")
    files = spark.createDataFrame([(1, 3), (2, 12), (3, 0)], "file_id long, skip int")
    found = _skip_thresholds(keys, files, 12, 3)
    assert [tuple(r) for r in found.collect()] == [(1, 9)]
    # Ranks are cut off before lines are shuffled by file.
    assert "WindowGroupLimit" in found._jdf.queryExecution().optimizedPlan().toString()
