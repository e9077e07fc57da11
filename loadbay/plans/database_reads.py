"""Reads from the source database named by database definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.plans.load import registrations_database
from loadbay.sources.database import read_source
from loadbay.sources.landing import LandingZone

TABLE_SCAN_DEF = 15
QUERY_SCAN_DEF = 16
PARALLEL_SCAN_DEF = 17
KEY = "reg_id"


def jdbc_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole source table of a database definition, types unchanged, read in key ranges."""
    zone = LandingZone(spark, root)
    src = zone.definition(TABLE_SCAN_DEF).source
    return read_source(registrations_database(zone), src, partition_column=KEY)


def jdbc_query_scan(spark: SparkSession, root: str) -> DataFrame:
    """A database definition's query, run at the source."""
    zone = LandingZone(spark, root)
    src = zone.definition(QUERY_SCAN_DEF).source
    return read_source(registrations_database(zone), src)


def jdbc_parallel_scan(spark: SparkSession, root: str) -> DataFrame:
    """A database definition's query read as ``numPartitions`` ranges of its key."""
    zone = LandingZone(spark, root)
    src = zone.definition(PARALLEL_SCAN_DEF).source
    return read_source(registrations_database(zone), src, partition_column=KEY)


def registration_changes_since(spark: SparkSession, root: str, watermark: str = "2026-10-01 00:00:00") -> DataFrame:
    """Registrations changed at or after ``watermark``, filtered at the source."""
    zone = LandingZone(spark, root)
    db = registrations_database(zone)
    rows = db.read("dbo.registrations")
    since = F.lit(watermark).cast("timestamp_ntz")
    return rows.where(F.col("updated_at") >= since).select("reg_id", "legal_name", "updated_at", "is_active")


# Reference SQL (DuckDB dialect, the source table as view ``registrations``).
JDBC_TABLE_SCAN_SQL = "SELECT * FROM registrations"
JDBC_QUERY_SCAN_SQL = "SELECT reg_id, legal_name, state_code, updated_at FROM registrations WHERE is_active"
JDBC_PARALLEL_SCAN_SQL = "SELECT reg_id, annual_fee, enumerated_on FROM registrations WHERE annual_fee > 100"
REGISTRATION_CHANGES_SINCE_SQL = """
SELECT reg_id, legal_name, updated_at, is_active FROM registrations
WHERE updated_at >= TIMESTAMP '2026-10-01 00:00:00'
"""
