"""Named load jobs of the landing zone, and the reports built on their tables.

Each job runs one definition of the zone end to end (scan, normalise, optional
SQL, write once, switch the catalog table) and returns the published table.
Loads land under ``lake_root`` (by default the session warehouse), which
re-roots each definition's ``hiveDir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.operators.tables import default_lake_root
from loadbay.plans.load import LoadContext, run_load
from loadbay.sources.landing import LandingZone

# Definitions of the zone, by feed.
CLAIMS_DAILY = 1
CLAIMS_WEEKLY_PIPE = 2
PROVIDER_ROSTER = 3
PROVIDER_ROSTER_HEADERLESS = 4
MEMBERS_LATIN1 = 5
MEMBERS_UTF16 = 6
REMITTANCE = 7
PAYMENTS_WITH_SQL = 8
RX_FILLS = 9
ELIGIBILITY_SPANS = 10
FEE_SCHEDULE = 11
BUDGET_RANGE = 12
PROVIDER_DIRECTORY = 13
SITE_LIST = 14
REGISTRATIONS = 15
ACTIVE_REGISTRATIONS = 16
REGISTRATION_FEES = 17
CLAIMS_STATUS_SUMMARY = 18
CLAIMS_DAILY_COPY = 28
Q1_FINAL_SHEET = 30
CLAIMS_SEMICOLON_CRLF = 31

# Integer keys used to split reads of the source database into ranges.
REGISTRATION_KEYS = {"dbo.registrations": "reg_id"}


def context(spark: SparkSession, root: str, lake_root: str | None = None) -> LoadContext:
    return LoadContext(LandingZone(spark, root), lake_root or default_lake_root(spark))


def load(spark: SparkSession, root: str, def_id: int, lake_root: str | None = None) -> DataFrame:
    """Run definition ``def_id`` over every delivery made for it; return its table."""
    ctx = context(spark, root, lake_root)
    published = run_load(ctx, def_id)
    return spark.table(published.table)


def load_claims_daily(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, CLAIMS_DAILY)


def load_claims_weekly_pipe(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, CLAIMS_WEEKLY_PIPE)


def load_claims_semicolon_crlf(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, CLAIMS_SEMICOLON_CRLF)


def load_provider_roster(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, PROVIDER_ROSTER)


def load_provider_roster_headerless(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, PROVIDER_ROSTER_HEADERLESS)


def load_members_latin1(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, MEMBERS_LATIN1)


def load_members_utf16(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, MEMBERS_UTF16)


def load_remittance(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, REMITTANCE)


def load_payments_with_sql(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, PAYMENTS_WITH_SQL)


def load_claims_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, CLAIMS_STATUS_SUMMARY)


def load_rx_fills(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, RX_FILLS)


def load_eligibility_spans(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, ELIGIBILITY_SPANS)


def load_fee_schedule(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, FEE_SCHEDULE)


def load_budget_range(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, BUDGET_RANGE)


def load_provider_directory(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, PROVIDER_DIRECTORY)


def load_site_list(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, SITE_LIST)


def load_q1_final_sheet(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, Q1_FINAL_SHEET)


def _db_load(spark: SparkSession, root: str, def_id: int) -> DataFrame:
    ctx = context(spark, root)
    ctx.partition_columns = REGISTRATION_KEYS | {ctx.zone.definition(def_id).source.table_or_query: "reg_id"}
    published = run_load(ctx, def_id)
    return spark.table(published.table)


def load_registrations(spark: SparkSession, root: str) -> DataFrame:
    return _db_load(spark, root, REGISTRATIONS)


def load_active_registrations(spark: SparkSession, root: str) -> DataFrame:
    return _db_load(spark, root, ACTIVE_REGISTRATIONS)


def load_registration_fees(spark: SparkSession, root: str) -> DataFrame:
    return _db_load(spark, root, REGISTRATION_FEES)


def replace_target_table(spark: SparkSession, root: str) -> DataFrame:
    """Load the daily claims, then its copy into the same table name: the copy remains."""
    ctx = context(spark, root)
    run_load(ctx, CLAIMS_DAILY)
    published = run_load(ctx, CLAIMS_DAILY_COPY)
    return spark.table(published.table)


def first_deliveries(zone: LandingZone, def_id: int) -> DataFrame:
    """Deliveries of ``def_id`` that are the earliest of their checksum.

    Resends (a later delivery of content already delivered) are left out; ties on
    ``landed_at`` go to the smaller ``file_id``.
    """
    d = zone.deliveries().where(F.col("def_id") == def_id)
    first = d.groupBy("checksum").agg(F.min(F.struct("landed_at", "file_id")).getField("file_id").alias("file_id"))
    return first.select("file_id")


def dedup_redelivered_load(spark: SparkSession, root: str) -> DataFrame:
    """The daily claims load with every delivered content loaded once."""
    ctx = context(spark, root)
    published = run_load(ctx, CLAIMS_DAILY, files=first_deliveries(ctx.zone, CLAIMS_DAILY))
    return spark.table(published.table)


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """The daily claims load read back from the Parquet directory it wrote."""
    ctx = context(spark, root)
    published = run_load(ctx, CLAIMS_DAILY)
    return spark.read.parquet(published.location)


PROVIDER_STATE_SQL = """
WITH latest AS (
  SELECT provider_num,
         max_by(upper(trim(BOTH ' ' FROM practice_state)),
                named_struct('u', last_update, 's', upper(trim(BOTH ' ' FROM practice_state)))) AS practice_state
  FROM provider_roster
  GROUP BY provider_num
)
SELECT l.practice_state,
       count(*) AS claims,
       CAST(sum(try_cast(c.paid_amt_usd AS DECIMAL(14,2))) AS DECIMAL(24,2)) AS paid,
       count(DISTINCT CASE WHEN l.provider_num IS NOT NULL THEN c.provider_num END) AS providers
FROM claims_daily c
LEFT JOIN latest l ON c.provider_num = l.provider_num
GROUP BY l.practice_state
"""


def claims_by_provider_state(spark: SparkSession, root: str) -> DataFrame:
    """Claims per practice state of each provider's latest roster entry."""
    ctx = context(spark, root)
    claims = spark.table(run_load(ctx, CLAIMS_DAILY).table)
    roster = spark.table(run_load(ctx, PROVIDER_ROSTER).table)
    claims.createOrReplaceTempView("claims_daily")
    roster.createOrReplaceTempView("provider_roster")
    return spark.sql(PROVIDER_STATE_SQL)


ACTIVE_MEMBERS_SQL = """
SELECT plan_code,
       count(DISTINCT member_num) AS members,
       count(*) AS spans
FROM (
  SELECT plan_code, member_num,
         try_to_date(start_date, 'yyyyMMdd') AS s,
         try_to_date(end_date, 'yyyyMMdd') AS e
  FROM eligibility
  WHERE status = 'A'
) x
WHERE s IS NOT NULL AND e IS NOT NULL AND s <= DATE'{day}' AND DATE'{day}' <= e
GROUP BY plan_code
"""


def active_members_by_plan(spark: SparkSession, root: str, day: str = "2026-06-30") -> DataFrame:
    """Members with an active eligibility span on ``day``, per plan code."""
    ctx = context(spark, root)
    spark.table(run_load(ctx, ELIGIBILITY_SPANS).table).createOrReplaceTempView("eligibility")
    return spark.sql(ACTIVE_MEMBERS_SQL.format(day=day))


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the daily claims table, to check the load before use."""
    from loadbay.operators.profile import null_profile

    return null_profile(load_claims_daily(spark, root))


def approx_column_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts of every column of the daily claims table."""
    from loadbay.operators.profile import approx_cardinality

    return approx_cardinality(load_claims_daily(spark, root))
