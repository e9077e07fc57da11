"""Members across feeds: one current record each, and claims outside their cover."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadbay.functions.values import read_amount, read_date
from loadbay.operators.tables import publish
from loadbay.plans import jobs
from loadbay.plans.claims import load_claims
from loadbay.plans.load import run_load
from loadbay.session import one_load
from loadbay.sources.delimited import scan_delimited

MEMBER_COLUMNS = [
    "member_num", "first_name", "last_name", "birth_date", "gender", "plan_code", "address_line_1", "city", "zip",
]


def latest_values(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-null ``key`` with each other column's latest non-null value, in the order of ``order``.

    Every column is settled on its own, so a newer row with an empty field keeps the older value.
    One aggregation does it all, combined before the shuffle.
    """
    values = [c for c in rows.columns if c not in (key, *order)]
    place = F.struct(*order)
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in values]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*latest).select(key, *values)


def current_members(spark: SparkSession, root: str) -> DataFrame:
    """Both member feeds merged into a table: for each member the latest known value of every column.

    The later file time counts, whenever the file landed.  Header lines repeated within a file are no records.
    """
    ctx = jobs.context(spark, root)
    zone, feeds = ctx.zone, [jobs.MEMBERS_LATIN1, jobs.MEMBERS_UTF16]
    target = replace(zone.definition(jobs.MEMBERS_LATIN1).target, table="members_current")
    with one_load():
        scan = scan_delimited(zone, zone.files_of(feeds), {d: zone.definition(d) for d in feeds})
        records = scan.records().where(F.col("values") != F.col("names"))
        place = {c: F.array_position("norm_names", c).cast("int") for c in MEMBER_COLUMNS}
        columns = [F.when(place[c] > 0, F.get("values", place[c] - 1)).alias(c) for c in MEMBER_COLUMNS]
        times = zone.deliveries().select("file_id", "modified_at")
        rows = records.select("file_id", "line_no", *columns).join(times, "file_id")
        merged = latest_values(rows, "member_num", ["modified_at", "file_id", "line_no"])
        return spark.table(publish(spark, merged, target, ctx.lake_root).table)


def days_without_cover(days: DataFrame, spans: DataFrame, member: str, day: str, start: str, end: str) -> DataFrame:
    """The rows of ``days`` (one per member and day) that lie in none of the member's ``spans``, both ends included.

    A day is covered if, of all spans that start by then, the latest end is not before it.  So
    one running maximum in date order settles overlapping and repeated spans, and no row is paired with another.
    """
    starts = spans.where(F.col(start).isNotNull() & F.col(end).isNotNull()).groupBy(member, F.col(start).alias(day))
    events = days.withColumn("_claimed", F.lit(True)).unionByName(starts.agg(F.max(end).alias("_end")), allowMissingColumns=True)
    so_far = Window.partitionBy(member).orderBy(day).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = events.withColumn("_last", F.max("_end").over(so_far))
    return last.where(F.col("_claimed") & (F.col("_last").isNull() | (F.col("_last") < F.col(day)))).drop("_claimed", "_end", "_last")


def claims_without_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Days with claims on which the member had no active eligibility span, with what was paid."""
    ctx = jobs.context(spark, root)
    claims = load_claims(ctx)
    spans = spark.table(run_load(ctx, jobs.ELIGIBILITY_SPANS).table)
    days = (
        claims.select("member_num", read_date(F.col("service_date")).alias("service_date"), read_amount(F.col("paid_amt_usd")).alias("paid"))
        .where("member_num IS NOT NULL AND service_date IS NOT NULL")
        .groupBy("member_num", "service_date")
        .agg(F.count("*").alias("claims"), F.sum("paid").cast("decimal(24,2)").alias("paid"))
    )
    active = spans.where("status = 'A'").select(
        "member_num", F.try_to_date("start_date", "yyyyMMdd").alias("start"), F.try_to_date("end_date", "yyyyMMdd").alias("end")
    )
    return days_without_cover(days, active, "member_num", "service_date", "start", "end")
