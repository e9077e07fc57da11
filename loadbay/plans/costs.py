"""What care has cost: claims against their payments, and each plan's cost per member and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.values import read_amount
from loadbay.plans import jobs
from loadbay.plans.claims import typed_claims

PAYMENT_KEY = ["payment_ref", "claim_id", "paid_on", "amount", "method"]
MONEY = "decimal(24,2)"


def payment_differences(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Claims whose paid amounts and payments have different sums.

    ``claims`` has ``claim_id`` and ``paid_amt_usd``; ``payments`` has PAYMENT_KEY.  Repeated rows count once,
    null amounts as 0, and payments without a method or marked VOID not at all.  Both sides meet in one aggregation, so a
    claim with very many payments is summed before the shuffle.
    """
    zero = F.lit(0).cast(MONEY)
    paid = claims.distinct().select("claim_id", F.coalesce(F.col("paid_amt_usd").cast(MONEY), zero).alias("claimed"))
    made = payments.where(F.upper("method") != "VOID").withColumn("amount", F.coalesce(F.col("amount").cast(MONEY), zero))
    made = made.select(*PAYMENT_KEY).distinct().select("claim_id", F.col("amount").alias("made"))
    sums = paid.unionByName(made, allowMissingColumns=True).where("claim_id IS NOT NULL").groupBy("claim_id").agg(
        F.sum("claimed").cast(MONEY).alias("claim_paid"), F.count("made").alias("payments"), F.sum("made").cast(MONEY).alias("payment_total")
    )
    return sums.where(F.coalesce("claim_paid", zero) != F.coalesce("payment_total", zero))


def claim_payment_differences(spark: SparkSession, root: str) -> DataFrame:
    """Every claim that shows another amount as paid than both payment feeds together."""
    claims = typed_claims(spark, root)
    remittance = jobs.load_remittance(spark, root).withColumn("amount", read_amount(F.col("amount")))
    staged = jobs.load_payments_with_sql(spark, root)
    return payment_differences(claims, staged.select(*PAYMENT_KEY).unionByName(remittance.select(*PAYMENT_KEY)))


def monthly_plan_costs(spans: DataFrame, costs: DataFrame, year: int) -> DataFrame:
    """Members, costs and cost per member of each plan in each month of ``year``.

    ``spans`` has ``member_num``, ``plan_code``, ``start`` and ``end``: a member belongs to the plan whose span holds
    the month's first day; of several, to the one that started last.  ``costs`` has ``member_num``, ``day``, ``medical``
    and ``pharmacy``.  Costs of members without a plan in that month go to the plan null.
    """
    first, last = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-01").cast("date")
    months = F.filter(F.sequence(first, last, F.expr("interval 1 month")), lambda m: m.between(F.col("start"), F.col("end")))
    covered = spans.where("member_num IS NOT NULL AND plan_code IS NOT NULL").select(
        "member_num", F.explode(months).alias("month"), F.struct("start", "plan_code").alias("span")
    )
    spent = costs.where(F.year("day") == year).select("member_num", F.trunc("day", "month").alias("month"), "medical", "pharmacy")
    members = covered.unionByName(spent, allowMissingColumns=True).groupBy("member_num", "month").agg(
        F.max("span").getField("plan_code").alias("plan_code"), F.sum("medical").alias("medical"), F.sum("pharmacy").alias("pharmacy")
    )
    plans = members.groupBy("plan_code", "month").agg(
        F.count("plan_code").alias("member_months"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("medical", "pharmacy")],
    )
    each = (F.col("medical") + F.col("pharmacy")).cast("double") / F.col("member_months")
    return plans.withColumn("cost_per_member_month", F.when(F.col("member_months") > 0, each))


def plan_cost_per_member_month(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """Medical and pharmacy cost per member and month for each plan; resent rows count once."""
    claims = typed_claims(spark, root).distinct().select("member_num", F.col("service_date").alias("day"), F.col("paid_amt_usd").alias("medical"))
    fills = jobs.load_rx_fills(spark, root).distinct().select(
        "member_num", F.try_to_date("fill_date", "yyyyMMdd").alias("day"), read_amount(F.col("amount")).alias("pharmacy")
    )
    costs = claims.unionByName(fills, allowMissingColumns=True).where("medical IS NOT NULL OR pharmacy IS NOT NULL")
    spans = jobs.load_eligibility_spans(spark, root).where("status = 'A'").select(
        "member_num", "plan_code", F.try_to_date("start_date", "yyyyMMdd").alias("start"), F.try_to_date("end_date", "yyyyMMdd").alias("end")
    )
    return monthly_plan_costs(spans, costs, year)
