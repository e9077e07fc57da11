"""Column profiles of a loaded table: nulls, empty strings and distinct values.

Columns are unpivoted to ``(column_name, value)`` so one aggregation profiles
every column; distinct counting first groups by ``(column_name, value)``, which
spreads the work over all tasks even when the table has few columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.session import keep

# Columns whose estimate is at most this are counted exactly as well.
EXACT_BELOW = 1000


def _long(df: DataFrame) -> DataFrame:
    cols = df.columns
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return as_text.unpivot([], cols, "column_name", "value")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, empty strings and exact distinct non-null values."""
    lg = _long(df)
    return lg.groupBy("column_name").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value") == "").alias("empties"),
        F.countDistinct("value").alias("distinct_values"),
    )


def approx_cardinality(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact rows and an estimate of distinct non-null values.

    The estimate is HyperLogLog++ (``approx_count_distinct``, relative standard
    deviation ``rsd``).  Columns whose estimate is small are then counted exactly,
    which costs little because their values are few.
    """
    lg = _long(df)
    est = lg.groupBy("column_name").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("value", rsd).alias("estimate")
    )
    est = keep(est)
    small = [r.column_name for r in est.where(F.col("estimate") <= EXACT_BELOW).select("column_name").collect()]
    exact = (
        lg.where(F.col("column_name").isin(small))
        .groupBy("column_name")
        .agg(F.countDistinct("value").alias("exact"))
    )
    out = est.join(exact, "column_name", "left")
    return out.select(
        "column_name",
        "rows",
        F.coalesce(F.col("exact"), F.col("estimate")).cast("double").alias("distinct_approx"),
    )
