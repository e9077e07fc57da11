"""Audits of the load definitions themselves, before anything runs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from loadbay.functions.sqltext import classify_input_col
from loadbay.sources.landing import LandingZone
from loadbay.spec import validate

VALIDATION_TYPE = StructType(
    [
        StructField("valid", BooleanType()),
        StructField("source_kind", StringType()),
        StructField("target_table", StringType()),
        StructField("error", StringType()),
    ]
)


@pandas_udf(VALIDATION_TYPE)
def _validate(texts: pd.Series) -> pd.DataFrame:
    out = [validate(t) for t in texts]
    return pd.DataFrame(
        {
            "valid": [v.valid for v in out],
            "source_kind": [v.source_kind for v in out],
            "target_table": [v.target_table for v in out],
            "error": [v.error for v in out],
        }
    )


def validate_load_definitions(spark: SparkSession, root: str) -> DataFrame:
    """Validity, source kind, target table and error of every definition."""
    d = LandingZone(spark, root).definitions
    v = d.select("def_id", _validate(F.col("definition")).alias("v"))
    return v.select("def_id", "v.valid", "v.source_kind", "v.target_table", "v.error")


def duplicate_targets(spark: SparkSession, root: str) -> DataFrame:
    """Catalog tables written by two or more valid definitions."""
    v = validate_load_definitions(spark, root).where(F.col("valid"))
    g = v.groupBy("target_table").agg(
        F.array_sort(F.collect_set("def_id")).alias("def_ids"), F.countDistinct("def_id").alias("definitions")
    )
    return g.where(F.col("definitions") >= 2)


def jdbc_input_classify(spark: SparkSession, root: str) -> DataFrame:
    """Each database input text classified as query, table expression or table."""
    zone = LandingZone(spark, root)
    texts = []
    db_defs = []
    for k, v in zone.validations.items():
        if v.source_kind != "SqlServerSource":
            continue
        db_defs.append(k)
        if v.valid:
            texts.append(v.definition.source.table_or_query)
        else:
            import json

            try:
                t = json.loads(zone.definitions.where(F.col("def_id") == k).first().definition)["source"]["tableOrQuery"]
                if isinstance(t, str):
                    texts.append(t)
            except (ValueError, KeyError, TypeError):
                pass
    own = spark.createDataFrame([(t,) for t in texts], "input string")
    requested = zone.load_runs.where(F.col("def_id").isin(db_defs)).select(F.explode("inputs").alias("input"))
    inputs = own.unionByName(requested).distinct()
    return inputs.select("input", classify_input_col(F.col("input")).alias("kind"))
