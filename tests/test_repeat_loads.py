"""Loading again after more deliveries, and switching tables, in one session."""

import pytest
from pyspark.sql import functions as F

from loadbay.operators import tables
from loadbay.plans.load import LoadContext, run_load
from loadbay.sources.landing import TABLES, LandingZone
from loadbay.spec import HiveTarget


def deliver(spark, source, root, remainder):
    """Copy half of a landing zone's deliveries into ``root``, as further part files."""
    for name in TABLES:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name in ("landed_files", "file_lines"):
            table = table.where(F.col("file_id") % 2 == remainder)
        elif remainder:
            continue
        table.coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


@pytest.mark.parametrize("def_id", [1, 2])
def test_second_load_sees_new_deliveries(spark, small_zone, scratch, def_id):
    root = f"{scratch}/growing-{def_id}"
    deliver(spark, small_zone, root, 0)
    load = lambda zone: run_load(LoadContext(LandingZone(spark, zone), f"{scratch}/lake-{def_id}"), def_id).rows
    before = load(root)
    deliver(spark, small_zone, root, 1)
    after = load(root)
    assert before < after == load(small_zone)


def test_failed_switch_leaves_the_old_table(spark, scratch, monkeypatch):
    target = HiveTarget("switching", "numbers", f"{scratch}/switching")
    tables.publish(spark, spark.range(3), target)
    with monkeypatch.context() as broken:
        broken.setattr(tables, "sql_string", lambda _: "no location")
        with pytest.raises(Exception):
            tables.publish(spark, spark.range(5).selectExpr("cast(id as string) name"), target)
    assert sorted(r.id for r in spark.table("switching.numbers").collect()) == [0, 1, 2]
    tables.publish(spark, spark.range(5).selectExpr("cast(id as string) name"), target)
    assert spark.table("switching.numbers").columns == ["name"] and spark.table("switching.numbers").count() == 5
