import os

import pytest

from loadbay.operators.tables import publish, read_parquet_table, switch_steps, table_location, with_user_sql
from loadbay.spec import HiveTarget


def test_replace_keeps_table_readable_and_switches_schema(spark, scratch):
    lake = os.path.join(scratch, "lake-replace")
    target = HiveTarget("Sales_DB", "Orders", "/warehouse/landing")
    first = publish(spark, spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), target, lake)
    assert first.table == "sales_db.orders" and first.rows == 2
    assert sorted(r.id for r in spark.table("sales_db.orders").collect()) == [1, 2]

    same = publish(spark, spark.createDataFrame([(3, "c")], "id int, v string"), target, lake)
    assert [r.id for r in spark.table("sales_db.orders").collect()] == [3]
    assert not os.path.exists(first.location.replace("file:", ""))

    other = publish(spark, spark.createDataFrame([("x", 1.5)], "code string, amount double"), target, lake)
    t = spark.table("sales_db.orders")
    assert t.columns == ["code", "amount"] and t.count() == 1
    assert table_location(spark, "sales_db.orders").rstrip("/").endswith(other.location.rstrip("/").split("/")[-1])
    assert read_parquet_table(spark, other.location).count() == 1


def test_failed_write_leaves_old_table(spark, scratch):
    from pyspark.sql import functions as F

    lake = os.path.join(scratch, "lake-fail")
    target = HiveTarget("keep", "t", "/w")
    publish(spark, spark.createDataFrame([(1,)], "id int"), target, lake)
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).alias("id"))
    with pytest.raises(Exception):
        publish(spark, bad, target, lake)
    assert [r.id for r in spark.table("keep.t").collect()] == [1]


def test_user_sql_sees_bare_name_and_rejects_ddl(spark):
    df = spark.createDataFrame([("EFT", "1.50"), ("void", "2"), (None, "x"), ("CHECK", "bad")], "method string, amount string")
    out = with_user_sql(spark, df, "Payments_Stage",
                        "SELECT method, try_cast(amount AS DECIMAL(12,2)) AS amount FROM payments_stage WHERE upper(method) <> 'VOID'")
    assert sorted((r.method, r.amount is None) for r in out.collect()) == [("CHECK", True), ("EFT", False)]
    nested = with_user_sql(spark, df, "p", "WITH x AS (SELECT * FROM p) SELECT count(*) AS n FROM x")
    assert nested.first().n == 4
    with pytest.raises(ValueError):
        with_user_sql(spark, df, "p", "DROP TABLE finance.remittance")


def test_readers_see_whole_rows_while_a_table_changes_its_columns(spark, scratch):
    target = HiveTarget("moving", "t", "/w")
    publish(spark, spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), target, f"{scratch}/lake-moving")
    new = spark.createDataFrame([("b", 1.5)], "v string, amount double")
    new.write.parquet(f"{scratch}/moved")

    def seen():
        return sorted((tuple(v for v in r if v is not None) for r in spark.table("moving.t").collect()), key=repr)

    states = [seen() for _ in switch_steps(spark, "moving.t", f"{scratch}/moved", new.schema)]
    assert states == [[(1, "a"), (2, "b")], [("b", 1.5)]]
    assert spark.table("moving.t").columns == ["v", "amount"] and seen() == [("b", 1.5)]
