import pytest

from loadbay.functions.sqltext import classify_input, classify_input_col

CASES = [
    ("dbo.orders", "table"),
    ("selected_from_2020", "table"),
    ("select a from t", "query"),
    ("SELECT a\nFROM t", "query"),
    ("(SELECT a FROM t) x", "table_expression"),
    ("SELECT 1 AS a", "query"),
    ("  -- comment\n  WITH x AS (SELECT 1) SELECT * FROM x", "query"),
    ("/* lead */ select 1", "query"),
    ("/* lead */\n(select 1) q", "table_expression"),
    ("selection", "table"),
    ("DROP TABLE finance.remittance", "table"),
    ("with_table", "table"),
]


@pytest.mark.parametrize("text,kind", CASES)
def test_classify(text, kind):
    assert classify_input(text) == kind


def test_column_version_agrees(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = {r.t: r.k for r in df.select("t", classify_input_col(F.col("t")).alias("k")).collect()}
    assert got == {t: k for t, k in CASES}
