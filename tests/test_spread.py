"""Dealing the lines of few row groups out to tasks."""

import pytest
from pyspark.sql import functions as F

from loadbay import session


@pytest.fixture
def lines(spark):
    return spark.range(8000).select((F.col("id") % 4).alias("file_id"), F.col("id").alias("line_no")).coalesce(1)


def test_only_lines_of_the_files_are_dealt_out(spark, lines):
    found = session.spread(lines, spark.createDataFrame([(1,), (3,)], "file_id long"), "file_id", "line_no")
    assert sorted(map(tuple, found.groupBy("file_id").count().collect())) == [(1, 2000), (3, 2000)]


def test_tasks_follow_the_rows(spark, lines, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_TASK", 400)
    found = session.spread(lines, lines.select("file_id").distinct(), "file_id", "line_no")
    sizes = found.groupBy(F.spark_partition_id()).count().select("count").collect()
    assert len(sizes) == 20 and sum(r[0] for r in sizes) == 8000 and max(r[0] for r in sizes) < 800
