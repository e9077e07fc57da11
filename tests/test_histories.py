"""Merged records, validity periods, cover and replacement chains, over rows written out or made up here."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from loadbay.plans.members import days_without_cover, latest_values
from loadbay.plans.providers import chain_ends, validity_periods


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def read(spark, reader, texts):
    found = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", reader(F.col("text"))).collect()
    return [r[1] for r in sorted(found)]


def test_latest_known_value_of_each_column(spark):
    table = spark.createDataFrame(
        [("m", 1, 1, "old", "city"), ("m", 2, 1, None, "town"), ("m", 2, 0, "new", "lost"), ("n", 1, 1, None, None), (None, 9, 9, "x", "y")],
        "member string, at int, line int, name string, place string",
    )
    assert rows(latest_values(table, "member", ["at", "line"])) == [("m", "new", "town"), ("n", None, None)]


def test_periods(spark):
    def at(day):
        return datetime(2026, 1, day)

    table = spark.createDataFrame(
        # The second entry of day 3 is greater; day 5 goes back to the first state; day 6 repeats it.
        [("p", at(1), "a", None), ("p", at(2), "a", None), ("p", at(3), "a", "z"), ("p", at(3), "b", None), ("p", at(5), "a", None), ("p", at(6), "a", None),
         ("p", at(1), "a", None), ("q", at(4), None, None), (None, at(1), "a", None), ("q", None, "a", None)],
        "provider string, at timestamp_ntz, name string, state string",
    )
    assert rows(validity_periods(table, "provider", "at", ["name", "state"])) == sorted([
        ("p", at(1), at(3), "a", None), ("p", at(3), at(5), "b", None), ("p", at(5), None, "a", None), ("q", at(4), None, None, None),
    ], key=repr)


def test_days_without_cover_equal_those_of_checking_every_span(spark):
    random.seed(4)

    def day(k):
        return date(2026, 1, 1) + timedelta(k)

    # Made-up spans: overlapping, repeated, single days, ends before starts and unknown ends.
    spans = [(f"m{random.randrange(12)}", day(a := random.randrange(90)), random.choice([None, day(a + random.randrange(-3, 15))])) for _ in range(60)]
    spans += spans[:10]
    days = {(f"m{random.randrange(14)}", day(random.randrange(100))) for _ in range(400)}
    expected = [(m, d) for m, d in days if not any(s[0] == m and s[2] and s[1] <= d <= s[2] for s in spans)]
    found = days_without_cover(
        spark.createDataFrame(sorted(days), "member string, day date"), spark.createDataFrame(spans, "member string, start date, end date"), "member", "day", "start", "end"
    )
    assert rows(found) == sorted(expected, key=repr)


@pytest.mark.parametrize("length", [1, 2, 63, 64, 65, 300])
def test_chains_lead_to_their_end(spark, length):
    # A chain of the given length, one that leads into a circle of three, and one that points at itself.
    links = [(k, k + 1) for k in range(length)] + [(1000, 1001), (1001, 1002), (1002, 1000), (1010, 1011), (1011, 1001), (2000, 2000), (3000, None)]
    found = {r.node: (r.end, r.steps) for r in chain_ends(spark.createDataFrame(links, "node long, next long")).collect()}
    assert found == {k: (length, length - k) for k in range(length)} | {k: (None, None) for k in (1000, 1001, 1002, 1010, 1011, 2000)}


def test_no_chains(spark):
    assert chain_ends(spark.createDataFrame([], "node long, next long")).count() == 0
