from hypothesis import given, settings
from hypothesis import strategies as st

import pytest

from loadbay.functions.names import NameCollisionError, normalize_name, normalized_names

# Examples of header text and the column names a load gives them.
EXAMPLES = [
    ("Discount %", "discount_pct"),
    ("Tax%", "taxpct"),
    ("#Items", "numitems"),
    ("# of Items", "num_of_items"),
    ("P&L", "p_l"),
    ('Owner\'s "Name"', "owner_s_name"),
    ("a\\b/c", "a_b_c"),
    ("{x};y,z*", "x_y_z"),
    ("_c0", "c0"),
    ("CamelCase", "camelcase"),
    ("Cost $: [a]?", "cost_$:_[a]?"),
    ("Größe", "größe"),
    ("2020 Sales", "2020_sales"),
    ("Member #", "member_num"),
    ("Billed Amt (USD)", "billed_amt_usd"),
    ("Taxonomy %", "taxonomy_pct"),
    (" PROCEDURE CODE ", "procedure_code"),
    ("Active Y/N", "active_y_n"),
    ("Modifier %", "modifier_pct"),
    ("a" + "-" * 17 + "b", "a_b"),
]


@pytest.mark.parametrize("raw,want", EXAMPLES)
def test_examples(raw, want):
    assert normalize_name(raw, 0) == want


def test_empty_name_takes_position():
    assert normalize_name("---", 2) == "c2"


def test_collision_names_both_originals():
    with pytest.raises(NameCollisionError) as e:
        normalized_names(["Order Date", "order-date"])
    assert "Order Date" in str(e.value) and "order-date" in str(e.value)


@settings(max_examples=300)
@given(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), max_size=30), st.integers(0, 50))
def test_idempotent_on_printable_ascii(raw, pos):
    once = normalize_name(raw, pos)
    assert normalize_name(once, pos) == once


def test_column_version_agrees(spark):
    from loadbay.functions.names import normalize_name_col
    from pyspark.sql import functions as F

    names = [r for r, _ in EXAMPLES] + ["---", "", "  x  ", "\tTab\tName\n", "a__b", "__lead", "%#%"]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "raw string, pos int")
    got = {r.raw: r.out for r in df.select("raw", normalize_name_col(F.col("raw"), F.col("pos")).alias("out")).collect()}
    for i, n in enumerate(names):
        assert got[n] == normalize_name(n, i), n
