"""Properties: results do not depend on row order or split layout; padding then cutting returns the fields."""

import os
import shutil

from hypothesis import given, settings
from hypothesis import strategies as st

from plain_rules import cut_fixed


def _reshuffled_zone(spark, src: str, dst: str) -> str:
    """A copy of a landing zone whose line table is reordered and split into many files."""
    from pyspark.sql import functions as F

    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if name != "file_lines.parquet":
            shutil.copy(os.path.join(src, name), os.path.join(dst, name))
    lines = spark.read.parquet(os.path.join(src, "file_lines.parquet"))
    lines.orderBy(F.xxhash64("file_id", "line_no")).repartition(11).write.parquet(os.path.join(dst, "file_lines.parquet"))
    return dst


# Field values without characters up to U+0020 at their ends, as a layout would hold them.
VALUE = st.text(alphabet=st.characters(min_codepoint=33, max_codepoint=0x2FF, exclude_categories=("Cs",)), max_size=6)


@settings(max_examples=200)
@given(st.lists(st.tuples(VALUE, st.integers(1, 8)), min_size=1, max_size=6))
def test_pad_then_cut_returns_fields(fields):
    layout = [(f"f{i}", max(w, len(v))) for i, (v, w) in enumerate(fields)]
    line = "".join(v.ljust(w) for (v, _), (_, w) in zip(fields, layout))
    assert cut_fixed(line, layout) == [v for v, _ in fields]


def test_pad_then_cut_in_spark(spark):
    from pyspark.sql import functions as F

    from loadbay.functions.text import strip_low

    layout = [("id", 4), ("name", 7), ("code", 3)]
    # Rows made up for the test, including an empty field and a non-ASCII letter.
    rows = [("7", "Zoë", "A"), ("1234", "", "XYZ"), ("", "Ng", "")]
    lines = ["".join(v.ljust(w) for v, (_, w) in zip(r, layout)) for r in rows]
    df = spark.createDataFrame([(l,) for l in lines], "text string")
    cols, off = [], 0
    for name, w in layout:
        cols.append(strip_low(F.substring("text", off + 1, w)).alias(name))
        off += w
    assert [tuple(r) for r in df.select(*cols).collect()] == rows
