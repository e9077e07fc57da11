"""Fixed-width text cut into consecutive fields by a declared layout.

Every line (blank ones included) gives one row.  Field *k* starts where field
*k-1* ended and spans its width in code points; text past the last field is
ignored and a field running past the end of the line is the part that exists.
Fields are stripped of every character up to U+0020 at both ends, never null.

Lines are decoded as UTF-8 (bad bytes become U+FFFD) and lose one trailing CR.
All cutting is done with ``substring`` and ``btrim`` inside whole-stage code
generation; the layout itself is a tiny table joined by broadcast, its size
bounded by the number of declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.names import normalized_names
from loadbay.functions.text import drop_cr, is_blank, strip_low, utf8_text
from loadbay.session import bounded_broadcast, keep, spread
from loadbay.sources.landing import LandingZone
from loadbay.spec import FixedWidthSource, LoadDefinition


def fixed_width_lines(zone: LandingZone, files: DataFrame) -> DataFrame:
    """Decoded lines of ``files`` (``file_id, def_id``): adds ``text``."""
    files = keep(files)
    own = bounded_broadcast(files, files.count())
    return spread(zone.file_lines, own, "file_id", "line_no").join(own, "file_id").select(
        "file_id", "def_id", "line_no", drop_cr(utf8_text(F.col("raw"))).alias("text")
    )


def layout_table(zone: LandingZone, defs: dict[int, LoadDefinition]) -> DataFrame:
    rows = []
    for def_id, d in defs.items():
        if not isinstance(d.source, FixedWidthSource):
            continue
        offset = 0
        for pos, (name, width) in enumerate(d.source.columns):
            rows.append((def_id, pos, name, offset, width, d.source.total_width))
            offset += width
    return zone.spark.createDataFrame(
        rows, "def_id long, column_pos int, column_name string, start int, width int, layout_width int"
    )


def cut_long(zone: LandingZone, files: DataFrame, defs: dict[int, LoadDefinition]) -> DataFrame:
    """One row per line and layout column: ``file_id, line_no, column_pos, column_name, value``."""
    lines = fixed_width_lines(zone, files)
    # One row per declared column of a definition: a bounded, broadcastable table.
    layout = F.broadcast(layout_table(zone, defs))
    cut = lines.join(layout, "def_id")
    value = strip_low(F.substring(F.col("text"), F.col("start") + 1, F.col("width")))
    return cut.select("file_id", "line_no", "column_pos", "column_name", value.alias("value"))


def cut_wide(zone: LandingZone, files: DataFrame, definition: LoadDefinition, with_file_id: bool = False) -> DataFrame:
    """Rows of one fixed-width definition with normalised column names."""
    src = definition.source
    names = normalized_names([n for n, _ in src.columns])
    lines = fixed_width_lines(zone, files)
    cols = []
    offset = 0
    for (_, width), name in zip(src.columns, names):
        cols.append(strip_low(F.substring(F.col("text"), offset + 1, width)).alias(name))
        offset += width
    if with_file_id:
        cols = [F.col("file_id")] + cols
    return lines.select(*cols)


def line_fit(zone: LandingZone, files: DataFrame, defs: dict[int, LoadDefinition]) -> DataFrame:
    """Each line measured against its layout's total width."""
    widths = zone.spark.createDataFrame(
        [(k, d.source.total_width) for k, d in defs.items() if isinstance(d.source, FixedWidthSource)],
        "def_id long, layout_width int",
    )
    lines = fixed_width_lines(zone, files).join(F.broadcast(widths), "def_id")
    length = F.char_length("text")
    fit = (
        F.when(is_blank(F.col("text")), F.lit("blank"))
        .when(length < F.col("layout_width"), F.lit("short"))
        .when(length == F.col("layout_width"), F.lit("exact"))
        .otherwise(F.lit("long"))
    )
    return lines.select(
        "file_id", "line_no", length.cast("int").alias("length"), "layout_width", fit.alias("fit")
    )
