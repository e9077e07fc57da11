"""Workbook reports and region scans over stored cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.cells import is_a1, is_date_format, letters_col, number_text, row_col, serial_text
from loadbay.sources.landing import LandingZone
from loadbay.sources.workbook import read_regions
from loadbay.spec import ExcelSource


def _cells(zone: LandingZone) -> DataFrame:
    # Stored cells never repeat, so no de-duplication shuffle is needed.
    return zone.sheet_cells


def excel_sheet_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet of every workbook: position, stored and error cells, used range."""
    c = _cells(LandingZone(spark, root))
    row, col = row_col(F.col("cell"))
    g = c.select("file_id", "sheet", "sheet_no", "kind", row.alias("r"), col.alias("c")).groupBy(
        "file_id", "sheet"
    ).agg(
        F.min("sheet_no").alias("sheet_no"),
        F.count("*").alias("cells"),
        F.count(F.when(F.col("kind") == "error", 1)).alias("errors"),
        F.min("r").alias("r0"), F.min("c").alias("c0"), F.max("r").alias("r1"), F.max("c").alias("c1"),
    )
    used = F.concat(
        letters_col(F.col("c0")), F.col("r0").cast("string"), F.lit(":"), letters_col(F.col("c1")), F.col("r1").cast("string")
    )
    return g.select("file_id", "sheet", F.col("sheet_no").cast("int").alias("sheet_no"), "cells", "errors", used.alias("used_range"))


def excel_error_cells(spark: SparkSession, root: str) -> DataFrame:
    """Error cells counted per workbook sheet and error code."""
    c = _cells(LandingZone(spark, root)).where(F.col("kind") == "error")
    return c.groupBy("file_id", "sheet", F.col("value").alias("error")).agg(F.count("*").alias("count"))


def excel_date_cells(spark: SparkSession, root: str) -> DataFrame:
    """Date-formatted numeric cells shown as ``MM-dd-yyyy HH:mm:ss``."""
    c = _cells(LandingZone(spark, root)).where((F.col("kind") == "number") & is_date_format(F.col("number_format")))
    serial = F.col("value").try_cast("double")
    return c.select("file_id", "sheet", "cell", serial.alias("serial"), serial_text(serial).alias("shown"))


def excel_number_text(spark: SparkSession, root: str) -> DataFrame:
    """Numeric cells that are no dates, as their number format shows them and loads store them."""
    c = _cells(LandingZone(spark, root)).where((F.col("kind") == "number") & ~is_date_format(F.col("number_format")))
    return c.select("file_id", "sheet", "cell", "number_format", number_text(F.col("value"), F.col("number_format")).alias("shown"))


def _excel_defs(zone: LandingZone, which: str) -> dict:
    out = {}
    for k, d in zone.valid_definitions.items():
        src = d.source
        if not isinstance(src, ExcelSource):
            continue
        if which == "table" and src.table_name is not None:
            out[k] = d
        elif is_a1(src.start_cell) and src.table_name is None:
            ranged = src.sheet is not None or src.end_cell is not None
            if (which == "range" and ranged) or (which == "plain" and not ranged):
                out[k] = d
    return out


def _scan(spark: SparkSession, root: str, which: str) -> DataFrame:
    zone = LandingZone(spark, root)
    defs = _excel_defs(zone, which)
    return read_regions(zone, zone.files_of(list(defs)), defs).long()


def excel_scan(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks of definitions giving only a start cell: first sheet, open region."""
    return _scan(spark, root, "plain")


def excel_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks of definitions naming a sheet and/or a bounded rectangle."""
    return _scan(spark, root, "range")


def excel_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks of definitions reading a named workbook table."""
    return _scan(spark, root, "table")


# Reference SQL (DuckDB dialect) for the cell reports above.
EXCEL_ERROR_CELLS_SQL = """
SELECT file_id, sheet, value AS error, count(*) AS count
FROM (SELECT DISTINCT * FROM sheet_cells) WHERE kind = 'error' GROUP BY file_id, sheet, value
"""

EXCEL_DATE_CELLS_SQL = """
SELECT file_id, sheet, cell, CAST(value AS DOUBLE) AS serial,
       strftime(TIMESTAMP '1899-12-30 00:00:00'
                + to_seconds(CAST(round(CAST(value AS DOUBLE) * 86400) AS BIGINT)), '%m-%d-%Y %H:%M:%S') AS shown
FROM (SELECT DISTINCT * FROM sheet_cells)
WHERE kind = 'number'
  AND regexp_matches(regexp_replace(regexp_replace(coalesce(number_format, ''), '"[^"]*"', '', 'g'),
                                    '\\[[^\\]]*\\]', '', 'g'), '[dmyhDMYH]')
"""
