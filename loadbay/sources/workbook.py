"""Workbook regions read as text, from stored workbook cells.

A workbook arrives as one row per stored cell (``file_id, sheet, sheet_no, cell,
kind, value, formula, number_format``).  An Excel definition selects a region:

* a start cell only: the first sheet, everything below and right of the cell;
* a sheet and/or an end cell: the named sheet (else the first) and the rectangle
  from start to end inclusive, or open downward and rightward;
* ``Name[#All]``: the range of the workbook table called ``Name``.

Rows of the region without any stored cell are skipped.  With a header the first
kept row (for a table, the first row of its range) names the columns; otherwise
columns are ``_c0.._cN``.  A bounded region yields exactly its columns; an open
one ends at the last column holding a stored cell.  Absent cells are null.

Every step is a join or aggregation over cells keyed by ``file_id``: workbooks
are read in parallel, and no workbook is gathered into a single Python object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.cells import cell_text, is_a1, parse_a1, row_col
from loadbay.functions.names import NoColumnsError, normalize_name_col, normalized_names
from loadbay.session import bounded_broadcast, keep
from loadbay.sources.landing import LandingZone
from loadbay.spec import ExcelSource, LoadDefinition

REGION_SCHEMA = (
    "def_id long, sheet_name string, r0 int, c0 int, r1 int, c1 int, "
    "has_header boolean, table_name string"
)


def _region_rows(defs: dict[int, LoadDefinition]) -> list[tuple]:
    rows = []
    for def_id, d in defs.items():
        src = d.source
        if not isinstance(src, ExcelSource):
            continue
        if src.table_name is not None:
            rows.append((def_id, None, None, None, None, None, src.has_header, src.table_name))
            continue
        if not is_a1(src.start_cell):
            continue
        r0, c0 = parse_a1(src.start_cell)
        r1 = c1 = None
        if src.end_cell and is_a1(src.end_cell):
            r1, c1 = parse_a1(src.end_cell)
        rows.append((def_id, src.sheet, r0, c0, r1, c1, src.has_header, None))
    return rows


def regions(zone: LandingZone, files: DataFrame, defs: dict[int, LoadDefinition]) -> DataFrame:
    """One row per workbook: the sheet and bounds to read and the header rule."""
    spec = zone.spark.createDataFrame(_region_rows(defs), REGION_SCHEMA)
    # One row per definition: a bounded table, safe to broadcast.
    per_file = files.join(F.broadcast(spec), "def_id")
    plain = per_file.where(F.col("table_name").isNull()).select(
        "file_id", "def_id", "sheet_name", "r0", "c0", "r1", "c1", "has_header",
        F.lit(1).alias("header_rows"), F.lit(True).alias("header_is_first_kept"),
    )
    tables = zone.sheet_tables
    first, last = F.split(F.col("ref"), ":").getItem(0), F.split(F.col("ref"), ":").getItem(1)
    fr, fc = row_col(first)
    lr, lc = row_col(F.coalesce(last, first))
    named = (
        per_file.where(F.col("table_name").isNotNull())
        .join(tables, ["file_id", "table_name"])
        .select(
            "file_id", "def_id", F.col("sheet").alias("sheet_name"),
            fr.alias("r0"), fc.alias("c0"), lr.alias("r1"), lc.alias("c1"), "has_header",
            "header_rows", F.lit(False).alias("header_is_first_kept"),
        )
    )
    return plain.unionByName(named)


def cell_shown() -> Column:
    """What a load stores for a cell; to be asked for only where it is used, as numbers are formatted in Python."""
    return cell_text(F.col("kind"), F.col("value"), F.col("number_format"))


def region_cells(zone: LandingZone, files: DataFrame, defs: dict[int, LoadDefinition]) -> tuple[DataFrame, int]:
    """Stored cells inside each workbook's region, with row and column, and the workbook count."""
    reg = keep(regions(zone, files, defs))
    n_books = reg.count()
    cells = zone.sheet_cells
    row, col = row_col(F.col("cell"))
    cells = cells.select(
        "file_id", "sheet", "sheet_no", row.alias("row"), col.alias("col"), "kind", "value", "number_format"
    )
    on_sheet = F.when(F.col("sheet_name").isNull(), F.col("sheet_no") == 1).otherwise(
        F.col("sheet") == F.col("sheet_name")
    )
    inside = (
        (F.col("row") >= F.col("r0"))
        & (F.col("col") >= F.col("c0"))
        & (F.col("r1").isNull() | (F.col("row") <= F.col("r1")))
        & (F.col("c1").isNull() | (F.col("col") <= F.col("c1")))
    )
    # One row per workbook: broadcast under a counted bound, so a huge workbook never
    # lands in one task of a shuffle join.
    return cells.join(bounded_broadcast(reg, n_books), "file_id").where(on_sheet & inside), n_books


def read_regions(zone: LandingZone, files: DataFrame, defs: dict[int, LoadDefinition]) -> "WorkbookScan":
    cells, n_books = region_cells(zone, files, defs)
    stats = cells.groupBy(
        "file_id", "def_id", "r0", "c0", "c1", "has_header", "header_rows", "header_is_first_kept"
    ).agg(F.min("row").alias("first_row"), F.max("col").alias("max_col"))
    stats = stats.select(
        "file_id",
        "def_id",
        "c0",
        F.coalesce(F.col("c1"), F.col("max_col")).alias("last_col"),
        "has_header",
        F.when(
            F.col("has_header"),
            F.when(F.col("header_is_first_kept"), F.col("first_row")).otherwise(F.col("r0")),
        ).alias("header_row"),
        F.when(
            F.col("has_header"),
            F.when(F.col("header_is_first_kept"), F.col("first_row")).otherwise(
                F.col("r0") + F.col("header_rows") - 1
            ),
        ).alias("header_last_row"),
    )
    return WorkbookScan(cells, keep(stats), n_books)


class WorkbookScan:
    """Region cells plus per-workbook header facts, with long and wide views."""

    def __init__(self, cells: DataFrame, stats: DataFrame, n_books: int):
        self.cells = cells
        self.stats = stats
        self.n_books = n_books

    def _per_book(self, df: DataFrame) -> DataFrame:
        return bounded_broadcast(df, self.n_books)

    def names(self) -> DataFrame:
        """Column position and name per workbook: ``file_id, column_pos, column_name``."""
        cols = self.stats.select(
            "file_id", "c0", "has_header", "header_row",
            F.explode(F.sequence(F.col("c0"), F.col("last_col"))).alias("col"),
        )
        header = self.cells.join(self._per_book(self.stats.select("file_id", "header_row")), "file_id").where(
            F.col("row") == F.col("header_row")
        ).select("file_id", "col", cell_shown().alias("htext"))
        j = cols.join(header, ["file_id", "col"], "left")
        pos = (F.col("col") - F.col("c0")).cast("int")
        generated = F.concat(F.lit("_c"), pos.cast("string"))
        name = F.when(
            F.col("has_header") & F.col("htext").isNotNull() & (F.col("htext") != ""), F.col("htext")
        ).otherwise(generated)
        return j.select("file_id", "col", pos.alias("column_pos"), name.alias("column_name"))

    def _data_cells(self) -> DataFrame:
        """Region cells below the header rows."""
        return self.cells.join(self._per_book(self.stats.select("file_id", "header_last_row")), "file_id").where(
            F.col("header_last_row").isNull() | (F.col("row") > F.col("header_last_row"))
        )

    def long(self) -> DataFrame:
        """One row per data row and region column: ``file_id, row_no, column_pos, column_name, value``."""
        data_cells = self._data_cells()
        rows = data_cells.select("file_id", "row").distinct()
        # Each data row expands its own column range; names and values then join one to one.
        bounds = self._per_book(self.stats.select("file_id", "c0", "last_col"))
        slots = rows.join(bounds, "file_id").select(
            "file_id", "row", F.explode(F.sequence(F.col("c0"), F.col("last_col"))).alias("col")
        )
        names = self.names().select("file_id", "col", "column_pos", "column_name")
        values = data_cells.select("file_id", "row", "col", cell_shown().alias("value"))
        out = slots.join(names, ["file_id", "col"]).join(values, ["file_id", "row", "col"], "left")
        return out.select(
            "file_id", F.col("row").cast("int").alias("row_no"), "column_pos", "column_name", "value"
        )

    def layouts(self) -> list[list[str]]:
        per_file = self.names().groupBy("file_id").agg(
            F.sort_array(F.collect_list(F.struct("column_pos", "column_name"))).alias("cols")
        )
        rows = (
            per_file.select(F.transform("cols", lambda c: c["column_name"]).alias("names"), "file_id")
            .groupBy("names")
            .agg(F.min("file_id").alias("first"))
            .orderBy("first")
            .collect()
        )
        return [list(r.names) for r in rows]

    def file_columns(self) -> DataFrame:
        """Each workbook's normalised column names in order, ``file_id, names``."""
        norm = normalize_name_col(F.col("column_name"), F.col("column_pos")).alias("norm")
        placed = self.names().select("file_id", F.struct("column_pos", norm).alias("column"))
        return placed.groupBy("file_id").agg(F.sort_array(F.collect_list("column")).getField("norm").alias("names"))

    def wide(self, with_file_id: bool = False, columns: list[str] | None = None) -> DataFrame:
        """Rows stacked by normalised column name; null where a workbook lacks a column.

        With ``columns`` these are stacked and headers are not checked.
        """
        out_cols: list[str] = list(columns or [])
        for raw in self.layouts() if columns is None else []:
            for n in normalized_names(raw):
                if n not in out_cols:
                    out_cols.append(n)
        if not out_cols:
            raise NoColumnsError("the inputs yield no column")
        names = self.names().select(
            "file_id", "col", normalize_name_col(F.col("column_name"), F.col("column_pos")).alias("norm")
        )
        # Absent cells need no grid: a column missing from a row's cells is null after the pivot.
        names = keep(names)
        cells = self._data_cells().join(bounded_broadcast(names, names.count()), ["file_id", "col"])
        cells = cells.select("file_id", "row", "norm", cell_shown().alias("text"))
        keys = ["file_id", "row"]
        agg = cells.groupBy(*keys).agg(
            *[F.max(F.when(F.col("norm") == c, F.col("text"))).alias(c) for c in out_cols]
        )
        cols = ([F.col("file_id")] if with_file_id else []) + [F.col(c) for c in out_cols]
        return agg.select(*cols)
