"""Column names and values of all file definitions at once: suggested types, and owners of unassigned files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.names import normalize_name_col
from loadbay.functions.values import suggested_types
from loadbay.session import keep
from loadbay.sources.delimited import header_lines, scan_delimited
from loadbay.sources.fixed_width import cut_long, layout_table
from loadbay.sources.landing import LandingZone
from loadbay.sources.workbook import read_regions
from loadbay.spec import CsvSource, ExcelSource, FixedWidthSource, LoadDefinition

# Shares of a column's values that must fit its type, and of a file's names that a definition must know.
FITTING_VALUES = 0.95
KNOWN_NAMES = 0.8


def of_kind(definitions: dict[int, LoadDefinition], kind: type) -> dict[int, LoadDefinition]:
    return {k: d for k, d in definitions.items() if isinstance(d.source, kind)}


def header_columns(zone: LandingZone, files: DataFrame, definitions: dict[int, LoadDefinition]) -> DataFrame:
    """Names in the headers of delimited files and workbooks: ``file_id, column_name``, repeats included."""
    parts = []
    if delimited := of_kind(definitions, CsvSource):
        parts.append(scan_delimited(zone, files, delimited).columns().select("file_id", "column_name"))
    if workbooks := of_kind(definitions, ExcelSource):
        parts.append(read_regions(zone, files, workbooks).names().select("file_id", normalized_column()))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def normalized_column() -> Column:
    return normalize_name_col(F.col("column_name"), F.col("column_pos")).alias("column_name")


def loaded_values(zone: LandingZone) -> tuple[DataFrame, DataFrame]:
    """What loads of all file definitions store, before their SQL, as ``def_id, column_name, value``; and each
    file's columns, ``file_id, def_id, column_name``."""
    definitions = zone.valid_definitions
    delimited, fixed, workbooks = (of_kind(definitions, kind) for kind in (CsvSource, FixedWidthSource, ExcelSource))
    files = keep(zone.files_of([*delimited, *fixed, *workbooks]))
    values, columns = [], []
    if delimited:
        scan = scan_delimited(zone, files, delimited)
        # Names and values are paired before they become rows, so that no row carries the whole record.
        fields = F.coalesce("values", F.array().cast("array<string>"))
        named = F.explode(F.arrays_zip(F.col("norm_names").alias("column_name"), fields.alias("value"))).alias("field")
        values.append(scan.records().select("def_id", named).select("def_id", "field.*").where("column_name IS NOT NULL"))
        columns.append(scan.columns().select("file_id", "def_id", "column_name"))
    if fixed:
        own = files.where(F.col("def_id").isin(*fixed))
        cut = cut_long(zone, own, fixed).join(own, "file_id")
        values.append(cut.select("def_id", normalized_column(), "value"))
        columns.append(own.join(F.broadcast(layout_table(zone, fixed)), "def_id").select("file_id", "def_id", normalized_column()))
    if workbooks:
        scan = read_regions(zone, files.where(F.col("def_id").isin(*workbooks)), workbooks)
        values.append(scan.long().join(files, "file_id").select("def_id", normalized_column(), "value"))
        columns.append(scan.names().join(files, "file_id").select("file_id", "def_id", normalized_column()))
    stacked, named = values[0], columns[0]
    for more, names in zip(values[1:], columns[1:]):
        stacked, named = stacked.unionByName(more), named.unionByName(names)
    return stacked, named


def column_types(values: DataFrame, columns: DataFrame) -> DataFrame:
    """The first type that fits nearly all values of each column, ``string`` if none does.

    Definitions with two columns of one name in a file can't be loaded and are left out, as are those without rows.
    Values are counted in one aggregation, combined before the shuffle.
    """
    filled = F.coalesce(F.trim("value") != "", F.lit(False))
    fits = suggested_types(F.col("value"))
    counts = values.groupBy("def_id", "column_name").agg(
        F.count_if(filled).alias("filled"), *[F.count_if(filled & fit).alias(f"_{name}") for name, fit in fits.items()]
    )
    counts = keep(counts)
    colliding = columns.groupBy("file_id", "def_id", "column_name").count().where("count > 1").select("def_id").distinct()
    known = columns.select("def_id", "column_name").distinct().join(counts.select("def_id").distinct(), "def_id").join(colliding, "def_id", "left_anti")
    found = known.join(counts, ["def_id", "column_name"], "left").na.fill(0)
    suggested, fitting = F.lit("string"), F.col("filled")
    for name in reversed(fits):
        enough = (F.col("filled") > 0) & (F.col(f"_{name}") >= F.col("filled") * F.lit(FITTING_VALUES))
        suggested, fitting = F.when(enough, name).otherwise(suggested), F.when(enough, F.col(f"_{name}")).otherwise(fitting)
    return found.select("def_id", "column_name", suggested.alias("suggested_type"), "filled", (F.col("filled") - fitting).alias("misfits"))


def suggest_column_types(spark: SparkSession, root: str) -> DataFrame:
    """A type for every column of every table that loads store as text, judged by all its values."""
    return column_types(*loaded_values(LandingZone(spark, root)))


def reading(definition: LoadDefinition) -> tuple:
    """What decides how a file's header is read; definitions that agree in it share one pass over the files."""
    s = definition.source
    return (s.delimiter, s.charset, s.skip) if isinstance(s, CsvSource) else (s.sheet, s.start_cell, s.end_cell, s.table_name)


def match_unassigned_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """For each delivery without a definition, the definitions whose files have nearly all names of its header."""
    zone = LandingZone(spark, root)
    candidates = {k: d for k, d in zone.valid_definitions.items() if isinstance(d.source, (CsvSource, ExcelSource)) and d.source.has_header}
    unassigned = keep(zone.deliveries().where("def_id IS NULL").select("file_id", "path"))
    assigned = zone.files_of(list(candidates))
    # Each way of reading goes over the first lines of the files, not over all lines again.
    if delimited := of_kind(candidates, CsvSource):
        files = unassigned.select("file_id").union(zone.files_of(list(delimited)).select("file_id")).distinct()
        zone = zone.with_lines(keep(header_lines(zone, files, max(d.source.skip for d in delimited.values()))))
    known = header_columns(zone, assigned, candidates).join(assigned, "file_id").select("def_id", "column_name").distinct()
    ways: dict[tuple, list[int]] = {}
    for def_id, definition in candidates.items():
        ways.setdefault(reading(definition), []).append(def_id)
    matches = None
    for def_ids in ways.values():
        one = def_ids[0]
        files = unassigned.select("file_id", F.lit(one).cast("long").alias("def_id"))
        names = header_columns(zone, files, {one: candidates[one]}).distinct()
        sizes = names.groupBy("file_id").agg(F.count("*").alias("names"))
        shared = names.join(known.where(F.col("def_id").isin(*def_ids)), "column_name").groupBy("file_id", "def_id").agg(F.count("*").alias("shared"))
        fitting = shared.join(sizes, "file_id").where(F.col("shared") >= F.col("names") * F.lit(KNOWN_NAMES)).select("file_id", "def_id")
        matches = fitting if matches is None else matches.unionByName(fitting)
    if matches is None:
        return unassigned.withColumn("def_ids", F.array().cast("array<bigint>"))
    lists = matches.groupBy("file_id").agg(F.sort_array(F.collect_set("def_id")).alias("def_ids"))
    return unassigned.join(lists, "file_id", "left").withColumn("def_ids", F.coalesce("def_ids", F.array().cast("array<bigint>")))
