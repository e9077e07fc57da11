"""A whole load: scan the inputs of a definition, normalise names, run the
definition's SQL, write once and switch the catalog table.

Many inputs of one definition are scanned together and stacked by normalised
column name (null where an input lacks a column), then written in a single job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.names import normalize_columns
from loadbay.operators.tables import Published, remove_replaced, store, switch, with_user_sql
from loadbay.sources.database import CatalogDatabase, SourceDatabase, read_source
from loadbay.sources.delimited import scan_delimited
from loadbay.sources.fixed_width import cut_wide
from loadbay.sources.landing import LandingZone
from loadbay.session import one_load
from loadbay.sources.workbook import read_regions
from loadbay.spec import CsvSource, ExcelSource, FixedWidthSource, LoadDefinition, SqlServerSource


@dataclass
class LoadContext:
    """Where a load reads from and writes to."""

    zone: LandingZone
    lake_root: str | None = None
    database: SourceDatabase | None = None
    # Integer key used to split database reads into ranges, per source text.
    partition_columns: dict[str, str] | None = None

    def source_database(self) -> SourceDatabase:
        if self.database is None:
            self.database = registrations_database(self.zone)
        return self.database


def registrations_database(zone: LandingZone) -> CatalogDatabase:
    """The landing zone's copy of the source table ``dbo.registrations``."""
    return CatalogDatabase(zone.spark, {"dbo.registrations": f"{zone.root.rstrip('/')}/registrations.parquet"})


def file_frame(
    zone: LandingZone, def_id: int, definition: LoadDefinition, files: DataFrame, with_file_id: bool = False
) -> DataFrame:
    """Rows of a file-based definition over ``files`` (``file_id``), names normalised."""
    files = files.select("file_id").distinct().withColumn("def_id", F.lit(def_id).cast("long"))
    src = definition.source
    if isinstance(src, CsvSource):
        return scan_delimited(zone, files, {def_id: definition}).wide(with_file_id=with_file_id)
    if isinstance(src, FixedWidthSource):
        return cut_wide(zone, files, definition, with_file_id=with_file_id)
    if isinstance(src, ExcelSource):
        return read_regions(zone, files, {def_id: definition}).wide(with_file_id=with_file_id)
    raise TypeError(f"{type(src).__name__} is not a file source")


def source_frame(
    ctx: LoadContext, def_id: int, definition: LoadDefinition, files: DataFrame | None = None,
    inputs: list[str] | None = None,
) -> DataFrame:
    """The rows a load of ``definition`` publishes, before its SQL."""
    src = definition.source
    if isinstance(src, SqlServerSource):
        texts = inputs or [src.table_or_query]
        frames = []
        for text in dict.fromkeys(texts):
            part = (ctx.partition_columns or {}).get(text)
            frames.append(normalize_columns(read_source(ctx.source_database(), src, text, part)))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f, allowMissingColumns=True)
        return out
    if files is None:
        files = ctx.zone.files_of([def_id])
    return file_frame(ctx.zone, def_id, definition, files)


def store_load(
    ctx: LoadContext, def_id: int, files: DataFrame | None = None, inputs: list[str] | None = None
) -> Published:
    """Write the rows of a load of ``def_id`` to a new directory, without changing its table."""
    definition = ctx.zone.definition(def_id)
    with one_load():
        frame = source_frame(ctx, def_id, definition, files, inputs)
        if definition.target.sql:
            frame = with_user_sql(ctx.zone.spark, frame, definition.target.table, definition.target.sql)
        return store(frame, definition.target, ctx.lake_root)


def run_load(
    ctx: LoadContext, def_id: int, files: DataFrame | None = None, inputs: list[str] | None = None
) -> Published:
    """Load ``def_id`` end to end and return what was published."""
    stored = store_load(ctx, def_id, files, inputs)
    previous = switch(ctx.zone.spark, stored)
    if previous is not None:
        remove_replaced(ctx.zone.spark, [previous], [stored.location])
    return stored
