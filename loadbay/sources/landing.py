"""The landing zone: definitions, the delivery log, delivered lines and workbook cells.

A :class:`LandingZone` is a directory holding one Parquet table per kind of landing
record.  Every accessor returns a lazy DataFrame; nothing is read until a job runs,
so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.session import configure, release_reports
from loadbay.spec import LoadDefinition, Validation, validate

TABLES = (
    "load_definitions",
    "landed_files",
    "file_lines",
    "sheet_cells",
    "sheet_tables",
    "registrations",
    "load_runs",
)


@dataclass
class LandingZone:
    spark: SparkSession
    root: str
    # Lines and cells of these files alone; None for all.
    file_ids: tuple[int, ...] | None = None
    # Lines to read in place of the stored ones.
    lines: DataFrame | None = None

    def __post_init__(self):
        configure(self.spark)
        release_reports(self.spark)
        # Files may have landed since an earlier load of this session listed or cached them.
        self.spark.catalog.refreshByPath(self.root)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def only(self, file_ids: list[int]) -> LandingZone:
        """This zone with the lines and cells of ``file_ids`` alone, so that scans skip other files' row groups."""
        zone = copy(self)
        zone.file_ids = tuple(file_ids)
        return zone

    def with_lines(self, lines: DataFrame) -> LandingZone:
        """This zone with ``lines`` as all the lines of its files."""
        zone = copy(self)
        zone.lines = lines
        return zone

    def contents(self, name: str) -> DataFrame:
        table = self.table(name)
        return table if self.file_ids is None else table.where(F.col("file_id").isin(*self.file_ids))

    @property
    def definitions(self) -> DataFrame:
        return self.table("load_definitions")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def file_lines(self) -> DataFrame:
        return self.contents("file_lines") if self.lines is None else self.lines

    @property
    def sheet_cells(self) -> DataFrame:
        return self.contents("sheet_cells")

    @property
    def sheet_tables(self) -> DataFrame:
        return self.table("sheet_tables")

    @property
    def load_runs(self) -> DataFrame:
        return self.table("load_runs")

    @cached_property
    def validations(self) -> dict[int, Validation]:
        """Every definition, parsed and checked, keyed by ``def_id``.

        Definitions are configuration (a few dozen rows), so they are read once to
        the Spark driver, where loads are planned from them.
        """
        rows = self.definitions.select("def_id", "definition").collect()
        return {r.def_id: validate(r.definition) for r in rows}

    @property
    def valid_definitions(self) -> dict[int, LoadDefinition]:
        return {k: v.definition for k, v in self.validations.items() if v.valid}

    def definition(self, def_id: int) -> LoadDefinition:
        v = self.validations.get(def_id)
        if v is None:
            raise KeyError(f"no definition {def_id}")
        if not v.valid:
            from loadbay.spec import DefinitionError

            raise DefinitionError(f"definition {def_id} is invalid: {v.error}")
        return v.definition

    def deliveries(self) -> DataFrame:
        """One row per delivery: rows the log wrote twice appear once."""
        return self.landed_files.dropDuplicates(["file_id"])

    def files_of(self, def_ids: list[int]) -> DataFrame:
        """Distinct ``(file_id, def_id)`` of the deliveries made for ``def_ids``."""
        return (
            self.landed_files.where(F.col("def_id").isin(list(def_ids)))
            .select("file_id", "def_id")
            .distinct()
        )
