"""Load definitions: the declarative description of one source and one target.

A definition is JSON text of the form ``{"source": {...}, "target": {...}}`` where
``jsonClass`` selects the kind of each side.  Sources are ``CsvSource``,
``FixedWidthSource``, ``ExcelSource`` and ``SqlServerSource``; the only target is
``HiveTarget`` (a Parquet directory registered as a catalog table).

Definitions are configuration, not data: they are parsed once on the Spark driver
to plan a load, and the same checks run on executors (see
``loadbay.operators.definitions``) when a whole table of definitions is audited.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from loadbay.functions.sqltext import classify_input

# Charsets a delimited source may declare, compared ignoring case.
SUPPORTED_CHARSETS = (
    "UTF-8",
    "US-ASCII",
    "ISO-8859-1",
    "UTF-16",
    "UTF-16BE",
    "UTF-16LE",
    "UTF-32",
    "UTF-32BE",
    "UTF-32LE",
)


class DefinitionError(ValueError):
    """Raised when a load definition is not usable."""


@dataclass(frozen=True)
class CsvSource:
    delimiter: str
    has_header: bool
    encoding: str = "UTF-8"
    skip_lines: int | None = None

    kind = "CsvSource"

    @property
    def charset(self) -> str:
        """Canonical (upper-case) charset name."""
        return self.encoding.upper()

    @property
    def skip(self) -> int:
        """Lines to drop from the top of every file; 0 means none."""
        return self.skip_lines or 0


@dataclass(frozen=True)
class FixedWidthSource:
    columns: tuple[tuple[str, int], ...]

    kind = "FixedWidthSource"

    @property
    def total_width(self) -> int:
        return sum(w for _, w in self.columns)


@dataclass(frozen=True)
class ExcelSource:
    start_cell: str
    has_header: bool
    sheet: str | None = None
    end_cell: str | None = None

    kind = "ExcelSource"

    @property
    def table_name(self) -> str | None:
        """Name of a workbook table when the start cell reads ``Name[#All]``."""
        if self.start_cell.endswith("[#All]"):
            return self.start_cell[: -len("[#All]")]
        return None


@dataclass(frozen=True)
class SqlServerSource:
    table_or_query: str
    server: str
    database: str
    port: int
    num_partitions: int
    fetch_size: int

    kind = "SqlServerSource"


@dataclass(frozen=True)
class HiveTarget:
    database: str
    table: str
    hive_dir: str
    sql: str | None = None

    @property
    def table_name(self) -> str:
        """``database.table`` in lower case, the catalog name of the target."""
        return f"{self.database}.{self.table}".lower()


Source = CsvSource | FixedWidthSource | ExcelSource | SqlServerSource


@dataclass(frozen=True)
class LoadDefinition:
    source: Source
    target: HiveTarget

    @property
    def table_name(self) -> str:
        return self.target.table_name


@dataclass(frozen=True)
class Validation:
    """Outcome of checking one definition text."""

    valid: bool
    source_kind: str | None
    target_table: str | None
    error: str | None
    definition: LoadDefinition | None = None


def _is_int(v: Any) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _nonempty_str(v: Any) -> bool:
    return isinstance(v, str) and v != ""


def _opt(obj: dict, key: str) -> Any:
    """An optional field; JSON null counts as absent."""
    return obj.get(key)


def _check_csv(src: dict) -> CsvSource:
    delim = src.get("delimiter")
    if not _nonempty_str(delim):
        raise DefinitionError("CsvSource.delimiter must be a non-empty string")
    if not isinstance(src.get("hasHeader"), bool):
        raise DefinitionError("CsvSource.hasHeader must be a boolean")
    enc = _opt(src, "encoding")
    if enc is None:
        enc = "UTF-8"
    if not isinstance(enc, str) or enc.upper() not in SUPPORTED_CHARSETS:
        raise DefinitionError(
            f"CsvSource.encoding {enc!r} is not supported; use one of {', '.join(SUPPORTED_CHARSETS)}"
        )
    skip = _opt(src, "skipLines")
    if skip is not None and (not _is_int(skip) or skip < 0):
        raise DefinitionError("CsvSource.skipLines must be an integer >= 0")
    return CsvSource(delim, src["hasHeader"], enc, skip)


def _check_fixed(src: dict) -> FixedWidthSource:
    cols = src.get("columns")
    if not isinstance(cols, list) or not cols:
        raise DefinitionError("FixedWidthSource.columns must be a non-empty list")
    out = []
    for i, c in enumerate(cols):
        if not isinstance(c, dict) or not _nonempty_str(c.get("name")):
            raise DefinitionError(f"FixedWidthSource.columns[{i}] needs a non-empty name")
        w = c.get("width")
        if not _is_int(w) or w < 1:
            raise DefinitionError(f"FixedWidthSource.columns[{i}].width must be an integer >= 1")
        out.append((c["name"], w))
    return FixedWidthSource(tuple(out))


def _check_excel(src: dict) -> ExcelSource:
    rng = src.get("excelRange")
    if not isinstance(rng, dict):
        raise DefinitionError("ExcelSource.excelRange must be an object")
    start = rng.get("startCell")
    if not _nonempty_str(start):
        raise DefinitionError("ExcelSource.excelRange.startCell must be a non-empty string")
    sheet, end = _opt(rng, "sheet"), _opt(rng, "endCell")
    if sheet is not None and not isinstance(sheet, str):
        raise DefinitionError("ExcelSource.excelRange.sheet must be a string")
    if end is not None and not isinstance(end, str):
        raise DefinitionError("ExcelSource.excelRange.endCell must be a string")
    if not isinstance(src.get("hasHeader"), bool):
        raise DefinitionError("ExcelSource.hasHeader must be a boolean")
    return ExcelSource(start, src["hasHeader"], sheet, end)


def _check_sqlserver(src: dict) -> SqlServerSource:
    for key in ("tableOrQuery", "server", "database"):
        if not _nonempty_str(src.get(key)):
            raise DefinitionError(f"SqlServerSource.{key} must be a non-empty string")
    for key in ("port", "numPartitions", "fetchSize"):
        v = src.get(key)
        if not _is_int(v) or v < 1:
            raise DefinitionError(f"SqlServerSource.{key} must be an integer >= 1")
    return SqlServerSource(
        src["tableOrQuery"], src["server"], src["database"], src["port"], src["numPartitions"], src["fetchSize"]
    )


_SOURCE_CHECKS = {
    "CsvSource": _check_csv,
    "FixedWidthSource": _check_fixed,
    "ExcelSource": _check_excel,
    "SqlServerSource": _check_sqlserver,
}


def _check_target(tgt: Any) -> HiveTarget:
    if not isinstance(tgt, dict):
        raise DefinitionError("target must be an object")
    if tgt.get("jsonClass") != "HiveTarget":
        raise DefinitionError(f"unknown target kind {tgt.get('jsonClass')!r}")
    for key in ("hiveDbName", "tableName", "hiveDir"):
        if not _nonempty_str(tgt.get(key)):
            raise DefinitionError(f"HiveTarget.{key} must be a non-empty string")
    sql = _opt(tgt, "sql")
    if sql is not None:
        if not isinstance(sql, str) or classify_input(sql) != "query":
            raise DefinitionError("HiveTarget.sql must be a query (SELECT or WITH), not DDL or a table name")
    return HiveTarget(tgt["hiveDbName"], tgt["tableName"], tgt["hiveDir"], sql)


def validate(text: str | None) -> Validation:
    """Parse and check one definition text; never raises."""
    if text is None:
        return Validation(False, None, None, "definition is null")
    try:
        doc = json.loads(text)
    except ValueError as e:
        return Validation(False, None, None, f"definition is not valid JSON: {e}")
    if not isinstance(doc, dict):
        return Validation(False, None, None, "definition must be a JSON object")
    src, tgt = doc.get("source"), doc.get("target")
    kind = src.get("jsonClass") if isinstance(src, dict) and isinstance(src.get("jsonClass"), str) else None
    table = None
    if isinstance(tgt, dict) and isinstance(tgt.get("hiveDbName"), str) and isinstance(tgt.get("tableName"), str):
        table = f"{tgt['hiveDbName']}.{tgt['tableName']}".lower()
    try:
        if not isinstance(src, dict):
            raise DefinitionError("source must be an object")
        check = _SOURCE_CHECKS.get(kind)
        if check is None:
            raise DefinitionError(f"unknown source kind {kind!r}")
        source = check(src)
        target = _check_target(tgt)
    except DefinitionError as e:
        return Validation(False, kind, table, str(e))
    return Validation(True, kind, table, None, LoadDefinition(source, target))


def parse_definition(text: str) -> LoadDefinition:
    """Parse a definition, raising :class:`DefinitionError` when it is invalid."""
    v = validate(text)
    if not v.valid:
        raise DefinitionError(v.error)
    return v.definition


def definition_from_dict(doc: dict) -> LoadDefinition:
    """Build a definition from an already decoded JSON object."""
    return parse_definition(json.dumps(doc))
