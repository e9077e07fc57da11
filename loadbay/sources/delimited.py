"""Delimited text (CSV and kin) parsed from stored file lines.

Each delivered file is a set of ``(file_id, line_no, raw)`` rows.  A file is parsed
alone, with the delimiter, header flag, charset and preamble length of its
definition, by these rules:

* lines are decoded with the file's charset (see :mod:`loadbay.functions.text`);
  a leading byte-order mark and one trailing CR are dropped;
* with ``skipLines = N`` the N lines with the lowest ``line_no`` are dropped from
  every file, whatever they hold;
* lines that are empty after stripping characters up to U+0020 give no record;
* with a header, the first remaining record names the columns (empty names become
  ``_c<pos>``, names equal ignoring case get their position appended); under
  ``skipLines`` later lines identical to the header are dropped as well;
* fields follow Spark's CSV reader: quote ``"``, escape ``\\``, unquoted values
  trimmed, empty values null, short records padded with null, extra fields dropped.

How it runs on Spark
--------------------
No task gets a whole file: a single delivery may hold a large share of all lines.
Per-file facts (the byte order of UTF-16 files, the header line) are *aggregations*
grouped by ``file_id``, which Spark combines map-side, and the preamble threshold
is a rank that Spark cuts off before the shuffle.  The per-file
table is small (one row per file) and is joined back to the lines; adaptive
execution broadcasts it when its measured size allows and otherwise falls back
to a shuffle join with skew splitting.

Fields are split in the JVM by ``from_csv``.  To learn how many fields a record
really had (``from_csv`` pads with nulls), every line is parsed with an extra
sentinel field appended: the sentinel's position is the field count.  A record's
struct is as wide as the widest header of its delimiter needs (a power of two), and of a
longer record only that many fields are kept, so one record of thousands of fields costs the
others nothing.  Only a query that counts fields uses structs for the widest record.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.names import NameCollisionError, NoColumnsError, normalize_name_col, normalized_names
from loadbay.functions.text import (
    decode_text,
    drop_bom_and_cr,
    is_blank,
    replacing_decoder,
    strip_low,
)
from loadbay.session import bounded_broadcast, keep, spread
from loadbay.sources.landing import LandingZone
from loadbay.spec import CsvSource, LoadDefinition

# Sentinel field appended to every line; private-use characters never trimmed.
MARK = "\ue000end\ue001"
WIDTHS = tuple(2**n for n in range(3, 16))

BOM16_LE = bytearray(b"\xff\xfe")
BOM16_BE = bytearray(b"\xfe\xff")
BOM32_LE = bytearray(b"\xff\xfe\x00\x00")
BOM32_BE = bytearray(b"\x00\x00\xfe\xff")


def csv_options(delimiter: str) -> dict[str, str]:
    """Reader options of a delimited source: text only, values trimmed."""
    return {
        "sep": delimiter,
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
        "mode": "PERMISSIVE",
    }


def _suffix(delimiter: str) -> str:
    return " " + delimiter + MARK


def delimiter_count(text: Column, delim: Column) -> Column:
    """Occurrences of the row's delimiter in ``text`` (an upper bound on fields - 1)."""
    return ((F.length(text) - F.length(F.replace(text, delim, F.lit("")))) / F.length(delim)).cast("int")


def _widths_for(max_count: int) -> list[int]:
    """The struct width for a delimiter: room for every field plus the sentinel.

    Widths come in powers of two so plans repeat; past the last step the width
    is exactly what the widest record needs.
    """
    for w in WIDTHS:
        if w >= max_count + 2:
            return [w]
    return [max_count + 2]


def sql_literal(value: str) -> str:
    """A Spark SQL string literal for ``value`` (control characters escaped)."""
    out = []
    for ch in value:
        if ch in ("\\", "'"):
            out.append("\\" + ch)
        elif ord(ch) < 0x20 or 0xE000 <= ord(ch) <= 0xF8FF:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def _split_sql(text: str, delimiter: str, width: int, widest: int) -> str:
    """SQL for the first ``width`` fields of ``text``, which has ``widest`` fields at most, as ``array<string>``."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    opts = csv_options(delimiter) | {"maxColumns": str(max(20480, widest + 1))}
    pairs = ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in opts.items())
    # Bound through a lambda so the struct is parsed once, not once per field.
    fields = ", ".join(f"s.c{i}" for i in range(width))
    return f"transform(array(from_csv({text}, {sql_literal(schema)}, map({pairs}))), s -> array({fields}))[0]"


def _parse_sql(text: str, delim: str, count: str, plan: dict[str, int]) -> str:
    """SQL for the fields of ``text`` plus the sentinel field, as ``array<string>``; null for records wider than planned."""
    branches = []
    for d, mx in plan.items():
        (w,) = _widths_for(mx)
        split = _split_sql(f"concat(`{text}`, {sql_literal(_suffix(d))})", d, w, w)
        branches.append(f"WHEN `{delim}` = {sql_literal(d)} AND `{count}` <= {w - 2} THEN {split}")
    if not branches:
        return "CAST(NULL AS ARRAY<STRING>)"
    return "CASE " + " ".join(branches) + " END"


def _exact_sql(delim: str, plan: dict[str, int]) -> str:
    """SQL lambda body over parsed array ``a``: cut at the sentinel, leaving the record's fields."""
    mark = sql_literal(MARK)
    hit = "CASE " + " ".join(
        f"WHEN `{delim}` = {sql_literal(d)} THEN CAST(array_position(transform(a, x -> endswith(x, {sql_literal(_suffix(d))})), true) AS INT)"
        for d in plan
    ) + " END"
    slen = "CASE " + " ".join(f"WHEN `{delim}` = {sql_literal(d)} THEN {len(_suffix(d))}" for d in plan) + " END"
    sentinel = f"CAST(array_position(a, {mark}) AS INT)"
    # A quote left open swallows the sentinel into the last field.
    return (
        f"CASE WHEN {sentinel} > 0 THEN slice(a, 1, {sentinel} - 1) "
        f"WHEN {hit} > 0 THEN concat(slice(a, 1, {hit} - 1), array(substring(a[{hit} - 1], 1, length(a[{hit} - 1]) - {slen}))) "
        f"WHEN a IS NOT NULL THEN raise_error('delimited record could not be split') END"
    )


def with_fields(
    df: DataFrame, text: str, delim: str, count: str, plan: dict[str, int], out: str, widest: dict[str, int] | None = None
) -> DataFrame:
    """Add column ``out``: the fields of column ``text`` split by the row's delimiter.

    ``plan`` maps each delimiter to the largest delimiter count that is split in full.  Of records
    with more, as far as ``widest`` says that there are any, only the first fields are kept.
    The whole split is one SQL expression; the lambda binds the parse once, so
    however the optimizer inlines ``out``, each copy runs ``from_csv`` once.
    """
    if not plan:
        return df.withColumn(out, F.lit(None).cast("array<string>"))
    expr = f"transform(array({_parse_sql(text, delim, count, plan)}), a -> {_exact_sql(delim, plan)})[0]"
    longer = []
    for d, most in (widest or {}).items():
        (w,) = _widths_for(plan.get(d, 0))
        if most > w - 2:
            longer.append(f"WHEN `{delim}` = {sql_literal(d)} AND `{count}` > {w - 2} THEN {_split_sql(f'`{text}`', d, w, most + 2)}")
    return df.withColumn(out, F.expr(f"CASE {' '.join(longer)} ELSE {expr} END" if longer else expr))


def header_names(fields: Column, has_header: Column) -> Column:
    """Column names of a file from its first record's fields."""
    dedup = F.transform(
        fields,
        lambda x, i: F.when(x.isNull() | (x == ""), F.concat(F.lit("_c"), i.cast("string")))
        .when(F.size(F.filter(fields, lambda y: F.lower(y) == F.lower(x))) > 1, F.concat(x, i.cast("string")))
        .otherwise(x),
    )
    generated = F.transform(fields, lambda x, i: F.concat(F.lit("_c"), i.cast("string")))
    return F.when(has_header, dedup).otherwise(generated)


@dataclass
class DelimitedScan:
    """Parsed view of a set of delimited files.

    ``files`` holds one row per file (definition options, preamble threshold,
    header line and column names); ``lines`` classifies every physical line as
    ``skipped``, ``blank``, ``header`` or ``record``.
    """

    files: DataFrame
    lines: DataFrame
    # The largest delimiter count of each delimiter, in headers and in all records.
    plan: dict[str, int]
    widest: dict[str, int]
    _records: DataFrame | None = field(default=None, repr=False)
    _layouts: list[list[str]] | None = field(default=None, repr=False)

    def records(self) -> DataFrame:
        """One row per record: ``file_id, def_id, line_no, line_text, values`` and its file's names.

        ``values`` has a value for each column of the file, if the record does; further fields may be cut off.
        """
        if self._records is None:
            rec = self.lines.where(F.col("role") == "record")
            rec = with_fields(rec, "text", "delim", "n_delims", self.plan, "values", self.widest)
            self._records = rec.select(
                "file_id",
                "def_id",
                "line_no",
                F.col("text").alias("line_text"),
                "names",
                "norm_names",
                "ncols",
                "values",
            )
        return self._records

    def field_counts(self) -> DataFrame:
        """One row per record with its number of ``fields`` and that of its file's columns, ``ncols``."""
        rec = with_fields(self.lines.where(F.col("role") == "record"), "text", "delim", "n_delims", self.widest, "values")
        return rec.select("file_id", "line_no", "ncols", F.size("values").alias("fields"))

    def long(self) -> DataFrame:
        """One row per record field, named by the file's header or by position."""
        r = self.records()
        exploded = r.select("file_id", "line_no", "values", F.posexplode("names").alias("column_pos", "column_name"))
        return exploded.select(
            "file_id",
            "line_no",
            F.col("column_pos").cast("int").alias("column_pos"),
            "column_name",
            F.get(F.col("values"), F.col("column_pos")).alias("value"),
        )

    def columns(self) -> DataFrame:
        """Raw and normalised column names per file and position."""
        f = self.files.where(F.col("ncols") > 0)
        return f.select(
            "file_id",
            "def_id",
            F.posexplode(F.arrays_zip(F.col("names").alias("raw"), F.col("norm_names").alias("norm"))).alias(
                "column_pos", "z"
            ),
        ).select(
            "file_id",
            "def_id",
            F.col("column_pos").cast("int").alias("column_pos"),
            F.col("z.raw").alias("raw_name"),
            F.col("z.norm").alias("column_name"),
        )

    def layouts(self) -> list[tuple[list[str], list[str]]]:
        """Distinct ``(raw names, normalised names)`` headers, first-seen order."""
        return [(raw, normalized_names(raw)) for raw in self.raw_layouts()]

    def raw_layouts(self) -> list[list[str]]:
        """Distinct raw headers, in order of first appearance."""
        if self._layouts is None:
            rows = (
                self.files.where(F.col("ncols") > 0)
                .groupBy("names")
                .agg(F.min("file_id").alias("first"))
                .orderBy("first")
                .collect()
            )
            self._layouts = [list(r.names) for r in rows]
        return self._layouts

    def output_columns(self) -> list[str]:
        """Union of normalised column names over all files, checking collisions."""
        out: list[str] = []
        for _, norm in self.layouts():
            for n in norm:
                if n not in out:
                    out.append(n)
        return out

    def file_columns(self) -> DataFrame:
        """Each file's normalised column names in order, ``file_id, names``; files without columns have no row."""
        return self.files.where(F.col("ncols") > 0).select("file_id", F.col("norm_names").alias("names"))

    def wide(self, with_file_id: bool = False, columns: list[str] | None = None) -> DataFrame:
        """Records stacked by normalised column name; null where a file lacks a column.

        Raises :class:`NameCollisionError` if a file's header has two names that
        normalise alike, and :class:`NoColumnsError` if the files yield no column at all.
        With ``columns`` these are stacked and headers are not checked.
        """
        cols = self.output_columns() if columns is None else columns
        if not cols:
            raise NoColumnsError("the inputs yield no column")
        r = self.records()
        sel = [
            F.get(F.col("values"), (F.array_position(F.col("norm_names"), c) - 1).cast("int")).alias(c) for c in cols
        ]
        if with_file_id:
            sel = [F.col("file_id")] + sel
        return r.select(*sel)


def scan_delimited(zone: LandingZone, files: DataFrame, defs: dict[int, LoadDefinition]) -> DelimitedScan:
    """Plan the parse of ``files`` (distinct ``file_id, def_id``) with their definitions.

    Runs one small job to find each file's header and the widest record; the
    returned scan is otherwise lazy.
    """
    spark = zone.spark
    csv_defs = {k: d for k, d in defs.items() if isinstance(d.source, CsvSource)}
    # Definition options become column expressions keyed by def_id: the set of
    # definitions is configuration, so no join is needed to attach them.
    def by_def(field: str, dtype: str) -> Column:
        expr = None
        for k, d in csv_defs.items():
            v = F.lit(d.source.delimiter.isascii() if field == "ascii_delim" else getattr(d.source, field))
            expr = F.when(F.col("def_id") == k, v) if expr is None else expr.when(F.col("def_id") == k, v)
        return (expr if expr is not None else F.lit(None)).cast(dtype)

    info = files.where(F.col("def_id").isin(list(csv_defs))).select(
        "file_id",
        "def_id",
        by_def("delimiter", "string").alias("delim"),
        by_def("has_header", "boolean").alias("has_header"),
        by_def("charset", "string").alias("charset"),
        by_def("skip", "int").alias("skip"),
        by_def("ascii_delim", "boolean").alias("ascii_delim"),
    )
    charsets = {d.source.charset for d in csv_defs.values()}
    keys = zone.file_lines.select("file_id", "line_no")

    max_skip = max((d.source.skip for d in csv_defs.values()), default=0)
    if max_skip > 0:
        info = info.join(_skip_thresholds(keys, info, max_skip, files.count()), "file_id", "left")
    else:
        info = info.withColumn("skip_through", F.lit(None).cast("long"))

    wide = sorted(charsets & {"UTF-16", "UTF-32"})
    if wide:
        info = info.join(first_line_lead(zone, info.where(F.col("charset").isin(wide)).select("file_id")), "file_id", "left")
    else:
        info = info.withColumn("lead", F.lit(None).cast("binary")).withColumn("first_line", F.lit(None).cast("long"))

    info = keep(info)
    n_files = info.count()

    def per_file(df: DataFrame) -> DataFrame:
        return bounded_broadcast(df, n_files)

    effective = set()
    for cs in charsets:
        if cs in ("UTF-16", "UTF-32"):
            effective |= {cs + "LE", cs + "BE"}
        else:
            effective.add(cs)

    def decoded(lines: DataFrame) -> DataFrame:
        return _decode(lines, sorted(effective))

    # Spread before the per-file join: filters on decoded text are pushed down
    # into that join, so it must already run in many tasks.
    raw_lines = spread(zone.file_lines, per_file(info.select("file_id")), "file_id", "line_no")

    with replacing_decoder(spark):
        lines = _head_facts(raw_lines.join(per_file(info), "file_id"), sorted(effective))
        # Fixed-width aggregates only, so Spark keeps a hash aggregate with map-side combine.
        heads = (
            lines.where(F.col("kept") & ~F.col("blank"))
            .groupBy("file_id")
            .agg(F.min("line_no").alias("header_line_no"), F.max("n_delims").alias("max_delims"))
        )
        heads = keep(heads)
        # Only the header line of each file is decoded again, not the whole file.
        head_rows = zone.file_lines.join(per_file(info.join(heads, "file_id")), "file_id").where(
            F.col("line_no") == F.col("header_line_no")
        )
        head_text = decoded(head_rows).select("file_id", F.col("text").alias("header_text"))
        base = info.join(per_file(heads), "file_id", "left").join(per_file(head_text), "file_id", "left")
        cached = keep(base)
        base = cached.withColumn("header_delims", delimiter_count(F.col("header_text"), F.col("delim")))
        most = base.groupBy("delim").agg(F.max("header_delims").alias("header"), F.max("max_delims").alias("record")).where("record IS NOT NULL").collect()
        plan, widest = {r.delim: r.header for r in most}, {r.delim: int(r.record) for r in most}
        base = with_fields(base, "header_text", "delim", "header_delims", plan, "header_fields")
        names = header_names(F.col("header_fields"), F.col("has_header"))
        file_info = (
            base.withColumn("names", F.when(F.col("header_text").isNotNull(), names).otherwise(F.array()))
            .withColumn("ncols", F.size("names"))
            .withColumn("norm_names", F.transform("names", lambda x, i: normalize_name_col(x, i)))
        )
        file_info = keep(file_info)
        scan_files = file_info

        slim = file_info.select(
            "file_id",
            "def_id",
            "delim",
            "has_header",
            "charset",
            "skip",
            "skip_through",
            "lead",
            "first_line",
            "header_line_no",
            "header_text",
            "names",
            "norm_names",
            "ncols",
        )
        lines = decoded(raw_lines.join(per_file(slim), "file_id"))
        role = (
            F.when(~F.col("kept"), F.lit("skipped"))
            .when(F.col("blank"), F.lit("blank"))
            .when(F.col("has_header") & (F.col("line_no") == F.col("header_line_no")), F.lit("header"))
            .when(
                F.col("has_header") & (F.col("skip") > 0) & (F.col("text") == F.col("header_text")),
                F.lit("header"),
            )
            .otherwise(F.lit("record"))
        )
        lines = lines.withColumn("role", role)
    scan = DelimitedScan(files=scan_files, lines=lines, plan=plan, widest=widest)
    scan.raw_layouts()
    return scan


def first_line_lead(zone: LandingZone, files: DataFrame, n_files: int | None = None) -> DataFrame:
    """Per file, its first ``line_no`` and that line's first four bytes (``lead``)."""
    n = files.count() if n_files is None else n_files
    first = (
        zone.file_lines.join(bounded_broadcast(files, n), "file_id")
        .groupBy("file_id")
        .agg(F.min("line_no").alias("first_line"))
    )
    lead = zone.file_lines.join(bounded_broadcast(first, n), "file_id").where(F.col("line_no") == F.col("first_line"))
    return lead.select("file_id", "first_line", F.substring("raw", 1, 4).alias("lead"))


def _skip_thresholds(keys: DataFrame, info: DataFrame, max_skip: int, n_files: int) -> DataFrame:
    """Per file with a preamble of N lines, the ``line_no`` of its N-th line; files with fewer have no row.

    Spark drops ranks above the longest preamble before the shuffle, so a task gets
    few lines even of a very long file.
    """
    preambles = info.where(F.col("skip") > 0).select("file_id", "skip")
    lines = keys.where(F.col("line_no").isNotNull()).join(bounded_broadcast(preambles, n_files), "file_id")
    rank = F.dense_rank().over(Window.partitionBy("file_id").orderBy("line_no"))
    first = lines.withColumn("rank", rank).where(F.col("rank") <= max_skip)
    return first.where(F.col("rank") == F.col("skip")).groupBy("file_id").agg(F.min("line_no").alias("skip_through"))


def header_lines(zone: LandingZone, files: DataFrame, skip: int) -> DataFrame:
    """The first lines of ``files`` (distinct ``file_id``), enough to find each one's header in any charset after at most ``skip`` lines.

    They end with a line that is blank in no charset: beside byte-order marks it has a byte above 0x20.
    Files without such a line after the preamble have all their lines.
    """
    n = files.count()
    lines = zone.file_lines.select("file_id", "line_no", "raw").join(bounded_broadcast(files, n), "file_id")
    later = lines
    if skip > 0:
        through = _skip_thresholds(lines.select("file_id", "line_no"), files.withColumn("skip", F.lit(skip)), skip, n)
        later = lines.join(bounded_broadcast(through, n), "file_id").where("line_no > skip_through")
    # Two byte-order marks have at most four such bytes.
    text = F.decode("raw", "ISO-8859-1").rlike(r"([^\x00-\x20][\x00-\x20]*){5}")
    last = later.where(text).groupBy("file_id").agg(F.min("line_no").alias("last"))
    first = lines.join(bounded_broadcast(last, n), "file_id", "left")
    return first.where(F.coalesce(F.col("line_no") <= F.col("last"), F.lit(True))).drop("last")


def _text_and_kept(charsets: list[str]) -> tuple[Column, Column]:
    """Decoded line text (BOM and one trailing CR removed) and the preamble flag, as expressions."""
    cs = F.col("charset")
    lead2 = F.substring("lead", 1, 2)
    eff = (
        F.when((cs == "UTF-16") & (lead2 == F.lit(BOM16_LE)), F.lit("UTF-16LE"))
        .when(cs == "UTF-16", F.lit("UTF-16BE"))
        .when((cs == "UTF-32") & (F.col("lead") == F.lit(BOM32_LE)), F.lit("UTF-32LE"))
        .when(cs == "UTF-32", F.lit("UTF-32BE"))
        .otherwise(cs)
    )
    first = F.col("line_no") == F.col("first_line")
    raw = F.col("raw")
    head2 = F.substring(raw, 1, 2)
    head4 = F.substring(raw, 1, 4)
    body = (
        F.when((cs == "UTF-16") & first & ((head2 == F.lit(BOM16_LE)) | (head2 == F.lit(BOM16_BE))), F.substring(raw, 3, 1 << 30))
        .when((cs == "UTF-32") & first & ((head4 == F.lit(BOM32_LE)) | (head4 == F.lit(BOM32_BE))), F.substring(raw, 5, 1 << 30))
        .otherwise(raw)
    )
    text = drop_bom_and_cr(decode_text(body, eff, charsets))
    kept = F.when(F.col("skip") > 0, F.coalesce(F.col("line_no") > F.col("skip_through"), F.lit(False))).otherwise(
        F.lit(True)
    )
    return text, kept


def _head_facts(lines: DataFrame, charsets: list[str]) -> DataFrame:
    """``file_id, line_no, kept, blank, n_delims`` for the header pass.

    For UTF-8 and ISO-8859-1 files with an ASCII delimiter, a line is blank exactly
    when its bytes (after a UTF-8 byte-order mark) are all at most 0x20, and the
    delimiter occurs as often in the bytes as in the text; those lines are not
    decoded in this pass.  The decode sits only in the other branch, so it runs
    just for the remaining lines.
    """
    text, kept = _text_and_kept(charsets)
    fast = F.col("ascii_delim") & F.col("charset").isin("UTF-8", "ISO-8859-1")
    # The long decoding expression is a column of its own, so it occurs once in the generated code.
    lines = lines.select("file_id", "line_no", "raw", "delim", "charset", kept.alias("kept"), fast.alias("fast"), F.when(~fast, text).alias("text"))
    raw_text, delim = F.col("raw").cast("string"), F.col("delim")
    body = F.when(F.col("charset") == "UTF-8", F.regexp_replace(raw_text, "\\A\ufeff", "")).otherwise(raw_text)
    raw_count = (F.octet_length("raw") - F.octet_length(F.replace(raw_text, delim, F.lit("")))) / F.octet_length(delim)
    return lines.select(
        "file_id",
        "line_no",
        "kept",
        F.when(F.col("fast"), strip_low(body) == "").otherwise(is_blank(F.col("text"))).alias("blank"),
        F.when(F.col("fast"), raw_count.cast("int")).otherwise(delimiter_count(F.col("text"), delim)).alias("n_delims"),
    )


def _decode(lines: DataFrame, charsets: list[str]) -> DataFrame:
    """Add ``text``, ``kept``, ``blank`` and ``n_delims`` to joined line rows."""
    text, kept = _text_and_kept(charsets)
    others = [c for c in lines.columns if c != "raw"]
    out = lines.select(*others, text.alias("text"), kept.alias("kept"))
    return out.select(
        "*",
        is_blank(F.col("text")).alias("blank"),
        delimiter_count(F.col("text"), F.col("delim")).alias("n_delims"),
    )


__all__ = ["DelimitedScan", "NameCollisionError", "scan_delimited", "with_fields", "csv_options"]
