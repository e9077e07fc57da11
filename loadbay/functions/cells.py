"""Workbook cell helpers: A1 addresses, date serials and cell display text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

A1 = re.compile(r"^\$?([A-Za-z]{1,3})\$?([0-9]+)$")
DATE_PATTERN = "MM-dd-yyyy HH:mm:ss"
# Day serials count from 1899-12-30 (the 1900 date system as spreadsheets store it).
SERIAL_EPOCH = "1899-12-30 00:00:00"
# The last day of the year 9999.
LAST_SERIAL = 2_958_465.99999
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,9})?", re.ASCII)
FORMAT = re.compile(r"(?P<commas>#,##)?0(?P<decimals>\.0+)?(?P<end>%|E\+00)?")
GENERAL_CHARACTERS = 11
# Stored numbers are doubles.
LARGEST_EXPONENT = 400


def column_index(letters: str) -> int:
    """``A`` -> 1, ``Z`` -> 26, ``AA`` -> 27."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def column_letters(index: int) -> str:
    out = ""
    while index > 0:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def parse_a1(address: str) -> tuple[int, int]:
    """``'B3'`` -> ``(3, 2)`` as (row, column)."""
    m = A1.match(address.strip())
    if not m:
        raise ValueError(f"not a cell address: {address!r}")
    return int(m.group(2)), column_index(m.group(1))


def is_a1(address: str) -> bool:
    return bool(A1.match(address.strip()))


def parse_range(ref: str) -> tuple[tuple[int, int], tuple[int, int]]:
    """``'B2:H47'`` -> ``((2, 2), (47, 8))``."""
    first, _, last = ref.partition(":")
    return parse_a1(first), parse_a1(last or first)


def row_col(cell: Column) -> tuple[Column, Column]:
    """Row number and column index of an A1 address column."""
    letters = F.upper(F.regexp_extract(cell, r"^\$?([A-Za-z]+)", 1))
    row = F.regexp_extract(cell, r"([0-9]+)$", 1).cast("int")
    col = F.aggregate(
        F.split(letters, ""),
        F.lit(0),
        lambda acc, ch: acc * 26 + F.ascii(ch) - 64,
    )
    return row, col


def letters_col(index: Column) -> Column:
    """Column letters of a 1-based column index (up to three letters)."""
    n1 = index - 1
    c1 = F.char(n1 % 26 + 65)
    q1 = F.floor(n1 / 26)
    c2 = F.char((q1 - 1) % 26 + 65)
    q2 = F.floor((q1 - 1) / 26)
    c3 = F.char((q2 - 1) % 26 + 65)
    return F.when(q1 == 0, c1).when(q2 == 0, F.concat(c2, c1)).otherwise(F.concat(c3, c2, c1))


def is_date_format(fmt: Column) -> Column:
    """True when a number format shows a date or time: d, m, y or h outside quotes and brackets."""
    bare = F.regexp_replace(F.regexp_replace(fmt, r'"[^"]*"', ""), r"\[[^\]]*\]", "")
    return F.coalesce(bare.rlike("(?i)[dmyh]"), F.lit(False))


def serial_text(serial: Column) -> Column:
    """A day serial shown as ``MM-dd-yyyy HH:mm:ss``, rounded to the nearest second; null beyond the year 9999."""
    seconds = F.round(F.when(serial.between(-LAST_SERIAL, LAST_SERIAL), serial) * F.lit(86400.0)).cast("long")
    ts = F.timestamp_add("SECOND", seconds, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))
    return F.date_format(ts, DATE_PATTERN)


def _rounded(number: Decimal, decimals: int) -> Decimal:
    with localcontext(prec=1000):
        out = number.quantize(Decimal(1).scaleb(-decimals), ROUND_HALF_UP)
    return out if out else abs(out)


def _scientific(number: Decimal, decimals: int, exact: bool = False) -> str:
    """One digit before the point; without trailing zeros unless ``exact``."""
    if not number:
        return f"{_rounded(abs(number), decimals):f}E+00"
    power = number.adjusted()
    digits = _rounded(number.scaleb(-power), decimals)
    if abs(digits) >= 10:
        digits, power = _rounded(digits / 10, decimals), power + 1
    shown = f"{digits:f}"
    if not exact and "." in shown:
        shown = shown.rstrip("0").rstrip(".")
    return f"{shown}E{power:+03d}"


def _general(number: Decimal) -> str:
    """Plain digits within 11 characters, or up to six significant digits and an exponent."""
    size = max(number.adjusted(), 0) + 1
    shown = _rounded(number, max(0, GENERAL_CHARACTERS - 1 - size))
    if shown.adjusted() >= GENERAL_CHARACTERS or (abs(number) < Decimal("0.0001") and shown != number):
        return _scientific(number, 5)
    text = f"{shown:f}"
    return text.rstrip("0").rstrip(".") if "." in text else text


def shown_number(value: str | None, number_format: str | None) -> str | None:
    """A stored number as its format shows it; null if it is none.

    ``0.00``, ``#,##0.00``, ``0%`` and ``0.00E+00`` apply with any number of decimals;
    other formats show the number as ``General`` does.  Halves round away from zero.
    """
    if value is None or not NUMBER.fullmatch(value):
        return None
    with localcontext(prec=1000):
        number = Decimal(value)
        if abs(number.adjusted()) > LARGEST_EXPONENT and number:
            return None
        found = FORMAT.fullmatch(number_format or "")
        if not found:
            return _general(number)
        commas, decimals = found["commas"], len(found["decimals"] or ".") - 1
        if found["end"] == "E+00":
            return _scientific(number, decimals, exact=True)
        if found["end"] == "%":
            return f"{_rounded(number * 100, decimals):f}%"
        return f"{_rounded(number, decimals):{',' if commas else ''}f}"


@F.arrow_udf(StringType())
def number_text(value: pa.Array, number_format: pa.Array) -> pa.Array:
    """:func:`shown_number` of columns: exact decimals of any size are beyond Spark's decimal type."""
    return pa.array([shown_number(v.as_py(), f.as_py()) for v, f in zip(value, number_format)], pa.string())


def cell_text(kind: Column, value: Column, number_format: Column) -> Column:
    """Text a load shows for a stored cell.

    Strings as stored; blank and error cells ``''``; booleans ``TRUE``/``FALSE``;
    formulas their cached value; date-formatted numbers as ``MM-dd-yyyy HH:mm:ss``;
    other numbers as their format shows them, and text that is no number as stored.
    """
    return (
        F.when(kind == "string", value)
        .when(kind.isin("blank", "error"), F.lit(""))
        .when(kind == "boolean", F.when(value.isin("1", "TRUE", "true"), F.lit("TRUE")).otherwise(F.lit("FALSE")))
        .when(kind == "formula", F.coalesce(value, F.lit("")))
        .when((kind == "number") & is_date_format(number_format), F.coalesce(serial_text(value.try_cast("double")), F.lit("")))
        .when(kind == "number", F.coalesce(number_text(value, number_format), value, F.lit("")))
        .otherwise(F.coalesce(value, F.lit("")))
    )
