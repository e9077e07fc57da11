"""Turning raw line bytes into text, and small text predicates.

Delivered files are stored one row per physical line (``raw`` bytes, without the
line feed).  Decoding happens inside the JVM with Spark's own functions:

* UTF-8 lines are repaired with ``make_valid_utf8`` so bad bytes become U+FFFD;
* ISO-8859-1 maps every byte to the code point of equal value;
* the UTF-16 and UTF-32 forms and US-ASCII use ``decode`` with replacement of
  malformed input (the replacement mode is fixed when the expression is built).

After decoding, a leading byte-order mark (U+FEFF) and one trailing carriage
return are removed from each line.
"""

from __future__ import annotations

import contextlib
import threading

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# All characters up to and including U+0020: what Java's String.trim() strips.
LOW_CHARS = "".join(chr(i) for i in range(0x21))
BLANK_RE = r"\A[\x00-\x20]*\z"
MARKER_CHARSETS_WIDE = ("UTF-16", "UTF-32")


# Plans being built with the replacing decoder, and the setting from before the first of them.
_building = threading.Lock()
_builders: dict[SparkSession, tuple[int, str | None]] = {}


@contextlib.contextmanager
def replacing_decoder(spark: SparkSession):
    """Build ``decode`` expressions that replace malformed input with U+FFFD.

    Spark fixes the error behaviour of ``decode`` when the expression is
    analysed, so the setting only needs to hold while the plan is built.  Threads that
    build plans at the same time share it until the last one is done.
    """
    key = "spark.sql.legacy.codingErrorAction"
    with _building:
        count, old = _builders.get(spark) or (0, spark.conf.get(key, None))
        _builders[spark] = count + 1, old
        spark.conf.set(key, "true")
    try:
        yield
    finally:
        with _building:
            count, old = _builders.pop(spark)
            if count > 1:
                _builders[spark] = count - 1, old
            elif old is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old)


def strip_low(c: Column) -> Column:
    """Strip every character up to U+0020 from both ends."""
    return F.btrim(c, F.lit(LOW_CHARS))


def is_blank(c: Column) -> Column:
    """True when the text is empty after stripping characters up to U+0020."""
    return c.rlike(BLANK_RE)


def drop_bom_and_cr(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, "\\A\ufeff", ""), "\r\\z", "")


def drop_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r\\z", "")


def utf8_text(raw: Column) -> Column:
    """UTF-8 bytes to text, bad bytes becoming U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def decode_text(raw: Column, charset: Column, charsets: list[str]) -> Column:
    """Decode ``raw`` with the per-row ``charset``.

    ``charsets`` lists the effective charsets that can occur (upper case, with
    UTF-16/UTF-32 already resolved to an explicit byte order), so each branch
    uses a literal charset name.  Must be called under :func:`replacing_decoder`.
    """
    expr = None
    for cs in charsets:
        if cs == "UTF-8":
            val = utf8_text(raw)
        else:
            val = F.decode(raw, cs)
        expr = F.when(charset == cs, val) if expr is None else expr.when(charset == cs, val)
    return expr if expr is not None else F.lit(None).cast("string")
