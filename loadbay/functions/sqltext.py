"""Telling a query from a table name in an input text.

A database input is a *query* when, after leading white space and SQL comments
(``-- ...`` to the end of the line and ``/* ... */``), it begins with the whole word
``SELECT`` or ``WITH`` in any case; a *table expression* when it begins with ``(``;
otherwise a *table* name.  The same rule is offered as a Python function (used
when planning a read) and as a Spark column expression (used over tables of
inputs), and both use the same regular expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading white space and comments, as one regular expression (Java and Python agree on it).
LEADING_NOISE = r"(?s)\A(?:[ \t\n\r\f\x0B]+|--[^\n]*(?:\n|\z)|/\*.*?\*/)*"
QUERY_START = r"(?i)\A(?:select|with)\b"

_NOISE_PY = re.compile(LEADING_NOISE.replace(r"\z", r"\Z"))
_QUERY_PY = re.compile(QUERY_START)


def strip_leading_noise(text: str) -> str:
    return _NOISE_PY.sub("", text, count=1)


def classify_input(text: str) -> str:
    """Return ``'query'``, ``'table_expression'`` or ``'table'``."""
    rest = strip_leading_noise(text)
    if _QUERY_PY.match(rest):
        return "query"
    if rest.startswith("("):
        return "table_expression"
    return "table"


def classify_input_col(text: Column) -> Column:
    """Column version of :func:`classify_input`."""
    rest = F.regexp_replace(text, LEADING_NOISE, "")
    return (
        F.when(rest.rlike(QUERY_START), F.lit("query"))
        .when(rest.startswith("("), F.lit("table_expression"))
        .otherwise(F.lit("table"))
    )
