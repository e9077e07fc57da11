"""Column-name normalisation: lower case, underscores and a few symbol words.

Rules, applied in order:

1. strip characters up to U+0020 at both ends and lower-case;
2. every ASCII white-space character and each of ``\\ / "`` becomes ``_``;
3. ``#`` becomes ``_num`` and ``%`` becomes ``pct``;
4. each of ``& * ' , ; . ( ) { } -`` becomes ``_``;
5. every run of ``_`` becomes one;
6. leading and trailing ``_`` go;
7. an empty result becomes ``c<position>``.

Everything else (``$ : ? [ ] = +``, digits, non-ASCII letters) survives.  The rules
exist twice: :func:`normalize_name` for renaming DataFrame columns on the Spark driver and
:func:`normalize_name_col` for tables of names, where the names are data.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
_TO_UNDERSCORE_1 = r'[ \t\n\x0B\f\r\\/"]'
_TO_UNDERSCORE_2 = r"[&*',;.(){}\-]"
_RUNS = r"_+"
_EDGE_UNDERSCORE = r"\A_+|_+\z"

_py = {
    "edge": re.compile(_EDGE.replace(r"\z", r"\Z")),
    "u1": re.compile(_TO_UNDERSCORE_1),
    "u2": re.compile(_TO_UNDERSCORE_2),
    "runs": re.compile(_RUNS),
    "edge_u": re.compile(_EDGE_UNDERSCORE.replace(r"\z", r"\Z")),
}


class NoColumnsError(ValueError):
    """No input has a record that could name a column."""


class NameCollisionError(ValueError):
    """Two source columns normalise to the same name."""


def normalize_name(raw: str, position: int) -> str:
    s = _py["edge"].sub("", raw).lower()
    s = _py["u1"].sub("_", s)
    s = s.replace("#", "_num").replace("%", "pct")
    s = _py["u2"].sub("_", s)
    s = _py["runs"].sub("_", s)
    s = _py["edge_u"].sub("", s)
    return s if s else f"c{position}"


def normalize_name_col(raw: Column, position: Column) -> Column:
    s = F.lower(F.regexp_replace(raw, _EDGE, ""))
    s = F.regexp_replace(s, _TO_UNDERSCORE_1, "_")
    s = F.replace(F.replace(s, F.lit("#"), F.lit("_num")), F.lit("%"), F.lit("pct"))
    s = F.regexp_replace(s, _TO_UNDERSCORE_2, "_")
    s = F.regexp_replace(s, _RUNS, "_")
    s = F.regexp_replace(s, _EDGE_UNDERSCORE, "")
    return F.when(s == "", F.concat(F.lit("c"), position.cast("string"))).otherwise(s)


def normalized_names(raw_names: list[str]) -> list[str]:
    """Normalise a whole header, raising :class:`NameCollisionError` on a collision."""
    out = [normalize_name(n, i) for i, n in enumerate(raw_names)]
    seen: dict[str, int] = {}
    for i, n in enumerate(out):
        if n in seen:
            a, b = raw_names[seen[n]], raw_names[i]
            raise NameCollisionError(f"columns {a!r} and {b!r} both normalise to {n!r}")
        seen[n] = i
    return out


def normalize_columns(df):
    """Rename every column of ``df`` to its normalised name, in one projection."""
    return df.toDF(*normalized_names(df.columns))
