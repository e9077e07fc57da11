"""Database sources: a table, a query, or a query read in parallel key ranges.

An input text is a query when it begins with ``SELECT`` or ``WITH`` (see
:mod:`loadbay.functions.sqltext`); ``(...) alias`` is a table expression and
anything else a table name.  Two kinds of source database are supported:

* :class:`JdbcDatabase` reads through Spark's JDBC data source.  The URL is built
  from the definition's server, port and database with encryption on; user and
  password are passed at run time and never logged.  Range reads use Spark's
  ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` options;
  missing bounds come from a ``MIN``/``MAX`` query run at the source.
* :class:`CatalogDatabase` serves source tables that are already visible to
  Spark (for example extracts landed as Parquet) under their source names, so
  the same load definitions run without a database server.  Queries run as
  Spark SQL; filters reach the Parquet scan as pushed filters, and a range read
  is the union of the same key-range predicates a JDBC read would issue.
"""

from __future__ import annotations

import contextlib
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.sqltext import classify_input
from loadbay.spec import SqlServerSource


def sqlserver_url(src: SqlServerSource) -> str:
    """JDBC URL of a SQL Server source; certificate checks stay on."""
    return (
        f"jdbc:sqlserver://{src.server}:{src.port};databaseName={src.database};"
        "encrypt=true;trustServerCertificate=false"
    )


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """Predicates splitting ``[lower, upper]`` of an integer column into ranges.

    The first range is open below (and takes NULL keys), the last open above, so
    the union of the ranges is every row exactly once whatever the bounds.
    """
    partitions = max(1, min(partitions, upper - lower + 1 if upper >= lower else 1))
    if partitions == 1:
        return ["1 = 1"]
    step = (upper - lower + 1) / partitions
    cuts = [lower + int(round(step * i)) for i in range(1, partitions)]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    for a, b in zip(cuts, cuts[1:]):
        preds.append(f"{column} >= {a} AND {column} < {b}")
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


class SourceDatabase:
    """What a load needs from a source database."""

    def read(self, text: str, fetch_size: int | None = None) -> DataFrame:
        raise NotImplementedError

    def read_ranges(
        self, text: str, column: str, partitions: int, fetch_size: int | None = None,
        lower: int | None = None, upper: int | None = None,
    ) -> DataFrame:
        raise NotImplementedError


@dataclass
class JdbcDatabase(SourceDatabase):
    spark: SparkSession
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    extra: dict[str, str] = field(default_factory=dict)

    @classmethod
    def for_source(cls, spark: SparkSession, src: SqlServerSource, user: str | None = None,
                   password: str | None = None) -> "JdbcDatabase":
        return cls(spark, sqlserver_url(src), user, password)

    def _reader(self, fetch_size: int | None):
        r = self.spark.read.format("jdbc").option("url", self.url)
        if self.user is not None:
            r = r.option("user", self.user)
        if self.password is not None:
            r = r.option("password", self.password)
        if fetch_size:
            r = r.option("fetchsize", str(fetch_size))
        for k, v in self.extra.items():
            r = r.option(k, v)
        return r

    @staticmethod
    def _relation(text: str) -> str:
        kind = classify_input(text)
        if kind == "query":
            return f"({text}) loadbay_src"
        return text

    def read(self, text: str, fetch_size: int | None = None) -> DataFrame:
        r = self._reader(fetch_size)
        if classify_input(text) == "query":
            return r.option("query", text).load()
        return r.option("dbtable", text).load()

    def read_ranges(self, text, column, partitions, fetch_size=None, lower=None, upper=None) -> DataFrame:
        if lower is None or upper is None:
            b = self._reader(None).option(
                "query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {self._relation(text)}"
            ).load().first()
            lower = b.lo if lower is None else lower
            upper = b.hi if upper is None else upper
        if lower is None:
            return self.read(text, fetch_size)
        return (
            self._reader(fetch_size)
            .option("dbtable", self._relation(text))
            .option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
            .load()
        )


@contextlib.contextmanager
def _lenient_sql(spark: SparkSession):
    """Resolve source queries leniently (``bit_column = 1`` compares as in the source)."""
    key = "spark.sql.ansi.enabled"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


@dataclass
class CatalogDatabase(SourceDatabase):
    """Source tables served from Spark under their source names.

    ``tables`` maps a qualified source name such as ``dbo.registrations`` to a
    path of Parquet data.  Each is registered as an external catalog table under
    that name and as a temporary view under its bare name, so texts naming the
    table with or without its schema prefix resolve alike.
    """

    spark: SparkSession
    tables: dict[str, str]

    def __post_init__(self):
        for qualified, path in self.tables.items():
            schema, _, name = qualified.rpartition(".")
            if schema:
                from loadbay.operators.tables import quote_ident, same_dir, table_location

                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(schema)}")
                current = table_location(self.spark, qualified)
                if current is not None and not same_dir(current, path):
                    # External table: dropping the entry leaves the source files alone.
                    self.spark.sql(f"DROP TABLE {quote_ident(schema)}.{quote_ident(name)}")
                    current = None
                if current is None:
                    self.spark.catalog.createTable(qualified, path=path, source="parquet")
            self.spark.read.parquet(path).createOrReplaceTempView(name)

    def _without_database(self, text: str) -> str:
        """``text`` with known tables named ``database.schema.table`` cut to ``schema.table``, outside quoted strings."""
        names = "|".join(re.escape(t) for t in self.tables if "." in t)
        if not names:
            return text
        found = re.compile(rf"('(?:[^']|'')*')|(?<![\w.])[\w\[\]`\"]+\.({names})(?![\w.])", re.IGNORECASE)
        return found.sub(lambda m: m[1] or m[2], text)

    def read(self, text: str, fetch_size: int | None = None) -> DataFrame:
        kind = classify_input(text)
        with _lenient_sql(self.spark):
            if kind == "query":
                return self.spark.sql(self._without_database(text))
            if kind == "table_expression":
                return self.spark.sql(f"SELECT * FROM {self._without_database(text)}")
            # Source names may start with the database, which the catalog does not know.
            return self.spark.table(".".join(text.strip().split(".")[-2:]))

    def read_ranges(self, text, column, partitions, fetch_size=None, lower=None, upper=None) -> DataFrame:
        base = self.read(text, fetch_size)
        if column.lower() not in map(str.lower, base.columns):
            return base
        if lower is None or upper is None:
            b = base.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
            lower = b.lo if lower is None else lower
            upper = b.hi if upper is None else upper
        if lower is None:
            return base
        parts = [base.where(p) for p in range_predicates(column, int(lower), int(upper), partitions)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionAll(p)
        return out


def read_source(db: SourceDatabase, src: SqlServerSource, text: str | None = None,
                partition_column: str | None = None) -> DataFrame:
    """Read a database definition's input (``text``, else its ``tableOrQuery``)."""
    text = text if text is not None else src.table_or_query
    if partition_column and src.num_partitions > 1:
        return db.read_ranges(text, partition_column, src.num_partitions, src.fetch_size)
    return db.read(text, src.fetch_size)
