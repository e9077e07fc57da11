"""Publishing loaded rows as catalog tables without ever losing the old table.

A load writes Parquet exactly once, into a directory that did not exist before
(``<hiveDir>/<database>/<table>/load-<stamp>``), and only after that write has
committed does it point the catalog table at the new directory:

* a table with the same schema is switched with ``ALTER TABLE .. SET LOCATION``;
* a table whose schema changes has the columns of both while it moves;
* a new table is registered as an external Parquet table.

A failed write therefore leaves the previous table readable and unchanged.  The
previous directory is removed afterwards only when this process created it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from loadbay.functions.sqltext import classify_input
from loadbay.spec import HiveTarget

_CREATED_DIRS: set[str] = set()


@dataclass(frozen=True)
class Published:
    table: str
    location: str
    rows: int
    schema: StructType = field(default_factory=StructType, repr=False, compare=False)

    def with_columns(self, names: list[str]) -> Published:
        """The same rows, of which the table shows the columns ``names``."""
        return replace(self, schema=StructType([self.schema[n] for n in names]))


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def resolve_dir(hive_dir: str, lake_root: str | None) -> str:
    """The directory a target's ``hiveDir`` names, optionally re-rooted under ``lake_root``.

    Windows-style separators are treated as path separators.
    """
    d = hive_dir.replace("\\", "/")
    if lake_root is None:
        return d.rstrip("/")
    return lake_root.rstrip("/") + "/" + d.lstrip("/").rstrip("/")


def default_lake_root(spark: SparkSession) -> str:
    """Where loads land when the caller gives no root: under the session warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/lake"


def new_load_dir(base: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base}/load-{stamp}-{uuid.uuid4().hex[:8]}"


def table_location(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    db, name = table.split(".", 1)
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(db)}.{quote_ident(name)}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    return None


def _file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system of ``path`` (any scheme), and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _remove_dir(spark: SparkSession, path: str) -> None:
    fs, p = _file_system(spark, path)
    fs.delete(p, True)


@contextmanager
def working_dir(spark: SparkSession, lake_root: str) -> Iterator[str]:
    """A new directory name under ``lake_root``; what the block writes there is removed when it ends."""
    path = new_load_dir(f"{lake_root.rstrip('/')}/working")
    try:
        yield path
    finally:
        _remove_dir(spark, path)


def plain_dir(path: str) -> str:
    return path.replace("file://", "").replace("file:", "").rstrip("/")


def same_dir(a: str, b: str) -> bool:
    return plain_dir(a) == plain_dir(b)


def switch_steps(spark: SparkSession, table: str, location: str, written: StructType) -> Iterator[str]:
    """Give an existing table a new schema and location, one catalog change at a time.

    The catalog can't change both at once, so the table first gets the columns of both schemas.  Whoever
    reads between two changes sees all old rows or all new rows, with nulls in the other schema's
    columns.  If a column keeps its name but changes its type, a read just after the move may fail, but never
    gives wrong values.  An error on the way restores the old schema.
    """
    db, name = table.split(".", 1)
    ident = f"{quote_ident(db)}.{quote_ident(name)}"
    catalog = spark._jsparkSession.sharedState().externalCatalog()

    def set_schema(schema: StructType) -> None:
        catalog.alterTableDataSchema(db, name, spark._jsparkSession.parseDataType(schema.json()))
        spark.sql(f"REFRESH TABLE {ident}")

    old = spark.table(table).schema
    known = {f.name.lower() for f in old}
    try:
        set_schema(StructType([*old, *(f for f in written if f.name.lower() not in known)]))
        yield "columns of both"
        spark.sql(f"ALTER TABLE {ident} SET LOCATION {sql_string(location)}")
        spark.sql(f"REFRESH TABLE {ident}")
    except Exception:
        set_schema(old)
        raise
    yield "new rows"
    set_schema(written)


def target_dir(target: HiveTarget, lake_root: str | None) -> str:
    return "/".join([resolve_dir(target.hive_dir, lake_root), *target.table_name.split(".", 1)])


def store(df: DataFrame, target: HiveTarget, lake_root: str | None = None) -> Published:
    """Write ``df`` once to a new directory; the catalog does not change yet."""
    location = new_load_dir(target_dir(target, lake_root))
    df.write.mode("errorifexists").parquet(location)
    _CREATED_DIRS.add(location)
    written = df.sparkSession.read.parquet(location)
    return Published(target.table_name, location, written.count(), written.schema)


def store_each(df: DataFrame, key: str, keys: Iterable[int], target: HiveTarget, lake_root: str | None = None) -> dict[int, Published]:
    """Write the rows of many loads in one job, each load to a new directory of its own.

    Column ``key`` tells the loads apart and is not stored; a load of ``keys`` without rows gets an empty directory.
    """
    spark = df.sparkSession
    base = new_load_dir(target_dir(target, lake_root))
    # Few files a load, and several tasks for a large one.
    df.hint("rebalance", key).write.mode("errorifexists").partitionBy(key).parquet(base)
    schema = StructType([StructField(f.name, f.dataType) for f in df.schema if f.name != key])
    written = spark.read.schema(StructType([*schema, StructField(key, LongType())])).parquet(base)
    rows = dict(written.groupBy(key).count().collect())
    out = {}
    for k in keys:
        out[k] = Published(target.table_name, f"{base}/{key}={k}", rows.get(k, 0), schema)
        _CREATED_DIRS.add(out[k].location)
        if k not in rows:
            fs, path = _file_system(spark, out[k].location)
            fs.mkdirs(path)
    return out


def switch(spark: SparkSession, stored: Published, held: Published | None = None) -> str | None:
    """Point the catalog table at ``stored`` and return the directory it had before.

    ``held`` is what the table holds now, if the caller knows; otherwise the catalog is asked.
    """
    table, location = stored.table, stored.location
    db, name = table.split(".", 1)
    ident = f"{quote_ident(db)}.{quote_ident(name)}"
    if held is None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(db)}")
    previous = held.location if held else table_location(spark, table)
    if previous is None:
        spark.catalog.createTable(table, path=location, source="parquet", schema=stored.schema)
    elif (held.schema if held else spark.table(table).schema) == stored.schema:
        spark.sql(f"ALTER TABLE {ident} SET LOCATION {sql_string(location)}")
        spark.sql(f"REFRESH TABLE {ident}")
    else:
        for _ in switch_steps(spark, table, location, stored.schema):
            pass
    return previous


def remove_replaced(spark: SparkSession, replaced: Iterable[str], held: Iterable[str]) -> None:
    """Delete the directories ``replaced`` that this process created, except those that tables still hold."""
    old = {plain_dir(d) for d in replaced} - {plain_dir(d) for d in held}
    for made in [d for d in _CREATED_DIRS if plain_dir(d) in old]:
        _remove_dir(spark, made)
        _CREATED_DIRS.discard(made)


def publish(
    spark: SparkSession,
    df: DataFrame,
    target: HiveTarget,
    lake_root: str | None = None,
) -> Published:
    """Write ``df`` once to a new directory and switch ``target`` to it."""
    stored = store(df, target, lake_root)
    previous = switch(spark, stored)
    if previous is not None:
        remove_replaced(spark, [previous], [stored.location])
    return stored


def with_user_sql(spark: SparkSession, df: DataFrame, table_short_name: str, sql: str) -> DataFrame:
    """Run a definition's SQL with the loaded rows visible under the bare table name.

    Only queries are accepted (text beginning with SELECT or WITH); the rows are
    exposed through a uniquely named view so concurrent loads cannot clash.
    """
    if classify_input(sql) != "query":
        raise ValueError("the definition's sql must be a query, not DDL or a table name")
    view = f"loadbay_rows_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    body = sql.strip().rstrip(";").strip()
    return spark.sql(
        f"WITH {quote_ident(table_short_name.lower())} AS (SELECT * FROM {quote_ident(view)}) SELECT * FROM ({body})"
    )


def with_user_sql_each(spark: SparkSession, df: DataFrame, key: str, keys: Iterable[int], table_short_name: str, sql: str) -> DataFrame:
    """Run a definition's SQL over the rows of each of many loads, told apart by ``key``, in one query."""
    rows, loads = (f"loadbay_{kind}_{uuid.uuid4().hex[:12]}" for kind in ("rows", "loads"))
    df.createOrReplaceTempView(rows)
    spark.createDataFrame([(k,) for k in keys], f"{key} long").createOrReplaceTempView(loads)
    columns = ", ".join(quote_ident(c) for c in df.columns if c != key)
    own = f"SELECT {columns} FROM {rows} WHERE {rows}.{key} = {loads}.{key}"
    body = sql.strip().rstrip(";").strip()
    return spark.sql(
        f"SELECT {loads}.{key}, result.* FROM {loads}, LATERAL "
        f"(WITH {quote_ident(table_short_name.lower())} AS ({own}) SELECT * FROM ({body})) AS result"
    )


def read_parquet_table(spark: SparkSession, path_or_table: str) -> DataFrame:
    """Read landed Parquet back, by directory path or by catalog table name."""
    if "/" in path_or_table or ":" in path_or_table:
        return spark.read.parquet(path_or_table)
    return spark.table(path_or_table)
