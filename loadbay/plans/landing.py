"""Reports over the delivery log: duplicates, resends, lateness, volume and backlog.

The log may hold a row twice; every report works on distinct deliveries
(``file_id``).  All are single aggregations or joins over narrow projections, so
Parquet scans read only the columns used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.session import bounded_broadcast, keep
from loadbay.sources.landing import LandingZone
from loadbay.spec import SqlServerSource

LATE_AFTER_SECONDS = 7 * 86400


def landing_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivery; rows the log wrote twice appear once."""
    return LandingZone(spark, root).landed_files.distinct()


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Content (checksum) delivered under two or more deliveries."""
    d = LandingZone(spark, root).deliveries()
    grouped = d.groupBy("checksum").agg(
        F.countDistinct("file_id").alias("deliveries"),
        F.min(F.struct("landed_at", "file_id")).getField("file_id").alias("first_file_id"),
        F.array_sort(F.collect_set("path")).alias("paths"),
    )
    return grouped.where(F.col("deliveries") >= 2)


def latest_delivery_per_path(spark: SparkSession, root: str) -> DataFrame:
    """For each path, the delivery a path input resolves to and how many landed there."""
    d = LandingZone(spark, root).deliveries()
    g = d.groupBy("path").agg(
        F.max(F.struct("landed_at", "file_id")).alias("latest"), F.countDistinct("file_id").alias("deliveries")
    )
    return g.select("path", F.col("latest.file_id").alias("file_id"), F.col("latest.landed_at").alias("landed_at"), "deliveries")


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries landing more than seven days after the sender's file time."""
    d = LandingZone(spark, root).deliveries()
    lag = F.timestamp_diff("MICROSECOND", F.col("modified_at"), F.col("landed_at"))
    return d.where(lag > F.lit(LATE_AFTER_SECONDS * 1_000_000)).select(
        "file_id",
        "def_id",
        "path",
        "modified_at",
        "landed_at",
        F.floor(lag / F.lit(86400 * 1_000_000)).cast("int").alias("lag_days"),
    )


def daily_landing_volume(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, reported bytes and physical lines per definition and landing day."""
    zone = LandingZone(spark, root)
    d = zone.deliveries().select("file_id", "def_id", "size_bytes", F.to_date("landed_at").alias("landing_date"))
    # Lines per file are counted before the join, so the join sees one row per file.
    lines = zone.file_lines.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    j = d.join(lines, "file_id", "left")
    return j.groupBy("def_id", "landing_date").agg(
        F.countDistinct("file_id").alias("files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("long").alias("lines"),
    )


def line_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th-percentile line length (bytes) per definition.

    ``percentile_approx`` keeps a bounded sketch per group (relative error about
    1/accuracy), merged across tasks, so no definition's lines are gathered.
    """
    zone = LandingZone(spark, root)
    files = zone.landed_files.where(F.col("def_id").isNotNull()).select("file_id", "def_id").distinct()
    files = keep(files)
    lines = zone.file_lines.select("file_id", F.octet_length("raw").alias("len")).join(
        bounded_broadcast(files, files.count()), "file_id"
    )
    return lines.groupBy("def_id").agg(
        F.count("*").alias("lines"),
        F.max("len").cast("long").alias("max_len"),
        F.percentile_approx("len", [0.5, 0.99], 10000).alias("q"),
    ).select("def_id", "lines", "max_len", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p99"))


def _requests(zone: LandingZone) -> DataFrame:
    return zone.load_runs.select("run_id", "def_id", "inputs", "requested_at", "attempt")


def _database_def_ids(zone: LandingZone) -> list[int]:
    return [k for k, v in zone.validations.items() if v.source_kind == SqlServerSource.kind]


def missing_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Request inputs naming a path where nothing ever landed (file sources only)."""
    zone = LandingZone(spark, root)
    req = _requests(zone).where(~F.col("def_id").isin(_database_def_ids(zone)))
    inputs = req.select("run_id", F.explode("inputs").alias("input")).distinct()
    paths = zone.landed_files.select(F.col("path").alias("input")).distinct()
    return inputs.join(paths, "input", "left_anti").select("run_id", "input")


def unrequested_files(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries no request of their definition has named yet."""
    zone = LandingZone(spark, root)
    d = zone.deliveries().where(F.col("def_id").isNotNull())
    named = _requests(zone).select("def_id", F.explode("inputs").alias("path")).distinct()
    return d.join(named, ["def_id", "path"], "left_anti").select("file_id", "def_id", "path", "landed_at")


def unloadable_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries without a definition or with one that fails validation."""
    zone = LandingZone(spark, root)
    invalid = [k for k, v in zone.validations.items() if not v.valid]
    d = zone.deliveries()
    reason = F.when(F.col("def_id").isNull(), F.lit("no_definition")).when(
        F.col("def_id").isin(invalid), F.lit("invalid_definition")
    )
    return d.select("file_id", "def_id", "path", reason.alias("reason")).where(F.col("reason").isNotNull())


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the reports above return; the test suite compares the Spark jobs with them.
LANDING_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM landed_files"

REDELIVERED_FILES_SQL = """
WITH d AS (SELECT DISTINCT * FROM landed_files)
SELECT checksum,
       count(DISTINCT file_id) AS deliveries,
       (array_agg(file_id ORDER BY landed_at, file_id))[1] AS first_file_id,
       list_sort(list_distinct(array_agg(path))) AS paths
FROM d GROUP BY checksum HAVING count(DISTINCT file_id) >= 2
"""

LATEST_DELIVERY_PER_PATH_SQL = """
WITH d AS (SELECT DISTINCT * FROM landed_files)
SELECT path,
       (array_agg(file_id ORDER BY landed_at DESC, file_id DESC))[1] AS file_id,
       max(landed_at) AS landed_at,
       count(DISTINCT file_id) AS deliveries
FROM d GROUP BY path
"""

LATE_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM landed_files)
SELECT file_id, def_id, path, modified_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(modified_at)) / 86400000000.0) AS INTEGER) AS lag_days
FROM d WHERE epoch_us(landed_at) - epoch_us(modified_at) > CAST(604800000000 AS BIGINT)
"""

DAILY_LANDING_VOLUME_SQL = """
WITH d AS (SELECT DISTINCT file_id, def_id, size_bytes, CAST(landed_at AS DATE) AS landing_date FROM landed_files),
     l AS (SELECT file_id, count(*) AS n FROM file_lines GROUP BY file_id)
SELECT def_id, landing_date, count(DISTINCT d.file_id) AS files,
       CAST(sum(size_bytes) AS BIGINT) AS bytes, CAST(coalesce(sum(n), 0) AS BIGINT) AS lines
FROM d LEFT JOIN l USING (file_id) GROUP BY def_id, landing_date
"""

MISSING_INPUTS_SQL = """
WITH db AS (
  SELECT def_id FROM load_definitions
  WHERE json_valid(definition) AND json_extract_string(definition, '$.source.jsonClass') = 'SqlServerSource'
), i AS (
  SELECT DISTINCT run_id, unnest(inputs) AS input FROM load_runs WHERE def_id NOT IN (SELECT def_id FROM db)
)
SELECT run_id, input FROM i WHERE input NOT IN (SELECT path FROM landed_files)
"""

UNREQUESTED_FILES_SQL = """
WITH d AS (SELECT DISTINCT file_id, def_id, path, landed_at FROM landed_files WHERE def_id IS NOT NULL),
     n AS (SELECT DISTINCT def_id, unnest(inputs) AS path FROM load_runs)
SELECT d.* FROM d WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.def_id = d.def_id AND n.path = d.path)
"""
