"""Session settings the loader relies on, applied only where the caller left them unset."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and shuffles from measured sizes: a per-file
# table becomes a broadcast when small, skewed partitions of a hot file are split.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Plans with wide parse expressions are kept short in the session's history.
    "spark.sql.maxPlanStringLength": "20000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED` settings that the session does not set yet."""
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


# Loads planned at a time; Spark shares its slots among their jobs.
LOADS_AT_ONCE = 8


def at_once(spark: SparkSession, function: Callable, values: Iterable) -> list:
    """The results of ``function`` for each of ``values``, some at a time, so that planning one does not leave the cluster idle."""
    with ThreadPoolExecutor(LOADS_AT_ONCE) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(function), v) for v in values]]


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory); raises when neither is set, as a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def shared_table(df):
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back."""
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows that :func:`spread` gives a task at most, but for chance.
ROWS_A_TASK = 250_000


def spread(df, files, *keys: str):
    """The rows of ``files`` (one row a ``file_id``) in ``df``, in enough tasks.

    Inputs that arrive in many splits are left as they are, with all their rows.  One of few row groups, however large,
    would be decoded and parsed by few tasks, so its rows are dealt out by ``keys``.  The number of tasks follows the
    rows, so that one task's share does not grow with the input; the keys keep a hot file spread out.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.join(files, "file_id", "left_semi").repartition(max(slots, df.count() // ROWS_A_TASK), *keys)


# Per-file and per-definition tables at or below this many rows are broadcast.
BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df, rows: int, limit: int = BROADCAST_ROWS):
    """Broadcast ``df`` when its counted ``rows`` are within ``limit``.

    Above the limit the join stays a shuffle join, which adaptive execution
    splits when one key is hot.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if rows <= limit else df


# Tables that the load now running has cached; none outside a load.
_of_this_load: ContextVar[list | None] = ContextVar("tables cached by a load", default=None)
# Those cached for reports, outside loads.
_of_reports: list = []


def keep(df):
    """Cache a small derived table until the load that uses it ends.

    Outside a load the table stays cached for the report returned to the caller,
    until a landing zone is opened for the next one.
    """
    df = df.cache()
    own = _of_this_load.get()
    (_of_reports if own is None else own).append(df)
    return df


def release_reports(spark: SparkSession) -> None:
    """Release what earlier reports of this session have cached; one that is still read computes it again."""
    while _of_reports:
        df = _of_reports.pop()
        if df.sparkSession is spark:
            df.unpersist()


@contextmanager
def one_load():
    """Release whatever :func:`keep` caches inside the block when the block ends."""
    own: list = []
    outer = _of_this_load.set(own)
    try:
        yield
    finally:
        _of_this_load.reset(outer)
        for df in own:
            df.unpersist()
