"""Whitening of embeddings: projection on the main components, each scaled to variance one.

The components come from spectral divide and conquer.  For a shift inside the spectrum of the
covariance, the polar factor of the shifted matrix has the eigenvalues 1 and -1, which gives the
projector on the directions of more variance than the shift.  The covariance is restricted to either
side and split again, until single directions are left.  Polar factors come from the dynamically
weighted Halley iteration in its QR form, which converges in about six steps and needs no inverse.

Spark sums the moments over all vectors.  Only matrices of one row and column per dimension reach
the driver and go back to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.session import shared_table


COMPONENTS = 16
# Entries become whole numbers: this many steps to one, moved up by OFFSET.
STEPS, OFFSET = 64, 1_000_000
ROUNDING = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: the same eigenvectors with eigenvalues 1 and -1."""
    x, least, one = a / np.linalg.norm(a), ROUNDING / 10, np.eye(len(a))
    while abs(1 - least) > 10 * ROUNDING:
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        weight = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)))
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, one]))
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a):].T
        x = (x + x.T) / 2
        least = min(1.0, least * (weight + b * square) / (1 + c * square))
    return x


def split(a: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the directions with more and with less variance; None if all have the same."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    if spread <= 10 * ROUNDING * np.linalg.norm(a):
        return None
    # The mean lies strictly inside the spectrum.  If it meets an eigenvalue, a shift beside it does not.
    for step in (0, 0.11, -0.13, 0.23, -0.29, 0.037, -0.041):
        projector = (polar_factor(a - (mean + step * spread) * np.eye(size)) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-10:
            break
    else:
        return None
    sides = []
    for side, width in ((projector, above), (np.eye(size) - projector, size - above)):
        basis = random.standard_normal((size, width))
        for _ in range(2):
            basis, _ = np.linalg.qr(side @ basis)
        sides.append(basis)
    return tuple(sides)


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from large to small and their unit eigenvectors as columns."""
    random, found, open_ = np.random.default_rng(1), [], [np.eye(len(covariance))]
    while open_:
        basis = open_.pop()
        part = basis.T @ covariance @ basis
        halves = split((part + part.T) / 2, random) if basis.shape[1] > 1 else None
        if halves is None:
            found.append(basis)
        else:
            open_ += [basis @ half for half in halves]
    vectors = np.hstack(found)
    values = np.einsum("ij,ik,kj->j", vectors, covariance, vectors)
    order = np.argsort(-values, kind="stable")
    vectors, _ = np.linalg.qr(vectors[:, order])
    return np.einsum("ij,ik,kj->j", vectors, covariance, vectors), vectors


def grid(vector: Column) -> Column:
    """The vector's entries as whole numbers; null for a vector that is null, empty or not finite throughout."""
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < F.lit(float("inf"))))
    steps = F.transform(vector, lambda c: F.floor(STEPS * c.cast("double")) + OFFSET)
    return F.when(finite & (F.size(vector) > 0), steps)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, moment: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all vectors of a moment with ``size`` entries, which ``moment`` gives for a batch."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += moment(matrix(batch["x"]).astype(np.float64))
        yield pa.record_batch({"place": pa.array(np.arange(size)), "value": pa.array(total)})

    rows = vectors.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(size)
    for row in rows:
        out[row.place] = row.value
    return out


def covariance(vectors: DataFrame, n: int, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The covariance, with divisor ``n``, of what ``change`` makes of the vectors; it must have mean zero."""

    def products(x: np.ndarray) -> np.ndarray:
        changed = change(x)
        return (changed.T @ changed).ravel()

    return summed(vectors, products, size * size).reshape(size, size) / n


def whitened(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """Project every vector on the ``most`` main components of all distinct vectors, each scaled to variance one.

    Entries are first put on a grid of whole numbers.  Vectors that are null, empty or hold null or
    non-finite entries are left out, as are those of another length than most have.  Components without variance don't
    count.  One row per vector and component: the id, ``component`` from 1, ``n`` distinct vectors,
    ``deviation`` (the exact squared distance from the mean, times n squared), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (by how much the
    covariance of the results differs from the identity at most).
    """
    rows = df.select(F.col(f"`{id_column}`").alias("id"), grid(F.col(f"`{vector_column}`")).alias("x")).where("x IS NOT NULL")
    distinct = shared_table(rows.select("x").distinct())
    lengths = distinct.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    schema = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if lengths is None:
        return df.sparkSession.createDataFrame([], schema).select(F.lit(None).cast(df.schema[id_column].dataType).alias(id_column), "*")
    size, n = lengths
    fit = distinct.where(F.size("x") == size)
    places = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"))
    sums = np.array([r.sum for r in places.orderBy("pos").collect()], dtype=np.int64)
    mean = sums / n
    values, vectors = principal_components(matrix_ := covariance(fit, n, lambda x: x - mean, size))
    count = min(most, int((values > size * ROUNDING * max(values[0], 0)).sum()))
    scaled = vectors[:, :count] / np.sqrt(values[:count])
    explained = values[:count] / max(np.trace(matrix_), ROUNDING)
    error = float(np.abs(covariance(fit, n, lambda x: (x - mean) @ scaled, count) - np.eye(count)).max()) if count else 0.0

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def projected(column: pa.Array) -> pa.Array:
        x = matrix(column)
        gaps = n * x - sums
        # Sums of squares that may not fit in 64 bits are formed from Python's integers.
        exact = gaps if float(np.abs(gaps).max(initial=0)) ** 2 * size < 2**62 else gaps.astype(object)
        deviation = pa.array([int(d) for d in (exact * exact).sum(axis=1)], pa.decimal128(38, 0))
        results = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * count, pa.array(((x - mean) @ scaled).ravel()))
        return pa.StructArray.from_arrays([deviation, results], ["deviation", "whitened"])

    one = rows.where(F.size("x") == size).select("id", projected("x").alias("_p"))
    each = one.select("id", "_p.deviation", F.posexplode("_p.whitened").alias("place", "whitened"))
    return each.select(
        F.col("id").alias(id_column), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*map(F.lit, [*explained.tolist(), 0.0])), F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sixteen main components of every embedding, whitened."""
    result = whitened(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return result.withColumn("deviation", F.col("deviation").cast("long"))
