"""A text quality classifier: a sparse set of readable rules over text statistics.

Shallow trees propose rules: each path from a root is a conjunction of thresholds on
statistics.  A lasso logistic regression keeps the few rules that matter and weighs
them, and the kept rules compile to one Spark column expression.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.session import shared_table


STATISTICS = (
    "log_bytes", "log_words", "word_bytes", "upper", "digits", "marks", "symbols", "non_ascii", "white_space",
    "distinct_words", "repeated_next", "commonest_word", "distinct_lines", "line_bytes", "words_with_symbols", "short_words",
)
TREES, DEPTH, SPARSITY = 16, 3, 0.002
# Bytes by kind: upper case, digits, sentence marks, other symbols, non-ASCII, white space.
KINDS = np.zeros((256, 6))
KINDS[65:91, 0] = KINDS[48:58, 1] = KINDS[128:, 4] = 1
KINDS[[ord(c) for c in ".,;:?'\"()-"], 2] = 1
KINDS[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"], 3] = 1
KINDS[[9, 10, 11, 12, 13, 32], 5] = 1
SYMBOLS = re.compile(rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]+\s")


def measured(text: bytes) -> list[float]:
    words, lines = text.split(), text.split(b"\n")
    size, count = max(len(text), 1), max(len(words), 1)
    kinds = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ KINDS / size
    times = Counter(words)
    return [
        np.log1p(len(text)), np.log1p(len(words)), (size - kinds[5] * size) / count, *kinds.tolist(),
        len(times) / count, sum(map(eq, words, words[1:])) / count,
        max(times.values(), default=0) / count,
        len(set(lines)) / len(lines), size / len(lines), len(SYMBOLS.findall(text)) / count,
        sum(len(w) < 4 for w in words) / count,
    ]


def statistics(text: Column) -> Column:
    """The text's :data:`STATISTICS` as an array; a null text is an empty one."""

    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        return pa.array([measured((t.as_py() or "").encode()) for t in column], pa.list_(pa.float64()))

    return measure.asNondeterministic()(text)


@dataclass(frozen=True)
class Rules:
    """Weighted conjunctions; a rule is a tuple of (statistic, above, threshold)."""

    intercept: float
    weights: tuple[tuple[tuple[tuple[int, bool, float], ...], float], ...]

    def score(self, values: Column) -> Column:
        """The probability of label 1, from a statistics column."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(holds(rule, values), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))

    def __str__(self) -> str:
        return "\n".join(
            f"{weight:+.3f} if " + " and ".join(f"{STATISTICS[k]} {'>' if above else '<='} {t:.4g}" for k, above, t in rule)
            for rule, weight in self.weights
        )


def holds(rule: tuple, values: Column) -> Column:
    conditions = [(values[k] > t) if above else (values[k] <= t) for k, above, t in rule]
    out = conditions[0]
    for condition in conditions[1:]:
        out = out & condition
    return out


def tree_paths(described: str) -> set[tuple]:
    """Every path from the root in a tree's printed form, whose indent tells the depth."""
    paths, path = set(), []
    for indent, feature, sign, threshold in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", described, re.M):
        if not path:
            base = len(indent)
        path = [*path[:len(indent) - base], (int(feature), sign == ">", float(threshold))]
        paths.add(tuple(sorted(path)))
    return paths


def fit_rules(examples: DataFrame, seed: int = 7) -> Rules:
    """Learn from columns ``values`` (statistics) and ``label`` (0 or 1).

    Without examples every score is 0.5; with one label only, scores lean to that label.
    """
    counts = dict(examples.groupBy("label").count().collect())
    if len(counts) < 2:
        return Rules({0.0: -4.0, 1.0: 4.0}.get(next(iter(counts), None), 0.0), ())
    forest = RandomForestClassifier(
        featuresCol="vector", numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="onethird"
    ).fit(examples.select("label", array_to_vector("values").alias("vector")))
    rules = sorted(set().union(*(tree_paths(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        return Rules(float(np.log(counts[1.0] / counts[0.0])), ())
    hits = F.array(*[holds(rule, F.col("values")).cast("double") for rule in rules])
    model = LogisticRegression(featuresCol="vector", elasticNetParam=1.0, regParam=SPARSITY, standardization=False, maxIter=60).fit(
        examples.select("label", array_to_vector(hits).alias("vector"))
    )
    return Rules(model.intercept, tuple((r, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if w))


def learned(values: DataFrame, labels: DataFrame) -> Rules:
    """Fit on labelled documents outside the held-out third; ``values`` has ``doc_id`` and ``values``."""
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    return fit_rules(shared_table(values.join(known, "doc_id").where(~held_out()).select("values", "label")))


def held_out() -> Column:
    """A third of the documents, chosen by their id's checksum, never used for learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def accepted(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose quality score reaches ``threshold``, learned from ``labels``.

    A null text counts as an empty one.  Rows without ``doc_id`` are scored but not learned
    from; repeated rows are each kept or dropped alike.
    """
    measured = shared_table(documents.select(F.struct("*").alias("document"), statistics(F.col("text")).alias("values")))
    rules = learned(measured.select("document.doc_id", "values"), labels)
    return measured.where(rules.score(F.col("values")) >= threshold).select("document.*")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality score, and whether it was held out of learning."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    values = shared_table(documents.select("doc_id", statistics(F.col("text")).alias("values")))
    rules = learned(values, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = values.select("doc_id", held_out().alias("held_out"), rules.score(F.col("values")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
