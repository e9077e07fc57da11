"""Cleaning a document table for training, stage by stage.

Each stage takes the documents that the one before it kept.  The first three return
documents with the same columns; the last returns token sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm import packing, passages, quality, simhash
from loadbay.session import checkpoint_dir


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.accepted(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; other documents keep their text as it is."""
    cut = passages.without_repeated_passages(docs.select(F.struct("*").alias("document"), "doc_id", "text"))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("document.text"))
    columns = {"text": text.alias("text"), "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType).alias("n_chars")}
    return cut.select(*[columns.get(c, F.col(f"document.`{c}`")) for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    return packing.best_fit(packing.pieces_of(docs, "doc_id", "text", path))


STAGES = [
    ("quality classifier", quality_filter),
    ("near-duplicate removal", near_duplicates),
    ("repeated passage removal", repeated_passages),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, storing each result before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
