"""Clean a text corpus and turn it into pieces for training.

Every stage takes the rows that the one before has kept, and its result is written to the
shared folder before the next one reads it. ``documents`` has doc_id, text and further
columns; ``labels`` marks some of them, and ``benchmark`` holds texts to keep out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontaminate, jaccard, pieces, quality, toxicity
from ledgerlens.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that are not toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def drop_poor(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents of good quality."""
    return quality.good_only(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard.one_of_each_group(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents without benchmark passages."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def add_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add each document's subword pieces."""
    return pieces.encode(docs, pieces.read_vocabulary(pieces.model_path()), F.col("doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("pieces", add_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), f"corpus_{name}")
    return docs
