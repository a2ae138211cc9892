"""Prepare a text corpus for training: drop toxic texts, copies, near copies and benchmark passages, then tokenize.

Each stage takes the documents that the one before it kept. Its result is
written as Parquet and read again, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.llm.bpe import token_digests
from rillet.llm.contamination import without_benchmark
from rillet.llm.exact_copies import without_copies
from rillet.llm.near_copies import without_near_copies
from rillet.llm.toxicity import without_toxic
from rillet.session import materialize


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_toxic(docs, _table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_benchmark(docs, _table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = _table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
