"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the stage before it kept, as Parquet, and its decisions
take effect: documents of no recognised language go, repeated lines are cut out,
one document of each near-duplicate group stays, documents with benchmark
passages go, and the rest is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.llm import decontaminate, language, lines, neardup, packing
from verdant.llm.tables import read_corpus, written


def recognised_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return language.with_known_language(docs)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one."""
    return lines.without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return neardup.one_of_each_group(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.without_benchmark(docs, read_corpus(spark, sf_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every token piece in the training sequences."""
    return packing.packed(docs)


STAGES = [
    ("language", recognised_languages),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("benchmark", unseen_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
