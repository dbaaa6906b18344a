"""Token totals kept up to date by signed changes.

A batch of changes adds counts of new documents, subtracts those of deleted ones
and does both for documents whose count was revised. Its sums by source, language
and tokenizer version are stored as one small file; the totals are the sum of all
batches. A batch that is committed again, after a failure or by mistake, counts
once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.tokens import encoder

GROUP = ["source", "lang", "version"]


def token_counts(documents: DataFrame, vocabulary: str, version: str) -> DataFrame:
    """(doc_id, source, lang, version, n_tokens) of each row; null text has no tokens."""
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(vocabulary)
        for part in texts:
            yield pd.Series(np.array([len(encode(t)) if t else 0 for t in part], np.int64))

    counted = F.pandas_udf(count, "long")
    return documents.select("doc_id", "source", "lang", F.lit(version).alias("version"),
                            counted("text").alias("n_tokens"))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add the documents of ``counts``."""
    return counts.select(*GROUP, F.lit(1).cast("long").alias("documents"), F.col("n_tokens").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take the documents of ``counts``, as counted before, away."""
    return counts.select(*GROUP, F.lit(-1).cast("long").alias("documents"), (-F.col("n_tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents that were counted as ``before`` and now count as ``after``."""
    return deleted(before).union(inserted(after))


def commit(changes: DataFrame, folder: str, batch: int) -> None:
    """Store the sums of one batch of changes under ``folder``.

    Nulls in source or language form groups of their own. Every attempt writes one
    file of its own, which appears whole or not at all; readers use one attempt of
    each batch. The file has a row per group, not per document.
    """
    (changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
     .coalesce(1).write.parquet(f"{folder.rstrip('/')}/batch={batch}/attempt={uuid.uuid4().hex}"))


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, over all batches.

    Groups whose documents were all deleted are left out.
    """
    stored = spark.read.schema(
        "source string, lang string, version string, documents long, tokens long, batch long, attempt string",
    ).parquet(folder)
    first = stored.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (stored.join(first, ["batch", "attempt"]).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 or tokens != 0"))
