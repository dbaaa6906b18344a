"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks.

Each shingle of a document ranks all signature slots by its own random
permutation, one slot per level, and a slot keeps the smallest random value of
the first level that reaches it. The ranks of one shingle exclude each other,
which gives signatures of lower variance than independent hash functions, and
the work stops as soon as every slot is filled: after one to three levels for a
document of usual length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.graph import Matcher, bucket_links, connected, verified_groups
from verdant.llm.tables import probably_in, read_corpus, written
from verdant.llm.words import WordHashes, mixed, shingles

BANDS, ROWS = 32, 6
SLOTS = BANDS * ROWS
# Shingles whose permutations are held in memory at once.
CHUNK = 65_536
# Shingles compared within one task; heavier groups are dealt to several.
BLOCK = 500_000

_EMPTY = np.uint64(2**64 - 1)


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signature (one row of ``slots`` values) of each set.

    A value holds the level in its top byte and random bits below, so that the
    signature of a union is the smaller value in each slot; sets beyond
    ``CHUNK`` shingles are put together that way. Empty sets keep the largest
    value everywhere.
    """
    out = np.full((len(sets), slots), _EMPTY)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets) if len(owner) else np.empty(0, np.uint64)
    for start in range(0, len(values), CHUNK):
        first = owner[start]
        own = owner[start:start + CHUNK] - first
        part = _levels(values[start:start + CHUNK], own, int(own[-1]) + 1, slots)
        rows = out[first:first + len(part)]
        np.minimum(rows, part, out=rows)
    return out


def _levels(values: np.ndarray, own: np.ndarray, sets: int, slots: int) -> np.ndarray:
    best = np.full(sets * slots, _EMPTY)
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint32), (len(values), 1))
    for level in range(slots):
        random = mixed(values + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
        rows = np.arange(len(values))
        pick = level + ((random & np.uint64(0xFFFFF)) * np.uint64(slots - level) >> np.uint64(20)).astype(np.int64)
        slot = order[rows, pick].astype(np.int64)
        order[rows, pick] = order[:, level]
        at = own * slots + slot
        free = best[at] == _EMPTY
        np.minimum.at(best, at[free], (random[free] >> np.uint64(8)) | (np.uint64(level) << np.uint64(56)))
        unfilled = (best.reshape(sets, slots) == _EMPTY).any(axis=1)
        stay = unfilled[own]
        if not stay.any():
            break
        if not stay.all():
            values, own, order = values[stay], own[stay], order[stay]
    return best.reshape(sets, slots)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ``ROWS`` slots; rows of the input are documents."""
    bands = signature.reshape(len(signature), -1, ROWS)
    key = np.tile(np.arange(bands.shape[1], dtype=np.uint64), (len(signature), 1))
    for i in range(ROWS):
        key = mixed(key + bands[:, :, i])
    return key.view(np.int64)


def document_signatures(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands) of each row; null text has no words."""
    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame in frames:
            for start in range(0, len(frame), 128):
                part = frame.iloc[start:start + 128]
                sets = [shingles(hashes.of(t), size) for t in part["text"]]
                digest = np.array([np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64) for s in sets])
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].array, "n_shingles": [len(s) for s in sets],
                    "set_a": digest[:, 0], "set_b": digest[:, 1],
                    "bands": list(band_keys(signatures(sets)))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        task, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


class ShingleSets(Matcher):
    """Links documents whose full shingle sets overlap by at least ``percent``."""

    def __init__(self, size: int, percent: int):
        self.size, self.percent, self.hashes = size, percent, WordHashes()

    def load(self, frame: pd.DataFrame) -> None:
        sets = [shingles(self.hashes.of(t), self.size) for t in frame["text"]]
        self.n = np.array([len(s) for s in sets])
        self.start = np.concatenate([[0], np.cumsum(self.n)])
        known, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.marks = np.zeros(len(known), bool)

    def _codes(self, i: int) -> np.ndarray:
        return self.codes[self.start[i]:self.start[i + 1]]

    def alike(self, one: int, others: np.ndarray) -> np.ndarray:
        small, large = np.minimum(self.n[others], self.n[one]), np.maximum(self.n[others], self.n[one])
        others = others[(small > 0) & (100 * small >= self.percent * large)]
        if not len(others):
            return others
        self.marks[self._codes(one)] = True
        if len(others) < 50:
            common = np.array([np.count_nonzero(self.marks[self._codes(i)]) for i in others])
        else:
            upto = np.concatenate([[0], np.cumsum(self.marks[self.codes])])
            common = (upto[self.start[1:]] - upto[self.start[:-1]])[others]
        self.marks[self._codes(one)] = False
        return others[100 * common >= self.percent * (self.n[others] + self.n[one] - common)]


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are alike, directly or through others.

    Two documents are linked if 100 * shared >= ``percent`` * all of their
    distinct ``size``-word shingles. ``documents`` needs doc_id and text; other
    columns are ignored. Returns one row per input row: doc_id, n_shingles and
    component_id, the smallest doc_id that links reach.

    Documents with equal sets share one representative. Banding proposes
    candidates (a pair at 0.85 is missed once in about 4 million, at 0.8 once in
    18,000) and every link is confirmed on the full sets. Documents without
    words, and rows without a doc_id, are linked with nothing. Rows that share a
    doc_id count as one document.
    """
    known = written(document_signatures(documents, size), "signatures")
    filled = known.where("n_shingles > 0 and doc_id is not null")
    # written, so that Spark can split the join for a set that thousands of documents share
    classes = written(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")), "equal-sets")
    members = written(filled.select("doc_id", "set_a", "set_b").join(classes, ["set_a", "set_b"])
                      .select("doc_id", "first"), "set-members")
    firsts = members.where("doc_id = first").select("doc_id").distinct()
    buckets = (filled.select("doc_id", "bands").join(firsts, "doc_id")
               .select(F.col("doc_id").alias("id"), F.explode("bands").alias("key")))
    candidates = connected(written(bucket_links(buckets), "candidates"))
    weights = filled.groupBy(F.col("doc_id").alias("id")).agg(F.max("n_shingles").alias("weight"))
    candidates = written(candidates.withColumnRenamed("root", "cluster").join(weights, "id"), "weighed-candidates")
    texts = probably_in(documents.select(F.col("doc_id").cast("long").alias("id"), "text"), candidates, "id")
    items = written(texts.join(candidates, "id"), "candidate-texts")
    groups = verified_groups(items, lambda: ShingleSets(size, percent), BLOCK)
    own = (members.join(groups, F.col("first") == F.col("id"), "left")
           .groupBy("doc_id").agg(F.min(F.coalesce("root", "first")).alias("component_id")))
    return (known.select("doc_id", "n_shingles").join(own, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))


def one_of_each_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that are near duplicates of one with a smaller doc_id."""
    gone = (near_duplicates(documents, size, percent).where("component_id != doc_id")
            .select(F.col("doc_id").alias("__gone")).distinct())
    return documents.join(gone, documents["doc_id"] == gone["__gone"], "left_anti")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share at least 85 % of their three-word shingles."""
    return (near_duplicates(read_corpus(spark, folder, "documents"), size=3, percent=85)
            .withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True))))
