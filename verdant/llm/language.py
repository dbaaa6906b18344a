"""Language identification from averaged subword embeddings.

A text is the average of the embeddings of its hashed byte 3- and 4-grams; a
linear softmax turns it into language probabilities. The model is trained with
numpy on a bounded sample of labelled rows and then scores every whole text in
parallel. Temperature scaling on held-back rows makes the scores probabilities,
and the same rows set the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.tables import read_corpus

BUCKETS, WIDTH = 1 << 15, 16
# Labelled rows to learn from, and subwords of each, drawn from its whole text.
TRAINING_ROWS, SUBWORDS = 6_000, 400
# Of correctly labelled texts, the share that rejection may cost.
REJECTED_SHARE = 0.0005
UNKNOWN = "und"

# ASCII letters and all bytes of other letters stay; everything else parts words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: str) -> np.ndarray:
    """Bucket numbers of all byte 3- and 4-grams of a text, letter case aside."""
    joined = b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" "
    b = np.frombuffer(joined, np.uint8).astype(np.uint32)
    if len(b) < 4:
        return np.zeros(0, np.int64)
    three = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    four = (three[:-1] << np.uint32(8)) | b[3:]
    grams = np.concatenate([three * np.uint32(0x9E3779B1), four * np.uint32(0x85EBCA77) ^ np.uint32(0x27D4EB2F)])
    return ((grams ^ (grams >> np.uint32(13))) * np.uint32(0xC2B2AE35) >> np.uint32(17)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """What a task needs to predict: one row of language scores per bucket."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its probability.

        Null, and text without any letter, gives ``und`` and 0.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total, n = self.bias * 0.0, 0
        for start in range(0, len(text), 1_000_000):
            grams = subwords(text[start:start + 1_000_000])
            total, n = total + self.table[grams].sum(axis=0, dtype=np.float64), n + len(grams)
        p = _softmax(total / max(n, 1) + self.bias)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(grams: list[np.ndarray], languages: list[str], epochs: int = 6, rate: float = 0.5,
        seed: int = 7) -> LanguageModel:
    """Train on subwords and the language of each text by stochastic gradient descent."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 1)), np.zeros(1), 1.0)
    rng = np.random.default_rng(seed)
    label = np.searchsorted(names, languages)
    order = rng.permutation(len(label))
    held, learn = order[:len(order) // 5], order[len(order) // 5:]
    if not len(held):
        held = learn
    embed = rng.normal(0, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    out, bias = np.zeros((WIDTH, len(names)), np.float32), np.zeros(len(names), np.float32)

    def batch(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = np.array([max(len(grams[i]), 1) for i in rows])
        flat = np.concatenate([grams[i] for i in rows]) if len(rows) else np.zeros(0, np.int64)
        own = np.repeat(np.arange(len(rows)), [len(grams[i]) for i in rows])
        mean = np.zeros((len(rows), WIDTH), np.float32)
        np.add.at(mean, own, embed[flat])
        return mean / n[:, None], flat, own

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(learn), max(1, len(learn) // 32)):
            mean, flat, own = batch(rows)
            error = _softmax(mean @ out + bias)
            error[np.arange(len(rows)), label[rows]] -= 1
            error /= len(rows)
            back = error @ out.T
            out -= step * 10 * (mean.T @ error)
            bias -= step * error.sum(axis=0)
            np.add.at(embed, flat, -step * 10 * back[own])
    logits = np.concatenate([batch(rows)[0] @ out + bias for rows in np.array_split(held, len(held) // 256 + 1)])
    scales = np.geomspace(0.05, 50, 200)
    loss = [-np.log(_softmax(logits * s)[np.arange(len(held)), label[held]] + 1e-12).mean() for s in scales]
    scale = scales[int(np.argmin(loss))]
    p = _softmax(logits * scale)
    right = p.max(axis=1)[p.argmax(axis=1) == label[held]]
    # a text in two known languages has a top score near one half and is no reason to reject
    threshold = min(1 / 3, float(np.quantile(right, REJECTED_SHARE))) if len(right) else 1 / 3
    return LanguageModel(names, (embed @ out * scale).astype(np.float32), bias * scale, threshold)


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from about ``rows`` of the rows with doc_id, text and lang.

    Every language gets the same share, chosen by a hash of the id, so the same
    table gives the same model. Rows without text or language teach nothing.
    """
    known = labelled.where("lang is not null and text is not null").select(
        F.xxhash64("doc_id").alias("h"), "text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    each = rows / len(counts)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int(min(1, each / n) * 2**20))])

    def sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            grams = []
            for h, text in zip(frame["h"], frame["text"]):
                g = subwords(text)
                if len(g) > SUBWORDS:
                    g = np.random.default_rng(h % 2**32).choice(g, SUBWORDS)
                grams.append(g)
            yield pd.DataFrame({"h": frame["h"], "lang": frame["lang"], "grams": grams})

    found = (known.where(F.pmod("h", F.lit(2**20)) < share[F.col("lang")])
             .mapInPandas(sample, "h long, lang string, grams array<long>").toPandas())
    found = found[found["grams"].map(len) > 0].sort_values(["h", "lang"])
    return fit([np.asarray(g) for g in found["grams"]], found["lang"].tolist())


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` (doc_id, text) with lang_pred, score and rejected for each row.

    A row is rejected if it has no letter or a score below the model's threshold.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for frame in frames:
            found = [model.predict(t) for t in frame["text"]]
            score = np.array([s for _, s in found], float)
            names = [n for n, _ in found]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"].array, "lang_pred": names, "score": score,
                "rejected": (score < model.threshold) | (np.array(names, object) == UNKNOWN)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        task, "doc_id long, lang_pred string, score double, rejected boolean")


def with_known_language(documents: DataFrame) -> DataFrame:
    """``documents`` whose language is recognised, learnt from their own labels.

    Rows keep all their columns. Without any labelled row nothing can be
    learnt, and all documents stay.
    """
    model = train(documents)
    if not model.languages:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def recognised(text: pd.Series) -> pd.Series:
        model = shared.value
        found = [model.predict(t) for t in text]
        return pd.Series([n != UNKNOWN and s >= model.threshold for n, s in found], dtype=bool)

    return documents.where(recognised("text"))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the ids is held out from learning."""
    documents = read_corpus(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(documents.where(~held_out))
    return identify(documents, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")
