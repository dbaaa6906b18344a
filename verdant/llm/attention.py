"""Scoring texts with a small causal self-attention model over subword ids.

The model reads the words of a text, A-Z as a-z, as subwords. One attention head
looks back over a window of subwords and predicts the class of the next one; the
subword's share of its class comes from counts over the whole training corpus. The
windows overlap: each has its first half as context only, so every subword is
scored once. The model learns from every window of the training texts: copies of it do
so in parallel, and their changes are averaged. Training and scoring use numpy; Spark
counts words and subwords and deals out the texts.

Beside the model's score stands that of single-word frequencies as a baseline.
"""

from __future__ import annotations

import copy
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.tables import read_corpus, written
from verdant.llm.tokens import encoding
from verdant.llm.words import REMEMBERED_WORDS, WordHashes

VOCABULARY, END = 50_257, 50_256
WINDOW, STEP, WIDTH = 32, 16, 16
# Classes of the next subword: the most frequent ones alone, the others together.
ALONE, SHARED = 48, 16
# Windows, about, that give the model its start; and words whose counts every task holds. Rarer words'
# counts are joined.
TRAINING_WINDOWS, FREQUENT = 40_000, 200_000

# What training changes; windows in one step over the whole corpus, and subwords, about, that
# one copy of the model learns from.
WEIGHTS = ["embed", "place", "query", "key", "value", "out", "bias"]
BATCH, SHARE, RATE = 128, 2_000_000, 0.005

# Stands for the end of a text among the hashes of words.
END_WORD = 1


class WordPieces(dict):
    """Word to the bytes of its 16-bit subword ids, computed at the first use."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.encode = encoding(vocabulary).encode_ordinary

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = array("H", self.encode(" " + word.decode("utf-8"))).tobytes()
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.append(np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint16), np.uint16(END))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def windows(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (n, WINDOW) and the subwords (n, STEP) to predict after their last places.

    Ends of text fill up the context of the first window and the rest of the last;
    a filled place to predict is -1.
    """
    n = -(-len(ids) // STEP)
    padded = np.full(n * STEP + WINDOW - STEP + 1, END, np.int32)
    first = WINDOW - STEP + 1
    padded[first:first + len(ids)] = ids
    inputs = np.lib.stride_tricks.sliding_window_view(padded[:-1], WINDOW)[::STEP]
    targets = np.full(n * STEP, -1, np.int32)
    targets[:len(ids)] = ids
    return inputs, targets.reshape(n, STEP)


_VISIBLE = np.arange(WINDOW)[None, :] <= np.arange(WINDOW - STEP, WINDOW)[:, None]
_HIDDEN = np.where(_VISIBLE, 0, -1e9).astype(np.float32)


@dataclass
class AttentionModel:
    """One causal attention head between subword embeddings and a softmax over classes."""

    embed: np.ndarray
    place: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    group: np.ndarray
    share: np.ndarray

    def forward(self, inputs: np.ndarray) -> tuple:
        x = self.embed[inputs] + self.place
        late = x[:, -STEP:]
        q, k, v = late @ self.query, x @ self.key, x @ self.value
        attend = q @ k.transpose(0, 2, 1) + _HIDDEN
        np.exp(attend - attend.max(axis=2, keepdims=True), out=attend)
        attend /= attend.sum(axis=2, keepdims=True)
        hidden = late + attend @ v
        return x, q, k, v, attend, hidden, hidden.reshape(-1, WIDTH) @ self.out + self.bias

    def log10_probability(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Of each target, in one row; 0 where a target is -1.

        The same function as ``forward``, with fewer steps: query and key weights are
        multiplied once, value weights come after the mean, and what a softmax runs
        over is the leading axis, where numpy is fast.
        """
        x = self.embed.take(inputs, axis=0)
        x += self.place
        late = np.ascontiguousarray(x[:, -STEP:]).reshape(-1, WIDTH)
        attend = x @ (late @ (self.query @ self.key.T)).reshape(-1, STEP, WIDTH).transpose(0, 2, 1)
        attend += _HIDDEN.T
        # One shift for all, unless a sum might vanish: each place sees at least itself.
        top = attend.max()
        if top - attend[:, np.arange(WINDOW - STEP, WINDOW), np.arange(STEP)].min() > 60:
            top = attend.max(axis=1, keepdims=True)
        attend -= top
        np.exp(attend, out=attend)
        mean = (attend.transpose(0, 2, 1) @ x).reshape(-1, WIDTH)
        mean /= (np.ones(WINDOW, np.float32) @ attend).reshape(-1, 1)
        hidden = late + mean @ self.value
        logits = self.out.T @ hidden.T
        logits += self.bias[:, None]
        logits -= logits.max(axis=0)
        flat = targets.ravel()
        top = logits[self.group[flat], np.arange(len(flat))]
        total = np.log(np.exp(logits, out=logits).sum(axis=0))
        return np.where(flat >= 0, (top - total) / np.float32(np.log(10)) + self.share[flat], 0)


def classes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each subword and the log10 of its share of the class."""
    order = np.argsort(-counts, kind="stable")
    group = np.empty(len(counts), np.int64)
    group[order[:ALONE]] = np.arange(ALONE)
    group[order[ALONE:]] = ALONE + order[ALONE:] % SHARED
    smooth = counts + 0.1
    return group, np.log10(smooth / np.bincount(group, smooth)[group]).astype(np.float32)


class Training:
    """Adam steps that change ``model`` in place; ``WEIGHTS`` names what is learned."""

    def __init__(self, model: AttentionModel):
        self.model, self.turn = model, 0
        self.mean = {n: np.zeros_like(getattr(model, n)) for n in WEIGHTS}
        self.spread = {n: np.zeros_like(getattr(model, n)) for n in WEIGHTS}

    def step(self, inputs: np.ndarray, targets: np.ndarray, rate: float) -> None:
        self.turn += 1
        gradients = _gradients(self.model, inputs, targets)
        pace = rate / (1 - 0.9 ** self.turn)
        for n in WEIGHTS:
            slope, at = gradients[n], gradients["rows"] if n == "embed" else slice(None)
            mean = self.mean[n][at] = 0.9 * self.mean[n][at] + 0.1 * slope
            spread = self.spread[n][at] = 0.99 * self.spread[n][at] + 0.01 * slope ** 2
            getattr(self.model, n)[at] -= pace * mean / (np.sqrt(spread / (1 - 0.99 ** self.turn)) + 1e-6)


def fit(inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray, epochs: int = 3, rate: float = 0.03,
        seed: int = 5) -> AttentionModel:
    """Train by Adam on windows of subwords; ``counts`` are the corpus's subword counts."""
    rng = np.random.default_rng(seed)
    group, share = classes(counts)
    total = ALONE + SHARED
    frequency = np.bincount(group, counts + 0.1, minlength=total)

    def start(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5 if len(shape) > 1 and shape[0] == WIDTH else 0.1, shape).astype(np.float32)

    model = AttentionModel(
        start(VOCABULARY, WIDTH), start(WINDOW, WIDTH), start(WIDTH, WIDTH), start(WIDTH, WIDTH), start(WIDTH, WIDTH),
        start(WIDTH, total) * 0.1, np.log(frequency / frequency.sum()).astype(np.float32), group, share)
    training, batches = Training(model), max(1, len(inputs) // 128)
    for _ in range(epochs if len(inputs) else 0):
        for rows in np.array_split(rng.permutation(len(inputs)), batches):
            training.step(inputs[rows], targets[rows], rate * (1 - (training.turn + 1) / (epochs * batches + 1)))
    return model


def _gradients(m: AttentionModel, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    x, q, k, v, attend, hidden, logits = m.forward(inputs)
    flat = targets.ravel()
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(len(flat)), m.group[flat]] -= 1
    p[flat < 0] = 0
    p /= max(1, (flat >= 0).sum())
    late = x[:, -STEP:]
    to_hidden = (p @ m.out.T).reshape(hidden.shape)
    to_attend = to_hidden @ v.transpose(0, 2, 1)
    to_scores = attend * (to_attend - (to_attend * attend).sum(axis=2, keepdims=True))
    to_q, to_k = to_scores @ k, to_scores.transpose(0, 2, 1) @ q
    to_v = attend.transpose(0, 2, 1) @ to_hidden
    to_x = to_k @ m.key.T + to_v @ m.value.T
    to_x[:, -STEP:] += to_hidden + to_q @ m.query.T

    def weights(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])

    used = np.zeros(VOCABULARY, np.int32)
    used[inputs] = 1
    rows = np.flatnonzero(used)
    used[rows] = np.arange(len(rows))
    at = used[inputs].ravel()
    to_embed = np.stack([np.bincount(at, part) for part in to_x.reshape(-1, WIDTH).T], axis=1).astype(np.float32)
    return {"place": to_x.sum(axis=0), "query": weights(late, to_q), "key": weights(x, to_k), "value": weights(x, to_v),
            "out": weights(hidden, p), "bias": p.sum(axis=0), "embed": to_embed, "rows": rows}


def corpus_counts(training: DataFrame, vocabulary: str) -> DataFrame:
    """(subword, id, n): how often each word (by hash) and each subword occurs in all texts."""
    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, subwords = WordHashes(), WordPieces(vocabulary)
        pieces = np.zeros(VOCABULARY, np.int64)
        for frame in frames:
            found, ends = [], len(frame)
            for start in range(0, len(frame), 256):
                words = [w for text in frame["text"].iloc[start:start + 256] for w in _words(text)]
                found.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
                pieces += np.bincount(subwords.of(words)[:-1], minlength=VOCABULARY)
            pieces[END] += ends
            ids, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"subword": False, "id": np.append(ids.view(np.int64), END_WORD), "n": np.append(n, ends)})
        used = np.flatnonzero(pieces)
        yield pd.DataFrame({"subword": True, "id": used, "n": pieces[used]})

    return (training.select("text").mapInPandas(task, "subword boolean, id long, n long")
            .groupBy("subword", "id").agg(F.sum("n").alias("n")))


def training_windows(training: DataFrame, vocabulary: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """About ``most`` windows from all over the training texts, in a fixed order."""
    documents = max(1, training.count())
    each = max(1, min(16, most // documents + 1))
    share = min(1.0, most / (each * documents))

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = WordPieces(vocabulary)
        for frame in frames:
            rows = []
            for h, text in zip(frame["h"], frame["text"]):
                inputs, targets = windows(subwords.of(_words(text)))
                pick = np.random.default_rng(h % 2**32).choice(len(inputs), min(each, len(inputs)), replace=False)
                rows += [(h, int(i), np.concatenate([inputs[i], targets[i]]).astype("<i4").tobytes()) for i in pick]
            yield pd.DataFrame(rows, columns=["h", "i", "ids"])

    chosen = training.select(F.xxhash64("doc_id", "text").alias("h"), "text").where(
        F.pmod("h", F.lit(2**20)) < int(share * 2**20) + 1)
    found = chosen.mapInPandas(task, "h long, i int, ids binary").toPandas().sort_values(["h", "i"])
    ids = np.frombuffer(b"".join(found["ids"]), "<i4").reshape(-1, WINDOW + STEP)
    return ids[:, :WINDOW], ids[:, WINDOW:]


def _rows(model: AttentionModel) -> np.ndarray:
    """All that training changes as one table of ``WIDTH`` columns."""
    return np.concatenate([getattr(model, n).reshape(-1, WIDTH) for n in WEIGHTS])


def trained(model: AttentionModel, training: DataFrame, vocabulary: str, shares: int) -> AttentionModel:
    """``model`` after learning from every window of all training texts.

    The texts are dealt by their hash into ``shares``. On each, a copy of the model goes
    on learning, and what the copies changed is averaged, row by row, over those that
    changed it. How the table is stored makes no difference.
    """
    start = training.sparkSession.sparkContext.broadcast(model)

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords, before = WordPieces(vocabulary), _rows(start.value)
        share, own, waiting = None, None, []

        def learn(least: int) -> None:
            inputs, targets = (np.concatenate(part) for part in zip(*waiting))
            first = 0
            while len(inputs) - first >= least:
                own.step(inputs[first:first + BATCH], targets[first:first + BATCH], RATE)
                first += BATCH
            waiting[:] = [(inputs[first:], targets[first:])]

        def changes() -> pd.DataFrame:
            if waiting:
                learn(1)
            change = _rows(own.model) - before
            rows = np.flatnonzero(change.any(axis=1))
            return pd.DataFrame(change[rows], columns=names).assign(row=rows)

        for frame in frames:
            for part, text in zip(frame["share"].tolist(), frame["text"]):
                if part != share:
                    if own:
                        yield changes()
                    share, own, waiting = part, Training(copy.deepcopy(start.value)), []
                waiting.append(windows(subwords.of(_words(text))))
                if sum(len(inputs) for inputs, _ in waiting) >= BATCH:
                    learn(BATCH)
        if own:
            yield changes()

    names = [f"w{i}" for i in range(WIDTH)]
    dealt = (training.select(F.xxhash64("doc_id", "text").alias("h"), "text")
             .withColumn("share", F.pmod("h", F.lit(shares)).cast("int"))
             .repartitionById(shares, "share").sortWithinPartitions("share", "h"))
    found = (dealt.mapInPandas(task, ", ".join(f"{n} float" for n in names) + ", row int")
             .groupBy("row").agg(*[F.avg(n).alias(n) for n in names]).toPandas())
    table = _rows(model)
    table[found["row"]] += found[names].to_numpy(np.float32)
    ends = np.cumsum([getattr(model, n).size // WIDTH for n in WEIGHTS])
    return replace(model, **{n: part.reshape(getattr(model, n).shape) for n, part in zip(WEIGHTS, np.split(table, ends[:-1]))})


def text_scores(documents: DataFrame, learn: Column, vocabulary: str | None = None) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text), learning where ``learn`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score (by word frequencies) and score (by the attention
    model), both as log10 probabilities of the text. Null text counts as empty;
    equal rows get equal scores. With nothing to learn from, all tokens are unknown
    and the scores come from the smoothed, untrained models.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    training = documents.where(learn)
    counts = written(corpus_counts(training, vocabulary), "corpus-counts")
    known = counts.where("not subword").select("id", "n")
    total, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = known.orderBy(F.desc("n"), "id").limit(FREQUENT).toPandas().sort_values("id")
    pieces = np.zeros(VOCABULARY)
    found = counts.where("subword").toPandas()
    pieces[found["id"]] = found["n"]
    model = fit(*training_windows(training, vocabulary, TRAINING_WINDOWS), pieces)
    model = trained(model, training, vocabulary, int(pieces.sum()) // SHARE + 1)
    below = float(np.log10(total + 0.1 * (distinct + 1)))
    shared = documents.sparkSession.sparkContext.broadcast(
        (model, frequent["id"].to_numpy(), np.log10(frequent["n"].to_numpy() + 0.1) - below))

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, ids, logs = shared.value
        hashes, subwords, rng = WordHashes(), WordPieces(vocabulary), np.random.default_rng()
        for frame in frames:
            for start in range(0, len(frame), 64):
                part = frame.iloc[start:start + 64]
                size, base, rare, inputs, targets = [], [], [], [], []
                for text in part["text"]:
                    words = _words(text)
                    codes = np.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)).view(np.int64), END_WORD)
                    at = np.minimum(np.searchsorted(ids, codes), max(len(ids) - 1, 0))
                    common = ids[at] == codes if len(ids) else np.zeros(len(codes), bool)
                    size.append(len(codes))
                    base.append(logs[at[common]].sum() if len(ids) else 0.0)
                    rare.append(codes[~common])
                    a, b = windows(subwords.of(words))
                    inputs.append(a)
                    targets.append(b)
                starts = np.cumsum([0, *[len(a) for a in inputs[:-1]]]) * STEP
                a, b = np.concatenate(inputs), np.concatenate(targets)
                score = np.concatenate([model.log10_probability(a[i:i + 512], b[i:i + 512]) for i in range(0, len(a), 512)])
                yield pd.DataFrame({
                    "row": rng.integers(2**63, size=len(part)), "doc_id": part["doc_id"].array, "n_tokens": size,
                    "common": np.array(size) - [len(r) for r in rare], "base": base, "rare": rare,
                    "score": np.add.reduceat(score.astype(np.float64), starts)})

    # the random row numbers are fixed once this table is written
    scored = written(documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        task, "row long, doc_id long, n_tokens long, common long, base double, rare array<long>, score double"), "scores")
    rest = (scored.select("row", F.explode("rare").alias("id")).join(known, "id", "left").groupBy("row").agg(
        F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1)) - below).alias("more")))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        "score")


def text_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a tenth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = text_scores(read_corpus(spark, folder, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
