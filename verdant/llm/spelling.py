"""Spelling variants of words, found with suffix-rank intervals in both directions.

Two words are near if they differ by one inserted, deleted or replaced character. One
half of a word is then untouched: it is matched exactly, and the search goes on over the
other half with a single error. An index over the delimited words answers both steps
with intervals of sorted suffixes. Words that keep their right half are found by
extending to the left in an index of the words, the others in an index of the words
written backwards.

The vocabulary is dealt to many small indexes by the length of a word and the half that
a near word must share, so a word is looked up in six of them, whatever the size of the
vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.graph import groups
from verdant.llm.tables import read_corpus, written

# Characters of one index.
BLOCK = 250_000
# Characters whose codes fit into one 64-bit number.
PACKED = 9
_LETTERS = "[a-zÀ-ÿ]"


class SuffixIndex:
    """Counts and finds delimited words by extending a pattern to the left.

    An interval holds the ranks of all suffixes that start with the pattern. Suffixes
    end with their word; equal ones keep the order of the words.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
        self.alphabet, code = np.unique(text, return_inverse=True)
        order = _suffix_order(code)
        before = code[order - 1]  # the delimiter, where a word begins
        size = len(self.alphabet)
        self.below = np.searchsorted(code[order], np.arange(size)).astype(np.int32)
        # how often each character comes before the suffixes of lower rank
        self.ranks = np.zeros((len(code) + 1, size), np.int32)
        self.ranks[np.arange(1, len(code) + 1), before] = 1
        np.cumsum(self.ranks, axis=0, out=self.ranks)
        self.n_words = len(words)
        word = np.cumsum(code == 0) - (code == 0)
        self.word = word[order[before == 0]]

    def codes(self, words: np.ndarray) -> np.ndarray:
        """The index's codes of characters, 0 for those that it does not hold."""
        at = np.minimum(np.searchsorted(self.alphabet, words), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == words, at, 0)

    def extended(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The states (query, low, high) with ``code`` put before their patterns; none where it never occurs."""
        low, high = (self.below[code] + self.ranks[side, code] for side in state[1:])
        some = (high > low) & (code > 0)
        return np.stack([state[0], low, high])[:, some]

    def branched(self, state: np.ndarray, but: np.ndarray) -> np.ndarray:
        """The states with every character except ``but`` put before their patterns."""
        out = [np.empty((3, 0), np.int64)]
        for start in range(0, state.shape[1], 20_000):
            part = state[:, start:start + 20_000]
            low, high = self.ranks[part[1]], self.ranks[part[2]]
            some = high > low
            some[:, 0] = False
            some[np.arange(part.shape[1]), but[start:start + 20_000]] = False
            row, code = np.nonzero(some)
            out.append(np.stack([part[0, row], self.below[code] + low[row, code], self.below[code] + high[row, code]]))
        return np.concatenate(out, axis=1)

    def whole(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Queries and numbers of words where the pattern is a whole word."""
        some = self.ranks[state[2], 0] > self.ranks[state[1], 0]
        return state[0, some], self.word[self.ranks[state[1, some], 0]]

    def near(self, words: np.ndarray, change: int, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
        """Index words that are ``change`` characters longer than the query and one edit away.

        ``words`` has one row of characters for each query. The exact half is the last
        one. An edit within a run of equal characters could be made at several places; it
        counts at the last of them, in reading order, so that each word is found once.
        """
        n, length = words.shape
        code = self.codes(words)
        edited = length - length // 2 if backwards else length // 2
        exact = np.stack([np.arange(n), np.zeros(n, np.int64), np.full(n, self.n_words)])
        for i in range(length - 1, edited - 1, -1):
            exact = self.extended(exact, code[exact[0], i])
        wrong = np.empty((3, 0), np.int64)
        for left in range(edited, -1, -1):
            if change == 1 and (backwards or left < edited):
                following = left - 1 if backwards else left
                wrong = np.concatenate([wrong, self.branched(
                    exact, code[exact[0], following] if following >= 0 else np.zeros(exact.shape[1], np.int64))], axis=1)
            if not left:
                return self.whole(wrong)
            here = code[exact[0], left - 1]
            wrong = self.extended(wrong, code[wrong[0], left - 1])
            if change == 0:
                wrong = np.concatenate([wrong, self.branched(exact, here)], axis=1)
            elif change == -1:
                following = left - 2 if backwards else left
                last = words[exact[0], following] != words[exact[0], left - 1] if following >= 0 else slice(None)
                wrong = np.concatenate([wrong, exact[:, last]], axis=1)
            exact = self.extended(exact, here)


def _suffix_order(code: np.ndarray) -> np.ndarray:
    """Positions of ``code`` in the order of the suffixes that start there and end with the next 0."""
    padded = np.concatenate([code, np.zeros(PACKED, code.dtype)]).astype(np.uint64)
    ends = np.flatnonzero(code == 0)
    left = ends[np.cumsum(code == 0) - (code == 0)] - np.arange(len(code))
    key = np.zeros(len(code), np.uint64)
    for i in range(PACKED):
        key = key << np.uint64(7) | np.where(left >= i, padded[i:len(code) + i], np.uint64(0))
    known = PACKED
    while known <= left.max():
        # twice as many characters: the rank of the first ones, then of those after them
        rank = np.unique(key, return_inverse=True)[1]
        later = np.minimum(np.arange(len(code)) + known, len(code) - 1)
        key = rank * len(code) + np.where(left >= known, rank[later], 0)
        known *= 2
    return np.argsort(key, kind="stable")


def _searched(frame: pd.DataFrame) -> pd.DataFrame:
    """For each query of one index, how many near words it has there and the most frequent one."""
    backwards = bool(frame["side"].iloc[0])
    own = frame[frame["change"].isna()].sort_values("word")
    asked = frame[frame["change"].notna()]
    known, n = own["word"].tolist(), own["n"].to_numpy()
    if not known or asked.empty:
        return pd.DataFrame({"word": [], "n_near": [], "near": [], "near_n": []}, dtype=object)
    index = SuffixIndex([w[::-1] for w in known] if backwards else known)
    words = np.array(asked["word"].tolist(), object)
    sizes, changes = np.array([len(w) for w in words]), asked["change"].to_numpy().astype(int)
    query, found = [], []
    for size, change in np.unique(np.stack([sizes, changes]), axis=1).T.tolist():
        at = np.flatnonzero((sizes == size) & (changes == change))
        letters = np.frombuffer("".join(words[at]).encode("utf-32-le"), np.uint32).reshape(-1, size)
        q, w = index.near(letters[:, ::-1] if backwards else letters, change, backwards)
        query.append(at[q])
        found.append(w)
    query, found = np.concatenate(query), np.concatenate(found)
    order = np.lexsort([found, -n[found], query])
    query, found = query[order], found[order]
    first = np.flatnonzero(np.diff(query, prepend=-1))
    return pd.DataFrame({"word": pd.Series(words[query[first]], dtype=object), "n_near": np.diff(first, append=len(query)),
                         "near": pd.Series(np.array(known, object)[found[first]], dtype=object), "near_n": n[found[first]]})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Words with near ones: how many, and the most frequent (the first one of a tie) with its count.

    ``vocabulary`` has distinct words of at least three characters with their counts ``n``.
    """
    size = F.length("word")
    # what a near word of the same length or one character less or more must share, from either end
    start, end = F.expr("left(word, (size - 1) div 2)"), F.expr("right(word, size div 2)")

    def keyed(rows: DataFrame) -> DataFrame:
        sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.xxhash64("size", end).alias("key")),
                                  F.struct(F.lit(1).alias("side"), F.xxhash64("size", start).alias("key"))))
        return rows.withColumn("to", sides).select("word", "n", "change", "to.side", "to.key")

    own = keyed(vocabulary.select("word", "n", size.alias("size"), F.lit(None).cast("int").alias("change")))
    asked = keyed(vocabulary.select("word", "n", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("change"))
                  .withColumn("size", size + F.col("change")))
    total = vocabulary.agg(F.sum(size + 1)).first()[0] or 0
    heavy = written(own.groupBy("side", "key").agg(F.ceil(F.sum(size + 1) / BLOCK).cast("int").alias("shares"))
                    .where("shares > 1"), "common-halves")
    if heavy.isEmpty():
        rows = own.union(asked).withColumn("share", F.lit(0))
    else:
        # words that share a very common half are dealt to several indexes, and queries go to each
        shares = F.coalesce("shares", F.lit(1))
        own = own.join(heavy, ["side", "key"], "left").withColumn("share", F.pmod(F.hash("word"), shares))
        asked = (asked.join(heavy, ["side", "key"], "left")
                 .withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))))
        columns = ["word", "n", "change", "side", "key", "share"]
        rows = own.select(columns).union(asked.select(columns))
    rows = rows.select("side", F.pmod(F.hash("key", "share"), F.lit(total // BLOCK + 1)).alias("part"), "change", "word", "n")

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in groups(frames, ["side", "part"]):
            yield _searched(frame)

    found = (rows.repartition("side", "part").sortWithinPartitions("side", "part")
             .mapInPandas(task, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.n")).alias("near_n")))


def followed(forms: DataFrame) -> DataFrame:
    """The last word (root) that each word of ``forms`` (word, form) leads to.

    Every round doubles the steps that a word has gone. Forms may not lead in a circle.
    """
    steps = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = written(steps.join(further, "root", "left")
                        .select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")),
                        "roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def spelling_forms(vocabulary: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word with the form that it is probably a variant of.

    The form is the most frequent near word, the first one of a tie, if it is at least
    ``ratio`` (two or more) times as frequent. ``root`` is the last word on the way from
    form to form, or the word itself. ``vocabulary`` has distinct words of at least
    three characters with their counts ``n``.
    """
    variant = F.col("near_n") >= ratio * F.col("n")
    near = written(vocabulary.join(near_words(vocabulary), "word", "left")
                   .select("word", F.when(variant, F.col("near")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(variant, F.col("near_n")).alias("form_n")), "near-words")
    return (near.join(followed(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def letter_runs(documents: DataFrame, least: int) -> DataFrame:
    """(doc_id, word): the runs of at least ``least`` Latin letters of each text, A-Z as a-z.

    A null text has none.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(f"{_LETTERS}{{{least},}}"), 0)).alias("word"))


def with_typing_errors(runs: DataFrame, one_in: int = 97) -> DataFrame:
    """``runs`` with one character missing from about every ``one_in``-th word of a document.

    Which word loses which character follows from a checksum of document and word, so
    the errors are the same in every run. They show how well variants are found.
    """
    code = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "word"))
    at = (code % F.length("word")).cast("int")
    cut = F.concat(F.col("word").substr(F.lit(1), at), F.col("word").substr(at + 2, F.length("word")))
    return runs.withColumn("word", F.when(code % one_in == 0, cut).otherwise(F.col("word")))


def frequent_words(runs: DataFrame, length: int = 5, least: int = 3) -> DataFrame:
    """Words of at least ``length`` characters that occur at least ``least`` times, with their counts."""
    return (runs.where(F.length("word") >= length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least))


def spelling_forms_job(spark: SparkSession, folder: str) -> DataFrame:
    """The forms of all frequent words of the documents, with made-up typing errors among them."""
    runs = with_typing_errors(letter_runs(read_corpus(spark, folder, "documents"), 5))
    return spelling_forms(written(frequent_words(runs), "vocabulary"))
