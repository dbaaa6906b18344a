"""Quality rules learnt as an ordered decision list.

Sequential covering learns one rule after another from labelled documents: a
conjunction of thresholds on text statistics grows until it covers no good
document, is pruned on documents it has not seen, and is kept only if it stays
precise there. The list becomes one Spark conditional expression.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.tables import read_corpus, written

# Labelled documents to learn from, about; and thresholds tried per statistic.
TRAINING_ROWS, THRESHOLDS = 20_000, 40
# What a rule must reach on unseen documents, and the bad ones it must cover.
PRECISION, SUPPORT = 0.99, 5
REPEAT = 8

FEATURES = ["word_length", "symbols_per_word", "upper_share", "digit_share", "dup_line_share",
            "repeat_share"]

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def _repeated(words: Column) -> Column:
    """Words that lie in a run of ``REPEAT`` words occurring twice or more."""
    def covered(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(order, lambda s: F.filter(F.transform(s, lambda x, i: F.when(
            (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]), x["i"])), lambda i: i.isNotNull()))
        total = F.aggregate(F.sort_array(again), F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")), lambda acc, i: F.struct(
            (i + REPEAT).alias("upto"), (acc["n"] + F.least(F.lit(REPEAT), i + REPEAT - acc["upto"])).alias("n")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), total["n"]).otherwise(F.lit(0))

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT + 1)
    return F.when(F.size(words) > REPEAT, _let(
        F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, REPEAT))), covered)).otherwise(F.lit(0))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts of each whole text: words, their characters, symbols and repetitions.

    Null text counts as empty. Returns one row per input row, with doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, _SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return documents.select(
        "doc_id",
        _let(words, lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated(w).alias("n_repeat_words"))).alias("w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
        F.regexp_count(text, F.lit(r"[0-9]")).alias("n_digits"),
        _let(lines, lambda a: F.struct(
            F.size(a).alias("n"), (F.size(a) - F.size(F.array_distinct(a))).alias("dup"))).alias("l"),
    ).select("doc_id", *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in (
        "w.n_words", "w.word_chars", "n_symbols", "w.n_repeat_words", "n_upper", "n_digits")],
        F.col("l.dup").cast("long").alias("n_dup_lines"), F.col("l.n").cast("long").alias("n_lines"))


def with_features(statistics: DataFrame) -> DataFrame:
    """``statistics`` with the shares that rules use; 0 for texts without words."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    shares = [F.col("word_chars") / words, F.col("n_symbols") / words, F.col("n_upper") / chars,
              F.col("n_digits") / chars, F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
              F.col("n_repeat_words") / words]
    return statistics.withColumns(dict(zip(FEATURES, shares, strict=True)))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold


Rule = tuple[Condition, ...]


def learn(rows: Sequence[Sequence[float]], bad: Sequence[bool], features: Sequence[str] = FEATURES,
          seed: int = 11) -> list[Rule]:
    """Rules, most important first, each covering bad rows that earlier ones leave.

    Sets of rows are whole numbers with one bit per row.
    """
    tests: dict[Condition, int] = {}
    for j, name in enumerate(features):
        values = sorted({r[j] for r in rows})
        cuts = {(values[i] + values[i + 1]) / 2 for i in range(0, len(values) - 1, max(1, len(values) // THRESHOLDS))}
        for cut in sorted(cuts):
            above = sum(1 << i for i, r in enumerate(rows) if r[j] > cut)
            tests[Condition(name, True, cut)] = above
            tests[Condition(name, False, cut)] = (1 << len(rows)) - 1 & ~above
    bad_rows = sum(1 << i for i, b in enumerate(bad) if b)
    chance = random.Random(seed)
    grow = sum(1 << i for i in range(len(rows)) if chance.random() < 2 / 3)
    everything = (1 << len(rows)) - 1
    left, rules = everything, []

    def precision(covered: int) -> float:
        return (covered & bad_rows).bit_count() / max(1, covered.bit_count())

    while (left & bad_rows).bit_count() >= SUPPORT:
        rule, covered = [], left & grow
        while precision(covered) < 1:
            have, share = (covered & bad_rows).bit_count(), precision(covered)
            # bad rows kept, times how much purer the rule becomes
            best = max(tests, key=lambda c: ((covered & tests[c] & bad_rows).bit_count()
                                             * (precision(covered & tests[c]) - share)), default=None)
            if best is None or not have or precision(covered & tests[best]) <= share:
                break
            rule.append(best)
            covered &= tests[best]
        unseen = left & ~grow & everything

        def worth(length: int) -> tuple[float, int]:
            own = reduce(lambda a, c: a & tests[c], rule[:length], unseen)
            good = own.bit_count() - (own & bad_rows).bit_count()
            return ((own & bad_rows).bit_count() - 20 * good, -length)

        if not rule:
            break
        rule = rule[:max(range(1, len(rule) + 1), key=worth)]
        covered = reduce(lambda a, c: a & tests[c], rule, left)
        if precision(covered & unseen) < PRECISION or precision(covered) < PRECISION or (
                covered & bad_rows).bit_count() < SUPPORT:
            break
        rules.append(tuple(rule))
        left &= ~covered
    return rules


def decision(rules: Sequence[Rule]) -> Column:
    """The number of the first rule that applies, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(reduce(lambda a, b: a & b, [c.column() for c in rule]), F.lit(i)).otherwise(out)
    return out


def quality_rules(statistics: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn from the documents that ``labels`` (doc_id, quality) marks as good (1) or bad (0).

    About ``rows`` of them are used, chosen by a hash of the id.
    """
    labels = labels.where("quality is not null").select("doc_id", "quality")
    share = int(min(1.0, rows / max(1, labels.count())) * 2**20)
    found = (with_features(statistics).join(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < share), "doc_id")
             .orderBy("doc_id", *FEATURES).select("quality", *FEATURES).collect())
    return learn([r[1:] for r in found], [r[0] == 0 for r in found])


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by fixed minimum rules and by rules learnt from the labels."""
    statistics = written(text_statistics(read_corpus(spark, folder, "documents")), "text-statistics")
    rules = quality_rules(statistics, read_corpus(spark, folder, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (with_features(statistics).withColumn("rule", decision(rules)).withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))
