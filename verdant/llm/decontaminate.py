"""Benchmark passages inside documents, found by winnowed fingerprints.

Every run of ``GRAM`` words is hashed, and each window of consecutive hashes
keeps its smallest one. Two texts that share ``SPAN`` words share a whole window
and therefore a kept hash, so the join on kept hashes misses no such span. Each
hit is then extended along both texts by comparing the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.tables import read_corpus

SPAN, GRAM = 10, 5
WINDOW = SPAN - GRAM + 1
# Bits that hold a word's place: more than the words of the longest possible string.
_PLACE = (1 << 28) - 1

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters; A-Z count as a-z, null has none."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER),
                    r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _starts(n: Column, length) -> Column:
    """1 .. n - length + 1, or nothing."""
    return F.when(n >= length, F.sequence(F.lit(1), n - length + 1)).otherwise(F.array().cast("array<int>"))


def _fingerprints(tokens: Column) -> Column:
    """Kept (position, hash) of a word array: the smallest hash of each window."""
    def pick(hashes: Column) -> Column:
        # the place stands in the low bits, so that one minimum gives both
        placed = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long")))
        least = _let(placed, lambda p: F.transform(
            _starts(F.size(p), WINDOW), lambda i: F.array_min(F.slice(p, i, WINDOW))))
        return F.transform(F.array_distinct(least), lambda m: _let(
            m.bitwiseAND(F.lit(_PLACE)).cast("int"), lambda at: F.struct(
                (at + 1).alias("at"), F.get(hashes, at).alias("hash"))))

    return _let(tokens, lambda w: _let(
        F.transform(_starts(F.size(w), GRAM), lambda i: F.xxhash64(F.slice(w, i, GRAM))), pick))


def _runs(tokens: Column, lengths: list[int]) -> Column:
    """(position, hash) of every run of each of the given lengths."""
    def runs(w: Column, n: int) -> Column:
        return F.transform(_starts(F.size(w), n), lambda i: F.struct(
            i.alias("at"), F.xxhash64(F.lit(n), F.slice(w, i, n)).alias("hash")))

    return _let(tokens, lambda w: F.flatten(F.array(*[runs(w, n) for n in lengths])))


def _pairs(documents: DataFrame, items: DataFrame, marks) -> DataFrame:
    """Documents and items that share a mark, with the distance of its places in them."""
    of_text = documents.select("key", F.explode(marks(words(F.col("text")))).alias("m")).select(
        "key", F.col("m.at").alias("at"), F.col("m.hash").alias("hash"))
    of_item = items.select("item_id", F.explode(marks(F.col("item"))).alias("m")).select(
        "item_id", F.col("m.at").alias("start"), F.col("m.hash").alias("hash"))
    return (of_text.join(of_item, "hash")
            .select("key", "item_id", (F.col("at") - F.col("start")).alias("shift")).distinct())


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark words in each document, for every row of ``documents``.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. A window is a run of ``SPAN`` words of an item, or the
    whole of a shorter one; document words inside an occurrence of a window are
    hit. Returns doc_id, n_words, n_hit, and items: the ids (as text, sorted) of
    items with an occurring window. Null and wordless texts have no hits, items
    without words have no window, and equal items are all reported.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("item"))
             .where(F.size("item") > 0))
    pairs = _pairs(texts, items.where(F.size("item") >= SPAN), _fingerprints)
    short = [r[0] for r in items.select(F.size("item").alias("n")).where(F.col("n") < SPAN).distinct().collect()]
    if short:
        pairs = pairs.union(_pairs(texts, items.where(F.size("item") < SPAN), lambda w: _runs(w, sorted(short))))

    # windows of the item that stand in the text at the given distance
    span = F.least(F.size("item"), F.lit(SPAN))
    checked = (pairs.join(items, "item_id").join(texts.select("key", "text").distinct(), "key")
               .select("key", "item_id", span.alias("span"),
                       _let(words(F.col("text")), lambda w: F.transform(
                           F.filter(_starts(F.size("item"), span), lambda i: (i + F.col("shift") >= 1) & (
                               F.slice("item", i, span) == F.slice(w, F.greatest(i + F.col("shift"), F.lit(1)), span))),
                           lambda i: i + F.col("shift"))).alias("starts"))
               .where(F.size("starts") > 0))
    # the end of what is covered so far, and the number of words covered
    spans = F.array_sort(F.flatten(F.collect_set(F.transform(
        "starts", lambda s: F.struct(s.alias("a"), (s + F.col("span")).alias("b"))))))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")), lambda acc, s: F.struct(
        F.greatest(acc["upto"], s["b"]).alias("upto"),
        (acc["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(acc["upto"], s["a"]))).alias("n")))
    hits = (checked.groupBy("key").agg(spans.alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
            .select("key", covered["n"].cast("long").alias("n_hit"), "items"))
    return (texts.select("doc_id", "key", F.size(words(F.col("text"))).cast("long").alias("n_words"))
            .join(hits, "key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` that hold no benchmark window; rows keep all their columns."""
    gone = (benchmark_overlap(documents, benchmark).where("n_hit > 0")
            .select(F.col("doc_id").alias("__gone")).distinct())
    return documents.join(gone, documents["doc_id"].eqNullSafe(gone["__gone"]), "left_anti")


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mark every document that repeats a passage of a benchmark item."""
    found = benchmark_overlap(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
