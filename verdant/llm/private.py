"""Personal data: fixed patterns, and terms that give away whom a text is about.

Addresses, card and phone numbers are found by patterns. They are the protected
entities. A word near an entity also discloses it if, over the whole corpus, the
word appears with that entity far more often than chance: the information
log2(P(entity | word) / P(entity)) is most of what there is to know about the entity,
-log2 P(entity), and most of the word's own uses are next to the entity. Such words are generalised to a placeholder wherever they occur.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.tables import read_corpus, written

# Runs are possessive, and looked at from their start only, so that the time
# stays in proportion to the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = [*PATTERNS, "term"]

# Words on each side of an entity that may disclose it; share of the entity's own
# information and share of the word's uses from which it does; different surroundings
# it needs, so that copies of one text prove nothing, and bits of information over all
# of them, so that chance does not make a rare word disclose a frequent entity.
NEAR, KNOWN, SHARE, CONTEXTS, EVIDENCE = 5, 0.8, 0.5, 3, 24.0

_SPACE = r"[\x20\x09-\x0D]+"
_SPANS = "array<struct<kind:int,start:int,end:int,value:string>>"


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, i: acc + _let(
        F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1),
        lambda d: F.when(d > 9, d - 9).otherwise(d)))
    return total % 10 == 0


def _octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: _let(F.ltrim(part, F.lit("0")), lambda p: (
        F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255"))))


def _valid(kind: str) -> Callable[[Column], Column]:
    """The check that a match of a kind must pass."""
    def check(span: Column) -> Column:
        digits = F.regexp_replace(span["value"], "[^0-9]", "")
        return {
            "email": F.lit(True), "ip": _octets(span["value"]), "phone": F.length(digits).between(8, 15),
            "card": F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)}[kind]

    return check


def _matches(text: Column, pattern: Column, kind: int) -> Column:
    """(kind, start, end, value) of all matches of a pattern, in code points.

    The text between matches and the matches take turns, so their lengths add up
    to the places.
    """
    def places(gaps: Column, values: Column) -> Column:
        return F.aggregate(values, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out")), lambda acc, v: _let(
            acc["at"] + F.length(F.get(gaps, F.size(acc["out"]))), lambda start: F.struct(
                (start + F.length(v)).alias("at"),
                F.concat(acc["out"], F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"),
                                                      (start + F.length(v)).alias("end"), v.alias("value")))).alias("out"))))["out"]

    return _let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda values: F.when(
        F.size(values) > 0, _let(F.split(text, pattern), lambda gaps: places(gaps, values))).otherwise(
            F.array().cast(_SPANS)))


def pattern_spans(text: Column) -> Column:
    """Personal data found by patterns: kinds in fixed order, then by place."""
    found = []
    for i, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = F.filter(_matches(text, F.lit(pattern), i), _valid(kind))
        found.append(F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(F.array().cast(_SPANS)))
    return F.concat(*found)


def disclosing_terms(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Words of ``texts`` that give away an entity, as rows of one column, term.

    ``found`` has the texts with entities and their ``spans``. Co-occurrences are
    counted over the whole corpus, once per surroundings.
    """
    sides = found.select("text", F.explode("spans").alias("s")).select(
        F.col("s.value").alias("entity"),
        F.slice(F.reverse(F.array_remove(F.split(F.substring("text", F.greatest(F.lit(1), F.col("s.start") - 199),
                                                             F.least(F.lit(200), F.col("s.start"))), _SPACE), "")), 1, NEAR).alias("before"),
        F.slice(F.array_remove(F.split(F.substring("text", F.col("s.end") + 1, F.lit(200)), _SPACE), ""), 1, NEAR).alias("after"))
    near = (sides.select("entity", F.xxhash64("before", "after").alias("around"),
                         F.explode(F.array_distinct(F.concat("before", "after"))).alias("term")).distinct())
    # a word that itself holds an address or number is covered by the patterns
    near = near.where(F.length("term") > 2).where(~F.col("term").rlike("[0-9@]"))
    total = near.select("around").distinct().count()
    of_entity = near.select("entity", "around").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    together = (near.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= CONTEXTS))
    close = near.select("term", "around").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("n_near"))
    own = -F.log2(F.col("n_entity") / F.lit(max(total, 1)))
    bits = own + F.log2(F.col("n_both") / F.col("n_near"))
    likely = written(together.join(of_entity, "entity").join(close, "term")
                     .where((bits >= KNOWN * own) & (F.col("n_both") * bits >= EVIDENCE))
                     .groupBy("term").agg(F.max("n_both").alias("n_both")), "likely-terms")
    if likely.isEmpty():
        return likely.select("term")
    # counted before the join, so that a frequent word costs one row there
    used = (texts.select(F.explode(F.split("text", _SPACE)).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("n_used")).join(likely, "term"))
    return used.where(F.col("n_both") >= SHARE * F.col("n_used")).select("term")


def personal_data(documents: DataFrame) -> DataFrame:
    """``spans`` of personal data in every row of ``documents`` (doc_id, text).

    Each span has kind (a position in ``KINDS``), start, end and value, in code
    points; spans are ordered by kind, then start. Null text counts as empty, and
    equal rows give equal results. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = written(texts.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text",
                                 pattern_spans(F.col("text")).alias("spans"))
                    .withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "patterns")
    terms = disclosing_terms(texts.select("text"), found.where("text is not null"))
    terms = written(terms, "terms")
    if terms.isEmpty():
        return found.select("doc_id", "spans")
    own = (texts.select(F.xxhash64("doc_id", "text").alias("key"), "text")
           .select("key", "text", F.explode(F.array_distinct(F.split("text", _SPACE))).alias("term")).join(terms, "term")
           .groupBy("key", "text").agg(F.concat_ws("|", F.sort_array(F.collect_set(F.concat(
               F.lit(r"\Q"), F.replace("term", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))))).alias("any")))
    pattern = F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), F.col("any"), F.lit(r")(?![^\x20\x09-\x0D])"))
    more = own.select("key", _matches(F.col("text"), pattern, len(PATTERNS)).alias("more"))
    return (found.join(more, "key", "left")
            .select("doc_id", F.concat("spans", F.coalesce("more", F.array().cast(_SPANS))).alias("spans")))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets.

    Where spans overlap, the first one stands for the part they share.
    """
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    done = F.aggregate(order, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] < acc["at"], acc["out"]).otherwise(F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), names[s["kind"]])).alias("out")))
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the personal data of every document."""
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return personal_data(read_corpus(spark, folder, "documents")).select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(PATTERNS)],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
