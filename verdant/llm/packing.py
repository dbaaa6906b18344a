"""Packing tokenised documents into as few fixed-length sequences as possible.

Pieces of one length are interchangeable, so the packing is planned on the
histogram of lengths alone, which has at most as many entries as a sequence has
tokens. The configuration linear program (how often to use each set of lengths
that fits one sequence) is solved by multiplicative weights; a knapsack dynamic
program finds the best set under the current weights. Whole uses are kept, and
the pieces left over are packed best fit.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.tables import read_corpus, written
from verdant.llm.tokens import encoder

SEQUENCE = 1024
END = 2
# Most rounds of the program, the share of what is left that one round uses, and
# the distance from the lower bound at which it ends.
ROUNDS, STEP, GAP = 600, 0.3, 0.001
# Pieces numbered in one task; more of one length are numbered by several.
NUMBERED = 200_000


def best_set(values: np.ndarray, lengths: np.ndarray, room: int) -> tuple[float, Counter]:
    """The most valuable multiset of lengths that fits into ``room``."""
    best, pick = np.zeros(room + 1), np.full(room + 1, -1)
    for space in range(1, room + 1):
        best[space], pick[space] = best[space - 1], -1
        fits = int(np.searchsorted(lengths, space, "right"))
        if fits:
            worth = values[:fits] + best[space - lengths[:fits]]
            i = int(worth.argmax())
            if worth[i] > best[space]:
                best[space], pick[space] = worth[i], i
    chosen: Counter = Counter()
    space = room
    while space > 0:
        if pick[space] < 0:
            space -= 1
        else:
            chosen[int(lengths[pick[space]])] += 1
            space -= int(lengths[pick[space]])
    return float(best[room]), chosen


def configurations(histogram: dict[int, int], room: int, rounds: int, enough: float) -> tuple[Counter, float]:
    """How often to use each configuration, and a lower bound on all sequences.

    A piece's weight is its length, raised where a length has more left to cover
    than others; each round uses the best set under these weights for a share of
    what is left. Any weights divided by the best set's value are a feasible dual
    solution, so they bound every packing from below. Ends early once the bound
    reaches ``enough``.
    """
    lengths = np.array(sorted(histogram))
    need = np.array([histogram[n] for n in lengths.tolist()], float)
    left, uses, bound = need.copy(), Counter(), 0.0
    for _ in range(rounds):
        some = np.flatnonzero(left > 0)
        if not len(some) or bound >= enough:
            break
        behind = left[some] / need[some]
        weight = lengths[some] / room * np.exp(behind - behind.mean())
        if not uses:
            weight = lengths[some] / room
        value, chosen = best_set(weight, lengths[some], room)
        bound = max(bound, float(weight @ need[some]) / value)
        at = np.searchsorted(lengths, list(chosen))
        each = np.array(list(chosen.values()), float)
        times = STEP * float((left[at] / each).min())
        times = times if times >= 1 else float((left[at] / each).min())
        left[at] = np.maximum(0, left[at] - each * times)
        left[left < 1e-6] = 0
        uses[tuple(sorted(chosen.items(), reverse=True))] += times
    return uses, bound


def plan(histogram: dict[int, int], room: int, rounds: int = ROUNDS) -> list[tuple[tuple, int]]:
    """Configurations ((length, pieces), ...) and how many sequences use each.

    Together they hold exactly the pieces of the histogram. The program starts
    from the configurations of a best-fit packing and keeps them unless its own,
    rounded down and filled up, need fewer sequences.
    """
    full = [(((room, 1),), histogram[room])] if histogram.get(room) else []
    need = {n: k for n, k in histogram.items() if k and n < room}
    if not need:
        return full
    start = _best_fit(dict(need), room)
    total = sum(times for _, times in start)
    uses, _ = configurations(need, room, rounds, (1 - GAP) * total)
    out = []
    for chosen, times in uses.most_common():
        whole = min(int(times), *(need[n] // k for n, k in chosen))
        if whole > 0:
            out.append((chosen, whole))
            for n, k in chosen:
                need[n] -= whole * k
    out += _best_fit({n: k for n, k in need.items() if k}, room)
    return full + min(out, start, key=lambda p: sum(times for _, times in p))


def _best_fit(left: dict[int, int], room: int) -> list[tuple[tuple, int]]:
    """Fill sequence after sequence with the longest pieces that still fit.

    Equal sequences are made at once, so the work depends on the number of
    different lengths, not on the number of pieces.
    """
    out = []
    while left:
        chosen, space = Counter(), room
        for n in sorted(left, reverse=True):
            k = min(space // n, left[n])
            if k:
                chosen[n] += k
                space -= n * k
        times = min(left[n] // k for n, k in chosen.items())
        out.append((tuple(sorted(chosen.items(), reverse=True)), times))
        for n, k in chosen.items():
            left[n] -= times * k
            if not left[n]:
                del left[n]
    return out


def pieces(documents: DataFrame, vocabulary: str, room: int = SEQUENCE) -> DataFrame:
    """Token pieces of each document: doc_id, piece, start, length, ids_crc32.

    A document is its token ids and an end mark. Only documents longer than
    ``room`` are cut, into pieces of that length; the first may be shorter.
    """
    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary)
        for frame in frames:
            rows = []
            for doc, text in zip(frame["doc_id"].array, frame["text"]):
                ids = np.append(encode(text or ""), END).astype("<u4")
                start, end = 0, len(ids) % room or min(room, len(ids))
                piece = 0
                while start < len(ids):
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end, piece = end, end + room, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        task, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(cut: DataFrame, room: int = SEQUENCE) -> DataFrame:
    """``cut`` (with a column length) with sequence_id and offset of each piece.

    Sequences are filled from offset 0 without gaps. Equal rows each get their
    own place; an empty table gives an empty one.
    """
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots, sequence = [], 0
    used: Counter = Counter()
    for chosen, times in plan(counts, room):
        offset = 0
        for n, k in chosen:
            slots.append((n, used[n], used[n] + k * times, k, sequence, offset))
            used[n] += k * times
            offset += n * k
        sequence += times
    parts = max(counts.values(), default=1) // NUMBERED + 1
    order = [F.col(f"`{c}`") for c in cut.columns]
    dealt = cut.withColumn("__part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    per_part = dealt.groupBy("length", "__part").agg(F.count(F.lit(1)).alias("__n"))
    before = per_part.select("length", "__part", (F.sum("__n").over(
        Window.partitionBy("length").orderBy("__part")) - F.col("__n")).alias("__before"))
    numbered = (dealt.withColumn("__row", F.row_number().over(
        Window.partitionBy("length", "__part").orderBy(*order)) - 1)
        .join(before, ["length", "__part"]).withColumn("__row", F.col("__row") + F.col("__before")))
    # one row for each length of a configuration: bounded by the length of a sequence
    table = cut.sparkSession.createDataFrame(
        slots, "__length long, __from long, __to long, __each long, __sequence long, __offset long")
    at = F.col("__row") - F.col("__from")
    return (numbered.join(F.broadcast(table), (F.col("length") == F.col("__length"))
                          & (F.col("__row") >= F.col("__from")) & (F.col("__row") < F.col("__to")))
            .select(*order, (F.col("__sequence") + F.floor(at / F.col("__each"))).alias("sequence_id"),
                    (F.col("__offset") + at % F.col("__each") * F.col("length")).alias("offset")))


def packed(documents: DataFrame, vocabulary: str | None = None, room: int = SEQUENCE) -> DataFrame:
    """All documents cut, if need be, and packed; null text counts as empty."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(written(pieces(documents, vocabulary, room), "pieces"), room)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into training sequences of 1024 tokens."""
    return packed(read_corpus(spark, folder, "documents"))
