"""Long passages that occur more than once, found by sorting suffixes deep and shallow.

Any two equal passages contain the same anchors: runs of bytes whose hash is the least
within reach. Only places around anchors that occur repeatedly can hold a repeated
passage. Their surroundings are sorted twice, by what follows the anchor and by what comes
before it read backwards: multikey quicksort orders them to a shallow depth, and blind
tries order those that agree for longer. The lengths that neighbours have in common then
say which whole passages are equal, without comparing all pairs.

Equal surroundings are counted before they are sorted, so thousands of copies of a text
weigh as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.graph import groups
from verdant.llm.tables import probably_in, read_corpus, written

# Bytes whose anchors are sought in one go.
SLICE = 1 << 20
# Depth up to which quicksort orders the surroundings, and the bytes it looks at together.
SHALLOW, STEP = 32, 8
# Different surroundings of one anchor that a task sorts; more are compared by hash.
SORTED = 100_000
# An odd multiplier and its inverse modulo 2**64.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2**64."""
    return np.cumprod(np.array([1] + [base] * n, np.uint64), dtype=np.uint64)


_UP, _DOWN = _powers(_FACTOR, SLICE + 4096), _powers(_INVERSE, SLICE + 4096)


def _windowed(values: np.ndarray, size: int, best: np.ufunc, rest: int) -> np.ndarray:
    """The least or greatest of every ``size`` neighbouring values, from running ones within blocks."""
    n = len(values) - size + 1
    blocks = np.concatenate([values, np.full(-len(values) % size, rest, values.dtype)]).reshape(-1, size)
    after = best.accumulate(blocks, axis=1).ravel()
    before = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(before[:n], after[size - 1:size - 1 + n])


class Anchors:
    """Finds the anchors of texts for passages of ``length`` bytes."""

    def __init__(self, length: int):
        self.length, self.size = length, max(1, length // 2)
        self.reach = length - self.size

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the anchors, and hashes of each anchor and of its surroundings."""
        found = []
        for start in range(0, len(text), SLICE):
            first = max(0, start - self.length)
            part = np.frombuffer(text, np.uint8)[first:start + SLICE + 2 * self.length]
            if len(part) >= self.length:
                at, *hashes = self._slice(part)
                own = (at + first >= start) & (at + first < start + SLICE)
                found.append([at[own] + first, *(h[own] for h in hashes)])
        return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 3

    def _slice(self, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * _UP[:len(part)])])
        runs = sums[self.size:] - sums[:-self.size]
        runs *= _DOWN[:len(runs)]
        runs ^= runs >> np.uint64(31)
        least = _windowed(runs, self.reach + 1, np.minimum, 2**64 - 1)
        edge = np.zeros(self.reach, np.uint64)
        at = np.flatnonzero(runs == _windowed(np.concatenate([edge, least, edge]), self.reach + 1, np.maximum, 0))
        low, high = np.maximum(at - self.reach, 0), np.minimum(at + self.length, len(part))
        around = (sums[high] - sums[low]) * _DOWN[low]
        around ^= (around >> np.uint64(29)) + (at - low).astype(np.uint64) * np.uint64(1 << 32) + (high - at).astype(np.uint64)
        return at, runs[at].view(np.int64), (around * np.uint64(_FACTOR)).view(np.int64)

    def thinned(self, at: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Which anchors to keep where a short pattern repeats for long, and those stretches.

        Every passage inside such a stretch occurs again one pattern further, and equal
        passages elsewhere meet the anchors at its ends.
        """
        keep, stretches = np.ones(len(at), bool), []
        same = (np.diff(anchor) == 0) & (np.diff(at) <= self.size)
        apart = np.diff(at)
        cuts = np.flatnonzero(~same | np.concatenate([[False], apart[1:] != apart[:-1]])[:len(same)])
        for first, last in zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(at) - 1]):
            if last > first and at[last] - at[first] > 5 * self.length:
                stretches.append((int(at[first]), int(at[last]) + self.size))
                own = at[first:last + 1]
                keep[first:last + 1] = (own <= at[first] + 2 * self.length) | (own >= at[last] - 2 * self.length)
        return keep, stretches


def common(a: bytes, b: bytes) -> int:
    """The number of bytes that both begin with."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


class BlindTrie:
    """Orders strings by looking at single bytes on the way down and at one whole string at the end."""

    def __init__(self, strings: list[bytes], items: list[int]):
        self.strings = strings
        self.root: tuple[int, dict] | list[int] = [items[0]]
        for item in items[1:]:
            self._add(item)

    def _add(self, item: int) -> None:
        own, node = self.strings[item], self.root
        while isinstance(node, tuple):
            at, below = node
            node = below.get(own[at] if at < len(own) else -1) or next(iter(below.values()))
        other = self.strings[node[0]]
        equal = common(own, other)
        if equal == len(own) == len(other):
            node.append(item)
            return
        # go down again, to where the strings part
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < equal:
            above = node[1], own[node[0]]
            node = above[0][above[1]]
        leaf, byte = [item], own[equal] if equal < len(own) else -1
        if isinstance(node, tuple) and node[0] == equal:
            node[1][byte] = leaf
            return
        new = (equal, {other[equal] if equal < len(other) else -1: node, byte: leaf})
        if above:
            above[0][above[1]] = new
        else:
            self.root = new

    def ordered(self) -> list[int]:
        out, left = [], [self.root]
        while left:
            node = left.pop()
            if isinstance(node, tuple):
                left += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                out += node
        return out


def sorted_strings(strings: list[bytes]) -> list[int]:
    """The positions of ``strings`` in order: quicksort at first, blind tries for long common beginnings."""
    out, left = [], [(0, list(range(len(strings))))]
    while left:
        depth, items = left.pop()
        if len(items) < 2:
            out += items
        elif depth >= SHALLOW:
            out += BlindTrie(strings, items).ordered()
        else:
            pivot = strings[items[len(items) // 2]][depth:depth + STEP]
            parts: tuple[list[int], ...] = [], [], []
            for item in items:
                key = strings[item][depth:depth + STEP]
                parts[(key >= pivot) + (key > pivot)].append(item)
            # strings that end here are equal; the others go on behind the bytes that agree
            left += [(depth, parts[2]), (depth + STEP if len(pivot) == STEP else SHALLOW, parts[1]), (depth, parts[0])]
    return out


def repeated_offsets(before: list[bytes], after: list[bytes], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, the least and greatest distance before it where a passage begins that another one has too.

    The least is greater where there is none. All passages around one anchor overlap, so
    these two cover the others. A passage has ``reach`` bytes besides the anchor. ``before`` is read backwards from
    the anchor. Two passages are equal if they agree in their part before the anchor and
    in the rest. For every way to part them, anchors that agree on one side stand together
    in that side's order; its groups only change where the common length of two neighbours
    says so.
    """
    n = len(after)
    sides = []
    for strings in (before, after):
        order = sorted_strings(strings)
        sides.append((np.array(order), np.array([common(strings[a], strings[b]) for a, b in zip(order, order[1:])], np.int64)))
    (left, left_common), (right, right_common) = sides
    changes = np.unique(np.concatenate([[0, reach + 1], left_common + 1, reach - right_common]))
    changes = changes[(changes >= 0) & (changes <= reach + 1)]
    first, last = np.full(n, reach + 1), np.full(n, -1)
    group = np.zeros(n, np.int64)
    for offset, following in zip(changes[:-1].tolist(), changes[1:].tolist()):
        group[left] = np.concatenate([[0], np.cumsum(left_common < offset)]) * n
        group[right] += np.concatenate([[0], np.cumsum(right_common < reach - offset)])
        _, at, size = np.unique(group, return_inverse=True, return_counts=True)
        found = size[at] > 1
        first[found] = np.minimum(first[found], offset)
        last[found] = following - 1
    return first, last


def _places(texts: DataFrame, length: int) -> DataFrame:
    """The anchors of each text, and stretches of short patterns as rows without an anchor."""
    names = ["key", "at", "before", "after", "anchor", "around"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Anchors(length)
        for batch in batches:
            found = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                text = text.encode("utf-8", "replace")
                at, anchor, around = finder.of(text)
                if len(at):
                    keep, stretches = finder.thinned(at, anchor)
                    at = at[keep]
                    found.append((np.full(len(at), key), at, np.minimum(at, finder.reach), np.minimum(len(text) - at, length),
                                  anchor[keep], around[keep], np.zeros(len(at), bool)))
                    found += [tuple(np.array([v]) for v in (key, start, 0, end - start, 0, 0, True)) for start, end in stretches]
            if found:
                *columns, stretch = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind, mask=stretch if name == "anchor" else None)
                     for name, column, kind in zip(names, columns, types)], names)

    return texts.mapInArrow(task, "key long, at int, before int, after int, anchor long, around long")


def _compared(strings: DataFrame, reach: int) -> DataFrame:
    """How far before each anchor passages begin, at least and at most, that other surroundings hold too."""
    columns = "anchor", "around", "first", "last"

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for frame in groups(frames, ["anchor"]):
            first, last = repeated_offsets([bytes(b)[::-1] for b in frame["left"]], [bytes(b) for b in frame["right"]], reach)
            some = first <= last
            if some.any():
                found.append((frame["anchor"].to_numpy()[some], frame["around"].to_numpy()[some], first[some], last[some]))
                size += len(first)
            if size > 50_000:
                yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))))
                found, size = [], 0
        if found:
            yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))))

    return (strings.repartition("anchor").sortWithinPartitions("anchor")
            .mapInPandas(task, "anchor long, around long, first int, last int"))


def _hashed(strings: DataFrame, reach: int) -> DataFrame:
    """The same as ``_compared``, by the hash of each single passage, for anchors with very many surroundings."""
    left = F.length("left")
    offset = F.explode(F.sequence(F.greatest(F.lit(0), reach - F.length("right")), F.least(left, F.lit(reach))))
    passage = F.concat(F.expr("substring(left, length(left) - first + 1, first)"), F.expr(f"substring(right, 1, {reach} - first)"))
    each = (strings.where(left + F.length("right") >= reach).withColumn("first", offset)
            .select("anchor", "around", "first", F.xxhash64("anchor", "first", passage).alias("a"), F.hash(passage).alias("b")))
    twice = each.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return each.join(twice, ["a", "b"]).select("anchor", "around", "first", F.col("first").alias("last"))


def _merged(spans: DataFrame) -> DataFrame:
    """(key, spans): overlapping and touching stretches of each text made one, in order."""
    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for own in frame["spans"]:
                own = np.sort(own)
                start, end = own >> 32, np.maximum.accumulate(own & 0xFFFFFFFF)
                cut = np.flatnonzero(start[1:] > end[:-1])
                out.append(start[np.concatenate([[0], cut + 1])] << 32 | end[np.concatenate([cut, [len(own) - 1]])])
            yield pd.DataFrame({"key": frame["key"], "spans": out})

    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    return (spans.select("key", packed.alias("span")).groupBy("key").agg(F.collect_set("span").alias("spans"))
            .mapInPandas(task, "key long, spans array<long>")
            .select("key", F.transform("spans", lambda span: F.struct(
                F.shiftright(span, 32).cast("int").alias("start"), (span % (1 << 32)).cast("int").alias("end"))).alias("spans")))


def _texts(documents: DataFrame) -> DataFrame:
    return documents.where("text is not null").select(F.xxhash64("doc_id", "text").alias("key"), "text")


def repeated_passages(documents: DataFrame, length: int = 400) -> DataFrame:
    """The bytes of each text that lie in a passage of ``length`` bytes that occurs again.

    ``documents`` needs doc_id and text; other columns are ignored. A passage may occur
    again in the same text, overlapping itself, or in another one; passages never cross
    texts. Returns, for texts with such bytes, (key, spans): a hash of doc_id and text, and
    separate stretches (start, end) in order, in bytes, end exclusive. Null and shorter
    texts have none. A row that occurs twice repeats itself as a whole.

    Anchors and equal surroundings are told by 64-bit hashes, different surroundings are
    compared byte by byte.
    """
    texts, finder = _texts(documents), Anchors(length)
    places = written(_places(texts, length), "anchors")
    anchors = places.where("anchor is not null")
    twice = written(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    repeated = written(probably_in(anchors, twice, "anchor").join(twice, "anchor"), "repeated-places")

    windows = written(repeated.groupBy("anchor", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "at", "before", "after")).alias("place"))
        .select("anchor", "around", "n", "place.*"), "surroundings")
    kinds = windows.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    # different surroundings of one anchor are cut out of their texts and compared
    mixed = written(windows.join(kinds, "anchor").select(*windows.columns, (F.col("kinds") > SORTED).alias("crowded")), "mixed")
    wanted = mixed.groupBy("key").agg(F.collect_list(F.struct("anchor", "around", "crowded", "at", "before", "after")).alias("wanted"))
    cut = F.transform(F.array(F.encode("text", "utf-8")), lambda text: F.transform("wanted", lambda w: F.struct(
        w["anchor"].alias("anchor"), w["around"].alias("around"), w["crowded"].alias("crowded"),
        F.substring(text, w["at"] - w["before"] + 1, w["before"]).alias("left"),
        F.substring(text, w["at"] + finder.size + 1, w["after"] - finder.size).alias("right"))))[0]
    strings = probably_in(texts, mixed, "key").join(wanted, "key").select(F.inline(cut))
    offsets = _compared(strings.where("not crowded").drop("crowded"), finder.reach)
    if not mixed.where("crowded").isEmpty():
        offsets = offsets.union(_hashed(strings.where("crowded"), finder.reach))

    # surroundings that occur twice repeat every passage in them
    whole = (windows.where(f"n > 1 and before + after >= {length}")
             .select("anchor", "around", (length - F.col("after")).alias("first"), F.col("before").alias("last")))
    # written, so that Spark can split the join for surroundings that thousands of copies share
    offsets = written(offsets.union(whole).groupBy("anchor", "around")
                      .agg(F.min("first").alias("first"), F.max("last").alias("last")), "repeated-offsets")
    spans = (repeated.join(offsets, ["anchor", "around"])
             .select("key", (F.col("at") - F.col("last")).alias("start"), (F.col("at") - F.col("first") + length).alias("end")))
    patterns = places.where("anchor is null").select("key", F.col("at").alias("start"), (F.col("at") + F.col("after")).alias("end"))
    return _merged(spans.union(patterns))


def without_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """(key, kept): the bytes that are left of each text that has ``spans``, joined together."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, start, end in zip(*(batch.column(c).to_pylist() for c in ("text", "start", "end"))):
                text = text.encode("utf-8", "replace")
                kept.append(b"".join(text[a:b] for a, b in zip([0, *end], [*start, len(text)])))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(kept, pa.binary())], ["key", "kept"])

    return (probably_in(_texts(documents), spans, "key").join(spans, "key")
            .select("key", "text", F.col("spans.start").alias("start"), F.col("spans.end").alias("end"))
            .mapInArrow(task, "key long, kept binary"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its bytes repeat a passage, and a hash of the others."""
    documents = read_corpus(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    spans = written(repeated_passages(documents).withColumn("n_removed", removed), "repeated-passages")
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.octet_length(
        F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("whole"))
    rows = rows.join(spans.select("key", "n_removed", F.size("spans").cast("long").alias("n_spans")), "key", "left")
    # only texts that lose a part of their bytes are needed once more
    partly = spans.join(rows.where("n_removed < n_bytes").select("key").distinct(), "key", "left_semi")
    kept = without_spans(documents, written(partly, "shortened")).select("key", F.sha2("kept", 256).alias("part")).dropDuplicates(["key"])
    return (rows.join(kept, "key", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
                    F.coalesce("part", F.when(F.col("n_removed").isNull(), F.col("whole")), F.sha2(F.lit(""), 256))
                    .alias("kept_sha256")))
