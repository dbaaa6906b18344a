"""Which tokens of two tokenizers stand for the same text, from inverted pair bitmaps.

Both tokenizers cut the same bytes. Where cuts of both meet, a group of tokens ends,
and all tokens of a group are linked across the two sides. For every linked pair of
ids a compressed bitmap says which documents hold it, and further bitmaps (planes)
hold the binary digits of how often. Merging a pair's bitmaps and counting their bits
gives its frequency in the corpus; the same bitmaps then carry that frequency back to
each document as a score.

Bitmaps cover chunks of documents. Counting sends only numbers over the network, and
scoring sends each pair and chunk once, however many documents hold the pair.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.tables import read_corpus, written
from verdant.llm.tokens import encoder, token_bytes

# A chunk ends at so many documents or distinct links; a full bitmap has a bit for each document.
CHUNK, CHUNK_LINKS = 8192, 4_000_000
# Text bytes that are aligned in one go.
BATCH = 1_000_000
# Groups with more links than this are linked by distinct ids instead of one by one.
LARGE_GROUP = 4096

ALIGNED = ("chunk long, slot int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
           "groups_sha256 string, pair long, plane int, bits binary")


class Aligner:
    """Aligns texts and gathers their links as keys: a pair of ids and a document's slot."""

    def __init__(self, vocabulary: str, pieces: str):
        self.encode = encoder(vocabulary, special=False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        a = token_bytes(vocabulary)
        b = [_piece_bytes(self.pieces, i) for i in range(self.pieces.get_piece_size())]
        self.n_a, self.n_b = len(a), len(b)
        self.a_size = np.array([len(t) for t in a])
        self.b_size = np.array([len(t) for t in b])
        self.b_bytes = pa.array(b, pa.large_binary())
        # every id as text, followed by what parts it from the next one
        self.written = pa.array([f"{i}{end}" for n, ends in ((self.n_a, ",|"), (self.n_b, ",;"))
                                 for end in ends for i in range(n)], pa.large_string())

    def _tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both sides' ids of each text; none where they do not give its bytes back."""
        none = np.empty(0, np.int64)
        a, b = [none] * len(texts), [none] * len(texts)
        filled = [i for i, text in enumerate(texts) if text]
        for i, ids in zip(filled, self.pieces.encode([texts[i] for i in filled], num_threads=1)):
            own = np.array(ids, np.int64)
            text = (" " + texts[i]).encode("utf-8", "replace")
            if _joined(self.b_bytes, own)[1] == text:
                a[i], b[i] = self.encode(" " + texts[i]).astype(np.int64), own
        return a, b

    def align(self, texts: list[str | None], slot: int) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
        """Figures of each text, then distinct link keys in order and how often each occurs."""
        a_of, b_of = self._tokens(texts)
        first_a = np.cumsum([0, *map(len, a_of)])
        first_b = np.cumsum([0, *map(len, b_of)])
        a, b = np.concatenate(a_of), np.concatenate(b_of)
        end_a, end_b = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        cut_a, cut_b = _met(end_a, end_b), _met(end_b, end_a)
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        start_a, start_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b

        # the ids of a group's one side, then of the other
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + start_b[group_a]] = a + cut_a * self.n_a
        order[np.arange(len(b)) + (start_a + size_a)[group_b]] = 2 * self.n_a + b + cut_b * self.n_b
        at, line = _joined(self.written, order)
        place = at[first_a + first_b]
        links = np.cumsum([0, *(size_a * size_b)])
        group = np.concatenate([group_a, [len(size_a)]])[first_a]
        figures = {
            "n_a": np.diff(first_a), "n_b": np.diff(first_b), "n_groups": np.diff(group), "n_links": np.diff(links[group]),
            "groups_sha256": [hashlib.sha256(line[s:e - 1]).hexdigest() if e > s else ""
                              for s, e in zip(place[:-1].tolist(), place[1:].tolist())]}

        slots = np.repeat(np.arange(slot, slot + len(texts)), np.diff(first_a))
        large = size_a * size_b > LARGE_GROUP
        times = np.where(large, 0, size_b)[group_a]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        pair = np.repeat(a, times) * self.n_b + b[np.repeat(start_b[group_a], times) + nth]
        keys = [_counted(pair * CHUNK + np.repeat(slots, times))]
        for g in np.flatnonzero(large):
            ids_a, n_a = _counted(a[start_a[g]:start_a[g] + size_a[g]])
            ids_b, n_b = _counted(b[start_b[g]:start_b[g] + size_b[g]])
            pair = (ids_a[:, None] * self.n_b + ids_b).ravel()
            keys.append((pair * CHUNK + slots[start_a[g]], np.outer(n_a, n_b).ravel()))
        return figures, *(keys[0] if len(keys) == 1 else _summed(keys))


def _piece_bytes(pieces: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    piece = pieces.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()


def _joined(table: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The entries of ``table`` at ``ids`` as one string, and where each begins and the last ends."""
    taken = table.take(pa.array(ids))
    return np.frombuffer(taken.buffers()[1], np.int64, len(ids) + 1), bytes(taken.buffers()[2] or b"")


def _met(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of ``ends`` are among ``others``; both go up to the same last byte."""
    marks = np.zeros((ends[-1] if len(ends) else 0) + 1, bool)
    marks[others] = True
    return marks[ends]


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)
    return values[first], np.diff(np.concatenate([first, [len(values)]]))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of several parts in order, with the sum of their counts."""
    keys, n = (np.concatenate(side) for side in zip(*parts))
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def planes(keys: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Plane 0 has every link; those from 1 on have the binary digits of ``times`` less one."""
    yield 0, keys
    more, plane = times - 1, 1
    while more.any():
        yield plane, keys[more % 2 == 1]
        more, plane = more // 2, plane + 1


def bitmaps(keys: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The pairs of one plane and, for each, the compressed bitmap of its documents.

    A bitmap is the list of its 16-bit slots, or all its bits where that is shorter.
    """
    pair, slot = keys // CHUNK, (keys % CHUNK).astype(np.uint16)
    pairs, n = _counted(pair)
    full = n * 16 >= CHUNK
    ends = np.concatenate([[0], np.cumsum(2 * n[~full])]).astype(np.int32)
    yield pairs[~full], pa.Array.from_buffers(
        pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(slot[np.repeat(~full, n)])])
    first = np.cumsum(n) - n
    for block in np.array_split(np.flatnonzero(full), full.sum() // 1024 + 1):
        marks = np.zeros((len(block), CHUNK), bool)
        for row, i in enumerate(block):
            marks[row, slot[first[i]:first[i] + n[i]]] = True
        yield pairs[block], pa.array([row.tobytes() for row in np.packbits(marks, axis=1)], pa.binary())


def slots_of(bits: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slots that are set in some bitmaps, and to which of these each belongs."""
    rows, slots = [], []
    size = np.diff(np.frombuffer(bits.buffers()[1], np.int32)[bits.offset:bits.offset + len(bits) + 1])
    full = size == CHUNK // 8
    some = bits.filter(pa.array(~full))
    rows.append(np.repeat(np.flatnonzero(~full), size[~full] // 2))
    slots.append(np.frombuffer(b"".join(some.to_pylist()), np.uint16))
    some = np.frombuffer(b"".join(bits.filter(pa.array(full)).to_pylist()), np.uint8).reshape(-1, CHUNK // 8)
    for start in range(0, len(some), 512):
        row, slot = np.nonzero(np.unpackbits(some[start:start + 512], axis=1))
        rows.append(np.flatnonzero(full)[start + row])
        slots.append(slot.astype(np.uint16))
    return np.concatenate(rows), np.concatenate(slots)


def aligned(documents: DataFrame, vocabulary: str, pieces: str) -> DataFrame:
    """A row for each document with its figures, and one for each chunk, pair and plane with a bitmap."""
    schema = documents.sparkSession.createDataFrame([], ALIGNED).schema
    names = schema.fieldNames()

    def rows(columns: dict[str, object]) -> pa.RecordBatch:
        n = len(columns["chunk"])
        types = {"slot": pa.int32(), "plane": pa.int32(), "groups_sha256": pa.string(), "bits": pa.binary()}
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[c], types.get(c, pa.int64())) if c in columns else pa.nulls(n, types.get(c, pa.int64()))
             for c in names], names)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary, pieces)
        chunk, slot, links = TaskContext.get().partitionId() << 32, 0, []

        def closed() -> Iterator[pa.RecordBatch]:
            for plane, keys in planes(*_summed(links)) if links else ():
                for pairs, bits in bitmaps(keys):
                    for start in range(0, len(pairs), 10_000):
                        own = pairs[start:start + 10_000]
                        yield rows({"chunk": np.full(len(own), chunk), "pair": own, "plane": np.full(len(own), plane),
                                    "bits": bits[start:start + 10_000]})

        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            size = np.cumsum([len(text or "") for text in texts]) // BATCH
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(size)) + 1):
                for start in range(0, len(part), CHUNK // 8):
                    own = part[start:start + CHUNK // 8]
                    if slot + len(own) > CHUNK or sum(len(keys) for keys, _ in links) > CHUNK_LINKS:
                        yield from closed()
                        chunk, slot, links = chunk + 1, 0, []
                    figures, keys, times = aligner.align([texts[i] for i in own], slot)
                    links.append((keys, times))
                    yield rows({"chunk": np.full(len(own), chunk), "slot": np.arange(slot, slot + len(own)),
                                "doc_id": ids.slice(own[0], len(own))} | figures)
                    slot += len(own)
        yield from closed()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, schema)


def pair_counts(found: DataFrame) -> DataFrame:
    """How many documents hold each linked pair (a, b), and how many links it has in all.

    ``best`` tells the pairs that as many documents hold as any other pair of the same ``a``.
    """
    full = F.length("bits") == CHUNK // 8
    n = F.when(full, F.bitmap_count("bits")).otherwise(F.length("bits") / 2).cast("long")
    counts = (found.where("pair is not null").groupBy("pair", "a")
              .agg(F.sum(F.when(F.col("plane") == 0, n)).alias("documents"),
                   F.sum(F.when(F.col("plane") == 0, n).otherwise(n * F.expr("shiftleft(1L, plane - 1)"))).alias("links")))
    # an id has at most as many partners as the other vocabulary has entries
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def scores(found: DataFrame, counts: DataFrame) -> DataFrame:
    """For each chunk and slot, the links whose pair is the best of its id, and the sum of all links' counts."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, best, total = None, np.zeros(CHUNK, np.int64), np.zeros(CHUNK, np.int64)

        def closed() -> Iterator[pa.RecordBatch]:
            slot = np.flatnonzero(total)
            if len(slot):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slot), chunk)), pa.array(slot.astype(np.int32)),
                                                  pa.array(best[slot]), pa.array(total[slot])],
                                                 ["chunk", "slot", "n_best", "count_sum"])

        for batch in batches:
            chunks = batch.column("chunk").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(chunks)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end > start and chunks[start] != chunk:
                    yield from closed()
                    chunk, best[:], total[:] = chunks[start], 0, 0
                part = batch.slice(start, end - start)
                row, slot = slots_of(part.column("bits"))
                times = 1 << np.maximum(part.column("plane").to_numpy().astype(np.int64) - 1, 0)
                np.add.at(best, slot, (times * part.column("best").to_numpy(zero_copy_only=False))[row])
                np.add.at(total, slot, (times * part.column("documents").to_numpy())[row])
        yield from closed()

    return (found.where("pair is not null").select("chunk", "pair", "plane", "bits")
            .join(counts.select("pair", "documents", "best"), "pair").drop("pair")
            .repartition("chunk").sortWithinPartitions("chunk")
            .mapInArrow(task, "chunk long, slot int, n_best long, count_sum long"))


def token_alignment(documents: DataFrame, vocabulary: str, pieces: str) -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers match, for each document and for each pair of ids.

    ``vocabulary`` is a byte-level vocabulary in JSON and ``pieces`` a sentencepiece
    model; both read each text with a space before it. ``documents`` needs doc_id and
    text; other columns are ignored, and every row counts as a document.

    The first table has a row for each document: the numbers of tokens, groups and
    links, how many links are the most frequent ones of their first id (ties
    included), the sum of all links' document counts, and a hash of the groups as
    text. A null or empty text, or one that a tokenizer does not give back byte for
    byte, has no tokens: zeros and an empty hash. The second table has (a, b,
    documents, links, best) for each pair of ids that is linked anywhere.
    """
    found = written(aligned(documents, vocabulary, pieces), "aligned-tokens")
    width = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    counts = written(pair_counts(found.withColumn("a", F.expr(f"pair div {width}"))), "pair-counts")
    own = scores(found, counts)
    rows = (found.where("pair is null").join(own, ["chunk", "slot"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
    return rows, counts.select("a", F.expr(f"pair % {width}").alias("b"), "documents", "links", "best")


def token_alignment_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``token_alignment`` of the documents of ``folder``, one row per document.

    ``tokenizers`` is the folder of the vocabulary files, by default ``TOKENIZER_DIR``.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment(read_corpus(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                           os.path.join(files, "piece_bpe_32k.model"))[0]
