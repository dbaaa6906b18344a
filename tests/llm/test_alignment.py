"""Token alignment against a plain version that walks over the tokens of both sides."""

import hashlib
import os
from collections import Counter

import numpy as np

from verdant.llm import alignment
from verdant.llm.tokens import encoder, token_bytes

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# made-up texts: repeats, control strings, blanks, scripts without spaces, a piece mark that does not come back
TEXTS = ["the cat sat on the mat", "the cat sat on the mat", "The theatre's cat", None, "", " ", "a<|endoftext|>b</s>",
         "x" + " " * 20_000 + "y", "漢字仮名交じり文" * 40, "naïve café\n\n\ttab", "▁", "🙂🙃" * 9, "0123456789" * 50]


def walked(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of one text, by taking the next token of the side that lags behind."""
    if not text:
        return []
    aligner = alignment.Aligner(VOCABULARY, PIECES)
    a, b = encoder(VOCABULARY, special=False)(" " + text).tolist(), aligner.pieces.encode(text)
    a_bytes, b_bytes = token_bytes(VOCABULARY), aligner.b_bytes.to_pylist()
    if b"".join(b_bytes[i] for i in b) != (" " + text).encode():
        return []
    groups, left, right, ahead = [], [], [], 0
    a, b = a[::-1], b[::-1]
    while a or b:
        if ahead <= 0 and a and not (ahead == 0 and left):
            left.append(a.pop())
            ahead += len(a_bytes[left[-1]])
        else:
            right.append(b.pop())
            ahead -= len(b_bytes[right[-1]])
        if ahead == 0 and left and right:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_alignment_equals_a_plain_walk(spark):
    rows = [(i, text, "other") for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pair string").repartition(3)
    found, pairs = alignment.token_alignment(documents, VOCABULARY, PIECES)
    links = [[(x, y) for a, b in walked(text) for x in a for y in b] for text in TEXTS]
    held = Counter(pair for own in links for pair in set(own))
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = []
    for i, (text, own) in enumerate(zip(TEXTS, links)):
        groups = walked(text)
        line = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(own),
                         sum(held[p] == most[p[0]] for p in own), sum(held[p] for p in own),
                         hashlib.sha256(line.encode()).hexdigest() if groups else ""))
    assert sorted(map(tuple, found.collect())) == expected
    occurrences = Counter(pair for own in links for pair in own)
    assert {(r.a, r.b): (r.documents, r.links) for r in pairs.collect()} == {
        pair: (n, occurrences[pair]) for pair, n in held.items()}


def test_large_groups_link_by_distinct_ids(monkeypatch):
    aligner = alignment.Aligner(VOCABULARY, PIECES)
    texts = [text for text in TEXTS if text]
    one_by_one = aligner.align(texts, 5)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 1)
    for plain, distinct in zip(one_by_one[1:], aligner.align(texts, 5)[1:]):
        assert plain.tolist() == distinct.tolist()


def test_bitmaps_give_their_slots_back():
    rng = np.random.default_rng(5)
    keys = np.unique(np.concatenate([rng.integers(0, alignment.CHUNK, 3000), alignment.CHUNK * 7 + np.arange(9)]))
    for pairs, bits in alignment.bitmaps(keys):
        row, slot = alignment.slots_of(bits)
        assert set((pairs[row] * alignment.CHUNK + slot).tolist()) == {k for k in keys.tolist() if k // alignment.CHUNK in pairs}


def test_no_documents(spark):
    found, pairs = alignment.token_alignment(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY, PIECES)
    assert found.count() == pairs.count() == 0
