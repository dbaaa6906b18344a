"""Repeated passages against a plain count of all substrings."""

from collections import Counter

import numpy as np

from verdant.llm import passages


def plain_spans(texts: list[str | None], length: int) -> dict[int, list[tuple[int, int]]]:
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[i:i + length] for text in data for i in range(len(text) - length + 1))
    out = {}
    for n, text in enumerate(data):
        marks = np.zeros(len(text) + 2, int)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                marks[i + 1:i + length + 1] = 1
        edges = np.flatnonzero(np.diff(marks))
        if len(edges):
            out[n] = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
    return out


def made_up_texts() -> list[str | None]:
    """Random texts with shared, overlapping, periodic and accented passages."""
    rng = np.random.default_rng(3)
    text = lambda n: "".join(rng.choice(list("abcdé "), n))
    shared = [text(n) for n in (39, 40, 41, 60, 150, 400)]
    texts = [text(int(a)) + shared[int(i)] + text(int(b)) for a, b, i in rng.integers(0, [90, 90, 6], (60, 3))]
    texts += [texts[0], texts[0], texts[1][5:], texts[2][:-7] + "x", shared[5][:200] + shared[5][190:], None, "", "short",
              "z" * 39, "y" * 40, "y" * 41, "ab" * 600, text(30) + "ab" * 21 + text(30), "abc" * 900 + text(50), "ba" * 22]
    return texts


def found_spans(documents, length=40):
    rows = {}
    for r in passages.repeated_passages(documents, length).collect():
        rows[r.key] = [tuple(span) for span in r.spans]
    keys = documents.selectExpr("doc_id", "xxhash64(doc_id, text) as key").collect()
    return {r.doc_id: rows[r.key] for r in keys if r.key in rows}


def test_spans_equal_a_plain_count(spark, monkeypatch):
    texts = made_up_texts()
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, anchor int").repartition(4)
    expected = plain_spans(texts, 40)
    assert len(expected) > 40 and found_spans(documents) == expected
    # anchors with many surroundings are compared by hash
    monkeypatch.setattr(passages, "SORTED", 3)
    assert found_spans(documents) == expected


def test_long_texts_are_searched_in_slices(monkeypatch):
    rng = np.random.default_rng(4)
    text = rng.integers(97, 100, 30_000).astype(np.uint8).tobytes()
    whole = passages.Anchors(40).of(text)
    monkeypatch.setattr(passages, "SLICE", 1000)
    for a, b in zip(whole, passages.Anchors(40).of(text)):
        assert a.tolist() == b.tolist()


def test_strings_are_sorted():
    rng = np.random.default_rng(6)
    for _ in range(300):
        strings = [bytes(rng.choice([97, 98], rng.integers(0, 50))) for _ in range(rng.integers(1, 12))]
        strings += [b"x" * 40 + s for s in strings]
        order = passages.sorted_strings(strings)
        assert [strings[i] for i in order] == sorted(strings) and len(set(order)) == len(strings)


def test_bytes_that_are_left(spark):
    documents = spark.createDataFrame([(1, "0123456789é"), (2, None)], "doc_id long, text string")
    spans = documents.selectExpr("xxhash64(doc_id, text) as key", "array(named_struct('start', 2, 'end', 4), named_struct('start', 9, 'end', 11)) as spans")
    assert [bytes(r.kept) for r in passages.without_spans(documents, spans).collect()] == [b"0145678\xa9"]


def test_no_documents(spark):
    assert passages.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
