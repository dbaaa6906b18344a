"""Spelling variants against a plain comparison of all words."""

import zlib

import numpy as np

from verdant.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a != b and len(b) - len(a) < 2 and (a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:])


def plain_forms(counts: dict[str, int]) -> set[tuple]:
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if one_edit(word, w)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


def made_up_words() -> dict[str, int]:
    """Words over few letters, so that many are near, with runs, ties and accents."""
    rng = np.random.default_rng(7)
    words = {"".join(rng.choice(list("abÿ"), n)) for n in rng.integers(5, 9, 500)}
    words |= {"aaaaa", "aaaaaa", "aaaaaaa", "b" * 200, "b" * 201, "b" * 100 + "a" + "b" * 100, "letter", "leter", "lettre"}
    return {w: int(n) for w, n in zip(sorted(words), rng.choice([3, 4, 6, 12, 30, 70, 200], len(words)))}


def test_forms_equal_a_plain_comparison(spark, monkeypatch):
    counts = made_up_words()
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = plain_forms(counts)
    assert set(map(tuple, spelling.spelling_forms(vocabulary).collect())) == expected
    # small indexes: common halves are dealt to several of them
    monkeypatch.setattr(spelling, "BLOCK", 60)
    assert set(map(tuple, spelling.spelling_forms(vocabulary).collect())) == expected


def test_words_of_texts(spark):
    rows = [(1, "Straße STRASSE naïveté x don't over_lappingœuvre", "a"), (2, None, "b"), (3, "", "c"), (4, "1234 !!", "d")]
    runs = spelling.letter_runs(spark.createDataFrame(rows, "doc_id long, text string, word string"), 5)
    assert sorted(r.word for r in runs.collect()) == ["lapping", "naïveté", "strasse", "straße"]


def test_typing_errors_follow_the_checksum(spark):
    runs = [(i, word) for i in range(300) for word in ("plantation", "élève")]
    got = spelling.with_typing_errors(spark.createDataFrame(runs, "doc_id long, word string")).collect()
    expected = []
    for i, word in runs:
        h = zlib.crc32(f"{i}:{word}".encode())
        expected.append((i, word[:h % len(word)] + word[h % len(word) + 1:] if h % 97 == 0 else word))
    assert list(map(tuple, got)) == expected and got != runs


def test_no_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0
