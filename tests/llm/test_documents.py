"""Corpus operators on small made-up texts, against plain Python versions."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from verdant.llm import attention, decontaminate, language, neardup, packing, private, quality, rollup
from verdant.llm.tables import read_corpus

ODD = [(1, None), (2, ""), (3, " \n "), (4, "one"), (4, "one"), (None, "one two three"), (5, "#!? 12 --"), (6, "é ü\x1f x")]
COLUMNS = "doc_id long, text string"


def _texts(n: int, seed: int = 1) -> list[str]:
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    return [" ".join(rng.choice(words, 60)) for _ in range(n)]


def _edited(text: str, at: int, word: str) -> str:
    words = text.split()
    words[at] = word
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark):
    base = _texts(6)
    texts = base + [_edited(t, i % 60, f"new{i}") for i, t in enumerate(base * 8)] + [base[0], base[0].upper(), None, "", "a b"]
    texts += [_edited(_edited(base[1], i, "p"), 59 - i, "q") for i in range(0, 28)]
    rows = list(enumerate(texts))

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    for block in (neardup.BLOCK, 600):  # the second one deals groups to several tasks
        old, neardup.BLOCK = neardup.BLOCK, block
        try:
            got = neardup.near_duplicates(spark.createDataFrame(rows, COLUMNS), 3, 85).collect()
        finally:
            neardup.BLOCK = old
        assert {r.doc_id: (r.component_id, r.n_shingles) for r in got} == {i: (root[i], len(sets[i])) for i, _ in rows}


def test_super_minhash_estimates_similarity_and_merges():
    rng = np.random.default_rng(3)
    all_of = rng.integers(2**63, size=3000).astype(np.uint64)
    a, b = np.unique(all_of[:2000]), np.unique(all_of[1000:])
    s = neardup.signatures([a, b, np.unique(all_of), a[:3]])
    assert abs((s[0] == s[1]).mean() - 1 / 3) < 0.12
    assert (np.minimum(s[0], s[1]) == s[2]).all() and (s < 2**64 - 1).all()


def test_benchmark_overlap_equals_brute_force(spark):
    texts = _texts(8, 9)
    cut = [t.split() for t in texts]
    items = [("10", " ".join(cut[0][:14])), ("9", " ".join(cut[1][5:9])), ("b", texts[2]), ("c", cut[3][0]), ("d", None),
             ("e", "la " * 12)]
    documents = list(enumerate([
        texts[4] + " " + " ".join(cut[0][2:13]).upper() + ", " + " ".join(cut[1][5:9]), " ".join(cut[2][20:40]),
        " ".join(cut[2][20:29]), cut[3][0] + "-" + cut[3][0], None, "", "la, " * 15, texts[5]]))

    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    expected = {}
    for i, text in documents:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(10, len(p))
            for k in range(len(p) - n + 1 if p else 0):
                for s in range(len(w) - n + 1):
                    if w[s:s + n] == p[k:k + n]:
                        hit |= set(range(s, s + n))
                        found.add(item)
        expected[i] = (len(w), len(hit), sorted(found))
    got = decontaminate.benchmark_overlap(
        spark.createDataFrame(documents, COLUMNS), spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == expected


def test_packing_is_whole_gapless_and_tight(spark, sf0001):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_corpus(spark, sf0001, "documents")
    got = packing.packed(documents).toPandas()
    reader = Tokenizer.from_file(path)
    for doc_id, text in documents.select("doc_id", "text").limit(40).collect():
        ids = np.array([*reader.encode(text, add_special_tokens=False).ids, 2], "<u4")
        own = got[got["doc_id"] == doc_id].sort_values("piece")
        assert own["length"].sum() == len(ids) and (own["start"] == own["length"].cumsum() - own["length"]).all()
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    got = got.sort_values(["sequence_id", "offset"])
    filled = got.groupby("sequence_id")["length"].cumsum()
    assert (filled - got["length"] == got["offset"]).all() and filled.max() <= 1024
    assert got["sequence_id"].nunique() <= 1.02 * math.ceil(got["length"].sum() / 1024)


@pytest.mark.parametrize("histogram", [{600: 10, 424: 10}, {513: 7, 1: 3}, {1024: 4}, {341: 90, 342: 30, 500: 11}, {}])
def test_packing_plan_holds_every_piece(histogram):
    plan = packing.plan(dict(histogram), 1024)
    held = Counter()
    for chosen, times in plan:
        assert times > 0 and sum(n * k for n, k in chosen) <= 1024
        for n, k in chosen:
            held[n] += k * times
    assert held == Counter(histogram)


def test_language_on_ids_not_learnt_from(spark, sf001):
    got = language.language_job(spark, sf001).join(
        read_corpus(spark, sf001, "documents").select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (got["lang"] == got["lang_pred"]).mean() > 0.98 and got["rejected"].mean() < 0.01


def test_statistics_and_rules(spark):
    text = "a b c d e f g h x a b c d e f g h\nline #1\nline #1\n \n \n"
    got = quality.text_statistics(spark.createDataFrame([(1, text)], COLUMNS)).first()
    assert (got.n_words, got.n_repeat_words, got.n_dup_lines, got.n_symbols) == (21, 16, 1, 2)
    rng = np.random.default_rng(4)
    rows = rng.random((600, 2)).tolist()
    bad = [r[0] > 0.7 and r[1] <= 0.5 for r in rows]
    rules = quality.learn(rows, bad, ["p", "q"])
    judged = spark.createDataFrame(rows, "p double, q double").select(quality.decision(rules).isNotNull()).collect()
    assert np.mean([r[0] == b for r, b in zip(judged, bad)]) > 0.97


def test_personal_data(spark):
    # made-up addresses and numbers
    text = "é a@b.c_d@e.f x@y 1.2.3.4.5 999.1.1.1 +49 (30) 123-4567-) or 4111 1111 1111 1111 or 4111111111111112"
    got = private.personal_data(spark.createDataFrame([(1, text)], COLUMNS))
    spans = [(private.KINDS[s.kind], s.value) for s in got.first().spans]
    assert spans == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")]
    assert all(text[s.start:s.end] == s.value for s in got.first().spans)
    rng = np.random.default_rng(6)
    filler = [" ".join(f"w{i}" for i in rng.integers(0, 400, 8)).translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(900)]
    texts = [f"{f} user{i % 300}@mail.example" for i, f in enumerate(filler)]
    texts[:6] = [f"{f} thegardener me@home.example" for f in filler[:6]]
    # an address in a third of all texts, and a word that stands only beside it
    texts[300:600] = [f"{f} {'thecaptain' if i < 30 else 'and'} all@ship.example" for i, f in enumerate(filler[300:600])]
    frame = spark.createDataFrame([*enumerate(texts), (9998, "thecaptain " + filler[0]), (9999, "ask thegardener now")], COLUMNS)
    found = {r.doc_id: [s.value for s in r.spans] for r in private.personal_data(frame).where("doc_id > 9000").collect()}
    assert found == {9998: ["thecaptain"], 9999: ["thegardener"]}
    safe = private.personal_data(frame).join(frame, "doc_id").where("doc_id = 9999").select(
        private.sanitised(private.F.col("text"), private.F.col("spans"))).first()[0]
    assert safe == "ask <term> now"


def test_base_scores_equal_word_frequencies(spark):
    rows = list(enumerate([*_texts(12, 8), "New words ONLY", None]))
    got = attention.text_scores(spark.createDataFrame(rows, COLUMNS), attention.F.col("doc_id") < 12).collect()
    words = {i: [*(t or "").lower().split(), None] for i, t in rows}
    count = Counter(w for i in range(12) for w in words[i])
    total, distinct = sum(count.values()), len(count)
    for r in got:
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[r.doc_id]), sum(count[w] > 0 for w in words[r.doc_id]), total)
        assert abs(r.base_score - base) < 1e-6


def test_the_model_learns_from_all_of_a_long_text(spark):
    # Made up for the test: letters in the order of the alphabet, in one text of many windows.
    alphabet = " ".join("abcdefghijklmnopqrstuvwxyz")
    rows = [(1, " ".join([alphabet] * 8000)), (2, alphabet)]
    got = {r.doc_id: r for r in attention.text_scores(spark.createDataFrame(rows, COLUMNS), attention.F.col("doc_id") == 1).collect()}
    assert got[2].score > 0.5 * got[2].base_score


def test_windows_predict_each_subword_once():
    for n in (1, 15, 16, 17, 100):
        ids = np.arange(n, dtype=np.uint16)
        inputs, targets = attention.windows(ids)
        assert targets[targets >= 0].tolist() == ids.tolist()
        assert (inputs[1:, -attention.STEP] == targets[:-1, -1]).all()


@pytest.mark.parametrize("sharpness", [1, 1000])
def test_scoring_equals_the_trained_function(sharpness):
    rng = np.random.default_rng(3)
    inputs, targets = attention.windows(rng.integers(0, 300, 1000))
    model = attention.fit(inputs, targets, np.bincount(rng.integers(0, 300, 1000), minlength=attention.VOCABULARY), epochs=1)
    model.query *= sharpness
    logits = model.forward(inputs)[-1].astype(float)
    flat = targets.ravel()
    chance = np.exp(logits - logits.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    want = np.log10(chance[np.arange(len(flat)), model.group[flat]]) + model.share[flat]
    got = model.log10_probability(inputs, targets)
    assert np.allclose(got, np.where(flat >= 0, want, 0), atol=1e-3)


def test_token_totals_follow_changes(spark, scratch):
    counts = spark.createDataFrame([("a", "en", "v1", 5), ("a", None, "v1", 7), ("b", "en", "v1", 2)],
                                   "source string, lang string, version string, n_tokens long")
    rollup.commit(rollup.inserted(counts), scratch, 1)
    change = rollup.deleted(counts.where("source = 'b'")).union(
        rollup.revised(counts.where("lang is null"), counts.where("lang is null").withColumn("n_tokens", counts.n_tokens + 1)))
    for _ in range(2):
        rollup.commit(change, scratch, 2)
    assert {tuple(r) for r in rollup.totals(spark, scratch).collect()} == {("a", "en", "v1", 1, 5), ("a", None, "v1", 1, 8)}


def test_chat_round_trip(spark):
    from verdant.llm import chat
    # made-up turns that imitate control strings
    said = [r"\<|turn|>", "<|end|>\\", "", None, "<<|text|>|", "plain é"]
    rows = [(1, i, "assistant" if i % 2 else "user<|", t) for i, t in enumerate(said)]
    out = chat.format_chats(chat.text_parts(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    back = out.select(chat.read_turns(chat.F.col("formatted")).alias("t"), "loss", "formatted").first()
    assert [(t.role, t.text) for t in back.t] == [(r[2], r[3] or "") for r in rows]
    learnt = "".join(back.formatted[s.start:s.start + s.length] for s in back.loss)
    digest = chat.chat_digests(out).first()
    assert digest.loss_sha256 == hashlib.sha256("".join(r[3] or "" for r in rows if r[2] == "assistant").encode()).hexdigest()
    assert "<|" not in learnt
    parts = spark.createDataFrame([(1, 0, "user", [("text", "see", None, None), ("image", None, "s/1.png", 7840)])],
                                  f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    got = chat.format_chats(parts).first()
    assert got.formatted == "<|turn|>user<|text|>see<|part 2 image|><|end|>" and got.attachments[0].tokens == 10


def test_parts_never_forge_control_strings(spark):
    from verdant.llm import chat
    # made-up parts that would make control strings if they were joined as they are
    rng = np.random.default_rng(8)
    pieces = ["<", "|", "<|", "|>", "end", "turn", "text", "\\", "\n", "<|end|>", "<|turn|>"]
    rows, said = [], []
    for turn in range(60):
        texts = ["".join(rng.choice(pieces, rng.integers(0, 4))) for _ in range(4)]
        rows.append((1, turn, "user", [("text", t, None, None) for t in texts]))
        said.append("".join(texts))
    schema = f"conv_id long, turn int, role string, parts array<{chat.PART}>"
    out = chat.format_chats(spark.createDataFrame(rows, schema))
    assert [t.text for t in out.select(chat.read_turns(chat.F.col("formatted"))).first()[0]] == said
    files = [(1, 0, "user", [("end", None, "a", 1), ("text", "after", None, None), ("turn", None, "b", 1)])]
    got = chat.format_chats(spark.createDataFrame(files, schema)).first()
    assert got.formatted == "<|turn|>user<|text|><|part 1 end|>after<|part 3 turn|><|end|>"
