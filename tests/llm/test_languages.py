"""Language identification against sums over all segmentations, and on held-out texts. All words are made up."""

import random

import numpy as np
import pytest

from quill.llm import languages as ops

PIECES = ["a", "b", "ab", "ba", "bab", " ", " a", " b", " ab", "é"]


def segmentations(word):
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        if word[:n] in PIECES or n == 1:
            yield from ([word[:n], *rest] for rest in segmentations(word[n:]))


@pytest.fixture(scope="module")
def model():
    pieces = ops.pieces_of(PIECES)
    return pieces, np.random.default_rng(1).dirichlet(np.ones(pieces.count), 2).T


def number(pieces, piece):
    known = sorted(PIECES)
    return known.index(piece) if piece in known else pieces.count - ops.SPARE + (ord(piece) >> 7) % ops.SPARE


def rows(words):
    return np.array([ops.codes(w) for w in words])


def test_chances_and_counts_sum_over_all_segmentations(model):
    pieces, chances = model
    words = [" abab", " baba", " aéωb", " bbbb"]
    totals, used = np.zeros((len(words), 2)), np.zeros(chances.shape)
    counts, language = np.array([3, 1, 2, 5]), np.array([0, 1, 1, 0])
    for i, word in enumerate(words):
        ways = [[number(pieces, p) for p in way] for way in segmentations(word)]
        totals[i] = sum(chances[way].prod(axis=0) for way in ways)
        for way in ways:
            for p in way:
                used[p, language[i]] += counts[i] * chances[way, language[i]].prod() / totals[i, language[i]]
    assert np.allclose(ops.word_chances(rows(words), pieces, chances), totals, rtol=1e-9, atol=0)
    assert np.allclose(ops.expected_pieces(rows(words), counts, language, pieces, chances), used)


def test_held_out_texts_odd_rows_and_blocks(spark, monkeypatch):
    draw = random.Random(7)
    parts = {"one": ["ab", "bab", "éa"], "two": ["ba", "aab", "bb"]}

    def text(lang, n):
        return " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(n))

    docs = [(lang, text(lang, 30)) for lang in parts for _ in range(40)]
    docs += [(None, "abab"), ("one", None), ("two", ""), ("one", "12 34")]
    train = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    known = ops.train_languages(train, ops.pieces_of(PIECES))
    assert known.names == ["one", "two"] and np.allclose(known.chances.sum(axis=0), 1)
    asked = [(lang, text(lang, n)) for lang in parts for n in (10, 50, 5000)] + [(None, None), (None, ""), (None, "1, 2!"), (None, "\U0001d400" * 100)]
    df = spark.createDataFrame([(i, t, 5) for i, (_, t) in enumerate(asked)], "i int, text string, score int").coalesce(1)
    found = {r.i: r for r in ops.identify(df, known).collect()}
    for i, (lang, content) in enumerate(asked[:6]):
        assert found[i].lang_pred == lang and found[i].score > 0.9 and found[i].text == content
    assert [(found[i].lang_pred, found[i].score) for i in (6, 7, 8)] == [("und", 0.0)] * 3
    assert found[9].lang_pred in parts and 0 < found[9].score <= 1
    nothing = ops.train_languages(train.limit(0), ops.pieces_of(PIECES))
    assert {r.lang_pred for r in ops.identify(df, nothing).collect()} == {"und"}


def test_blocks_keep_texts_apart(monkeypatch):
    monkeypatch.setattr(ops, "BLOCK", 10)
    texts = ["", "abc", "d" * 35, "", "e f", "g" * 10, ""]
    seen = {}
    for text, begins in ops.joined(texts):
        for at, code in enumerate(text):
            if code != ord(" "):
                owner = int(np.searchsorted(begins, at, "right") - 1)
                seen[owner] = seen.get(owner, "") + chr(code)
    assert seen == {1: "abc", 2: "d" * 35, 4: "ef", 5: "g" * 10}
