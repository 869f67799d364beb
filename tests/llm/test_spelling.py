"""Spelling variants against a comparison of all pairs of made-up words."""

import random
from collections import Counter

import pytest

from quill.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    rows = {}
    for word, n in counts.items():
        near = [(-counts[o], o) for o in counts if one_edit(word, o)]
        best = min(near, default=None)
        form = best[1] if best and -best[0] >= 2 * n else None
        rows[word] = [form, n, len(near), counts.get(form)]
    found = {}
    for word, (form, n, near, form_n) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        found[word] = (form, root, n, near, form_n)
    return found


@pytest.fixture(scope="module")
def words():
    draw = random.Random(5)
    known = ["".join(draw.choices("abé", k=draw.choice([4, 5, 5, 6, 6, 7, 8]))) for _ in range(500)]
    known += ["aaaaaaaaa", "aaaaaaaaaa", "aaaaaaaaaaa", "ababababab", "abababababa", "x" * 3000, "x" * 3001, "éclair", "eclair"]
    return [w for w in known for _ in range(draw.choice([1, 3, 3, 4, 7, 15, 40]))] + [None, ""]


@pytest.mark.parametrize("crowd", [20_000, 8])
def test_variants_equal_comparison_of_all_pairs(spark, words, crowd, monkeypatch):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (crowd,))
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(df).collect()}
    assert found == expected(words)


def test_runs_of_letters(spark):
    rows = [(1, "The CAFÉ, the café's 2nd_door"), (2, None), (3, "Ωmega")]
    found = spelling.letter_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, w) for w in ("the", "cafÉ", "the", "café", "s", "nd", "door")] + [(3, "mega")]


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
