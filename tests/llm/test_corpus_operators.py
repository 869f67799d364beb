"""Corpus operators against brute force, exact round trips and held-out labels. All texts are made up."""

import glob
import hashlib
import os
import random
import tempfile
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quill.llm import (
    fingerprints, line_dedup, mixing, pieces, queries, repeats, similarity_join, token_shards, topk_search, toxicity, url_filters,
)

SCHEMA = "doc_id long, text string, source string, slot int"


def words(rng, n, pool=300):
    return " ".join(f"w{rng.randrange(pool)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Random, copied, edited, empty, null, periodic and long texts; an extra column with a name in use."""
    rng = random.Random(3)
    texts = [words(rng, rng.randrange(1, 120)) for _ in range(40)]
    base = words(rng, 150)
    edited = base.split()
    edited[70] = "changed"
    texts += [base, base, " ".join(edited), base[:600] + words(rng, 30), None, "", " ", "a" * 700, "xy" * 300, words(rng, 6000)]
    texts += ["line shared by all\n" + words(rng, 9) for _ in range(12)]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 12}", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5), rows


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("crowd", [2000, 3])
def test_repeated_strings_against_brute_force(spark, docs, crowd):
    df, rows = docs
    # many different texts around one phrase, some of which repeat more than the phrase
    rng, phrase = random.Random(8), "a phrase that all of these texts have in common, with nothing else to share but this " * 2
    around = [words(rng, 12, 9000) + phrase[:120] + words(rng, 12, 9000) for _ in range(30)]
    around += [t[5:] + "." for t in around[:8]] + [phrase[:120].join(t.split(phrase[:120])[::-1]) for t in around[:5]]
    more = [(1000 + i, t, "s", 1) for i, t in enumerate(around)]
    df, rows = df.unionByName(spark.createDataFrame(more, SCHEMA)), rows + more
    raw = {i: (t or "").encode() for i, t, *_ in rows}
    counts = Counter(t[k : k + 200] for t in raw.values() for k in range(len(t) - 199))
    for row in repeats.remove_repeats(df, crowd=crowd).collect():
        text = raw[row.doc_id]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if counts[text[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), int(gone.sum()), spans), row.doc_id
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest() and bytes(row.kept) == kept
    assert repeats.remove_repeats(empty(spark)).count() == 0


def test_crowded_pieces_are_settled_alike(docs):
    df, _ = docs
    expected = {r.doc_id: r.kept_sha256 for r in repeats.remove_repeats(df).collect()}
    assert {r.doc_id: r.kept_sha256 for r in repeats.remove_repeats(df, crowd=0).collect()} == expected


def test_top_k_against_brute_force(spark):
    rng = random.Random(5)
    vectors = [(i, [rng.randrange(-3, 4) / 64 for _ in range(4)]) for i in range(90)]
    odd = [(100, None), (101, [0.1, None, 0.0, 0.0]), (102, [float("nan")] * 4), (103, [float("inf")] * 4), (104, [1.0, 2.0])]
    df = spark.createDataFrame(vectors + odd + vectors[:5], "vec_id long, embedding array<float>")
    got = {}
    for r in topk_search.top_k(df, F.col("vec_id") % 20 == 0, k=7).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = {i: [int(np.floor(64 * np.float64(np.float32(x)))) for x in v] for i, v in vectors}
    for q in range(0, 90, 20):
        ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        assert got[q] == {n + 1: (i, -s) for n, (s, i) in enumerate(ranked)}
    assert set(got) == set(range(0, 90, 20))
    assert topk_search.top_k(df.limit(0), F.lit(True)).count() == 0


def test_chain_finds_toxic_words_in_texts_it_has_not_seen(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(600):
        toxic, poor = i % 5 == 0, i % 7 == 0
        text = words(rng, 40) + (" blockhead" if toxic else "") + (" $$$ buy" if poor else "")
        rows.append((i, text, "s", 1))
        labels.append((i, int(not poor), int(toxic)))
    df = spark.createDataFrame(rows + [(900, None, "s", 1), (901, "", "s", 1)], SCHEMA)
    known = spark.createDataFrame(labels[:400] + labels[:3] + [(400, None, 1)], "doc_id long, quality int, toxic int")
    categories = {"poor": "1 - quality", "toxic": "toxic"}
    chain = toxicity.train_chain(df, known, categories)
    held = {r.doc_id: r.toxic for r in toxicity.score_texts(df, chain).where("doc_id >= 400").collect()}
    assert np.mean([held[i] == (i % 5 == 0) for i in range(400, 600)]) > 0.97
    assert not held[900] and not held[901]
    blank = toxicity.train_chain(df, known.limit(0), categories)
    assert toxicity.score_texts(df, blank).where("toxic or poor").count() == 0


def test_fingerprints_follow_edits(spark, docs):
    df, rows = docs
    text = {i: t or "" for i, t, *_ in rows}
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(df).collect()}
    assert set(got) == set(text)
    order = sorted(text, reverse=True)
    for doc, following in zip(order, order[1:] + order[:1]):
        own, n = text[doc], len(text[doc]) // 3
        edited = own[: len(own) - n] + text[following][:n]
        row = got[doc]
        assert row.n_chars == len(own) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint == row.edited_fingerprint) == (own == edited) == (row.near_edited == 1)
        assert (row.near_next == 1) == (own == text[following])
        if own != edited:
            assert row.first_change <= next(i for i, (a, b) in enumerate(zip(own + "\0", edited + "\1")) if a != b)
    assert len({got[i].fingerprint for i in text}) == len(set(text.values()))
    assert fingerprints.fingerprint_documents(empty(spark)).count() == 0


def test_shards_hold_every_sequence_at_its_slot(spark, docs):
    tiktoken = pytest.importorskip("tiktoken")
    df, rows = docs
    ranks = {bytes([b]): b for b in range(256)} | {b"w1": 256, b" w": 257}
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shards"
    placed = token_shards.write_shards(df, ranks, path, length=16, shard_records=64, pad=999).collect()
    assert sorted(r.slot for r in placed) == list(range(len(placed)))
    shards = {}
    for file in glob.glob(f"{path}/shard=*/part-*"):
        with open(file, "rb") as data:
            shards[int(os.path.basename(os.path.dirname(file)).split("=")[1])] = token_shards.read_records(data.read(), 16)
    encoding = tiktoken.Encoding("t", pat_str=token_shards.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {}
    for r in sorted(placed, key=lambda r: (r.doc_id, r.part)):
        ids = shards[r.shard][r.record]
        assert (ids[r.n_tokens :] == 999).all()
        texts[r.doc_id] = texts.get(r.doc_id, []) + ids[: r.n_tokens].tolist()
    assert {i: encoding.decode(t) for i, t in texts.items()} == {i: t for i, t, *_ in rows if t}
    for n in (1, 2, 5, 1000):
        assert sorted(token_shards.training_slots(np.arange(n), n, 9)) == list(range(n))


def test_mix_meets_targets(spark, docs):
    df, rows = docs
    got = {r.doc_id: r for r in mixing.mix_sources(df).collect()}
    assert {i: r["size"] for i, r in got.items()} == {i: len((t or "").split()) for i, t, *_ in rows}
    assert got == {r.doc_id: r for r in mixing.mix_sources(df.repartition(3)).collect()}
    sources = {}
    for i, _, source, _ in rows:
        sources.setdefault(source, []).append(got[i])
    total = sum(r["size"] for r in got.values())
    assert sum(s[0].target for s in sources.values()) == pytest.approx(1.5 * total)
    for own in sources.values():
        assert own[0].target <= 2 * own[0].source_size + 1e-6
        assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own) / 2 + 1
    assert mixing.mix_sources(empty(spark)).count() == 0


def test_documents_are_drawn_by_weight(spark):
    rows = [(i, f"text {i} " + "word " * 8, "a" if i < 300 else "b", i % 3) for i in range(600)]
    df = spark.createDataFrame(rows, SCHEMA)
    weight = F.element_at(F.array(F.lit(1.0), F.lit(2.0), F.lit(16.0)), F.col("slot") + 1)
    copies = Counter()
    for seed in range(8):
        for r in mixing.mix_sources(df, share=0.9, weights=(1, 3), seed=seed, weight=weight).collect():
            assert r.taken <= 2 * r["size"]
            copies[r.source, r.doc_id % 3] += r.copies / 800
    # source a is to give 0.45 copies of a document on average, b 1.35; no document is to come more than twice
    for source, average in {"a": 0.45, "b": 1.35}.items():
        factor = next(f for f in np.linspace(0, 2, 200_001) if sum(min(2, f * w) for w in (1, 2, 16)) >= 3 * average)
        for slot, own in enumerate((1, 2, 16)):
            assert copies[source, slot] == pytest.approx(min(2, factor * own), abs=0.05)


def test_similarity_classes_against_brute_force(spark, docs):
    df, rows = docs
    grams = {}
    for i, text, *_ in rows:
        own = (text or "").split()
        grams[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    parent = {i: i for i in grams}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i in grams:
        for j in grams:
            if i < j and (grams[i] == grams[j] or len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    assert {r.doc_id: r.class_id for r in similarity_join.near_duplicates(df).collect()} == {i: top(i) for i in grams}
    assert similarity_join.near_duplicates(empty(spark)).count() == 0


def test_texts_are_classed_apart_whatever_their_ids(spark):
    """Null, repeated and shared ids: no text without a near duplicate goes, and none is multiplied."""
    rng = random.Random(5)
    alone, other, base, nameless, mixed = (words(rng, 150) for _ in range(5))
    near = lambda text: text + " more"
    rows = [
        (None, alone), (7, other), (7, base), (8, near(base)), (9, near(other)), (None, nameless), (None, near(nameless)),
        (3, mixed), (3, mixed), (None, near(mixed)), (None, mixed),
    ]
    df = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], SCHEMA).repartition(3)
    classes = {}
    for r in similarity_join.near_duplicates(df).collect():
        classes.setdefault((r.class_id, r.class_text), []).append(r.doc_id)
    assert sorted(sorted(c, key=str) for c in classes.values() if c != [None] and c != [None, None]) == [[3, 3, None, None], [7, 8], [7, 9]]
    assert sorted(len(c) for c in classes.values()) == [1, 2, 2, 2, 4]
    left = corpus_pipeline.drop_near_duplicates(spark, df, "").collect()
    kept = [(r.doc_id, r.text) for r in left if r.text not in (nameless, near(nameless))]
    assert len(left) == 5 and sorted(kept, key=str) == sorted([(None, alone), (7, other), (7, base), (3, mixed)], key=str)


def test_mix_takes_rows_as_often_as_planned_whatever_their_ids(spark):
    rng = random.Random(6)
    rows = [(None if i % 3 else 5, words(rng, 20), None if i % 2 else "s", 1) for i in range(30)]
    df = spark.createDataFrame(rows + rows[:4], SCHEMA)
    planned = mixing.mix_sources(df).agg(F.sum("copies")).first()[0]
    taken = corpus_pipeline.mix_sources(spark, df, "")
    assert taken.count() == planned > 30 and taken.where("doc_id is null").count() > 0


def test_url_rules(spark):
    rules = [url_filters.site_rule("com", "/", "allow"), url_filters.site_rule("a.com", "/x", "block"), url_filters.word_rule("pills")]
    urls = ["http://B.A.com/xyz?q", "https://a.com/", "http://a.com?/x", "http://cheap-pills.org/", None, "no url", "http://ba.com/x#f", "://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[1:5] for r in url_filters.filter_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [
        ("b.a.com", "/xyz", "a.com/x", "block"), ("a.com", "/", "com/", "allow"), ("a.com", "", None, "allow"),
        ("cheap-pills.org", "/", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("ba.com", "/x", "com/", "allow"), ("", "", None, "allow"),
    ]


def segmentations(word, known):
    if not word:
        return [(0.0, ())]
    return [(s + known[word[:n]][0], known[word[:n]][1] + i) for n in range(1, len(word) + 1) if word[:n] in known for s, i in segmentations(word[n:], known)]


def test_best_segmentations_and_round_trip(spark, docs):
    rng = random.Random(11)
    names = ["a", "b", "c", " ", "ab", "bc", "abc", " a", " ab", "ca", "cab", "w"]
    known = {p: (-rng.uniform(1, 9), (300 + i,)) for i, p in enumerate(names)}
    vocabulary = pieces.vocabulary_of(dict(known), list(range(256)))
    for _ in range(200):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 9)))
        expected = sorted(segmentations(" " + word, known), reverse=True)[:4]
        assert [s for s, _ in pieces.n_best(" " + word, vocabulary, 4)] == pytest.approx([s for s, _ in expected])
    text = "abc ca bcab"
    every = [sum(x) for x in np.array(np.meshgrid(*[[s for s, _ in segmentations(w, known)] for w in (" abc", " ca", " bcab")])).reshape(3, -1).T]
    _, plans = pieces.Words(vocabulary, 5).encode(text)
    assert [s for s, _ in plans] == pytest.approx(sorted(every, reverse=True)[:5])
    df, rows = docs
    encoded = pieces.encode_texts(df.unionByName(spark.createDataFrame([(99, "é\n 漢  a", None, 1)], SCHEMA)), vocabulary)
    got = pieces.decode_texts(encoded.drop("text"), vocabulary).collect()
    texts = {i: t or "" for i, t, *_ in rows} | {99: "é\n 漢  a"}
    assert {r.doc_id: r.text for r in got} == texts
    odd = spark.createDataFrame([(1, None), (2, []), (3, [300 + names.index(" ab"), 300])], "doc_id long, piece_ids array<int>")
    assert {r.doc_id: r.text for r in pieces.decode_texts(odd, vocabulary).collect()} == {1: None, 2: "", 3: "aba"}


@pytest.mark.parametrize("word", [" " + "lo" * 50_000, " " + "a" * 100_000, " " + "ab" * 300])
def test_long_repetitive_words_end(word):
    known = {p: (-float(len(p)), (300 + i,)) for i, p in enumerate(["a", "b", "l", "o", " ", "aa", "ab", "ba", "lo", "ol", "lol"])}
    vocabulary = pieces.vocabulary_of(known, list(range(256)))
    begun = time.monotonic()
    found = pieces.n_best(word, vocabulary, 4)
    # every cut scores the same here, so any four different ones are the best
    assert [s for s, _ in found] == [-float(len(word))] * 4 and len({ids for _, ids in found}) == 4
    assert time.monotonic() - begun < 30


def test_words_are_cut_where_no_piece_crosses():
    text = " ab,,  c\n\n1x ²é_ "
    parted = pieces.vocabulary_of({"ab": (-1.0, (300,)), ",,": (-1.0, (301,))}, list(range(256)))
    joined = pieces.vocabulary_of({"ab": (-1.0, (300,)), "b,": (-1.0, (301,))}, list(range(256)))
    assert pieces.Words(parted, 2).cut(text) == [" ab", ",,", "  c", "\n", "\n", "1", "x", " ²", "é", "_", " "]
    assert pieces.Words(joined, 2).cut(text) == [" ab,,", "  c", "\n", "\n", "1x", " ²é_", " "]
    with pytest.raises(ValueError):
        pieces.vocabulary_of({"a b": (-1.0, (300,))}, list(range(256)))


def test_shared_lines_stay_once(spark, docs):
    df, rows = docs
    got = {r.doc_id: r for r in line_dedup.drop_shared_lines(df).collect()}
    holders = [i for i, t, *_ in rows if t and t.startswith("line shared")]
    assert [i for i in holders if got[i].text.startswith("line shared")] == holders[:1]
    for i, text, *_ in rows:
        expected = text if i not in holders[1:] else text.split("\n", 1)[1]
        assert got[i].text == expected and got[i].n_removed == (i in holders[1:]) and got[i].slot == 1
    assert line_dedup.drop_shared_lines(empty(spark)).count() == 0


def test_lines_are_compared_without_white_space_at_their_ends(spark):
    ends = ["", "\r", "\t", " \r", "\u00a0"]
    rows = [(i, f"\t{i} own\r\n\r\nshared line{ends[i % 5]}", f"s{i}", 1) for i in range(12)]
    got = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: text if i == 0 else text.rsplit("\n", 1)[0] for i, text, *_ in rows}


def test_every_document_is_scored(spark, scratch):
    rng = random.Random(8)
    rows = [(i, words(rng, 30) + (" blockhead" if i % 4 == 0 else ""), "s", 1) for i in range(80)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = queries.toxicity_scores(spark, scratch)
    assert got.columns == ["doc_id", "p_poor", "p_toxic", "poor", "toxic"]
    assert got.count() == 80 and 0 < got.where("toxic").count() < 80
