"""XML activations, self-description labels and token features on hand-built rows."""

import datetime as dt
import tracemalloc
import xml.dom.minidom

import pytest
from pyspark.sql import functions as F

from quill.operators import activations, features, labelling, models
from quill.sources import xml_records
from quill.sources.tables import SCHEMAS

# Made-up activation documents for the test.
GOOD = """<?xml version="1.0" encoding="UTF-8"?>
<activations>
  <activation timestamp="1772359039" type="phone"><account-number> 0042 </account-number><model>Miro &amp; Co</model></activation>
  <region name="n"><activation><account-number>7</account-number><model><![CDATA[A<B]]></model><model> two</model></activation></region>
  <activation type="tablet"><account-number></account-number></activation>
</activations>"""
BROKEN = "<activations><activation><model>x</model></activations>"
UNDEFINED_ENTITY = "<activations><activation><model>&nbsp;</model></activation></activations>"


def docs(spark):
    rows = [("good.xml", GOOD), ("broken.xml", BROKEN), ("entity.xml", UNDEFINED_ENTITY), ("empty.xml", None)]
    return spark.createDataFrame(rows, "path string, content string")


def brute_force(content):
    """Independent reading with the DOM parser: (account, model) per activation."""
    try:
        dom = xml.dom.minidom.parseString(content)
    except Exception:
        return None
    out = []
    for el in dom.getElementsByTagName("activation"):
        def text(tag):
            parts = []
            for child in el.childNodes:
                if child.nodeType == child.ELEMENT_NODE and child.tagName == tag:
                    parts.append("".join(n.data for n in _walk(child) if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE)))
            return "".join(parts)
        out.append((text("account-number"), text("model")))
    return out


def _walk(node):
    for child in node.childNodes:
        yield child
        yield from _walk(child)


def test_activation_lines_match_a_dom_reading(spark):
    result = activations.activation_lines(docs(spark))
    got = sorted((r.account, r.model) for r in result.lines.collect())
    assert got == sorted(brute_force(GOOD))
    assert got == sorted([(" 0042 ", "Miro & Co"), ("7", "A<B two"), ("", "")])
    assert sorted(r.path for r in result.malformed.collect()) == ["broken.xml", "empty.xml", "entity.xml"]


def test_activation_records_and_file_check(spark):
    recs = {r.position: r for r in activations.activation_records(docs(spark)).collect()}
    assert recs[1].account_id == 42 and recs[1].model == "Miro & Co" and recs[1].type == "phone"
    assert recs[1].activated_at == dt.datetime(2026, 3, 1, 9, 57, 19)
    assert recs[2].model == "A<B two" and recs[2].activated_at is None
    assert recs[3].account_id is None and recs[3].model is None and recs[3].type == "tablet"
    check = {r.path: (r.well_formed, r.activations) for r in activations.activation_file_check(docs(spark)).collect()}
    assert check == {"good.xml": (True, 3), "broken.xml": (False, 0), "entity.xml": (False, 0), "empty.xml": (False, 0)}


def test_nested_activations_keep_document_order(spark):
    # made-up document: one activation inside another one's model, text around it, and an empty one
    text = (
        "<a>x<activation type='outer'><model>A<activation type='inner'><model>B</model></activation>C</model>"
        "<account-number>1</account-number></activation>y<b><activation type='last'/></b></a>"
    )
    files = spark.createDataFrame([("n.xml", text)], "path string, content string")
    got = sorted((r.position, r.type, r.account, r.model) for r in xml_records.xml_records(files).collect())
    assert got == [(1, "outer", "1", "ABC"), (2, "inner", "", "B"), (3, "last", "", "")]


def test_long_documents_are_read_without_a_tree():
    one = "<region>r<activation type='phone'><account-number>7</account-number><model>M</model></activation></region>"

    def peak(copies):
        text = f"<activations>{one * copies}</activations>"
        tracemalloc.start()
        assert xml_records.count_elements(text, "activation") == copies
        last = None
        for last, element in xml_records.elements(text, "activation"):
            assert element.get("type") == "phone"
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert last == copies
        return most

    assert peak(100_000) < 1.2 * peak(10_000)
    assert xml_records.count_elements(f"<activations>{one * 10_000}", "activation") is None


def posts(spark, texts, lang="en", retweet=False):
    rows = []
    for i, (user, text) in enumerate(texts):
        author = (i, user, "N", None, None, 1, 2, 3, 4)
        rows.append((1000 + i, dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2), lang, retweet, text,
                     None, [], ["u"], None, 5, 6, author))
    return spark.createDataFrame(rows, SCHEMAS["posts"])


# Made-up post texts for the test.
TEXTS = [
    ("a", "I’m  23 years old! and I am a 30 yo"),
    ("b", "I'M A GIRL, i'm a man of few words"),
    ("c", "I'm a manager and I'm a boyfriend; 100 years old; i am 25 years older; im 22"),
    ("d", "I am feeling on edge. I'm socially awkward"),
    ("e", "i am 14 years old, i am 55 yo, i'm 54 years old"),
    ("f", "hi am 20 years old; xi'm a girl"),
    ("g", None),
    ("h", "I am feeling good-natured_x and I'm social butterfly"),
]
TERMS = [("on edge", 2), ("socially awkward", 7), ("social", 6), ("good-natured", 4)]


def test_self_labels(spark):
    df = posts(spark, TEXTS)
    ages = sorted((r.user, r.category) for r in labelling.age_labels(df).collect())
    assert ages == [("a", 23), ("a", 30), ("e", 54)]
    genders = sorted((r.user, r.category) for r in labelling.gender_labels(df).collect())
    assert genders == [("b", 0), ("b", 1)]
    terms = spark.createDataFrame(TERMS, "term string, category int")
    traits = sorted((r.user, r.category) for r in labelling.personality_labels(df, terms).collect())
    assert traits == [("d", 2), ("d", 7), ("h", 6)]


def test_corpus_takes_smallest_seed_per_task(spark):
    df = posts(spark, TEXTS + [("a", "another post by a")])
    terms = spark.createDataFrame(TERMS, "term string, category int")
    seeds = labelling.seeds(labelling.self_labels(df, terms))
    corpus = labelling.labelled_corpus(df, seeds)
    rows = sorted((r.user, r.statusID, r.task, r.category) for r in corpus.where("user = 'a'").collect())
    assert rows == [("a", 1000, "age", 23), ("a", 1008, "age", 23)]
    conflicts = sorted((r.user, r.task, r.categories, r.chosen) for r in labelling.conflicting_labels(seeds).collect())
    assert conflicts == [("a", "age", [23, 30], 23), ("b", "gender", [0, 1], 0), ("d", "personality", [2, 7], 2)]


def test_tokens_keep_punctuation_and_drop_stop_words(spark):
    df = posts(spark, [("a", "Hello, the world\tI’m i'm NOT  here"), ("b", None), ("c", "the and")])
    arrays = {r.statusID: r.tokens for r in features.post_token_arrays(df).collect()}
    assert arrays == {1000: ["hello,", "world", "i’m"], 1001: [], 1002: []}
    positions = [(r.position, r.token) for r in features.explode_tokens(features.post_token_arrays(df)).orderBy("position").collect()]
    assert positions == [(1, "hello,"), (2, "world"), (3, "i’m")]


def test_word_vectors_reject_header_short_and_nan(spark):
    lines = [(0, "3 2"), (1, "cat 1 2"), (2, "Cat 0.5 -1e-2 "), (3, "dog 1"), (4, "eel nan 1"), (5, "  fox   3  4"), (6, "cat 3 4")]
    parsed = features.parse_word_vectors(spark.createDataFrame(lines, "line_no bigint, line string"), 2)
    got = sorted((r.line_no, r.word, r.vector) for r in parsed.valid.collect())
    assert got == [(1, "cat", [1.0, 2.0]), (2, "Cat", [0.5, -0.01]), (5, "fox", [3.0, 4.0]), (6, "cat", [3.0, 4.0])]
    assert sorted(r.line_no for r in parsed.rejects.collect()) == [0, 3, 4]
    with pytest.raises(ValueError):
        features.parse_word_vectors(spark.createDataFrame(lines, "line_no bigint, line string"), 1)


def test_mean_embedding_counts_every_pair(spark):
    df = posts(spark, [("a", "cat cat Cat dog"), ("b", "zebra")])
    vectors = spark.createDataFrame([(1, "cat", [1.0, 2.0]), (2, "cat", [3.0, 4.0]), (3, "Cat", [9.0, 9.0]), (4, "dog", [0.0, 0.0])],
                                    "line_no bigint, word string, vector array<double>")
    emb = {r.statusID: (r.pairs, r.embedding) for r in features.mean_embeddings(features.post_token_arrays(df), vectors).collect()}
    # Three "cat" occurrences (text is lower-cased) x two entries, plus dog (0,0): seven pairs.
    # The capitalised entry "Cat" never matches a token.
    assert emb == {1000: (7, pytest.approx([12 / 7, 18 / 7]))}
    missing = features.posts_without_vectors(features.post_token_arrays(df), features.mean_embeddings(features.post_token_arrays(df), vectors))
    assert [(r.statusID, r.tokens) for r in missing.collect()] == [(1001, 1)]


@pytest.mark.parametrize("common", [0, 1, 50_000])
def test_mean_embedding_is_the_same_for_common_and_rare_words(spark, monkeypatch, common):
    monkeypatch.setattr(features, "COMMON_WORDS", common)
    df = posts(spark, [("a", "cat cat dog"), ("b", "dog eel"), ("c", "zebra")])
    vectors = spark.createDataFrame([(1, "cat", [1.0, 2.0]), (2, "cat", [3.0, 4.0]), (3, "dog", [6.0, 0.0])],
                                    "line_no bigint, word string, vector array<double>")
    means = features.mean_embeddings(features.post_token_arrays(df), vectors, 2)
    assert {r.statusID: (r.pairs, r.embedding) for r in means.collect()} == {
        1000: (5, pytest.approx([14 / 5, 12 / 5])), 1001: (1, pytest.approx([6.0, 0.0]))
    }
    # sums are updated in place; objects would have all pairs sorted with their vectors
    assert "ObjectHashAggregate" not in means._jdf.queryExecution().executedPlan().toString()


def test_scaling_uses_population_deviation_and_zero_for_constants(spark):
    counts = spark.createDataFrame([(1, 1, 5, 0, 0, 0, 0, 0, 0, 0), (2, 3, 5, 0, 0, 0, 0, 0, 0, 0)],
                                   "statusID bigint, " + ", ".join(f"{c} bigint" for c in features.COUNT_FEATURES))
    stats = features.collect_stats(features.fit_stats(counts))
    assert stats["favoriteCount"] == (2.0, 1.0)
    assert stats["hashTagsCount"] == (5.0, 0.0)
    scaled = {r.statusID: (r.norm_favoriteCount, r.norm_hashTagsCount) for r in features.standardize(counts, stats).collect()}
    assert scaled == {1: (-1.0, 0.0), 2: (1.0, 0.0)}


def test_split_is_a_function_of_the_key(spark):
    ids = spark.range(0, 2000).withColumnRenamed("id", "statusID")
    a = {r.statusID: r.is_train for r in models.split_rows(ids).collect()}
    b = {r.statusID: r.is_train for r in models.split_rows(ids.repartition(7).orderBy("statusID", ascending=False)).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.75 < share < 0.85


def test_standin_scores_and_decoding(spark):
    df = spark.createDataFrame([(3,)], "statusID bigint")
    scored = models.standin_scores(models.with_tasks(df)).collect()
    by_task = {r.task: r for r in scored}
    gender = by_task["gender"]
    # weights 1 + (3 + 0) mod 7 = 4 and 1 + (3 + 3) mod 7 = 7
    assert gender.probability == pytest.approx([4 / 11, 7 / 11]) and gender.prediction == 1
    for r in scored:
        assert sum(r.probability) == pytest.approx(1.0, abs=1e-12)
    decoded = {r.task: (r.class_name, r.confidence_pct) for r in models.decode(spark.createDataFrame(scored)).collect()}
    assert decoded["gender"] == ("Female", 63)
    tie = spark.createDataFrame([(1, "age", [0.25, 0.25, 0.25, 0.25])], "statusID bigint, task string, probability array<double>")
    tie = tie.withColumn("prediction", models.top_class(tie["probability"]))
    assert models.decode(tie).first().class_name == "15 to 24"


def test_activations_per_account_uses_the_newest_account_line(spark):
    from quill.operators import accounts as acc

    # Made-up account export lines for the test.
    content = "42,a,,Old,Name,s,c,st,1,p,c,2020-01-01 00:00:00\n42,a,,New,Name,s,c,st,1,p,c,2024-01-01 00:00:00\n7,a,,Sev,En,s,c,st,1,p,c,\n"
    current = acc.latest_accounts(acc.parse_accounts(spark.createDataFrame([("a.csv", content)], "path string, content string")).valid)
    extra = spark.createDataFrame(
        [("more.xml", "<a><activation><account-number>42</account-number><model>Miro &amp; Co</model></activation>"
                      "<activation><account-number>99</account-number><model>Z</model></activation></a>")],
        "path string, content string",
    )
    records = activations.activation_records(docs(spark).unionByName(extra))
    got = {r.account_id: (r.first_name, r.activations, r.models) for r in activations.activations_per_account(records, current).collect()}
    assert got == {42: ("New", 2, ["Miro & Co"]), 7: ("Sev", 1, ["A<B two"])}


def test_class_indices_at_band_edges(spark):
    rows = [(1, "age", 15), (2, "age", 24), (3, "age", 25), (4, "age", 54), (5, "gender", 1), (6, "personality", 2), (7, "personality", 11)]
    df = spark.createDataFrame(rows, "statusID bigint, task string, category int")
    labels = {r.statusID: r.label for r in df.withColumn("label", models.class_index(df["task"], df["category"])).collect()}
    assert labels == {1: 0, 2: 0, 3: 1, 4: 3, 5: 1, 6: 0, 7: 9}
    tasks = {c: labelling.task_of(F.lit(c)) for c in (14, 55, -1, 12)}
    got = spark.range(1).select(*[v.alias(f"c{k}") for k, v in tasks.items()]).first()
    assert all(x is None for x in got)
