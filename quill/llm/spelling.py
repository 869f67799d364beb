"""Grouping of spelling variants: words one edit apart, led by the commonest.

Two words are an edit apart if the second can be read from the first with one
letter put in, left out or replaced. That is a composition of three automata: an
acceptor of the vocabulary, a transducer that makes one edit, and the acceptor
again. Acceptors are minimised, so equal endings are compared once.

No machine holds the acceptor of a large vocabulary. An edit leaves the first or
the second half of a word as it was. So words are dealt out by the state that
half of their letters lead to, read forwards or, for edits in the first half,
backwards. Each task composes the acceptors that start in its states.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.session import new_work_dir

LETTERS = "A-Za-zÀ-ÿ"
#: Words that start in one state before it is split by further letters.
CROWD = 20_000


def letter_runs(documents: DataFrame, shortest: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of at least ``shortest`` Latin letters in the texts, with A to Z in lower case: id and word.

    Null texts have none. A shorter part of a long run does not count.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(f"[{LETTERS}]{{{max(1, shortest)},}}").findall
        for batch in batches:
            # few rows at a time, as texts may be long
            for part in (batch.slice(i, 100) for i in range(0, batch.num_rows, 100)):
                # on bytes, lower() changes A to Z only
                found = [find(text.as_buffer().to_pybytes().lower().decode()) for text in part.column(1)]
                owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
                words = pa.array(chain.from_iterable(found), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner)), words], names=[id_col, "word"])

    texts = documents.select(id_col, F.col(text_col).cast("string")).where(F.col(text_col).isNotNull())
    return texts.mapInArrow(runs, texts.select(id_col, F.lit("").alias("word")).schema)


class Acceptors:
    """Minimised acceptors: states with equal endings are one state, across all acceptors built here.

    ``arcs`` holds, for each state, the state that each letter leads to.
    """

    def __init__(self):
        self.known, self.arcs = {(): 0}, [{}]

    def start(self, words: list[str]) -> int:
        """The first state of an acceptor of the sorted ``words`` of one length, built from their ends."""
        alike = [len(commonprefix(pair)) for pair in zip(words, words[1:])]
        # the last word of each state, and the state
        states = [(i, 0) for i in range(len(words))]
        for depth in reversed(range(len(words[0]))):
            merged, key = [], []
            for i, state in states:
                key.append((words[i][depth], state))
                # words that part at this letter or after it have one state before it
                if i + 1 == len(words) or alike[i] < depth:
                    key = tuple(key)
                    if key not in self.known:
                        self.known[key] = len(self.arcs)
                        self.arcs.append(dict(key))
                    merged.append((i, self.known[key]))
                    key = []
            states = merged
        return states[0][1]


def one_edit_pairs(short: list[str], long: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs of words one edit apart: two of ``short``, or one of ``short`` and one of ``long``, a letter longer.

    Each pair comes once. Both lists are sorted, without repeats, and hold words of one length each.
    """
    if not short:
        return
    acceptors = Acceptors()
    arcs, start = acceptors.arcs, acceptors.start(short)
    # states of the composition: before the edit with the letters read, after it with those of each word
    before, after = [(start, start, "", False)], []
    if long:
        before.append((start, acceptors.start(long), "", True))
    while before:
        one, other, read, longer = before.pop()
        own, others = arcs[one], arcs[other]
        if longer:
            # a letter put in beside its like counts as the last of them, so that one does not follow
            after = [(one, to, read, read + y, y) for y, to in others.items()]
        else:
            letters = list(own.items())
            after = [(a, b, read + x, read + y, "") for i, (x, a) in enumerate(letters) for y, b in letters[i + 1 :]]
        before += [(to, others[x], read + x, longer) for x, to in own.items() if x in others]
        while after:
            one, other, a, b, barred = after.pop()
            if other == 0:
                yield a, b
            others = arcs[other]
            after += [(to, others[x], a + x, b + x, "") for x, to in arcs[one].items() if x in others and x != barred]


def halves(words: DataFrame) -> DataFrame:
    """Deal words out once more: by the letters of the first half of ``rest``, and by those of the second half.

    Halves are those of the shorter word of a pair, so they are the same for both. ``sides`` tells which halves were
    read, ``state`` their letters, and ``rest`` holds the letters still to read.
    """
    size = F.length("rest") - F.col("longer")
    half = F.floor(size / 2).cast("int")
    parts = [("f", F.col("rest"), half), ("b", F.reverse("rest"), size - half)]
    sides = F.array(*(
        F.struct(
            F.concat("sides", F.lit(side)).alias("sides"),
            F.concat_ws(" ", "state", F.substring(rest, F.lit(1), n)).alias("state"),
            F.substring(rest, n + 1, F.length("rest")).alias("rest"),
        )
        for side, rest, n in parts
    ))
    return words.withColumn("part", F.explode(sides)).select("word", "n", "length", "longer", "part.*")


def belongs(a: str, b: str, sides: str) -> bool:
    """Whether a pair, shorter word first, is this state's to report: both halves may be alike, then the first counts."""
    for side in sides:
        half = len(a) // 2
        if (a[:half] == b[:half]) != (side == "f"):
            return False
        read = half if side == "f" else len(a) - half
        a, b = (a[read:], b[read:]) if side == "f" else (a[::-1][read:], b[::-1][read:])
    return True


def near_words(vocabulary: DataFrame, crowd: int = CROWD) -> DataFrame:
    """For each word with near words: word, n_near, and the commonest of them with its count (near, near_n).

    ``vocabulary`` holds each word once with its count ``n``. States with more than ``crowd`` words are split by
    half of the letters left, as often as it takes. Ties go to the first word in code-point order.
    """
    key = ["length", "sides", "state"]
    rows = vocabulary.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("longer"))
    rows = rows.withColumns({"length": F.length("word") - F.col("longer"), "sides": F.lit(""), "state": F.lit(""), "rest": F.col("word")})
    dealt, done = halves(rows), []
    while True:
        # with one letter left, a state has no more words than there are letters
        crowded = dealt.groupBy(*key).agg(F.count("*").alias("size"), F.max(F.length("rest")).alias("left"))
        crowded = crowded.where((F.col("size") > crowd) & (F.col("left") > 2)).select(key)
        if crowded.isEmpty():
            break
        path = new_work_dir(vocabulary.sparkSession, "crowded_words")
        dealt.join(crowded, key, "left_semi").write.parquet(path)
        done.append(dealt.join(crowded, key, "left_anti"))
        dealt = halves(vocabulary.sparkSession.read.parquet(path))
    for part in done:
        dealt = dealt.unionByName(part)

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for (_, sides, _), group in groupby(rows, key=lambda r: r[:3]):
            words = {(longer, rest): (word, n) for *_, longer, rest, word, n in group}
            if len(words) == 1:
                continue
            # rows come sorted by rest
            short, long = ([rest for own, rest in words if own == longer] for longer in (0, 1))
            near = {}
            for a, b in one_edit_pairs(short, long):
                one, other = words[0, a], words[len(b) - len(a), b]
                if belongs(one[0], other[0], sides):
                    for (word, _), (found, n) in ((one, other), (other, one)):
                        known = near.get(word)
                        if known is None:
                            near[word] = [1, -n, found]
                        else:
                            known[0] += 1
                            known[1:] = min(known[1:], [-n, found])
            out += [(word, count, found, -n) for word, (count, n, found) in near.items()]
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=names)

    names = ["word", "n_near", "near", "near_n"]
    found = (
        dealt.select(*key, "longer", "rest", "word", "n").repartition(*key).sortWithinPartitions(*key, "longer", "rest")
        .mapInArrow(compose, "word string, n_near long, near string, near_n long")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    total = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return total.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: word, root. ``forms`` holds word and form, without circles.

    Each round doubles the steps taken. A form is at least twice as common as its word, so few rounds are needed.
    """
    spark = forms.sparkSession
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        path = new_work_dir(spark, "word_roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left")
        step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(path)
        stored = spark.read.parquet(path)
        roots = stored.select("word", "root")
        if stored.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, shortest: int = 5, rarest: int = 3, ratio: int = 2, word_col: str = "word") -> DataFrame:
    """The vocabulary of ``words`` (one row per occurrence) with each word's commoner spelling.

    Returns word, form, root, n, n_near, form_n. Words have at least ``shortest`` code points and ``rarest``
    occurrences ``n``. ``n_near`` counts the words one edit away. The commonest of them is the word's ``form`` if it
    occurs ``ratio`` times as often or more; ``root`` is the last form reached from form to form, or the word itself.
    Ties go to the first word in code-point order. Null words and other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("with a ratio below 2, two words could be each other's form")
    spark = words.sparkSession
    path = new_work_dir(spark, "vocabulary")
    counted = words.select(F.col(word_col).alias("word")).where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    counted.where(F.col("n") >= rarest).write.parquet(path)
    vocabulary = spark.read.parquet(path)
    path = new_work_dir(spark, "near_words")
    common = F.col("near_n") >= ratio * F.col("n")
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    near.select(
        "word", F.when(common, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("near_n")).alias("form_n"),
    ).write.parquet(path)
    near = spark.read.parquet(path)
    found = near.join(last_forms(near.where("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
