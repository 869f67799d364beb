"""Document fingerprints: a Merkle tree over sentences, paragraphs and sections.

The root tells whether two texts are equal. Where roots differ, only branches
that differ are compared further, which locates an edit and gives the share of
text that two documents have in common.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A section ends after a paragraph whose hash is 0 modulo this, so that an edit moves no later section.
SECTION = 8
#: Sentences over this many characters are split into phrases of about this many words.
LONG, PHRASE = 100, 6
RESULT = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, first_change long"
)


class Node(NamedTuple):
    hash: bytes
    chars: int
    children: tuple["Node", ...]


def parent(children: list[Node]) -> Node:
    return Node(sha256(b"node" + b"".join(c.hash for c in children)).digest(), sum(c.chars for c in children), tuple(children))


def split_long(sentence: str) -> list[str]:
    """A long sentence in phrases that end after words picked by hash, so an edit moves only its own phrase."""
    phrases, phrase = [], []
    for word in sentence.split(" "):
        phrase.append(word)
        if crc32(word.encode("utf-8", "surrogatepass")) % PHRASE == 0:
            phrases.append(" ".join(phrase) + " ")
            phrase = []
    if phrase:
        return [*phrases, " ".join(phrase)]
    return [*phrases[:-1], phrases[-1][:-1]]


def merkle_tree(text: str) -> Node:
    """Root over sections of paragraphs (lines) of sentences; every character lies in one sentence."""
    sections, section = [], []
    for line in text.splitlines(keepends=True):
        sentences = line.replace(". ", ". \0").split("\0") if "\0" not in line else [line]
        phrases = [p for s in sentences for p in ([s] if len(s) <= LONG else split_long(s))]
        section.append(parent([Node(sha256(p.encode("utf-8", "surrogatepass")).digest(), len(p), ()) for p in phrases]))
        if section[-1].hash[0] % SECTION == 0:
            sections.append(parent(section))
            section = []
    if section:
        sections.append(parent(section))
    return parent(sections)


def common_chars(a: list[Node], b: list[Node]) -> int:
    """Characters in branches that both have; equal branches are not opened."""
    there, only_a = Counter(n.hash for n in b), []
    common = 0
    for node in a:
        if there[node.hash]:
            there[node.hash] -= 1
            common += node.chars
        else:
            only_a.append(node)
    only_b = []
    for node in reversed(b):
        if there[node.hash]:
            there[node.hash] -= 1
            only_b.append(node)
    below_a, below_b = [c for n in only_a for c in n.children], [c for n in only_b for c in n.children]
    return common + (common_chars(below_a, below_b) if below_a and below_b else 0)


def likeness(a: Node, b: Node) -> float:
    """Share of both texts in branches they have in common, from 0 to 1; 1 for equal texts only."""
    if a.hash == b.hash:
        return 1.0
    share = 2 * common_chars([a], [b]) / max(1, a.chars + b.chars)
    return min(share, 1 - 1e-9)


def first_change(a: Node, b: Node) -> int | None:
    """Where the first differing sentence of ``a`` starts, found by descending the branches that differ."""
    if a.hash == b.hash:
        return None
    start = 0
    for x, y in zip(a.children, b.children):
        if x.hash != y.hash:
            return start + (first_change(x, y) or 0)
        start += x.chars
    return start


def in_runs(documents: DataFrame, runs: int) -> DataFrame:
    """Rows ``run, doc, text, edge`` so that each run holds consecutive ids and the first row of the run after it.

    Cut points are quantiles of the ids, so runs are even however the ids are spread.
    """
    cuts = sorted(set(documents.approxQuantile("doc", [i / runs for i in range(1, runs)], 0.1 / runs)))
    cuts = cuts or [0.0]
    splits = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="number", outputCol="interval")
    rows = splits.transform(documents.withColumn("number", F.col("doc").cast("double")))
    # the highest ids come first
    rows = rows.select((len(cuts) - F.col("interval")).cast("long").alias("run"), "doc", "text", F.lit(False).alias("edge"))
    # one row per run: its first document also closes the run before it, that of the first run closes the last
    heads = sorted(rows.groupBy("run").agg(F.max("doc")).collect())
    closes = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    if not closes:
        return rows
    pairs = F.create_map(*(F.lit(x) for kv in closes.items() for x in kv))
    copies = rows.where(F.col("doc").isin(list(closes))).withColumn("run", F.element_at(pairs, F.col("doc"))).withColumn("edge", F.lit(True))
    return rows.unionByName(copies)


def fingerprint_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited text, and say how near it is to that and to the next document.

    The next document has the next lower id (after the lowest: the highest). The edited text has its last
    third replaced by as many leading characters of the next document. ``first_change`` is where the first
    differing sentence starts, null if nothing differs. Null texts are empty. Rows without an id are left
    out, as they have no place in the order; rows that repeat an id are ordered by text.
    """
    runs = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = documents.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("doc is not null")
    rows = in_runs(docs, runs).repartition("run").sortWithinPartitions("run", "edge", F.desc("doc"), "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for run, doc, text, edge in zip(*(batch.column(c) for c in ("run", "doc", "text", "edge"))):
                run, doc, text, edge = run.as_py(), doc.as_py(), text.as_py(), edge.as_py()
                tree = merkle_tree(text)
                if last and last[0] == run:
                    out.append(described(*last[1:], text, tree))
                # an edge row only closes its run; copies of it add nothing
                last = None if edge else (run, doc, text, tree)
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    def described(doc: int, text: str, tree: Node, following: str, next_tree: Node) -> dict:
        n = len(text) // 3
        edited = text[: len(text) - n] + following[:n]
        edited_tree = merkle_tree(edited)
        return {
            "doc": doc, "n_chars": len(text),
            "edited_sha256": sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
            "fingerprint": tree.hash.hex(), "edited_fingerprint": edited_tree.hash.hex(),
            "near_edited": likeness(tree, edited_tree), "near_next": likeness(tree, next_tree),
            "first_change": first_change(tree, edited_tree),
        }

    schema = pa.schema([
        ("doc", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()), ("first_change", pa.int64()),
    ])
    return rows.mapInArrow(compare, f"doc long, {RESULT}").withColumnRenamed("doc", id_col)
