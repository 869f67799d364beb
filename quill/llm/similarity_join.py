"""Near-duplicate texts by a Chosen Path similarity join on word n-grams.

Sets that share much of their content share most of their tokens. Each run
splits all sets by randomly sampled tokens, and splits the parts again by
further tokens: the tokens chosen on the way are a path, and sets meet where
they share one. Dissimilar sets rarely do, so the parts are small and compared
by brute force. A similar pair is missed by one run with a known probability;
runs are repeated until the wanted recall is reached.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.llm.components import connected_components
from quill.llm.hashing import mix, prefix_sums, range_hashes
from quill.session import new_work_dir

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Sets of one part that are compared at once; larger parts are dealt out as pairs of tiles of this size.
TILE = 512
BLOCK = 1 << 16
#: What tells texts apart: an id alone may be missing or stand for several texts.
NAME = "struct<nameless:boolean,id:bigint,text:bigint>"
NAME_TYPE = pa.struct([("nameless", pa.bool_()), ("id", pa.int64()), ("text", pa.int64())])


def text_name(doc_id: Column, text_hash: Column) -> Column:
    """Name of a text: never null, in order of id, texts without an id last."""
    return F.struct(doc_id.isNull().alias("nameless"), F.coalesce(doc_id, F.lit(0)).cast("long").alias("id"), text_hash.alias("text"))


def text_hash(text_col: str) -> Column:
    """Hash of a text; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted hashes of all runs of ``words`` words; shorter texts are one run."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], SPACE[data], [True]))))
    hashes = range_hashes(prefix_sums(data), edges[::2], edges[1::2])
    width = min(words, len(hashes))
    out = np.zeros(max(0, len(hashes) - width + 1) if width else 0, np.uint64)
    for i in range(width):
        out = mix(out + hashes[i : i + len(out)])
    return np.unique(out)


def runs_for(recall: float, depth: int) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``.

    A pair shares one chosen token per split on average, so the number shared is nearly Poisson and the
    chance to share a path of some length follows from that of a shorter one.
    """
    meet = 1.0
    for _ in range(depth):
        meet = 1 - math.exp(-meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def chosen_paths(tokens: np.ndarray, threshold: float, runs: int, depth: int) -> np.ndarray:
    """The paths of a set: per split, each token goes on with probability 1 / (threshold * set size)."""
    paths = mix(np.arange(1, runs + 1, dtype=np.uint64))
    limit = np.uint64(min(2.0**64 - 2048, 2.0**64 / max(1e-9, threshold * len(tokens))))
    for _ in range(depth):
        longer = []
        for start in range(0, len(tokens), BLOCK):
            met = mix(paths[:, None] ^ tokens[None, start : start + BLOCK])
            longer.append(mix(met[met <= limit]))
        paths = np.unique(np.concatenate(longer)) if longer else paths[:0]
    return paths


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of elements that each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[element] > 1
    owner, element = owner[shared], np.unique(element[shared], return_inverse=True)[1]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(element[-1]) + 1 if len(element) else 0, 4096):
        a, b = np.searchsorted(element, [first, first + 4096])
        held = np.zeros((len(sets), min(4096, int(element[-1]) + 1 - first)), np.float32)
        held[owner[a:b], element[a:b] - first] = 1
        total += held @ held.T
    return total


def compare_part(path: int, a: int, b: int, members: list[tuple], threshold: float) -> list[tuple[dict, int, dict]]:
    """Links within one part (or between two tiles of it): set, number of links, a set it is connected to.

    A pair that shares several paths counts only where it shares its smallest.
    """
    names = [m[0] for m in members]
    tile = np.array([m[1] for m in members])
    known = overlaps([m[2][m[2] < path] for m in members]) > 0
    open_ = ~known & (tile[:, None] != tile[None, :] if a != b else True)
    np.fill_diagonal(open_, False)
    if not open_.any():
        return []
    sizes = np.array([len(m[3]) for m in members], np.float64)
    common = overlaps([m[3] for m in members])
    linked = open_ & (common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6)
    counts = linked.sum(axis=1)
    label = np.arange(len(names))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(names)).min(axis=1))
        if (least == label).all():
            break
        label = least
    return [(names[i], int(counts[i]), names[label[i]]) for i in np.flatnonzero(counts)]


def near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.9999,
    depth: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Class of every row: id, text_hash, class_id (its smallest id), class_text, n_links, n_copies.

    Two texts are linked if the Jaccard similarity of their word n-grams is at least ``threshold``; a class
    is what links connect. Texts with equal n-grams are copies: ``n_copies`` counts them, and they share
    ``n_links``, the number of different other texts linked to them. Texts without a word are copies of one another.
    Each row is classed by its own text, whether its id is null, repeated or shared with another text. As one
    id may so stand for several classes, ``class_id`` and ``class_text`` together name a class: they are id and
    text hash of its first text. Texts without an id come last, so ``class_id`` is null only if no text of the class has one.
    A link at the threshold is found with probability ``recall``, a stronger one more surely.
    """
    spark = documents.sparkSession
    runs = runs_for(recall, depth)
    texts = documents.select(text_name(F.col(id_col).cast("long"), text_hash(text_col)).alias("name"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, paths = [], []
            for text in batch.column("text"):
                tokens = shingles(text.as_py(), words)
                keys.append(blake2b(tokens.tobytes(), digest_size=16).digest())
                paths.append(chosen_paths(tokens, threshold, runs, depth).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(keys, pa.binary()), pa.array(paths, pa.list_(pa.int64()))], names=["name", "key", "paths"])

    store = new_work_dir(spark, "shingle_paths")
    texts.mapInArrow(describe, f"name {NAME}, key binary, paths array<long>").write.parquet(store)
    described = spark.read.parquet(store)
    # one set stands for all its copies
    sets = described.groupBy("key").agg(F.min("name").alias("set"), F.count(F.lit(1)).alias("n_copies"), F.min_by("paths", "name").alias("paths"))

    steps = sets.select("set", F.explode("paths").alias("path"))
    parts = steps.groupBy("path").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("set")).alias("who")).where("size > 1")
    # parts with the same sets are compared once
    parts = parts.groupBy("size", "who").agg(F.min("path").alias("path"))
    meetings = steps.join(parts.select("path", "size"), "path").groupBy("set").agg(F.collect_list(F.struct("path", "size")).alias("parts"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text, own in zip(batch.column("name"), batch.column("text"), batch.column("parts")):
                name, own, rows = name.as_py(), own.as_py(), []
                tokens, paths = shingles(text.as_py(), words).tobytes(), np.array([p["path"] for p in own], np.int64).tobytes()
                for part in own:
                    tiles = -(-part["size"] // TILE)
                    tile = int(mix(np.array([name["text"]], np.int64))[0]) % tiles
                    rows += [(part["path"], min(tile, t), max(tile, t), tile) for t in range(tiles)]
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([name] * len(rows), NAME_TYPE), pa.array([paths] * len(rows)), pa.array([tokens] * len(rows))], names=names)

    names = ["path", "a", "b", "tile", "set", "paths", "tokens"]
    chosen = texts.join(meetings.withColumnRenamed("set", "name"), "name")
    dealt = chosen.mapInArrow(deal, f"path long, a long, b long, tile long, set {NAME}, paths binary, tokens binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        for (path, a, b), group in groupby(rows, key=lambda r: r[:3]):
            # rows that repeat id and text come once
            members = {tuple(r[4].values()): (r[4], r[3], np.frombuffer(r[5], np.int64), np.frombuffer(r[6], np.uint64)) for r in group}
            if found := compare_part(path, a, b, list(members.values()), threshold):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (NAME_TYPE, pa.int64(), NAME_TYPE))], names=["set", "links", "other"])

    store = new_work_dir(spark, "text_links")
    keys = ["path", "a", "b"]
    dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, f"set {NAME}, links long, other {NAME}").write.parquet(store)
    links = spark.read.parquet(store)
    classes = connected_components(links.select(F.col("set").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("set").agg(F.sum("links").alias("n_links"))
    classed = (
        sets.select("key", "set", "n_copies")
        .join(counts, "set", "left").join(classes.withColumnRenamed("node", "set"), "set", "left")
        .select("key", F.coalesce("component", "set").alias("first"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    )
    given = lambda name: F.when(~F.col(f"{name}.nameless"), F.col(f"{name}.id"))
    return described.select("name", "key").join(classed, "key").select(
        given("name").alias(id_col), F.col("name.text").alias("text_hash"),
        given("first").alias("class_id"), F.col("first.text").alias("class_text"), "n_links", "n_copies",
    )


def first_of_each_class(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of near duplicates: its first text, and of rows that repeat this with its id only one."""
    classes = near_duplicates(documents, id_col=id_col, text_col=text_col)
    first = classes.select(text_name(F.col("class_id"), F.col("class_text")).alias("name")).distinct()
    rows = documents.select(text_name(F.col(id_col).cast("long"), text_hash(text_col)).alias("name"), F.struct(*documents.columns).alias("row"))
    return rows.join(first, "name", "left_semi").groupBy("name").agg(F.min_by("row", F.xxhash64("row")).alias("row")).select("row.*")
