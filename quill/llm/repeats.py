"""Exact removal of byte strings that occur more than once in a corpus.

Finding repeated strings needs the suffixes of all texts in order, which no
single machine can hold. The suffixes are therefore dealt out by content. Every
string of ``length`` bytes is filed under the smallest hash among its grams, so
equal strings meet wherever they lie, and neighbouring strings mostly share
that hash and travel as one piece of text.

Most pieces are settled by their hash: they occur once, or as a whole several
times. Those that share a gram but differ go through a suffix array: batches of
pieces get a Burrows-Wheeler transform each, the transforms are merged by
refining their interleaving, and the common prefixes found on the way give the
repeated intervals. Where too many different pieces share a gram, as those around
a common phrase do, they are first filed again under longer grams, which part them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quill.llm.hashing import OTHER_BASE, prefix_sums, range_hashes
from quill.session import new_work_dir

#: Lengths of the grams that strings are filed under, in fifths of a string: each one parts what the last left crowded.
GRAMS = (2, 3, 4, 5)
#: String starts per piece at most, which matters only where one gram repeats over and over.
LONGEST = 256
#: Bytes that one refinement of an interleaving reads.
STEP = 25
#: Text that is merged at once, and the share of it that gets a transform of its own.
BATCH, SHARD = 48_000, 12_000
#: Different pieces under one gram that are merged at once, under a megabyte of text.
CROWD = 2000


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    return np.minimum(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def cut_pieces(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """File all strings of ``length`` bytes under the smallest hash of their grams.

    Returns for each piece that gram's hash, two independent hashes of the piece, its first start, its number of
    starts and ``twice``, which marks pieces that hold their smallest gram more than once, so that they may repeat a
    string themselves.
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    width = length - gram + 1
    sums, at = prefix_sums(data), np.arange(len(data) - gram + 1)
    grams = range_hashes(sums, at, at + gram)
    least = sliding_min(grams, width)
    # a gram is the smallest of some string if it equals the largest minimum of the strings that hold it
    none = np.zeros(width - 1, np.uint64)
    smallest = grams[grams == ~sliding_min(~np.concatenate((none, least, none)), width)]
    again = np.unique(smallest[1:][smallest[1:] == smallest[:-1]])
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    sizes = np.diff(np.append(first, len(least)))
    if sizes.max() > LONGEST:
        first = np.concatenate([np.arange(f, f + n, LONGEST) for f, n in zip(first, sizes)])
        sizes = np.diff(np.append(first, len(least)))
    ends = first + sizes - 1 + length
    piece, check = range_hashes(sums, first, ends), range_hashes(prefix_sums(data, OTHER_BASE), first, ends, OTHER_BASE)
    return *(h.view(np.int64) for h in (least[first], piece, check)), first, sizes, np.isin(least[first], again).astype(np.int64)


def transform(symbols: np.ndarray, before: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and Burrows-Wheeler transform of a shard, to a depth of ``steps`` symbols.

    ``symbols`` holds the symbol that starts at each position, ``before`` the position one symbol earlier.
    """
    order = np.arange(len(symbols))
    for _ in range(steps):
        order = before[order]
        order = order[np.argsort(symbols[order], kind="stable")]
    return order, symbols[before[order]]


def merge_transforms(transforms: list[np.ndarray], steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge shards' transforms: for each suffix, in shard order, its place and its common-prefix class.

    The interleaving says which shard each merged suffix comes from. Reading the transforms in its order and
    sorting by the symbols read orders all suffixes by one symbol more, so no suffix is compared again.
    Suffixes are of one class while all symbols so far agree.
    """
    source = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t) for t in transforms])
    read, classes = np.concatenate(transforms), np.zeros(len(source), np.int64)
    symbols = np.empty_like(read)
    for _ in range(steps):
        symbols[np.argsort(source, kind="stable")] = read
        order = np.argsort(symbols, kind="stable")
        source, ordered, classes = source[order], symbols[order], classes[order]
        new = (ordered[1:] != ordered[:-1]) | (classes[1:] != classes[:-1])
        classes = np.concatenate(([0], np.cumsum(new)))
    place = np.argsort(source, kind="stable")
    return place, classes[place]


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, whether the string of ``length`` bytes at each start also starts elsewhere in the pieces."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    begins = ends - sizes
    at, begin, size = np.arange(len(data)), np.repeat(begins, sizes), np.repeat(sizes, sizes)
    step = next(s for s in range(min(STEP, length), 0, -1) if length % s == 0)
    # each piece is a ring; symbols over its joint are all the same, and no string asked for reaches it
    before = begin + (at - begin - step) % size
    inside = at - begin + step <= size
    hashes = np.zeros(len(data), np.uint64)
    hashes[inside] = range_hashes(prefix_sums(data), at[inside], at[inside] + step)
    symbols = np.unique(hashes, return_inverse=True)[1]
    symbols = symbols.astype(np.uint16 if len(data) < 1 << 16 else np.int64)

    shards, first = [], 0
    for i, end in enumerate(ends):
        if end - first >= SHARD or i == len(ends) - 1:
            order, read = transform(symbols[first:end], before[first:end] - first, length // step)
            shards.append((order + first, read))
            first = end
    _, classes = merge_transforms([read for _, read in shards], length // step)
    suffixes = np.concatenate([order for order, _ in shards])
    asked = at - begin + length <= size
    counts = np.bincount(classes[asked[suffixes]], minlength=int(classes.max()) + 1)
    repeated = np.zeros(len(data), bool)
    repeated[suffixes] = counts[classes] > 1
    return [repeated[b : e - length + 1] for b, e in zip(begins, ends)]


def settle(pieces: DataFrame, crowd: int) -> DataFrame:
    """Pieces that share their gram with others: ``whole`` (occurs again), ``asks`` (differs from others), ``crowded``.

    Of equal pieces, one asks. It is crowded if more than ``crowd`` different ones do under its gram.
    """
    same_gram = Window.partitionBy("gram")
    in_order = same_gram.orderBy("piece", "check")
    own = F.struct("piece", "check")
    return (
        pieces.withColumn("before", F.lag(own).over(in_order)).withColumn("after", F.lead(own).over(in_order))
        .where("before is not null or after is not null or twice > 0")
        .withColumn("new", ~own.eqNullSafe(F.col("before")))
        .withColumn("whole", ~F.col("new") | own.eqNullSafe(F.col("after")))
        .withColumn("different", F.sum(F.col("new").cast("long")).over(same_gram))
        .withColumn("asks", F.col("new") & ((F.col("different") > 1) | (F.col("twice") > 0)))
        .withColumn("crowded", F.col("different") > crowd)
        .where("whole or asks").drop("before", "after", "new", "different")
    )


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def remove_repeats(
    documents: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD
) -> DataFrame:
    """What is left of every text without the bytes of repeated strings: id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    A byte goes if a string of ``length`` bytes over it also starts anywhere else, in any text; strings do not
    cross texts and are judged on the input. ``kept`` holds the remaining bytes. Null texts are empty. Texts
    under ``length`` bytes stay whole. Repeated rows are copies of one another and lose all such strings.
    ``crowd`` bounds the different pieces of text that one merge takes.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    grams = [max(1, length * part // GRAMS[-1]) for part in GRAMS]

    # a place holds the text's checksum above the offset, as rows may repeat an id
    def places(raw: bytes, starts: np.ndarray) -> np.ndarray:
        return (starts.astype(np.uint64) | np.uint64(crc32(raw) << 32)).view(np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[] for _ in names]
            for doc, text in zip(batch.column("doc"), batch.column("text")):
                raw = text.as_py()
                gram, piece, check, first, size, twice = cut_pieces(np.frombuffer(raw, np.uint8), length, grams[0])
                own = gram, piece, check, np.full(len(gram), doc.as_py() or 0, np.int64), places(raw, first), size, twice
                for column, values in zip(found, own):
                    column.append(values)
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in found], names=names)

    def with_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text of pieces that ask."""
        for batch in batches:
            for doc, text, asks in zip(batch.column("doc"), batch.column("text"), batch.column("asks")):
                raw = text.as_py()
                tag = crc32(raw)
                rows = [
                    (a["gram"], doc.as_py(), a["place"], a["crowded"], raw[(start := a["place"] & 0xFFFFFFFF) : start + a["starts"] - 1 + length])
                    for a in asks.as_py() if (a["place"] >> 32) & 0xFFFFFFFF == tag
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), asked_types)], names=asked_names)

    def cut_again(gram: int):
        def recut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for doc, place, body in zip(*(batch.column(c).to_pylist() for c in ("doc", "place", "body"))):
                    least, piece, check, first, size, twice = cut_pieces(np.frombuffer(body, np.uint8), length, gram)
                    bodies = [body[f : f + n - 1 + length] for f, n in zip(first.tolist(), size.tolist())]
                    own = least, piece, check, np.full(len(least), doc), place + first, size, twice
                    yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in own), pa.array(bodies, pa.binary())], names=[*names, "body"])

        return recut

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    names = ["gram", "piece", "check", "doc", "place", "starts", "twice"]
    columns = ", ".join(f"{n} long" for n in names)
    asked_names, asked_types = ["gram", "doc", "place", "crowded", "body"], [pa.int64()] * 3 + [pa.bool_(), pa.binary()]
    settled = stored(settle(texts.mapInArrow(cut, columns), crowd), "repeated_pieces")
    removed = settled.where("whole").select("doc", "place", "starts")
    asking = settled.where("asks").groupBy("doc").agg(F.collect_list(F.struct("gram", "place", "starts", "crowded")).alias("asks"))
    asked = texts.join(asking.withColumnRenamed("doc", "asker"), F.coalesce("doc", F.lit(0)) == F.col("asker"))
    asked = asked.select(F.col("asker").alias("doc"), "text", "asks").mapInArrow(with_texts, "gram long, doc long, place long, crowded boolean, body binary")
    asked = stored(asked, "differing_pieces")
    differing = asked.where("not crowded").drop("crowded")
    for gram in grams[1:]:
        crowded = asked.where("crowded")
        if crowded.isEmpty():
            break
        # under grams as long as the strings, pieces only differ in how often they repeat one string
        settled = settle(crowded.mapInArrow(cut_again(gram), f"{columns}, body binary"), crowd if gram < length else LONGEST)
        asked = stored(settled, "crowded_pieces")
        removed = removed.unionByName(asked.where("whole").select("doc", "place", "starts"))
        asked = asked.where("asks").select(*asked_names)
        differing = differing.unionByName(asked.where("not crowded").drop("crowded"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        for group in batched(rows):
            found = []
            for (_, doc, place, _), flags in zip(group, repeated_starts([r[3] for r in group], length)):
                found += [(doc, place + int(a), int(b - a)) for a, b in zip(*runs_of(flags))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["doc", "place", "starts"])

    def batched(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        """Whole groups of one gram, together about BATCH bytes."""
        batch, size = [], 0
        for _, group in groupby(rows, key=lambda r: r[0]):
            group = list(group)
            more = sum(len(r[3]) for r in group)
            if batch and size + more > BATCH:
                yield batch
                batch, size = [], 0
            batch, size = batch + group, size + more
        if batch:
            yield batch

    runs = "doc long, place long, starts long"
    merged = differing.select("gram", "doc", "place", "body").repartition("gram").sortWithinPartitions("gram").mapInArrow(merge, runs)
    removed = removed.unionByName(merged).groupBy("doc").agg(F.collect_list(F.struct("place", "starts")).alias("runs"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, own in zip(batch.column("doc"), batch.column("text"), batch.column("runs")):
                raw, spans = text.as_py(), 0
                kept = raw
                if own.is_valid:
                    place, starts = (own.values.field(n).to_numpy() for n in ("place", "starts"))
                    mine = (place >> 32) & 0xFFFFFFFF == crc32(raw)
                    first, starts = place[mine] & 0xFFFFFFFF, starts[mine]
                    cover = np.zeros(len(raw) + 1, np.int64)
                    np.add.at(cover, first, 1)
                    np.add.at(cover, first + starts - 1 + length, -1)
                    gone = np.cumsum(cover[:-1]) > 0
                    spans, kept = len(runs_of(gone)[0]), np.frombuffer(raw, np.uint8)[~gone].tobytes()
                out.append((doc.as_py(), len(raw), len(raw) - len(kept), spans, sha256(kept).hexdigest(), kept))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=result)

    result = ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
    joined = texts.join(removed.withColumnRenamed("doc", "owner"), F.coalesce("doc", F.lit(0)) == F.col("owner"), "left")
    stripped = joined.select("doc", "text", "runs").mapInArrow(strip, "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return stripped.withColumnRenamed("doc", id_col)
