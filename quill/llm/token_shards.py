"""Training-order materialisation of token ids.

Texts are tokenised and cut into sequences of fixed length. A keyed Feistel
permutation gives every sequence its own slot in the training order, without a
sort key to store or a shuffle to repeat. Slots are dealt by range to shards of
fixed-stride records, so a reader resumes at any slot by seeking to
``record * stride``.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.llm.hashing import BASE, mix
from quill.session import new_work_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 4


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte-pair ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def permute(x: np.ndarray, half: int, key: int) -> np.ndarray:
    """Feistel network over numbers of ``2 * half`` bits: one to one whatever the round function."""
    low = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & low
    for i in range(ROUNDS):
        round_key = np.uint64((key * ROUNDS + i) * BASE % (1 << 64))
        left, right = right, left ^ (mix(right + round_key) & low)
    return left << np.uint64(half) | right


def training_slots(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed permutation of 0..n-1.

    The network permutes the next power of four. A result of n or more goes through it again until it
    falls below n (cycle-walking), which takes under four passes on average.
    """
    half = max(1, -(-max(1, n - 1).bit_length() // 2))
    x = permute(index.astype(np.uint64), half, key)
    while (out := x >= n).any():
        x[out] = permute(x[out], half, key)
    return x.astype(np.int64)


def write_shards(
    documents: DataFrame,
    ranks: dict[bytes, int],
    path: str,
    length: int = 512,
    shard_records: int = 32_768,
    key: int = 2027,
    pad: int = 50_256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write all texts as shards of token ids under ``path`` and return where each sequence went.

    Every text is cut into sequences of ``length`` ids, the last one filled up with ``pad``. Shard s lies in
    ``path/shard=s`` as one file of records: ``length`` little-endian 16-bit ids and a line feed. Returned:
    id, part (from 0), n_tokens without padding, slot, shard, record. Null and empty texts have no sequence.
    Repeated rows are written as often as they occur. The slots follow from the key and the order in which
    the input is read, so a rerun over the same files with the same settings gives the same shards.
    """
    spark = documents.sparkSession
    # a worker keeps a broadcast value between tasks, and with it the encoding built from the ranks
    shared = spark.sparkContext.broadcast((ranks, {}))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks, kept = shared.value
        if "encoding" not in kept:
            kept["encoding"] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        encoding = kept["encoding"]
        stride = 2 * length
        for batch in batches:
            for doc, text in zip(batch.column("id"), batch.column("text")):
                ids = array("H", encoding.encode_ordinary(text.as_py())).tobytes()
                starts = range(0, len(ids), stride)
                blocks = [ids[s : s + stride] for s in starts]
                sizes = [len(b) // 2 for b in blocks]
                blocks[-1:] = [b + filler[: stride - len(b)] for b in blocks[-1:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc.as_py()] * len(blocks), pa.int64()), pa.array(range(len(blocks)), pa.int32()), pa.array(sizes, pa.int32()), pa.array(blocks, pa.binary())],
                    names=["id", "part", "n_tokens", "ids"],
                )

    filler = np.full(length, pad, "<u2").tobytes()
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text != ''")
    store = new_work_dir(spark, "sequences")
    texts.mapInArrow(cut, "id long, part int, n_tokens int, ids binary").write.option("compression", "zstd").parquet(store)
    sequences = spark.read.parquet(store)

    # a row's number is its place in the stored files; one count per file, so as many as there were write tasks
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    counts = sorted(sequences.groupBy(file.alias("file")).count().collect())
    n, offsets = 0, []
    for name, count in counts:
        offsets.append((name, n))
        n += count
    files = F.broadcast(spark.createDataFrame(offsets, "file string, before long"))

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(training_slots(index.to_numpy(), n, key))

    placed = (
        sequences.withColumns({"file": file, "row": row}).join(files, "file")
        .withColumn("slot", slot(F.col("before") + F.col("row")))
        .withColumn("shard", F.floor(F.col("slot") / shard_records).cast("int"))
        .withColumn("record", (F.col("slot") % shard_records).cast("int"))
    )
    # Spark's text writer puts out strings byte by byte, so ids written as one stay as they are
    placed.select("shard", "record", F.col("ids").cast("string").alias("value")).repartition(
        max(1, -(-n // shard_records)), "shard"
    ).sortWithinPartitions("shard", "record").select("shard", "value").write.partitionBy("shard").text(path)
    return placed.select(F.col("id").alias(id_col), "part", "n_tokens", "slot", "shard", "record")


def read_records(data: bytes, length: int) -> np.ndarray:
    """The sequences in a shard's bytes, or in any run of whole records of it: one row each."""
    return np.frombuffer(data, np.dtype([("ids", "<u2", (length,)), ("end", "u1")]))["ids"]
