"""Exact top-k search by integer inner product.

Vectors are packed into shards and queries into tiles. Every tile meets every
shard in one matrix product, which keeps only each query's best ``k`` of that
shard; the short lists are then merged in a tree. What is shuffled grows with
queries times shards, never with queries times vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.session import new_work_dir

SHARD_ROWS, TILE_ROWS = 8192, 512
#: So many short lists are merged at once.
FAN_IN = 64
LISTS = "query_id long, shard long, top array<struct<score:long,minus_id:long>>"


def quantise(vector: Column, scale: float = 64.0) -> Column:
    """floor(scale * x) of every component; null if any component is null or not finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(vector, bad), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Blocks of about ``rows`` vectors of one length, numbered without gaps from 0."""
    blocks = max(1, -(-vectors.count() // rows))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(name)
    blocks = vectors.groupBy(F.size("vector").alias("size"), block).agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
    return blocks.select("size", name, F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.vector").alias(f"{name}_vectors"))


def best_of_shard(q_ids, q, ids, v, k: int) -> Iterator[tuple[int, list]]:
    """Each query's ``k`` best of one shard, ties to smaller ids, its own row left out."""
    order = np.argsort(ids, kind="stable")
    ids, v = ids[order], v[order]
    largest = max(1, q.shape[1]) * (np.abs(q).max(initial=0) * np.abs(v).max(initial=0))
    # products of doubles are exact below 2^53
    scores = (q.astype(float) @ v.T.astype(float)).astype(np.int64) if largest < 2**53 else q @ v.T
    scores[q_ids[:, None] == ids[None, :]] = np.iinfo(np.int64).min
    if len(ids) > k:
        # all that reach the k-th score, then the first k of them by score and id
        least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
    else:
        least = np.full(len(q_ids), np.iinfo(np.int64).min)
    for i, row in enumerate(scores):
        at = np.flatnonzero(row >= least[i])
        at = at[np.argsort(-row[at].astype(float) if largest < 2**53 else -row[at], kind="stable")][: k + 1]
        at = at[ids[at] != q_ids[i]][:k]
        yield int(q_ids[i]), [{"score": int(row[j]), "minus_id": -int(ids[j])} for j in at]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest inner products: query_id, rank from 1, the other row's id, score.

    ``is_query`` marks the rows to search for; all rows but the query's own are candidates. Vectors that
    are null or hold a null or non-finite component take no part; vectors meet only those of their own
    length. Of rows that repeat an id, the one with the least vector counts. Scores have to fit 64 bits.
    """
    rows = vectors.select(F.col(id_col).alias("id"), quantise(F.col(vector_col)).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    path = new_work_dir(vectors.sparkSession, "quantised")
    rows.write.parquet(path)
    rows = vectors.sparkSession.read.parquet(path)
    shards = packed(rows.select("id", "vector"), SHARD_ROWS, "shard")
    tiles = packed(rows.where("asks").select("id", "vector"), TILE_ROWS, "tile")
    n_shards = max(1, -(-rows.count() // SHARD_ROWS))
    # a copy of every tile for every shard, joined by key
    dealt = tiles.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)).cast("array<long>")))
    pairs = dealt.join(shards, ["size", "shard"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                cell = {n: batch.column(n)[r] for n in batch.schema.names}
                array = lambda n: cell[n].values.to_numpy(zero_copy_only=False).astype(np.int64)
                q_ids, ids, size = array("tile_ids"), array("shard_ids"), cell["size"].as_py()
                found = best_of_shard(q_ids, array("tile_vectors").reshape(len(q_ids), size), ids, array("shard_vectors").reshape(len(ids), size), k)
                out = [{"query_id": q, "shard": cell["shard"].as_py(), "top": top} for q, top in found]
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    item = pa.struct([("score", pa.int64()), ("minus_id", pa.int64())])
    schema = pa.schema([("query_id", pa.int64()), ("shard", pa.int64()), ("top", pa.list_(item))])
    lists = pairs.mapInArrow(multiply, LISTS)
    while True:
        n_shards = -(-n_shards // FAN_IN)
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("top")), asc=False), 1, k)
        lists = lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).alias("shard")).agg(merged.alias("top"))
        if n_shards == 1:
            break
    return lists.select("query_id", F.posexplode("top").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), (-F.col("hit.minus_id")).alias(id_col), F.col("hit.score").alias("score")
    )
