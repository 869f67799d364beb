"""Removal of boilerplate lines: lines that many sites share.

Counting the distinct sites of every line exactly would shuffle each (line,
site) pair. Instead each line's sites are held in a HyperLogLog sketch, which
merges by aggregation in bounded space. Only lines whose estimate lies near the
threshold have their sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.session import new_work_dir

#: Sketches hold 2^12 registers: a relative standard error of 1.6 %.
LOG_REGISTERS = 12
#: Estimates within this share of the threshold are counted exactly (over six standard errors).
NEAR = 0.1
#: White space of all scripts, with tabs and carriage returns.
WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines (``line``, a key) on at least ``min_sites`` distinct sites, each with its first occurrence."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS))).alias("sites"),
        F.min(F.struct("doc", "position")).alias("first"),
    ).where(F.col("sites") >= min_sites * (1 - NEAR))
    path = new_work_dir(lines.sparkSession, "line_spread")
    spread.write.parquet(path)
    spread = lines.sparkSession.read.parquet(path)

    clear = spread.where(F.col("sites") > min_sites * (1 + NEAR)).select("line", "first")
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line", "first")
    exact = (
        lines.join(near.select("line"), "line", "left_semi")
        .groupBy("line", "site").count()
        .groupBy("line").count().where(F.col("count") >= min_sites)
    )
    return clear.unionByName(near.join(exact.select("line"), "line", "left_semi"))


def drop_shared_lines(
    documents: DataFrame,
    min_sites: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """``documents`` without boilerplate lines, plus ``n_lines`` and ``n_removed``.

    A line on ``min_sites`` or more sites stays only where it occurs first, in order of id, so that no
    passage is lost from the whole collection. Lines are compared as written, without white space at
    either end; blank lines stay. Null texts stay null and have no lines. Rows without a site share one
    unnamed site. Repeated rows count as one document. Columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    rows = documents.drop("n_lines", "n_removed").withColumn(
        "__doc", F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))
    )
    lines = (
        rows.select(F.col("__doc").alias("doc"), F.coalesce(F.col(site_col), F.lit("")).alias("site"), F.posexplode(F.split(text_col, "\n")).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE))).where("line != ''")
        # two independent hashes, as one of 64 bits repeats by chance among billions of lines
        .withColumn("line", F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")))
    )
    path = new_work_dir(documents.sparkSession, "line_keys")
    lines.write.parquet(path)
    lines = documents.sparkSession.read.parquet(path)
    shared = shared_lines(lines, min_sites)
    removed = (
        lines.select("doc", "position", "line").join(shared, "line")
        .where(F.struct("doc", "position") != F.col("first"))
        # a document's own lines: no longer than the document
        .groupBy("doc").agg(F.collect_set("position").alias("__removed"))
        .withColumnRenamed("doc", "__where")
    )
    kept = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("__removed", i))
    return (
        rows.join(removed, F.col("__doc.id").eqNullSafe(F.col("__where.id")) & (F.col("__doc.text") == F.col("__where.text")), "left")
        .withColumn("n_lines", F.when(F.col(text_col).isNull(), 0).otherwise(F.size(F.split(text_col, "\n"))))
        .withColumn("n_removed", F.when(F.col("__removed").isNull(), 0).otherwise(F.size("__removed")))
        .withColumn(text_col, F.when(F.col("__removed").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
        .drop("__doc", "__where", "__removed")
    )
