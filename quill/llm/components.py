"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of every node's component: ``node, component``, from edges ``a, b``.

    Each round points a node's larger neighbours, then its smaller ones, at its smallest neighbour, until
    every node points at its component's smallest. This takes a number of rounds that grows with the logarithm
    of the graph's size. Every round is written to the checkpoint folder, so a lost executor costs one round.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = new_work_dir(spark, "components")
        df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(path)
        df = spark.read.parquet(path)
        return df, tuple(df.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

    def star(df: DataFrame, larger: bool) -> DataFrame:
        both = df.unionByName(df.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else df
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = both.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))

    links, state = stored(edges)
    while True:
        links, _ = stored(star(links, True))
        links, new = stored(star(links, False))
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = new
