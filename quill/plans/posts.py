"""Post jobs: flat records, original posts and de-duplicated copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quill.operators import posts as ops
from quill.sources.tables import read_table


def posts_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.flatten_posts(read_table(spark, tables_dir, "posts"))


def original_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.original_posts(read_table(spark, tables_dir, "posts"))


def posts_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.latest_copies(read_table(spark, tables_dir, "posts"))
