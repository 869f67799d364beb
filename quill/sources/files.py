"""Readers for raw files: post JSON and word-vector text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators.features import parse_word_vectors
from quill.operators.weblog import Split
from quill.sources.tables import SCHEMAS


def read_posts(spark: SparkSession, path: str, one_array_per_file: bool = False) -> DataFrame:
    """Collected posts from JSON with the declared post schema.

    Files either hold one JSON array each (``one_array_per_file``) or one post
    per line (JSON Lines, splittable).
    """
    reader = spark.read.schema(SCHEMAS["posts"])
    if one_array_per_file:
        reader = reader.option("multiLine", "true")
    return reader.json(path)


def read_word_vectors(spark: SparkSession, path: str, dim: int) -> Split:
    """Word-vector text files (a header, then a word and ``dim`` numbers per line).

    ``line_no`` is a unique increasing number per line (ordered within each
    file split), so entries and rejects can be told apart; the header is
    rejected by its shape wherever it appears, so sharded files work too.
    """
    text = spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    return parse_word_vectors(text, dim)
