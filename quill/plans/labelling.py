"""Labelling jobs: self-descriptions, seeds, propagation and the labelled corpus."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quill.operators import labelling as ops
from quill.operators.posts import flatten_posts, original_latest
from quill.session import new_work_dir
from quill.sources.tables import SCHEMAS, read_posts_before, read_table


def originals(spark: SparkSession, tables_dir: str, before: dt.datetime | None = None) -> DataFrame:
    """Original posts, one per id (latest collected copy)."""
    return original_latest(read_posts_before(spark, tables_dir, before))


def label_texts(spark: SparkSession, tables_dir: str, before: dt.datetime | None = None) -> DataFrame:
    """Original posts narrowed to id, text and screen name, one per id."""
    return original_latest(read_posts_before(spark, tables_dir, before), narrow=True)


def all_labels(spark: SparkSession, tables_dir: str, before: dt.datetime | None = None) -> DataFrame:
    return ops.self_labels(label_texts(spark, tables_dir, before), read_table(spark, tables_dir, "trait_terms"))


def age_self_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.age_labels(label_texts(spark, tables_dir))


def gender_self_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.gender_labels(label_texts(spark, tables_dir))


def personality_self_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.personality_labels(label_texts(spark, tables_dir), read_table(spark, tables_dir, "trait_terms"))


def users_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.users_by_category(all_labels(spark, tables_dir))


def label_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.propagate_labels(label_texts(spark, tables_dir), ops.seeds(all_labels(spark, tables_dir)))


def corpus(spark: SparkSession, tables_dir: str, before: dt.datetime | None = None) -> DataFrame:
    """The labelled corpus as a lazy plan (not written), of all posts or those collected ``before`` a time."""
    return ops.labelled_corpus(originals(spark, tables_dir, before), ops.seeds(all_labels(spark, tables_dir, before)))


def corpus_of(originals: DataFrame, terms: DataFrame) -> DataFrame:
    """The labelled corpus of original posts that hold one row per id."""
    return ops.labelled_corpus(originals, ops.seeds(ops.self_labels(originals, terms)))


def write_corpus(corpus_rows: DataFrame, path: str) -> None:
    """JSON files partitioned by task and category; null fields are written as nulls."""
    (
        corpus_rows.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .partitionBy("task", "category")
        .json(path)
    )


def labelled_corpus_build(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the corpus, store it as partitioned JSON, and return it as read back."""
    out_path = out_path or new_work_dir(spark, "labelled_corpus")
    write_corpus(corpus(spark, tables_dir), out_path)
    return read_corpus(spark, out_path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """A labelled corpus that ``write_corpus`` stored."""
    flat = flatten_posts(spark.createDataFrame([], SCHEMAS["posts"]))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in flat.schema.fields if f.name != "category"]
    return spark.read.schema(", ".join([*fields, "task string", "category int"])).json(path).select(*flat.columns, "task")


def conflicting_self_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.conflicting_labels(ops.seeds(all_labels(spark, tables_dir)))


def corpus_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.corpus_label_counts(corpus(spark, tables_dir))

