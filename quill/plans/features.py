"""Feature jobs: tokens, dictionary, embeddings, statistics and feature vectors."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators import features as ops
from quill.operators.posts import count_growth, is_original, original_latest
from quill.session import new_work_dir
from quill.sources.state import read_features, read_stats, write_features, write_stats
from quill.sources.tables import read_posts_before, read_table

#: Width of the word vectors in the dictionary table.
VECTOR_DIM = 100


class FeatureInputs(NamedTuple):
    originals: DataFrame
    token_arrays: DataFrame
    dictionary: DataFrame
    embeddings: DataFrame
    counts: DataFrame


def dictionary(spark: SparkSession, tables_dir: str, dim: int = VECTOR_DIM) -> DataFrame:
    return ops.parse_word_vectors(read_table(spark, tables_dir, "vector_lines"), dim).valid


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, computed once and read from a new Parquet table under the session's checkpoint folder."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def inputs(
    spark: SparkSession, tables_dir: str, dim: int = VECTOR_DIM, materialise: bool = False, before: dt.datetime | None = None
) -> FeatureInputs:
    """Posts, tokens, dictionary, embeddings and counts as plans.

    With ``materialise`` the latest copies of the original posts and their embeddings are computed once and
    written as Parquet tables under the session's checkpoint folder, for jobs that use
    them in more than one action. With ``before``, only posts collected before that time count.
    """
    posts = read_posts_before(spark, tables_dir, before)
    originals = original_latest(posts)
    if materialise:
        originals = stored(originals, "original_posts")
    token_arrays = ops.post_token_arrays(originals if materialise else original_latest(posts, narrow=True))
    vectors = dictionary(spark, tables_dir, dim)
    embeddings = ops.mean_embeddings(token_arrays, vectors, dim)
    if materialise:
        embeddings = stored(embeddings, "post_embeddings")
    counts = ops.count_columns(originals)
    return FeatureInputs(originals, token_arrays, vectors, embeddings, counts)


def population(fi: FeatureInputs) -> DataFrame:
    """Counts of the original posts that have an embedding."""
    return fi.counts.join(fi.embeddings.select("statusID"), "statusID", "left_semi")


def word_vectors_load(
    spark: SparkSession, tables_dir: str, dim: int = VECTOR_DIM, rejects_path: str | None = None
) -> DataFrame:
    parsed = ops.parse_word_vectors(read_table(spark, tables_dir, "vector_lines"), dim)
    parsed.rejects.write.mode("errorifexists").parquet(rejects_path or new_work_dir(spark, "vector_rejects"))
    return parsed.valid


def post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    originals = original_latest(read_table(spark, tables_dir, "posts"), narrow=True)
    return ops.explode_tokens(ops.post_token_arrays(originals))


def token_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    fi = inputs(spark, tables_dir)
    return ops.token_vectors(ops.explode_tokens(fi.token_arrays), fi.dictionary)


def post_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs(spark, tables_dir).embeddings


def count_feature_stats(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Statistics of the nine counts over posts with an embedding, stored as a table."""
    stats = ops.fit_stats(population(inputs(spark, tables_dir)))
    out_path = out_path or new_work_dir(spark, "count_stats")
    write_stats(stats, out_path)
    return read_stats(spark, out_path)


def standardized_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # the scale and the result need the counts alone, so no embedding is stored
    pop = stored(population(inputs(spark, tables_dir)), "feature_counts")
    return ops.standardize(pop, ops.collect_stats(ops.fit_stats(pop)))


def feature_table(spark: SparkSession, tables_dir: str, fi: FeatureInputs | None = None) -> DataFrame:
    """The feature vectors, scaled over all original posts with an embedding.

    Fitting the scale is an action; the embeddings it reads are written
    first so building the vectors does not recompute them.
    """
    fi = fi or inputs(spark, tables_dir, materialise=True)
    pop = population(fi)
    return ops.assemble(ops.standardize(pop, ops.collect_stats(ops.fit_stats(pop))), fi.embeddings)


def post_features(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """One 109-value feature vector per original post with an embedding, stored for search."""
    features = feature_table(spark, tables_dir)
    out_path = out_path or new_work_dir(spark, "post_features")
    write_features(features, out_path)
    return read_features(spark, out_path)


def posts_without_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    fi = inputs(spark, tables_dir)
    return ops.posts_without_vectors(fi.token_arrays, fi.embeddings)


def author_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far late collection shifts an author's features: mean growth of each count between copies of a post.

    Returns author_id, feature, posts, gap_hours (mean time between the copies), mean_growth, and feature_shift, the
    growth on the scale of the features. Authors without an id are left out.
    """
    growth = count_growth(read_table(spark, tables_dir, "posts").where(is_original())).where("author_id is not null")
    drift = growth.groupBy("author_id", "feature").agg(
        F.count("*").alias("posts"), F.avg("hours").alias("gap_hours"), F.avg("growth").alias("mean_growth")
    )
    stats = ops.fit_stats(population(inputs(spark, tables_dir)))
    shift = F.when(F.col("std") > 0, F.col("mean_growth") / F.col("std")).otherwise(0.0)
    return drift.join(stats, "feature", "left").select(
        "author_id", "feature", "posts", "gap_hours", "mean_growth", shift.alias("feature_shift")
    )
