"""Task jobs: class-indexed training rows, the split, and output formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators import models as ops
from quill.plans import features, labelling


def task_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = labelling.corpus(spark, tables_dir)
    return ops.task_rows(corpus, features.inputs(spark, tables_dir).embeddings)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.split_rows(task_datasets(spark, tables_dir)).select("statusID", "task", "is_train")


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per task of the fixed placeholder scores on the held-out rows."""
    test = ops.split_rows(task_datasets(spark, tables_dir)).where(~F.col("is_train"))
    k = F.create_map(*[x for t, n in ops.TASK_CLASSES.items() for x in (F.lit(t), F.lit(n))])
    scored = ops.standin_scores(test.withColumn("k", k[F.col("task")]))
    return ops.accuracy(test.join(scored, ["statusID", "task"]))


def _scored_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    fi = features.inputs(spark, tables_dir)
    return ops.standin_scores(ops.with_tasks(fi.embeddings.select("statusID")))


def prediction_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decode(_scored_features(spark, tables_dir))


def prediction_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.payload(_scored_features(spark, tables_dir))
