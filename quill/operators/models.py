"""Profile tasks, class indices, reproducible splits and prediction outputs.

One integer ``category`` encodes three tasks: ages 15-54 (four ten-year
bands), gender 0-1 and personality 2-11 (ten traits).
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Class names of each task, in class-index order.
CLASS_NAMES = {
    "age": ["15 to 24", "25 to 34", "35 to 44", "45 to 54"],
    "gender": ["Male", "Female"],
    "personality": [
        "Nervous", "Secure", "Friendly", "Detached", "Outgoing",
        "Reserved", "Organized", "Careless", "Inventive", "Cautious",
    ],
}
TASK_CLASSES = {task: len(names) for task, names in CLASS_NAMES.items()}

#: Seed and training share of the split.
SPLIT_SEED = 1234
TRAIN_SHARE = 0.8


def class_index(task, category) -> F.Column:
    """Class index of a category within its task."""
    return (
        F.when(task == "age", F.floor((category - 15) / 10))
        .when(task == "gender", category)
        .otherwise(category - 2)
        .cast("int")
    )


def task_rows(corpus: DataFrame, embeddings: DataFrame) -> DataFrame:
    """statusID, task, category, label for labelled posts that have an embedding."""
    rows = corpus.select("statusID", "task", "category").join(
        embeddings.select("statusID"), "statusID", "left_semi"
    )
    return rows.withColumn("label", class_index(F.col("task"), F.col("category")))


def is_train(key, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> F.Column:
    """True when the first 8 hex digits of md5('<seed>:<key>') over 2^32 fall below ``share``.

    Depends only on the key, so the split is the same whatever the row order,
    partitioning or table size, and a post falls on one side in every task.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    fraction = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
    return fraction < F.lit(share)


def split_rows(rows: DataFrame, seed: int = SPLIT_SEED, share: float = TRAIN_SHARE) -> DataFrame:
    return rows.withColumn("is_train", is_train(F.col("statusID"), seed, share))


def with_tasks(df: DataFrame) -> DataFrame:
    """Each row once per task, with the task's class count ``k``."""
    tasks = F.array(*[F.struct(F.lit(t).alias("task"), F.lit(k).alias("k")) for t, k in TASK_CLASSES.items()])
    return df.select("*", F.inline(tasks))


def standin_scores(df: DataFrame) -> DataFrame:
    """Fixed placeholder scores for checking the output side without a model.

    For post ``s`` class ``i`` of a ``k``-class task weighs
    ``1 + (s + 3 i) mod 7``; probabilities are the weights over their sum.
    Expects ``statusID``, ``task`` and ``k``.
    """
    weights = F.transform(
        F.sequence(F.lit(0), F.col("k") - 1), lambda i: (F.pmod(F.col("statusID") + 3 * i, F.lit(7)) + 1).cast("double")
    )
    total = F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x)
    probability = F.transform(weights, lambda x: x / total)
    return df.select("statusID", "task", probability.alias("probability")).withColumn(
        "prediction", top_class(F.col("probability"))
    )


def top_class(probability) -> F.Column:
    """Index of the largest probability; the lowest index wins a tie."""
    return (F.array_position(probability, F.array_max(probability)) - 1).cast("int")


def accuracy(scored: DataFrame) -> DataFrame:
    """task, n, accuracy: the share of rows whose prediction equals the label."""
    hit = (F.col("prediction") == F.col("label")).cast("double")
    return scored.groupBy("task").agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def decode(scored: DataFrame) -> DataFrame:
    """statusID, task, class_name, confidence_pct (the top probability truncated to a percent)."""
    top = F.col("prediction")
    return scored.select(
        "statusID",
        "task",
        class_name(F.col("task"), top).alias("class_name"),
        F.floor(F.lit(100) * F.get(F.col("probability"), top)).cast("int").alias("confidence_pct"),
    )


def mean_profiles(scored: DataFrame, key: str) -> DataFrame:
    """``key``, task, posts, probability, prediction, class_name: the mean of the scores of all posts of one key."""
    mean = Summarizer.mean(array_to_vector("probability"))
    profiles = scored.groupBy(key, "task").agg(F.count(F.lit(1)).alias("posts"), vector_to_array(mean).alias("probability"))
    profiles = profiles.withColumn("prediction", top_class(F.col("probability")))
    return profiles.withColumn("class_name", class_name(F.col("task"), F.col("prediction")))


def class_name(task, prediction) -> F.Column:
    names = F.create_map(*[x for t, n in CLASS_NAMES.items() for x in (F.lit(t), F.array(*[F.lit(s) for s in n]))])
    return F.get(names[task], prediction)


def payload(scored: DataFrame) -> DataFrame:
    """statusID, task and the JSON result line of the scores."""
    body = F.struct(
        F.struct(F.lit(1).alias("type"), F.col("probability").alias("values")).alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )
    return scored.select("statusID", "task", F.to_json(body).alias("payload"))


def probabilities_as_array(predictions: DataFrame) -> DataFrame:
    """Replace an MLlib probability vector by a plain array of doubles."""
    return predictions.withColumn("probability", vector_to_array("probability"))
