"""Toxicity scores from a classifier chain.

Each link of the chain is a logistic regression for one category. Later links
also see the earlier categories' probabilities. While training, those come from
models that did not see the document (out-of-fold), so later links learn how
far earlier ones can be trusted on new text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.session import new_work_dir

WORD = re.compile(r"\w+")
#: Words over this length also count by their beginning, which inflected forms share.
STEM = 5


@dataclass
class Chain:
    """``terms``: position of each feature; ``links``: per category its weights, the last one constant."""

    categories: list[str]
    terms: dict[str, int]
    links: list[np.ndarray]
    thresholds: list[float]


def text_terms(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) > STEM}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_link(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Logistic regression with a ridge penalty by Newton's method; a constant last, which is not penalised."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    w = np.zeros(x.shape[1])
    rate = (y.sum() + 0.5) / (len(y) + 1)
    w[-1] = np.log(rate / (1 - rate))
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(steps if 0 < y.sum() < len(y) else 0):
        p = sigmoid(x @ w.astype(x.dtype))
        spread = (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(spread + np.diag(penalty), x.T @ (y - p).astype(x.dtype) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability that gives the highest F1 score, halfway to the next lower one; over 1 if nothing is positive."""
    if not y.sum():
        return 1.1
    order = np.argsort(-p, kind="stable")
    ranked = np.append(p[order], 0.0)
    ends = np.flatnonzero(ranked[:-1] > ranked[1:])
    hits = np.cumsum(y[order])
    f1 = 2 * hits[ends] / (ends + 1 + y.sum())
    at = ends[np.argmax(f1)]
    return float((ranked[at] + ranked[at + 1]) / 2)


def fit_chain(x: np.ndarray, y: np.ndarray, folds: np.ndarray, categories: list[str], terms: dict[str, int]) -> Chain:
    """Fit one link per column of ``y``; ``folds`` numbers the fold of each row."""
    chain = Chain(categories, terms, [], [])
    for c in range(len(categories)):
        p = np.zeros(len(x), x.dtype)
        for fold in np.unique(folds):
            held = folds == fold
            w = fit_link(x[~held], y[~held, c])
            p[held] = sigmoid(x[held] @ w[:-1].astype(x.dtype) + w[-1])
        chain.links.append(fit_link(x, y[:, c]))
        chain.thresholds.append(best_threshold(p, y[:, c]))
        x = np.column_stack([x, p])
    return chain


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: dict[str, str],
    sample: int = 20_000,
    n_terms: int = 250,
    folds: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Chain:
    """Fit a chain on at most ``sample`` labelled documents, drawn by a hash of their id.

    ``categories`` names the 0/1 columns to predict, in chain order, as SQL expressions over ``labels``; rows
    without a label are not used. Terms are the ``n_terms`` per category whose presence tells most.
    Without any labelled text every probability is 0.5 and nothing is flagged.
    """
    spark = documents.sparkSession
    named = labels.select(F.col(id_col).alias("id"), *(F.expr(c).cast("double").alias(f"y{i}") for i, c in enumerate(categories.values())))
    chosen = named.dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample)
    terms = F.udf(lambda text: sorted(text_terms(text)), "array<string>")
    path = new_work_dir(spark, "labelled_terms")
    # the sample's ids are bounded by the parameter
    documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select(
        "id", *(f"y{i}" for i in range(len(categories))), terms("text").alias("terms")
    ).write.parquet(path)
    rows = spark.read.parquet(path)

    sums = [F.sum(f"y{i}").alias(f"y{i}") for i in range(len(categories))]
    total = rows.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    counts = rows.withColumn("term", F.explode("terms")).groupBy("term").agg(F.count(F.lit(1)).alias("n"), *sums).where("n > 2")
    picked: set[str] = set()
    for i in range(len(categories)):
        rate = (total[f"y{i}"] or 0.0) / max(1, total["n"])
        spread = F.sqrt(F.col("n") * max(rate * (1 - rate), 1e-9) + 1)
        best = counts.orderBy(F.desc(F.abs(F.col(f"y{i}") - F.col("n") * rate) / spread), "term").limit(n_terms)
        picked |= {r["term"] for r in best.select("term").collect()}
    index = {t: i for i, t in enumerate(sorted(picked))}
    held = F.array_intersect("terms", F.array(*map(F.lit, index)).cast("array<string>"))
    data = rows.select("id", *(f"y{i}" for i in range(len(categories))), held.alias("terms")).orderBy(F.xxhash64("id"), "id").collect()
    # rows lie in the order of a hash, so taking folds in turn follows no pattern of the ids
    x = np.zeros((len(data), len(index)), np.float32)
    for r, row in enumerate(data):
        x[r, [index[t] for t in row["terms"]]] = 1
    y = np.array([[row[f"y{i}"] for i in range(len(categories))] for row in data]).reshape(len(data), len(categories))
    return fit_chain(x, y, np.arange(len(data)) % folds, list(categories), index)


def chain_probabilities(chain: Chain, texts: pd.Series) -> np.ndarray:
    """One row per text, one column per category."""
    found = [[chain.terms[t] for t in chain.terms.keys() & text_terms(text)] for text in texts]
    n = len(chain.terms)
    out = np.zeros((len(found), len(chain.links)))
    for c, w in enumerate(chain.links):
        known = np.array([w[f].sum() for f in found]).reshape(-1)
        out[:, c] = sigmoid(known + out[:, :c] @ w[n : n + c] + w[-1])
    return out


def score_texts(documents: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """``documents`` with a probability ``p_<category>`` and a flag ``<category>`` for each category.

    Null and empty texts are never flagged. Columns with these names are replaced.
    """
    fields = [f"p{i} double" for i in range(len(chain.categories))]

    @F.pandas_udf(", ".join(fields))
    def probabilities(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(chain_probabilities(chain, texts), columns=[f.split()[0] for f in fields])

    scored = documents.withColumn("__p", probabilities(F.col(text_col)))
    for i, (name, threshold) in enumerate(zip(chain.categories, chain.thresholds)):
        scored = scored.withColumn(f"p_{name}", F.col(f"__p.p{i}"))
        scored = scored.withColumn(name, (F.length(F.coalesce(F.col(text_col), F.lit(""))) > 0) & (F.col(f"p_{name}") >= threshold))
    return scored.drop("__p")
