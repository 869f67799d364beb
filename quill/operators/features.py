"""Text and engagement features of posts.

Training and scoring share these functions, so a post is always described
the same way: nine engagement counts scaled by stored statistics, followed by
the mean word vector of its tokens.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.operators.posts import COUNT_FEATURES, flatten_posts
from quill.operators.weblog import Split

#: White space that separates tokens (the characters Java's \s matches).
TOKEN_SEPARATOR = r"[ \t\n\x0B\f\r]"

#: A finite decimal number as written in word-vector files.
VECTOR_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

#: Words whose vectors are sent to every executor (about 40 MB of 100-value vectors).
COMMON_WORDS = 50_000


def post_token_arrays(originals: DataFrame) -> DataFrame:
    """statusID, user, tokens: lower-cased, white-space split, stop words and empties removed.

    Punctuation stays attached ("hello,"); the stop list is Spark's default
    English list, applied by ``StopWordsRemover`` in the JVM.
    """
    raw = originals.select(
        F.col("id").alias("statusID"),
        F.col("author.screen_name").alias("user"),
        F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), TOKEN_SEPARATOR, -1).alias("raw_tokens"),
    )
    remover = StopWordsRemover(inputCol="raw_tokens", outputCol="kept")
    kept = remover.transform(raw)
    return kept.select("statusID", "user", F.filter("kept", lambda t: t != "").alias("tokens"))


def explode_tokens(token_arrays: DataFrame) -> DataFrame:
    """One row per token occurrence with its 1-based position."""
    exploded = token_arrays.select("statusID", F.posexplode("tokens").alias("pos", "token"))
    return exploded.select("statusID", (F.col("pos") + 1).cast("int").alias("position"), "token")


def parse_word_vectors(lines: DataFrame, dim: int) -> Split:
    """Dictionary entries (line_no, word, vector) and the rejected lines.

    A line is an entry when, trimmed and split at runs of spaces, it has
    ``dim + 1`` tokens and every token after the word is a finite decimal.
    The header, short lines and lines holding ``nan`` are rejected.
    """
    if dim < 2:
        raise ValueError("dim must be at least 2 so the header line cannot pass as an entry")
    tokens = F.split(F.trim(F.col("line")), " +", -1)
    numbers = F.slice("_t", 2, dim)
    values = F.transform(numbers, lambda x: x.cast("double"))
    ok = (
        (F.size("_t") == dim + 1)
        & F.forall(numbers, lambda x: x.rlike(VECTOR_NUMBER))
        & F.forall(values, lambda v: F.abs(v) != F.lit(float("inf")))
    )
    tagged = lines.withColumn("_t", tokens).withColumn("_ok", F.coalesce(ok, F.lit(False)))
    valid = tagged.where("_ok").select("line_no", F.get("_t", 0).alias("word"), values.alias("vector"))
    rejects = tagged.where(~F.col("_ok")).select(*lines.columns)
    return Split(valid, rejects)


def token_vectors(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each token occurrence paired with every dictionary entry of the same word (case-sensitive)."""
    entries = dictionary.select(F.col("word").alias("token"), "line_no", "vector")
    return tokens.join(entries, "token").select("statusID", "position", "token", "line_no", "vector")


def mean_embeddings(token_arrays: DataFrame, dictionary: DataFrame, dim: int | None = None) -> DataFrame:
    """statusID, pairs, embedding: the element-wise mean of matched vectors.

    ``pairs`` is the divisor: matched (occurrence, entry) pairs; ``dim`` is the width of the vectors, looked up when
    not given. The vectors of the commonest words go to every executor, where a post's tokens lie together, so a post
    leaves there as one row of sums. Only rarer words meet their vectors in a shuffle.
    """
    if dim is None:
        first = dictionary.select(F.size("vector")).first()
        dim = first[0] if first else 0
    tokens = token_arrays.select("statusID", F.explode("tokens").alias("token"))
    entries = dictionary.select(F.col("word").alias("token"), "vector")
    common = F.broadcast(tokens.groupBy("token").count().orderBy(F.desc("count"), "token").limit(COMMON_WORDS).select("token"))
    matched = tokens.join(F.broadcast(entries.join(common, "token", "left_semi")), "token").unionByName(
        tokens.join(common, "token", "left_anti").join(entries, "token")
    )
    # one plain sum per element: these are added up in place, while sums of whole vectors would first sort all pairs
    sums = matched.groupBy("statusID").agg(F.count("*").alias("pairs"), *[F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(dim)])
    return sums.select("statusID", "pairs", F.array(*[F.col(f"s{i}") / F.col("pairs") for i in range(dim)]).alias("embedding"))


def count_columns(originals: DataFrame) -> DataFrame:
    """statusID and the nine engagement counts of each original post."""
    flat = flatten_posts(originals)
    return flat.select("statusID", "user", *COUNT_FEATURES)


def fit_stats(counts: DataFrame) -> DataFrame:
    """feature, mean, std (population) of the nine counts, computed in one pass."""
    aggs = []
    for c in COUNT_FEATURES:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    wide = counts.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("std"))
            for c in COUNT_FEATURES
        ]
    )
    return wide.select(F.inline(rows))


def collect_stats(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """The nine (mean, std) pairs on the driver; they become literals in scaling."""
    found = {r["feature"]: (r["mean"], r["std"]) for r in stats.collect()}
    missing = [c for c in COUNT_FEATURES if c not in found]
    if missing:
        raise ValueError(f"statistics lack {missing}")
    return found


def scaled_column(c: str, mean: float | None, std: float | None) -> F.Column:
    if mean is None or std is None or std == 0.0:
        return F.lit(0.0)
    return (F.col(c).cast("double") - F.lit(mean)) / F.lit(std)


def standardize(counts: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """statusID and norm_<count> = (count - mean) / std, or 0.0 where std is 0."""
    return counts.select(
        "statusID", *[scaled_column(c, *stats[c]).alias(f"norm_{c}") for c in COUNT_FEATURES]
    )


def assemble(scaled: DataFrame, embeddings: DataFrame) -> DataFrame:
    """statusID, features: the nine scaled counts followed by the embedding."""
    joined = scaled.join(embeddings.select("statusID", "embedding"), "statusID")
    counts = F.array(*[F.col(f"norm_{c}") for c in COUNT_FEATURES])
    return joined.select("statusID", F.concat(counts, F.col("embedding")).alias("features"))


def posts_without_vectors(token_arrays: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Original posts none of whose tokens has a dictionary vector."""
    missing = token_arrays.join(embeddings.select("statusID"), "statusID", "left_anti")
    return missing.select("statusID", "user", F.size("tokens").cast("int").alias("tokens"))


def widen_vector(df: DataFrame, col: str, dim: int, prefix: str = "e") -> DataFrame:
    """Spread an array column over ``dim`` columns ``e0 … e{dim-1}`` (for export to wide formats)."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, *[F.get(F.col(col), i).alias(f"{prefix}{i}") for i in range(dim)])
