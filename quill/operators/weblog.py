"""Web server access-log operators.

A log line is space separated; token 0 is the client address and token 2 the
user (an account number). Lines are kept as they arrive, so every operator
works on the raw ``line`` column and tolerates empty, truncated or shifted
lines.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quill.functions.text import code_point_length, contains_ci, digits_to_bigint, first_ipv4, split_on_spaces


class Split(NamedTuple):
    """Rows that passed a parse, and the input rows that did not, unchanged."""

    valid: DataFrame
    rejects: DataFrame


def _tokens(lines: DataFrame) -> DataFrame:
    tokens = F.split(F.col("line"), " ", -1)
    return lines.withColumn("_tokens", tokens).withColumn(
        "_user_id", F.when(F.size("_tokens") >= 3, digits_to_bigint(F.get("_tokens", 2)))
    )


def parse_weblog(lines: DataFrame) -> Split:
    """Client address and numeric user of each line.

    A line is valid when it has at least three space-separated tokens and
    token 2 is only ASCII digits that fit a bigint (``0042`` and ``42`` are the
    same user). The address is token 0 exactly as written. Invalid lines go
    unchanged to ``rejects``; valid plus rejected rows are the input rows.
    """
    tagged = _tokens(lines)
    valid = tagged.where(F.col("_user_id").isNotNull()).select(
        "log_file", "line_no", F.get("_tokens", 0).alias("ip"), F.col("_user_id").alias("user_id")
    )
    rejects = tagged.where(F.col("_user_id").isNull()).select(*lines.columns)
    return Split(valid, rejects)


def requests_per_user(valid: DataFrame) -> DataFrame:
    """Number of valid log rows per user id (map-side combined count)."""
    return valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"))


def visit_frequency(hits: DataFrame) -> DataFrame:
    """How many users made each number of requests."""
    return hits.groupBy("hits").agg(F.count(F.lit(1)).alias("users"))


def repeated_sorted_list(pairs: DataFrame, key: str, item, weight: str, out: str) -> DataFrame:
    """Per key, the items repeated ``weight`` times, sorted ascending.

    ``pairs`` holds one row per distinct (key, item) with its multiplicity, so
    the shuffle carries each distinct item once however often it occurs; the
    full list is only materialised in the final output row.
    """
    grouped = pairs.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(item.alias("v"), F.col(weight).alias("n")))).alias("_p"))
    expanded = F.flatten(F.transform("_p", lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return grouped.select(key, expanded.alias(out))


def ips_per_user(valid: DataFrame) -> DataFrame:
    """Every address each user came from, one entry per row, sorted (binary order)."""
    pairs = valid.groupBy("user_id", "ip").agg(F.count(F.lit(1)).alias("n"))
    return repeated_sorted_list(pairs, "user_id", F.col("ip"), "n", "ips")


def jpg_requests(lines: DataFrame, needle: str = "jpg") -> DataFrame:
    """Lines that contain ``needle`` in any letter case, anywhere in the line."""
    return lines.where(contains_ci("line", needle)).select("log_file", "line_no", "line")


def log_line_counts(lines: DataFrame, needle: str = "jpg") -> DataFrame:
    """One row: all lines and the lines mentioning ``needle`` (one scan)."""
    return lines.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(contains_ci("line", needle)).alias("jpg_lines"),
    )


def log_line_lengths(lines: DataFrame) -> DataFrame:
    """Length of every line in code points."""
    return lines.select("log_file", "line_no", code_point_length("line").alias("length"))


def log_line_words(lines: DataFrame) -> DataFrame:
    """Every line split at single spaces after dropping trailing spaces."""
    return lines.select("log_file", "line_no", split_on_spaces("line").alias("words"))


def first_rows(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in the given order, ranked 1..n.

    Planned as a top-k (each partition keeps its best ``n``), so only ``n``
    rows per partition cross the network; the rank is then assigned over
    those ``n`` rows alone.
    """
    top = df.orderBy(*order_by).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    return ranked.select("rank", *[c for c in df.columns])


def log_first_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """Preview of the first ``n`` lines in file then line order."""
    return first_rows(lines.select("log_file", "line_no", "line"), n, ["log_file", "line_no"])


def weblog_ip_list(lines: DataFrame) -> DataFrame:
    """The first IPv4-looking address of every line, or the no-address text."""
    return lines.select("log_file", "line_no", first_ipv4("line").alias("ip"))


def request_day(line) -> F.Column:
    """The day written between '[' and the first ':' after it (dd/MMM/yyyy)."""
    text = F.regexp_extract(line, r"\[([^:]*):", 1)
    return F.to_date(F.try_to_timestamp(text, F.lit("dd/MMM/yyyy")))


def approx_daily_users(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per day (HyperLogLog++, relative error ``rsd``)."""
    valid = _tokens(lines).where(F.col("_user_id").isNotNull())
    dated = valid.select(request_day(F.col("line")).alias("day"), F.col("_user_id").alias("user_id"))
    return (
        dated.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users"))
    )


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, out: str = "est_hits") -> DataFrame:
    """Keys holding at least ``share`` of the rows, with their counts.

    Counts are combined map-side, so the shuffle carries one row per distinct
    key and partition however skewed the keys are. The row total is a scalar
    subquery, so nothing is collected by hand. With the default share every
    key above 1/50 of the rows is reported and none below 1/200.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.where(F.col(out) >= total * F.lit(share))


def approx_top_ips(valid: DataFrame, share: float = 0.01) -> DataFrame:
    return heavy_hitters(valid.select("ip"), "ip", share)


def approx_top_users(valid: DataFrame, share: float = 0.01) -> DataFrame:
    return heavy_hitters(valid.select("user_id"), "user_id", share)


def approx_line_length_quantiles(
    lines: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Quantiles of line length from one Greenwald-Khanna sketch pass.

    Each value occurs among the lengths; its rank is within ``1/accuracy`` of
    the requested quantile.
    """
    qs = list(quantiles)
    sketch = lines.agg(
        F.percentile_approx(code_point_length("line"), F.array(*[F.lit(q) for q in qs]), accuracy).alias("v")
    )
    paired = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("length"))
    return sketch.select(F.inline(paired)).select(F.col("quantile").cast("double"), F.col("length").cast("int"))


def request_time(line) -> F.Column:
    """The request time written between '[' and ']' (dd/MMM/yyyy:HH:mm:ss with a zone offset)."""
    text = F.regexp_extract(line, r"\[([^\]]*)\]", 1)
    return F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def timed_requests(lines: DataFrame) -> DataFrame:
    """User, address as written and request time (null if unreadable) of every valid line."""
    valid = _tokens(lines).where(F.col("_user_id").isNotNull())
    return valid.select(F.col("_user_id").alias("user_id"), F.get("_tokens", 0).alias("ip"), request_time(F.col("line")).alias("ts"))


def web_sessions(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's visits: requests without a pause of more than ``gap_seconds``.

    Requests are counted per user and second first, so a user with a large share
    of all requests sends at most one row per second to the ordering.
    """
    seconds = requests.where(F.col("ts").isNotNull()).groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("user_id").orderBy("ts")
    pause = F.unix_timestamp("ts") - F.unix_timestamp(F.lag("ts").over(in_order))
    visits = seconds.withColumn("starts", F.coalesce(pause > gap_seconds, F.lit(True)).cast("int"))
    visits = visits.withColumn("visit", F.sum("starts").over(in_order))
    return visits.groupBy("user_id", "visit").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.sum("n").alias("requests")
    ).drop("visit")


def hourly_requests(valid_lines: DataFrame) -> DataFrame:
    """Valid requests per hour of request time (lines without a readable time are left out)."""
    timed = valid_lines.select(request_time(F.col("line")).alias("ts")).where(F.col("ts").isNotNull())
    return timed.groupBy(F.window("ts", "1 hour").start.alias("hour_start")).agg(F.count(F.lit(1)).alias("requests"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Input rows whose user token parses, unchanged."""
    return _tokens(lines).where(F.col("_user_id").isNotNull()).select(*lines.columns)
