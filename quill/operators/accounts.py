"""Account export operators.

An export file holds one account per line, twelve comma-separated fields with
no quoting: 0 id, 3 first name, 4 last name, 8 postal code, 11 modified time.
Lines are parsed where they are, so a file split across many rows never has
to pass through one task after the explode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quill.functions.datetime import strict_timestamp_ntz
from quill.functions.text import digits_to_bigint
from quill.operators.weblog import Split, repeated_sorted_list


def account_lines(files: DataFrame) -> DataFrame:
    """One row per line of each file: path, 1-based line_no, line (one trailing CR dropped)."""
    exploded = files.select("path", F.posexplode(F.split("content", "\n", -1)).alias("pos", "raw"))
    return exploded.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("raw", r"\r\z", "").alias("line"),
    )


def parse_accounts(files: DataFrame) -> Split:
    """Typed account lines, and the non-empty lines that are not accounts.

    A line is an account when it has at least nine comma-separated fields and
    field 0, trimmed of spaces, is only ASCII digits (``007`` is account 7).
    Names and postal code are kept exactly as written.
    """
    lines = account_lines(files).where(F.col("line") != "")
    tagged = lines.withColumn("fields", F.split("line", ",", -1)).withColumn(
        "account_id", F.when(F.size("fields") >= 9, digits_to_bigint(F.trim(F.get("fields", 0))))
    )
    valid = tagged.where(F.col("account_id").isNotNull()).select(
        "path",
        "line_no",
        "account_id",
        F.get("fields", 3).alias("first_name"),
        F.get("fields", 4).alias("last_name"),
        F.get("fields", 8).alias("postal_code"),
        "fields",
    )
    rejects = tagged.where(F.col("account_id").isNull()).select("path", "line_no", "line")
    return Split(valid, rejects)


def account_ips(valid_log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Address lists of the log users that have at least one account line."""
    pairs = valid_log.groupBy("user_id", "ip").agg(F.count(F.lit(1)).alias("n"))
    ids = accounts.select(F.col("account_id").alias("user_id"))
    with_account = pairs.join(ids, "user_id", "left_semi")
    return repeated_sorted_list(with_account, "user_id", F.col("ip"), "n", "ips")


def account_hits(hits: DataFrame, accounts: DataFrame) -> DataFrame:
    """Request counts joined to every account line of the same id.

    Counts are aggregated before the join, so a user with a tenth of all log
    lines still contributes a single row to the join.
    """
    joined = accounts.join(hits.withColumnRenamed("user_id", "account_id"), "account_id")
    return joined.select("account_id", "hits", "first_name", "last_name")


def names_by_postal_code(accounts: DataFrame) -> DataFrame:
    """(last, first) name pairs per postal code as written, duplicates kept, sorted."""
    pairs = accounts.groupBy("postal_code", "last_name", "first_name").agg(F.count(F.lit(1)).alias("n"))
    item = F.struct(F.col("last_name"), F.col("first_name"))
    return repeated_sorted_list(pairs, "postal_code", item, "n", "names")


def postal_directory(accounts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest postal codes (binary string order) with their names.

    The codes are chosen first with a top-k over distinct codes; only the
    lines of those ``n`` codes are then grouped, and the ``n`` chosen codes
    are broadcast (their number is the parameter, not the data).
    """
    codes = accounts.select("postal_code").distinct().orderBy("postal_code").limit(n)
    chosen = accounts.join(F.broadcast(codes), "postal_code", "left_semi")
    grouped = names_by_postal_code(chosen)
    ranked = grouped.withColumn("rank", F.row_number().over(Window.orderBy("postal_code")))
    return ranked.select(F.col("rank").cast("int"), "postal_code", "names")


def latest_accounts(accounts: DataFrame) -> DataFrame:
    """The newest line of each account.

    Newest means greatest ``modified`` (field 11, null lowest), then greatest
    path, then greatest line number. Picked with a max over a struct, which
    Spark aggregates partially on each partition before the shuffle.
    """
    modified = strict_timestamp_ntz(F.get("fields", 11))
    ranked = accounts.select(
        "account_id",
        F.struct(
            modified.isNotNull().alias("has_modified"),
            modified.alias("modified"),
            F.col("path"),
            F.col("line_no"),
            F.col("first_name"),
            F.col("last_name"),
            F.col("postal_code"),
        ).alias("r"),
    )
    best = ranked.groupBy("account_id").agg(F.max("r").alias("r"))
    return best.select(
        "account_id", "r.first_name", "r.last_name", "r.postal_code", "r.modified", "r.path"
    )


def merge_current(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` keyed by account_id; a row replaces the stored one unless it is older."""
    if stored is None:
        return incoming
    kept = stored.select(*incoming.columns, F.lit(0).alias("_new"))
    both = kept.unionByName(incoming.withColumn("_new", F.lit(1)))
    order = F.struct(
        F.col("modified").isNotNull().alias("has_modified"), "modified", "_new", "path",
        "first_name", "last_name", "postal_code",
    )
    best = both.groupBy("account_id").agg(F.max_by(F.struct(*incoming.columns), order).alias("r"))
    return best.select("r.*")


def account_overview(current: DataFrame, requests: DataFrame, activations: DataFrame) -> DataFrame:
    """One row per account with its web use and activations; inactive accounts have counts of 0.

    Requests are combined per account and address before the shuffle, so distinct addresses cost no second pass.
    """
    web = (
        requests.groupBy("user_id", "ip").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last"))
        .groupBy(F.col("user_id").alias("account_id"))
        .agg(F.sum("n").alias("requests"), F.count("ip").alias("ips"), F.max("last").alias("last_request_at"))
    )
    devices = activations.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("activations"), F.max("activated_at").alias("last_activated_at")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return current.join(web, "account_id", "left").join(devices, "account_id", "left").select(
        "account_id", "first_name", "last_name", "postal_code",
        count("requests"), count("ips"), "last_request_at", count("activations"), "last_activated_at",
    )
