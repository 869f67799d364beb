"""Account jobs: parsing, joins with web-log usage, postal reports, current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quill.operators import accounts as ops
from quill.operators import activations, weblog
from quill.session import new_work_dir
from quill.sources.store import read_latest, write_next
from quill.sources.tables import read_table


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_accounts(read_table(spark, tables_dir, "account_files")).valid


def _valid_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weblog.parse_weblog(read_table(spark, tables_dir, "weblog_lines")).valid


def account_parse(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed account lines; other non-empty lines are written to ``rejects_path``."""
    parsed = ops.parse_accounts(read_table(spark, tables_dir, "account_files"))
    parsed.rejects.write.mode("errorifexists").parquet(rejects_path or new_work_dir(spark, "account_rejects"))
    return parsed.valid


def account_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.account_ips(_valid_log(spark, tables_dir), _accounts(spark, tables_dir))


def account_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = weblog.requests_per_user(_valid_log(spark, tables_dir))
    return ops.account_hits(hits, _accounts(spark, tables_dir))


def names_by_postal_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.names_by_postal_code(_accounts(spark, tables_dir))


def postal_directory(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return ops.postal_directory(_accounts(spark, tables_dir), n)


def account_current(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the newest line of each account into the current-accounts table.

    The table at ``store_root`` gains a new version; re-running on the same
    input writes a version with the same rows. Non-account lines are written
    to a rejects folder beside the table.
    """
    store_root = store_root or new_work_dir(spark, "account_current")
    parsed = ops.parse_accounts(read_table(spark, tables_dir, "account_files"))
    parsed.rejects.write.mode("errorifexists").parquet(new_work_dir(spark, "account_rejects"))
    merged = ops.merge_current(read_latest(spark, store_root), ops.latest_accounts(parsed.valid))
    return spark.read.parquet(write_next(spark, store_root, merged))


def account_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account holder with their requests and device activations."""
    return ops.account_overview(
        ops.latest_accounts(_accounts(spark, tables_dir)),
        weblog.timed_requests(read_table(spark, tables_dir, "weblog_lines")),
        activations.activation_records(read_table(spark, tables_dir, "activation_files")),
    )
