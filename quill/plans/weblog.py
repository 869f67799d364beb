"""Web-log jobs: parsing, per-user counts and lists, previews and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quill.operators import weblog as ops
from quill.session import new_work_dir
from quill.sources.tables import read_table
from quill.sources.text import write_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weblog_lines")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_weblog(_lines(spark, tables_dir)).valid


def weblog_parse(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed (ip, user_id) rows; unusable lines are written unchanged to ``rejects_path``."""
    parsed = ops.parse_weblog(_lines(spark, tables_dir))
    rejects_path = rejects_path or new_work_dir(spark, "weblog_rejects")
    parsed.rejects.write.mode("errorifexists").parquet(rejects_path)
    return parsed.valid


def requests_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.requests_per_user(_valid(spark, tables_dir))


def visit_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.visit_frequency(ops.requests_per_user(_valid(spark, tables_dir)))


def ips_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.ips_per_user(_valid(spark, tables_dir))


def jpg_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.jpg_requests(_lines(spark, tables_dir))


def log_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_line_counts(_lines(spark, tables_dir))


def log_line_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_line_lengths(_lines(spark, tables_dir))


def log_line_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_line_words(_lines(spark, tables_dir))


def log_first_lines(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return ops.log_first_lines(_lines(spark, tables_dir), n)


def weblog_ip_list(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Address per line; the addresses are also written as a new text folder."""
    ips = ops.weblog_ip_list(_lines(spark, tables_dir))
    write_lines(ips, "ip", out_path or new_work_dir(spark, "weblog_ip_list"))
    return ips


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_daily_users(_lines(spark, tables_dir))


def approx_top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_top_ips(_valid(spark, tables_dir))


def approx_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_top_users(_valid(spark, tables_dir))


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_line_length_quantiles(_lines(spark, tables_dir))


def hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests per hour of the time written in each line."""
    return ops.hourly_requests(ops.valid_lines(_lines(spark, tables_dir)))


def web_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits of each web user, separated by half an hour of silence."""
    return ops.web_sessions(ops.timed_requests(read_table(spark, tables_dir, "weblog_lines")), gap_seconds)
