"""Device status jobs: clean to typed text, and report the lines that fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quill.operators import devices as ops
from quill.session import new_work_dir
from quill.sources.store import write_by
from quill.sources.tables import read_table
from quill.sources.text import write_lines


def device_status_etl(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, rejects_path: str | None = None
) -> DataFrame:
    """Cleaned records; their text goes to a new folder and failures to a rejects folder.

    Lines are parsed once and stored by outcome; all outputs are read from there.
    """
    records = ops.device_records(read_table(spark, tables_dir, "device_lines"))
    cleaned = ops.split_records(write_by(records, "outcome", new_work_dir(spark, "device_records")))
    write_lines(ops.device_text(cleaned.valid), "line", out_path or new_work_dir(spark, "device_status"))
    cleaned.rejects.write.mode("errorifexists").parquet(rejects_path or new_work_dir(spark, "device_rejects"))
    return cleaned.valid


def device_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.clean_device_lines(read_table(spark, tables_dir, "device_lines")).rejects


def device_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clean status records, and from how many devices, each manufacturer sent per day."""
    return ops.daily_status(ops.clean_device_lines(read_table(spark, tables_dir, "device_lines")).valid)


def device_rejects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which source files send lines that cannot be cleaned, why, and what share of their lines."""
    return ops.rejects_by_file(ops.analyse(read_table(spark, tables_dir, "device_lines")))
