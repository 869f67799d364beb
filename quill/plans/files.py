"""File-to-file ETL: raw log, device and activation files in, text lines out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators import activations, devices, weblog
from quill.session import new_work_dir
from quill.sources.store import write_by
from quill.sources.text import read_whole_files, write_lines
from quill.sources.xml_records import xml_records


def weblog_ip_etl(spark: SparkSession, src: str, dst: str) -> None:
    """Log files in, the first IPv4-looking address (or the no-address text) of every line out."""
    lines = spark.read.text(src).select(
        F.col("_metadata.file_path").alias("log_file"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
    write_lines(weblog.weblog_ip_list(lines), "ip", dst)


def device_status_etl(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Device status files in, clean comma-separated lines out; returns the rejected lines."""
    lines = spark.read.text(src).select(
        F.col("_metadata.file_path").alias("device_file"), F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
    )
    cleaned = devices.split_records(write_by(devices.device_records(lines), "outcome", new_work_dir(spark, "device_records")))
    write_lines(devices.device_text(cleaned.valid), "line", dst)
    return cleaned.rejects


def activation_etl(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Activation XML files in, ``account:model`` lines out; returns the malformed files' paths."""
    records = xml_records(read_whole_files(spark, src))
    result = activations.split_records(write_by(records, "well_formed", new_work_dir(spark, "activation_records")))
    write_lines(result.lines, "line", dst)
    return result.malformed

