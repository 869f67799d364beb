"""Activation jobs: XML documents to text lines, typed records and a file check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quill.operators import accounts as aops
from quill.operators import activations as ops
from quill.session import new_work_dir
from quill.sources.store import write_by
from quill.sources.tables import read_table
from quill.sources.text import write_lines
from quill.sources.xml_records import xml_records


def activation_etl(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, malformed_path: str | None = None
) -> DataFrame:
    """``account:model`` rows; lines written to a new text folder, malformed paths reported.

    Documents are parsed once and their records stored; all outputs are read from there.
    """
    records = xml_records(read_table(spark, tables_dir, "activation_files"))
    result = ops.split_records(write_by(records, "well_formed", new_work_dir(spark, "activation_records")))
    write_lines(result.lines, "line", out_path or new_work_dir(spark, "activation_lines"))
    result.malformed.write.mode("errorifexists").parquet(malformed_path or new_work_dir(spark, "activation_malformed"))
    return result.lines


def activation_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.activation_records(read_table(spark, tables_dir, "activation_files"))


def activation_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.activation_file_check(read_table(spark, tables_dir, "activation_files"))


def activations_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activation counts and distinct models per account holder (newest account line)."""
    records = ops.activation_records(read_table(spark, tables_dir, "activation_files"))
    parsed = aops.parse_accounts(read_table(spark, tables_dir, "account_files"))
    return ops.activations_per_account(records, aops.latest_accounts(parsed.valid))
