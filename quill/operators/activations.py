"""Device activation operators over XML export documents."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions.text import digits_to_bigint, strip_whitespace
from quill.sources.xml_records import xml_file_check, xml_records


class Activations(NamedTuple):
    lines: DataFrame
    malformed: DataFrame


def activation_lines(files: DataFrame) -> Activations:
    """``account:model`` per activation record, and the paths of malformed documents."""
    return split_records(xml_records(files))


def split_records(records: DataFrame) -> Activations:
    """Lines and malformed paths from the rows of ``xml_records``, computed or stored."""
    lines = records.where("well_formed").select(
        "path", "account", "model", F.concat("account", F.lit(":"), "model").alias("line")
    )
    malformed = records.where(~F.col("well_formed")).select("path")
    return Activations(lines, malformed)


def activation_records(files: DataFrame) -> DataFrame:
    """Typed activations: account id, trimmed model, activation time and type."""
    records = xml_records(files).where("well_formed")
    model = strip_whitespace(F.col("model"))
    seconds = F.col("timestamp").try_cast("bigint")
    return records.select(
        "path",
        "position",
        digits_to_bigint(strip_whitespace(F.col("account"))).alias("account_id"),
        F.when(model != "", model).alias("model"),
        F.when(seconds.isNotNull(), F.timestamp_seconds(seconds)).alias("activated_at"),
        "type",
    )


def activation_file_check(files: DataFrame) -> DataFrame:
    return xml_file_check(files)


def activations_per_account(records: DataFrame, current: DataFrame) -> DataFrame:
    """Activations of each account holder, joined to the current account row.

    Records are counted per (account, model) before anything else, so an
    account with a large share of all activations still sends one row per
    model to the join. Records without an account id or whose account is
    unknown drop out.
    """
    per_model = (
        records.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "model")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_account = per_model.groupBy("account_id").agg(
        F.sum("n").alias("activations"),
        F.sort_array(F.collect_list(F.col("model"))).alias("models"),
    )
    joined = per_account.join(current.select("account_id", "first_name", "last_name"), "account_id")
    return joined.select("account_id", "first_name", "last_name", "activations", "models")
