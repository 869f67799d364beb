"""Device status record operators.

Each record is one line of fourteen fields. The delimiter differs between
sources: it is whatever character sits at 0-based position 19, right after
the ``yyyy-MM-dd:HH:mm:ss`` time. Splitting on a per-row delimiter is a plain
column expression (the pattern is itself a column), so cleaning stays a
narrow, code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions.datetime import strict_timestamp_ntz
from quill.operators.weblog import Split

#: Number of fields in a device status record.
FIELD_COUNT = 14

#: A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

#: Reasons a line cannot be cleaned, in the order they are checked.
REASONS = ("short_line", "field_count", "bad_time", "bad_number")

#: Outcome of a line that passes all of them.
CLEAN = "clean"


def _once(df: DataFrame, **columns) -> DataFrame:
    """Add columns computed exactly once per row.

    The values pass through a one-element ``inline`` generator, which
    filters cannot be pushed below; otherwise the optimiser would copy the
    split and time parsing into every predicate that reads them.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _analyse(lines: DataFrame) -> DataFrame:
    delim = F.substring("line", 20, 1)
    quoted = F.concat(F.lit(r"\Q"), delim, F.lit(r"\E"))
    stripped = F.rtrim(F.col("line"), delim)
    fields = F.when(F.length("line") >= 20, F.split(stripped, quoted, -1))
    with_fields = _once(lines, _f=fields)
    with_time = _once(with_fields, _ts=strict_timestamp_ntz(F.get("_f", 0), between=":"))
    lat, lon = F.get("_f", 12), F.get("_f", 13)
    reason = (
        F.when(F.length("line") < 20, F.lit(REASONS[0]))
        .when(F.size("_f") != FIELD_COUNT, F.lit(REASONS[1]))
        .when(F.col("_ts").isNull(), F.lit(REASONS[2]))
        .when(~(lat.rlike(DECIMAL) & lon.rlike(DECIMAL)), F.lit(REASONS[3]))
    )
    return with_time.withColumn("reason", reason)


def device_records(lines: DataFrame) -> DataFrame:
    """One row per line: five typed fields where it is clean, else the line; ``outcome`` is ``clean`` or the failing rule."""
    clean = F.col("reason").isNull()
    fields = {
        "ts": F.col("_ts"),
        "manufacturer": F.substring_index(F.get("_f", 1), " ", 1),
        "device_id": F.get("_f", 2),
        "latitude": F.get("_f", 12).cast("double"),
        "longitude": F.get("_f", 13).cast("double"),
    }
    return _analyse(lines).select(
        "device_file", "line_no", *(F.when(clean, c).alias(name) for name, c in fields.items()),
        F.when(~clean, F.col("line")).alias("line"), F.coalesce("reason", F.lit(CLEAN)).alias("outcome"),
    )


def split_records(records: DataFrame) -> Split:
    """Clean and rejected rows of ``device_records``, computed or stored."""
    valid = records.where(F.col("outcome") == CLEAN).drop("line", "outcome")
    rejects = records.where(F.col("outcome") != CLEAN).select("device_file", "line_no", "line", F.col("outcome").alias("reason"))
    return Split(valid, rejects)


def clean_device_lines(lines: DataFrame) -> Split:
    """Five typed fields per valid line; invalid lines unchanged with their first failing rule.

    ``valid`` holds device_file, line_no, ts, manufacturer (field 1 up to its
    first space), device_id, latitude and longitude. ``rejects`` holds the
    input columns plus ``reason``.
    """
    return split_records(device_records(lines))


def device_text(valid: DataFrame) -> DataFrame:
    """Comma-separated text of cleaned records, time as ``yyyy-MM-dd HH:mm:ss``."""
    return valid.select(
        F.concat_ws(
            ",",
            F.col("ts").cast("string"),
            "manufacturer",
            "device_id",
            F.col("latitude").cast("string"),
            F.col("longitude").cast("string"),
        ).alias("line")
    )


def daily_status(valid: DataFrame) -> DataFrame:
    """Cleaned records and distinct devices per day and manufacturer."""
    return valid.groupBy(F.to_date("ts").alias("day"), "manufacturer").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("device_id").alias("devices")
    )


def rejects_by_file(analysed_lines: DataFrame) -> DataFrame:
    """Per source file and reason: rejected lines and their share of the file's lines.

    One aggregation counts every reason at once per file (the reasons are a
    fixed list), so the table is scanned and shuffled once.
    """
    counts = analysed_lines.groupBy("device_file").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("reason") == r).alias(f"_{r}") for r in REASONS],
    )
    per_reason = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(f"_{r}").alias("lines")) for r in REASONS])
    rows = counts.select("device_file", "_total", F.inline(per_reason))
    return rows.where(F.col("lines") > 0).select(
        "device_file", "reason", "lines", (F.col("lines") / F.col("_total")).alias("share")
    )


def analyse(lines: DataFrame) -> DataFrame:
    """Input rows with the first failing rule in ``reason`` (null when the line is clean)."""
    return _analyse(lines).select(*lines.columns, "reason")
