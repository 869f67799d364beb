"""Strict, zone-free timestamp parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_timestamp_ntz(c: Column, between: str = " ") -> Column:
    """Parse ``yyyy-MM-dd<between>HH:mm:ss`` (24-hour clock) to a timestamp without zone.

    Every part must have exactly its digits; impossible dates and times such
    as 30 February, 24:00 or second 60 give null instead of rolling over.
    """
    pattern = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})" + between.replace(":", r"\:") + r"([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
    parts = [F.regexp_extract(c, pattern, i).cast("int") for i in range(1, 7)]
    return F.when(c.rlike(pattern), F.try_make_timestamp_ntz(*parts))
