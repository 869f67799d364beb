"""String expressions for log lines and post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text written in place of an address when a line holds none.
NO_IP = "No IP address found!"

#: Four dot-separated groups of one to three digits; octets above 255 pass.
IPV4_LOOSE = r"(\d{1,3}\.){3}\d{1,3}"

#: A word character for self-description boundaries: letter, digit or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
BOUNDARY_BEFORE = rf"(?<!{WORD_CHAR})"
BOUNDARY_AFTER = rf"(?!{WORD_CHAR})"

#: Only ASCII digits, the whole value.
ALL_DIGITS = r"\A[0-9]+\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ci(c, needle: str) -> Column:
    """True when the text holds ``needle`` in any letter case."""
    return F.lower(col_of(c)).contains(needle.lower())


def code_point_length(c) -> Column:
    """Number of Unicode code points, nothing trimmed."""
    return F.length(col_of(c))


def split_on_spaces(c) -> Column:
    """Trailing spaces removed, then split at every single space.

    Consecutive spaces give empty strings; only U+0020 separates.
    """
    return F.split(_rtrim_spaces(col_of(c)), " ", -1)


def _rtrim_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r" +\z", "")


def first_ipv4(c) -> Column:
    """Leftmost IPv4-looking substring, or the no-address marker."""
    found = F.regexp_extract(col_of(c), IPV4_LOOSE, 0)
    return F.when(found == "", F.lit(NO_IP)).otherwise(found)


def digits_to_bigint(c) -> Column:
    """The value as bigint when it is only ASCII digits that fit; else null."""
    c = col_of(c)
    return F.when(c.rlike(ALL_DIGITS), c.try_cast("bigint"))


def normalise_post_text(c) -> Column:
    """Lower-case, curly apostrophe to straight, white-space runs to one space."""
    lowered = F.replace(F.lower(col_of(c)), F.lit("’"), F.lit("'"))
    return F.regexp_replace(lowered, r"(?U)\s+", " ")


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_of(c), r"(?U)\A\s+|\s+\z", "")
