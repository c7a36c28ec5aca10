"""Parsing of the text values station feeds deliver.

Feeds send every measurement as text. A value is a number only when, after
trimming surrounding spaces, it is an optional minus sign, digits, and
optionally a point followed by digits. The source marks a missing value with
the sentinel ``M``; anything else that is not a number (``N/A``, ``T``,
``84.0.1``, free text) is bad data that is set aside for inspection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that counts as a number: optional minus, digits, optional fraction.
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

# The source's marker for a missing measurement (case-sensitive).
MISSING_SENTINEL = "M"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Text -> double, or NULL for the sentinel, blanks, nulls and junk.

    Stays a pure column expression (whole-stage codegen, no Python); never
    raises under ANSI mode because only matching text reaches the cast.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def is_missing_text(c: str | Column) -> Column:
    """True for NULL, empty-after-trim, or exactly the sentinel after trim."""
    trimmed = F.trim(_col(c))
    return _col(c).isNull() | (trimmed == F.lit("")) | (trimmed == F.lit(MISSING_SENTINEL))


def is_bad_text(c: str | Column) -> Column:
    """True for text that is neither missing nor a number (quarantine rule)."""
    trimmed = F.trim(_col(c))
    return ~is_missing_text(c) & ~trimmed.rlike(NUMBER_PATTERN)
