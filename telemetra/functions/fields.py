"""Splitting delimited text the way a plain ``String.split`` does, and field checks.

``java_split`` keeps leading and inner empty fields and drops trailing ones;
an empty string gives one empty field and a string of separators gives none.
No quoting is honoured, unlike ``from_csv``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An optional sign and decimal digits, nothing else.
LONG_PATTERN = r"\A[+-]?[0-9]+\z"
#: A decimal number with optional fraction and exponent, or exactly NaN.
DECIMAL_PATTERN = r"\A(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
#: Leading or trailing characters up to U+0020, as ``String.trim`` removes them.
TRIM_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def java_split(text: Column, sep: str) -> Column:
    """Split at every literal ``sep``; trailing empty fields are dropped."""
    quoted = re.escape(sep)
    stripped = F.regexp_replace(text, f"(?:{quoted})+\\z", "")
    return (F.when(text == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, quoted, -1)))


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position`` of an array, or null past its end."""
    return F.get(fields, position - 1)


def java_trim(text: Column) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return F.regexp_replace(text, TRIM_PATTERN, "")


def is_long_text(text: Column) -> Column:
    """Optional sign and digits that fit a 64-bit integer."""
    return text.rlike(LONG_PATTERN) & text.try_cast("bigint").isNotNull()


def is_decimal_text(text: Column) -> Column:
    """A decimal number with optional exponent, or exactly ``NaN``."""
    return text.rlike(DECIMAL_PATTERN)
