"""Column expressions for splitting and validating text the way the feeds need.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around the numeric fields of a reading: space, tab, carriage return.
FIELD_TRIM = " \t\r"

# A base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_keep_inner(text: Column, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty pieces only.

    An empty string gives one empty piece, a string made only of separators
    gives none, and leading or inner empty pieces are kept. Null stays null.
    ``\\z`` anchors at the very end, so a final carriage return or newline is
    an ordinary character rather than a line end.
    """
    q = re.escape(sep)
    stripped = F.regexp_replace(text, f"(?:{q})+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, q, -1))
    )


def trim_field(c: Column) -> Column:
    return F.trim(c, F.lit(FIELD_TRIM))


def parse_long(field: Column) -> Column:
    """The field as a 64-bit integer, or null when it is not one."""
    t = trim_field(field)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_double(field: Column) -> Column:
    """The field as a double when it is a decimal number or exactly ``NaN``."""
    t = trim_field(field)
    return (
        F.when(t == "NaN", F.lit(float("nan")))
        .when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    )


def double_text(c: Column) -> Column:
    """A double as shortest decimal text that reads back to the same value."""
    return c.cast("string")
