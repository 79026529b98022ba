"""Parsing of text cells into numbers.

A cell parses when, after trimming ASCII white space, it is a finite decimal number with an
optional sign, fraction and exponent. Null, empty text, ``n/a``, ``--`` and decimal commas do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c: Column | str) -> Column:
    """Trim ASCII white space from both ends; other spaces (no-break, ideographic) stay."""
    return F.trim(_col(c), F.lit(ASCII_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for empty or white-space-only text, null for null."""
    return trim_ascii(c) == F.lit("")


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed cell is a finite decimal number; false for null."""
    trimmed = trim_ascii(c)
    value = trimmed.try_cast("double")
    return F.coalesce(
        trimmed.rlike(DECIMAL_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))),
        F.lit(False),
    )


def parse_double(c: Column | str, strict: bool = False, name: str | None = None) -> Column:
    """Parse a text cell as a double.

    Lenient mode gives null for anything that is not a finite decimal number. Strict mode fails the
    query on such a cell, the way a typed load would.
    """
    parsed = F.when(is_decimal_text(c), trim_ascii(c).try_cast("double"))
    if not strict:
        return parsed
    label = name or "cell"
    return F.when(
        is_decimal_text(c), parsed
    ).otherwise(F.raise_error(F.concat(F.lit(f"{label} is not a number: "), F.coalesce(_col(c), F.lit("null")))))
