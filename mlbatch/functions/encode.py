"""Category codes, sentinel fills and text markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mlbatch.functions.cells import is_blank, is_decimal_text, trim_ascii


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_binary(c: Column | str, value: str, match: float = 1.0, other: float = 2.0) -> Column:
    """``match`` when the cell equals ``value`` exactly (case and spaces count), ``other`` for any
    other non-null cell, null for null."""
    cell = _col(c)
    return F.when(cell == F.lit(value), F.lit(match)).when(cell.isNotNull(), F.lit(other))


def is_sentinel(c: Column | str, sentinel: str = "?") -> Column:
    """True when the trimmed cell is the unknown-value sentinel; false for null."""
    return F.coalesce(trim_ascii(c) == F.lit(sentinel), F.lit(False))


def impute_sentinel(c: Column | str, sentinel: str = "?", fill: float = 80.0) -> Column:
    """The constant ``fill`` for the sentinel, the number for a parsable cell, else null.

    The fill is a fixed constant, never a statistic of the data.
    """
    trimmed = trim_ascii(c)
    return F.when(is_sentinel(c, sentinel), F.lit(fill)).when(
        is_decimal_text(c), trimmed.try_cast("double")
    )


def usable_marker(c: Column | str) -> Column:
    """A label marker is usable when it is neither null nor blank."""
    cell = _col(c)
    return cell.isNotNull() & ~F.coalesce(is_blank(cell), F.lit(True))


def label_contains(c: Column | str, needle: str = "1") -> Column:
    """1.0 when the raw marker contains ``needle`` anywhere, else 0.0; null when not usable.

    So ``10``, ``-1``, ``1.0`` and `` 1`` label positive, while ``4`` and ``0.0`` label negative.
    """
    cell = _col(c)
    return F.when(usable_marker(cell), F.when(F.instr(cell, needle) > 0, 1.0).otherwise(0.0))
