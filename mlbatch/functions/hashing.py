"""Repeatable pseudo-random numbers derived from keys.

``u(seed, x)`` is the first 8 hex digits of the MD5 of the text ``seed:x``, read as an unsigned
integer and divided by 2^32. A row's value depends only on its key, so splits and folds do not
change with partitioning, file order or the other rows, and other engines can recompute them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = float(2**32)


def _unit_from_md5(md5_hex: Column) -> Column:
    return F.conv(F.substring(md5_hex, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def unit_interval(seed: int, key: Column | str) -> Column:
    """u(seed, key) in [0, 1) for an integer key written in decimal."""
    key_col = F.col(key) if isinstance(key, str) else key
    return _unit_from_md5(F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string"))))


def unit_interval_text(seed: int, text: Column | str) -> Column:
    """u over ``seed:`` followed by the UTF-8 bytes of the text, used exactly as given."""
    text_col = F.col(text) if isinstance(text, str) else text
    return _unit_from_md5(F.md5(F.concat(F.lit(f"{seed}:"), text_col)))
