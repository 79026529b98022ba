"""Column expressions shared by the operators. All of them run inside the JVM."""

from mlbatch.functions.cells import (
    ASCII_WHITESPACE,
    is_blank,
    is_decimal_text,
    parse_double,
    trim_ascii,
)
from mlbatch.functions.encode import encode_binary, impute_sentinel, label_contains, usable_marker
from mlbatch.functions.hashing import unit_interval, unit_interval_text
from mlbatch.functions.vectors import vector_entries, vector_element

__all__ = [
    "ASCII_WHITESPACE",
    "encode_binary",
    "impute_sentinel",
    "is_blank",
    "is_decimal_text",
    "label_contains",
    "parse_double",
    "trim_ascii",
    "unit_interval",
    "unit_interval_text",
    "usable_marker",
    "vector_element",
    "vector_entries",
]
