"""Access to ML vector columns without leaving the JVM.

``pyspark.ml`` vectors are a user-defined type whose fields SQL cannot address, until it is unwrapped
into its storage fields. The cost is proportional to the stored entries, not to the vector size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_entries(c: Column | str) -> Column:
    """An array of ``struct(index, value)`` for the stored entries of a dense or sparse vector."""
    vec = F.col(c) if isinstance(c, str) else c
    parsed = F.unwrap_udt(vec)
    indices = F.when(
        parsed["type"] == 1, F.sequence(F.lit(0), F.size(parsed["values"]) - 1)
    ).otherwise(parsed["indices"])
    dense_empty = (parsed["type"] == 1) & (F.size(parsed["values"]) == 0)
    return F.when(dense_empty, F.array().cast("array<struct<index:int,value:double>>")).otherwise(
        F.arrays_zip(indices.alias("index"), parsed["values"].alias("value"))
    )


def vector_element(c: Column | str, i: int) -> Column:
    """Element ``i`` of a vector as a double."""
    from pyspark.ml.functions import vector_to_array

    vec = F.col(c) if isinstance(c, str) else c
    return vector_to_array(vec)[i]
