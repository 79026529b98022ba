"""Order-dependent numbering without moving all rows into one task.

A global ``row_number()`` over an unpartitioned window runs in a single task. Here, rows are
range-partitioned by key and sorted within each partition. A row's number is its place in its
partition plus the size of all earlier partitions, so only one number per partition reaches the
Spark driver, and small and large tables take the same path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mlbatch.session import checkpoint_root

# monotonically_increasing_id() keeps the row's place in its partition in its lower bits.
_PLACE_BITS = 33


def in_key_ranges(df: DataFrame, key: str) -> DataFrame:
    """Adds ``_range``, the index of the key's range, and ``_place``, the row's place in it from 0.

    Every key of range i is below every key of range i + 1. The rows are checkpointed, because their
    places hold only as long as the ranges do.
    """
    checkpoint_root(df.sparkSession)
    placed = (
        df.repartitionByRange(key).sortWithinPartitions(key)
        .withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    )
    return placed.withColumns(
        {"_range": F.shiftright("_id", _PLACE_BITS), "_place": F.col("_id").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))}
    ).drop("_id")


def range_offsets(ranged: DataFrame, weight: str | None = None) -> DataFrame:
    """Per range, the total ``weight`` (row count by default) of all earlier ranges.

    The table has one row per range, so its size is bounded by the number of shuffle partitions.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    rows, running = [], 0
    for row in sorted(ranged.groupBy("_range").agg(measure.alias("n")).collect(), key=lambda r: r["_range"]):
        rows.append((row["_range"], running))
        running += row["n"] or 0
    return ranged.sparkSession.createDataFrame(rows, "_range bigint, _offset bigint")


def with_row_number(df: DataFrame, key: str) -> DataFrame:
    """Adds ``row_id``: 1..n in ascending ``key`` order, with no gaps or repeats.

    The key must be unique. The result depends only on the rows, never on partitioning.
    """
    ranged = in_key_ranges(df, key)
    return (
        ranged.join(F.broadcast(range_offsets(ranged)), "_range")
        .withColumn("row_id", F.col("_offset") + F.col("_place") + 1)
        .drop("_range", "_place", "_offset")
    )


def kth_smallest_by_group(df: DataFrame, group: str, value: str, k: Column) -> DataFrame:
    """The ``k``-th smallest ``value`` of every group, from 1: columns ``group`` and ``value``.

    ``k`` is an expression of ``n_rows``, the group's number of rows; groups with fewer rows than it asks
    for do not appear, nor do null groups. All groups are sorted together, so a large one spreads over many tasks.
    """
    place = F.struct(F.col(group).alias("group"), F.col(value).alias("value"))
    ranged = in_key_ranges(df.groupBy(place.alias("place")).agg(F.count("*").alias("n")), "place").select("place.*", "n", "_range", "_place")
    groups = Window.partitionBy("group")
    parts = ranged.groupBy("group", "_range").agg(F.sum("n").alias("_n")).select(
        "group", "_range", (F.sum("_n").over(groups.orderBy("_range")) - F.col("_n")).alias("_before"), F.sum("_n").over(groups).alias("n_rows")
    )
    upto = F.col("_before") + F.sum("n").over(Window.partitionBy("_range", "group").orderBy("_place"))
    return (
        ranged.join(parts, ["group", "_range"]).withColumn("_upto", upto)
        .where((F.col("_upto") >= k) & (F.col("_upto") - F.col("n") < k))
        .select(F.col("group").alias(group), F.col("value").alias(value))
    )
