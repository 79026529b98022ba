"""Counts that follow a table as it changes, without counting it again.

A row counts under one or more keys. When a newer row replaces it, what the old one added is taken
away and what the new one adds comes in its place, so counts are right after every batch and reading
them reads no posts.

A batch may be repeated after a failure. Its counts are stored in one step, marked with the batch's
number, before the rows are; a repeat thus finds the same changes, and leaves counts alone that already
have its number.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mlbatch.session import scratch_path
from mlbatch.sources.keyed_table import Changes, read_keyed, read_matching, upsert


def count_schema(*key: StructField) -> StructType:
    """The stored form of counts by ``key``."""
    return StructType([*key, StructField("n", LongType()), StructField("batch", LongType())])


def add_changes(changes: Changes, contributions: Callable[[DataFrame], DataFrame], path: str, batch: int) -> None:
    """Bring the counts at ``path`` up to date with changes that are about to be applied.

    ``contributions`` turns rows of the changed table into one row for each key they count under.
    """
    spark = changes.rows.sparkSession
    added = contributions(changes.rows.where("_new IS NOT NULL").select("_new.*"))
    removed = contributions(changes.rows.where("_old IS NOT NULL").select("_old.*"))
    key = added.columns
    moved = scratch_path(spark, "count-changes")
    (
        added.withColumn("more", F.lit(1)).unionByName(removed.withColumn("more", F.lit(-1)))
        .groupBy(*key).agg(F.sum("more").alias("more")).where("more <> 0").write.parquet(moved)
    )
    more = spark.read.parquet(moved)
    schema = count_schema(*(more.schema[c] for c in key))
    stored = read_matching(spark, path, schema, more.select(*key))
    stored = stored.select(F.col("n").alias("_n"), *(F.col(c).alias(f"_{c}") for c in key))
    same = reduce(lambda a, b: a & b, [more[c].eqNullSafe(stored[f"_{c}"]) for c in key])
    upsert(
        more.join(stored, same, "left").select(*key, (F.coalesce("_n", F.lit(0)) + F.col("more")).alias("n"), F.lit(batch).cast("long").alias("batch")),
        path, key, "batch",
    )


def running_counts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current counts, ``n`` by key; keys that no row counts under any more are left out."""
    return read_keyed(spark, path, schema).where("n > 0").drop("batch")
