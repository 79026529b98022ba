"""Shared pieces of the streaming jobs: sources, batch-keyed sinks and run-to-completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from mlbatch.session import list_dir


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files arriving in ``path``: a folder, a pattern or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, a path may name a file as well as a folder; a plain path must be a folder.
    return reader.parquet(path if any(c in path for c in "*?[{") else f"{path[:-1]}[{path[-1]}]")


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay of the batch overwrites it."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows written by ``write_batch`` under ``root``, with their ``batch_id``.

    Without any batch folder yet, the result is empty.
    """
    if not any(name.startswith("batch_id=") for name in list_dir(spark, root)):
        return spark.createDataFrame([], StructType([*schema.fields, StructField("batch_id", LongType())]))
    return spark.read.schema(schema).option("basePath", root).parquet(f"{root.rstrip('/')}/batch_id=*")


def run_available(
    streams: list[Callable[[], StreamingQuery]], timeout_seconds: float | None = None
) -> None:
    """Start queries that process all available input (``availableNow``) and wait for them."""
    started = [start() for start in streams]
    try:
        for q in started:
            q.awaitTermination(timeout_seconds)
            if q.exception() is not None:
                raise RuntimeError(f"streaming query {q.name} failed") from Exception(str(q.exception()))
    finally:
        for q in started:
            if q.isActive:
                q.stop()
