"""Streaming validation of arriving fuel records.

Two queries read the same stream with their own checkpoints: one counts every row read
(re-deliveries included); the other drops re-delivered records with Spark's dedup state and
types each new record, appending clean rows to ``typed`` and failures to ``quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mlbatch.operators.cleaning import FUEL_TYPED_COLUMNS, quarantined_rows, type_fuel_records, typed_rows
from mlbatch.sources.schemas import FUEL_RECORDS_SCHEMA
from mlbatch.streaming.common import read_batches, run_available, write_batch

COUNT_SCHEMA = T.StructType([T.StructField("n_rows", T.LongType())])


def run_validation(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Type arriving records once each; write typed/, quarantine/ and row counts per batch."""

    def count_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.count(F.lit(1)).alias("n_rows")), f"{out_dir}/rows_read", batch_id)

    unique = stream.dropDuplicates(["record_id"])

    def record_sink(batch: DataFrame, batch_id: int) -> None:
        checked = type_fuel_records(batch).persist()
        try:
            write_batch(batch.agg(F.count(F.lit(1)).alias("n_rows")), f"{out_dir}/records", batch_id)
            write_batch(typed_rows(checked, FUEL_TYPED_COLUMNS), f"{out_dir}/typed", batch_id)
            write_batch(quarantined_rows(checked, "record_id"), f"{out_dir}/quarantine", batch_id)
        finally:
            checked.unpersist()

    run_available(
        [
            lambda: stream.writeStream.option("checkpointLocation", f"{checkpoint}/rows_read")
            .foreachBatch(count_sink)
            .trigger(availableNow=True)
            .start(),
            lambda: unique.writeStream.outputMode("append")
            .option("checkpointLocation", f"{checkpoint}/records")
            .foreachBatch(record_sink)
            .trigger(availableNow=True)
            .start(),
        ]
    )


TYPED_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in FUEL_TYPED_COLUMNS[1:-1]]
    + [T.StructField("car_name", T.StringType())]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("bad_value", T.StringType()),
    ]
)


def typed_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/typed", TYPED_SCHEMA).drop("batch_id")


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def validation_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row: rows read, distinct records, typed and quarantined counts."""
    rows_read, records = (
        read_batches(spark, f"{out_dir}/{name}", COUNT_SCHEMA).agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n")).first()["n"]
        for name in ("rows_read", "records")
    )
    typed = typed_table(spark, out_dir).agg(F.count(F.lit(1)).alias("n_typed"))
    quarantined = quarantine_table(spark, out_dir).agg(F.count(F.lit(1)).alias("n_quarantined"))
    t, q = typed.first(), quarantined.first()
    schema = "n_rows_read bigint, n_records bigint, n_typed bigint, n_quarantined bigint"
    return spark.createDataFrame(
        [(rows_read, records, t["n_typed"], q["n_quarantined"])], schema
    )


def fuel_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    from mlbatch.streaming.common import read_parquet_stream

    return read_parquet_stream(spark, source, FUEL_RECORDS_SCHEMA, max_files_per_trigger)
