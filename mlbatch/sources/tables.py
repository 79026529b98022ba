"""Readers for the raw inputs, stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mlbatch.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Declaring the schema keeps the job from depending on what a file happens to infer, and the
    Parquet scan still prunes columns and pushes filters down.
    """
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_fuel_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fuel_records")


def read_car_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_specs")


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")
