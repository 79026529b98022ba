"""Small helpers shared by the corpus operators: reading, lineage cuts and skew-safe joins."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlbatch.session import checkpoint_root

# Parts into which the rows of every key are dealt in a salted join.
SALTS = 16

# A side of at most this many narrow rows (tens of MB) may be broadcast.
BROADCAST_ROWS = 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` from a data folder, whichever store it lies in."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from every column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def saved(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def delete_past_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps whose results are saved and whose tables are out of use.

    Spark deletes them after Python and the driver's JVM have collected the objects that stand for them. With much free
    memory that may take until the end of the job, and the shuffles of all steps lie on the disks together.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def broadcast_if_small(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when a narrow, already saved table has few rows; else Spark shuffles it."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def salted_join(many: DataFrame, one: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join many rows per key with at most one, dealing each key's rows over ``SALTS`` tasks.

    A key that holds a large share of ``many`` is split, at the price of repeating the narrow rows
    of ``one``. Both sides keep their other columns; ``how`` is "inner" or "left".
    """
    spread = many.withColumn("_salt", F.pmod(F.xxhash64(*many.columns), F.lit(SALTS)).cast("int"))
    copies = one.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return spread.join(copies, [*keys, "_salt"], how).drop("_salt")
