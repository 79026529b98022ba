"""Repeatable train/test splits and cross-validation folds.

Sides are decided by a hash of the key alone (see ``mlbatch.functions.hashing``), so no shuffle,
sort or sample is needed, and a row's side never changes with partitioning or with other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlbatch.functions.hashing import unit_interval, unit_interval_text

SPLIT_SEED = 42
FOLD_SEED = 7


def is_train(key: str | Column, train_fraction: float, seed: int = SPLIT_SEED) -> Column:
    """True for rows whose key hashes below ``train_fraction``."""
    return unit_interval(seed, key) < F.lit(train_fraction)


def split_by_key(df: DataFrame, key: str, train_fraction: float, seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``is_train``: a disjoint, complete and repeatable split by key."""
    return df.withColumn("is_train", is_train(key, train_fraction, seed))


def split_by_text(df: DataFrame, text: str, train_fraction: float, seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``is_train`` decided by the exact text, so identical texts share a side."""
    return df.withColumn("is_train", unit_interval_text(seed, text) < F.lit(train_fraction))


def assign_folds(df: DataFrame, key: str, num_folds: int = 2, seed: int = FOLD_SEED) -> DataFrame:
    """Adds ``fold`` in 0..num_folds-1 from a hash of the key, independent of the split's hash."""
    return df.withColumn(
        "fold", F.least(F.floor(unit_interval(seed, key) * num_folds), F.lit(num_folds - 1)).cast("int")
    )


def label_balance(df: DataFrame, side: str, label: str = "label") -> DataFrame:
    """Row counts per (side, label) pair that occurs."""
    return df.groupBy(side, label).agg(F.count(F.lit(1)).alias("n_rows"))
