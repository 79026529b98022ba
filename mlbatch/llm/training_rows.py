"""Labelled rows for classifiers that are fitted on a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents of which the features reach the machine that fits a model.
TRAINING_ROWS = 20_000


def hash_remainder(key: str, modulus: int) -> Column:
    """crc32 of a key written as text, modulo ``modulus``; null for a null key."""
    return F.crc32(F.col(key).cast("string")) % modulus


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most_rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``most_rows`` labelled documents at most, chosen by a hash of their id: ``doc_id``, ``text``, ``label``.

    ``usable`` says by ``doc_id`` which labels may be learned from. A document with several labels
    takes the smallest; null labels and documents without a label do not count.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & usable)
        .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    )
    share = min(1.0, most_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
