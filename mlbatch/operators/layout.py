"""Row layout helpers: rebalancing partitions and repeatable previews."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rebalance(df: DataFrame, partitions: int, key: str | None = None) -> DataFrame:
    """Redistribute rows over ``partitions`` partitions; contents are unchanged.

    With a key, rows are hash-partitioned by it, so the layout (and anything fitted on it with a
    seed) repeats from run to run; without one, rows are spread round-robin.
    """
    return df.repartition(partitions, key) if key else df.repartition(partitions)


def preview(df: DataFrame, n: int = 5, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows: by ``order_by`` when given (a top-k, not a full sort), else any ``n``."""
    return df.orderBy(order_by).limit(n) if order_by else df.limit(n)
