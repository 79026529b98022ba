"""Column statistics: correlations with a target and standardisation.

Each statistic is one aggregate over one scan; only the handful of resulting numbers reach the
Spark driver, where they become literals of the next projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def target_correlation(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Sample Pearson correlation of ``target`` with each column, in one aggregate.

    Pairs with a null on either side are skipped. A constant column gives null instead of a
    division error, and the target with itself is exactly 1.0 unless it is constant.
    """
    aggs = []
    for name in columns:
        both = F.col(target).isNotNull() & F.col(name).isNotNull()
        x = F.when(both, F.col(target))
        y = F.when(both, F.col(name))
        if name == target:
            corr = F.when(F.stddev_samp(x) > 0, F.lit(1.0))
        else:
            corr = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
        aggs.append(corr.alias(name))
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{name}', `{name}`" for name in columns)
    return wide.selectExpr(f"stack({len(columns)}, {rows}) as (column_name, correlation)")


@dataclass(frozen=True)
class ScalerModel:
    """Per-feature mean and sample standard deviation, learned by ``fit_scaler``."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]

    def scaled(self, name: str) -> Column:
        """(x − mean) / std; a zero or undefined deviation gives 0.0."""
        i = self.features.index(name)
        mean, std = self.means[i], self.stds[i]
        if mean is None:
            return F.lit(None).cast("double")
        centred = F.col(name) - F.lit(mean)
        if std is None or std == 0.0:
            return F.when(F.col(name).isNotNull(), F.lit(0.0))
        return centred / F.lit(std)

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Replace each feature with its standardised value; ``keep`` columns pass through."""
        return df.select(*keep, *[self.scaled(f).alias(f) for f in self.features])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The statistics as a table with columns feature, mean, std."""
        schema = T.StructType(
            [
                T.StructField("feature", T.StringType(), False),
                T.StructField("mean", T.DoubleType(), True),
                T.StructField("std", T.DoubleType(), True),
            ]
        )
        return spark.createDataFrame(list(zip(self.features, self.means, self.stds)), schema)


def fit_scaler(df: DataFrame, features: Sequence[str]) -> ScalerModel:
    """Learn each feature's mean and sample standard deviation (n − 1) in one aggregate."""
    aggs = []
    for name in features:
        aggs.append(F.avg(name).alias(f"m_{name}"))
        aggs.append(F.stddev_samp(name).alias(f"s_{name}"))
    row = df.agg(*aggs).first()
    return ScalerModel(
        tuple(features),
        tuple(row[f"m_{n}"] for n in features),
        tuple(row[f"s_{n}"] for n in features),
    )


def scaler_stats_frame(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean and sample deviation per feature as a lazily evaluated table (feature, mean, std)."""
    aggs = []
    for name in features:
        aggs.append(F.avg(name).alias(f"m_{name}"))
        aggs.append(F.stddev_samp(name).alias(f"s_{name}"))
    rows = ", ".join(f"'{n}', `m_{n}`, `s_{n}`" for n in features)
    return df.agg(*aggs).selectExpr(f"stack({len(features)}, {rows}) as (feature, mean, std)")
