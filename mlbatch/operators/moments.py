"""Means and covariances of groups of rows that can be added up.

One aggregate gives the moments of every group. Those of any union of groups follow without another
look at the rows, as do a ridge model fitted on one set of groups and its error on another. So a model
can be refitted for every day, or for every choice of features, from a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlbatch.operators.ridge import NormalEquations, RidgeModel, solve_ridge


@dataclass(frozen=True)
class Moments:
    """Number of rows, means, summed products of deviations, and the range of every column."""

    columns: tuple[str, ...]
    n: int
    means: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def none(cls, columns: Sequence[str]) -> Moments:
        d = len(columns)
        return cls(tuple(columns), 0, np.zeros(d), np.zeros((d, d)), np.full(d, np.inf), np.full(d, -np.inf))

    def __add__(self, other: Moments) -> Moments:
        """The moments of the rows of both."""
        n = self.n + other.n
        if not n:
            return self
        gap = other.means - self.means
        return Moments(
            self.columns, n, self.means + gap * (other.n / n),
            self.products + other.products + np.outer(gap, gap) * (self.n * other.n / n),
            np.minimum(self.low, other.low), np.maximum(self.high, other.high),
        )

    def of(self, columns: Sequence[str]) -> Moments:
        """The moments of some of the columns."""
        at = [self.columns.index(c) for c in columns]
        return Moments(tuple(columns), self.n, self.means[at], self.products[np.ix_(at, at)], self.low[at], self.high[at])

    def varies(self) -> np.ndarray:
        """Which columns hold more than one value; rounding can hide it in the products."""
        return self.low < self.high


def group_moments(df: DataFrame, columns: Sequence[str], group: str) -> dict[object, Moments]:
    """The moments of numeric columns without nulls for every value of ``group``, from one aggregate.

    The result is held where the job is submitted, so groups should be few: days, folds or sides.
    """
    d = len(columns)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = df.groupBy(group).agg(
        F.count("*").alias("n"), *(F.avg(c).alias(f"mean_{i}") for i, c in enumerate(columns)),
        *(F.covar_pop(columns[i], columns[j]).alias(f"cov_{i}_{j}") for i, j in pairs),
        *(F.min(c).alias(f"low_{i}") for i, c in enumerate(columns)), *(F.max(c).alias(f"high_{i}") for i, c in enumerate(columns)),
    ).collect()
    out = {}
    for row in rows:
        products = np.zeros((d, d))
        for i, j in pairs:
            products[i, j] = products[j, i] = row[f"cov_{i}_{j}"] * row["n"]
        means, low, high = (np.array([row[f"{name}_{i}"] for i in range(d)], dtype=float) for name in ("mean", "low", "high"))
        out[row[group]] = Moments(tuple(columns), row["n"], means, products, low, high)
    return out


@dataclass(frozen=True)
class LinearFit:
    """A ridge model in the units of its features."""

    features: tuple[str, ...]
    slopes: np.ndarray
    intercept: float

    def prediction(self) -> Column:
        return sum((F.lit(float(s)) * F.col(f) for f, s in zip(self.features, self.slopes)), F.lit(float(self.intercept)))

    def errors(self, rows: Moments, label: str) -> tuple[float, float]:
        """Mean residual and mean squared residual over the rows that the moments describe."""
        rows = rows.of([label, *self.features])
        weights = np.array([1.0, *(-self.slopes)])
        mean = float(weights @ rows.means) - self.intercept
        return mean, max(float(weights @ rows.products @ weights) / rows.n, 0.0) + mean * mean


def ridge_from_moments(rows: Moments, features: Sequence[str], label: str, reg_param: float) -> LinearFit:
    """Fit ridge on standardised features (see ``operators.ridge``) from at least one row's moments."""
    rows = rows.of([*features, label])
    varies = rows.varies()
    deviations = np.sqrt(np.diag(rows.products) / max(rows.n - 1, 1))
    scale = np.divide(1.0, deviations, out=np.zeros(len(deviations)), where=varies & (deviations > 0))
    inputs = scale[:-1]
    gram = rows.products[:-1, :-1] / rows.n * np.outer(inputs, inputs)
    spread = float(np.sqrt(rows.products[-1, -1] / rows.n)) if varies[-1] else 0.0
    equations = NormalEquations(rows.n, float(rows.means[-1]), spread, gram, rows.products[:-1, -1] / rows.n * inputs)
    model: RidgeModel = solve_ridge(equations, features, reg_param)
    slopes = np.array(model.coefficients) * inputs
    return LinearFit(tuple(features), slopes, model.intercept - float(slopes @ rows.means[:-1]))
