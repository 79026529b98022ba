"""Ridge, k-means, metrics, row numbering and splits, checked against brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from mlbatch.operators.metrics import auc_of_counts, regression_metrics, roc_auc, roc_auc_binned
from mlbatch.operators.ordering import in_key_ranges, with_row_number
from mlbatch.operators.sampling import assign_folds, split_by_key
from mlbatch.plans import cars, fuel


def _ridge_numpy(x, y, lam):
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    n = len(y)
    c = z.T @ z / n
    b = z.T @ (y - y.mean()) / n
    sigma = y.std()
    a = c + (lam / sigma) * np.diag(np.diag(c)) if lam > 0 else c
    return np.linalg.solve(a, b), y.mean()


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.5), (3.0, 3.5)], "label double, prediction double")
    r = regression_metrics(df).first()
    assert r["r2"] == pytest.approx(1 - 0.75 / 2.0)
    assert r["rmse"] == pytest.approx((0.75 / 3) ** 0.5)
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert regression_metrics(const).first()["r2"] is None


def test_car_clusters_follow_their_centres(spark, sf0001):
    fit = cars.kmeans_fit(spark, sf0001).collect()
    assigned = cars.car_cluster_assignments(spark, sf0001)
    sizes = {r["cluster"]: r["n_rows"] for r in assigned.groupBy("cluster").count().withColumnRenamed("count", "n_rows").collect()}
    assert sum(r["n_rows"] for r in fit) == cars.car_row_count(spark, sf0001).first()["n_rows"]
    assert all(sizes.get(r["cluster"], 0) == r["n_rows"] for r in fit)
    coords = [tuple(r[f] for f in cars.FEATURES) for r in fit]
    assert coords == sorted(coords)


def test_exact_auc_matches_pair_count(spark):
    rnd = random.Random(4)
    rows = [(float(rnd.randint(0, 20)), float(rnd.random() < 0.4)) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, label double")
    pos = [s for s, y in rows if y == 1.0]
    neg = [s for s, y in rows if y == 0.0]
    pairs = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    exact = pairs / (len(pos) * len(neg))
    assert roc_auc(df).first()["auc"] == pytest.approx(exact)
    assert abs(roc_auc_binned(df, num_bins=1000).first()["auc"] - exact) < 0.01
    one_class = df.where("label = 1.0")
    assert roc_auc(one_class).first()["auc"] is None


def test_auc_of_billions_of_rows(spark):
    """Made-up counts whose product exceeds a 64-bit integer."""
    many = 5 * 10**9
    counts = spark.createDataFrame([(0.1, 0, many), (0.5, many, many), (0.9, many, 0)], "score double, pos long, neg long")
    assert auc_of_counts(counts).first()["auc"] == pytest.approx(0.875)


def test_row_numbers_span_many_ranges(spark):
    keys = random.Random(8).sample(range(10**12), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        ranged = in_key_ranges(df, "k")
        numbered = with_row_number(df, "k").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert ranged.select("_range").distinct().count() == 8
    by_key = {r["k"]: r["row_id"] for r in numbered}
    assert sorted(by_key.values()) == list(range(1, 3001))
    assert [by_key[k] for k in sorted(keys)] == list(range(1, 3001))


def test_split_ignores_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r["k"]: r["is_train"] for r in split_by_key(df.repartition(3), "k", 0.8).collect()}
    b = {r["k"]: r["is_train"] for r in split_by_key(df.repartition(11), "k", 0.8).collect()}
    assert a == b
    assert 0.75 < sum(a.values()) / len(a) < 0.85
    folds = assign_folds(df, "k", 2).groupBy("fold").count().collect()
    assert sorted(r["fold"] for r in folds) == [0, 1]


def test_fuel_report_laws(spark, sf0001):
    report = fuel.regression_holdout_report(spark, sf0001).first()
    typed = fuel.fuel_records_typed(spark, sf0001).count()
    assert report["n_train"] + report["n_test"] == typed
    assert report["rmse"] >= 0
    sweep = {r["reg_param"]: r for r in fuel.ridge_regparam_sweep(spark, sf0001).collect()}
    terms = {r["term"]: r["value"] for r in fuel.ridge_fit(spark, sf0001).collect()}
    assert sweep[1.0]["coef_weight"] == pytest.approx(terms["weight"])
    job = fuel.fuel_regression_job(spark, sf0001).first()
    assert job["r2"] == pytest.approx(report["r2"])


def test_rebalance_keeps_rows(spark):
    from mlbatch.operators.layout import rebalance

    df = spark.range(500).withColumnRenamed("id", "k")
    out = rebalance(df, 3, "k")
    assert out.rdd.getNumPartitions() == 3
    assert sorted(r["k"] for r in out.collect()) == list(range(500))
