"""Refits, feature search, agreement of clusterings and grouped AUC against plain versions."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from mlbatch.functions.hashing import unit_interval
from mlbatch.operators.cleaning import type_fuel_records
from mlbatch.operators.metrics import roc_auc_by_group
from mlbatch.operators.moments import Moments, group_moments, ridge_from_moments
from mlbatch.operators.sampling import assign_folds
from mlbatch.plans import cars, fuel, fuel_evaluation
from mlbatch.sources.tables import read_fuel_records

FEATURES = ["displacement", "weight", "acceleration"]


def ridge_errors(fit, new):
    """Residuals on ``new`` of ridge with penalty 1 on standardised features, label last."""
    x, y = fit[:, :-1], fit[:, -1]
    mean, std = x.mean(0), x.std(0, ddof=1)
    z = np.divide(x - mean, std, out=np.zeros_like(x), where=std > 0)
    gram, moment = z.T @ z / len(x), z.T @ (y - y.mean()) / len(x)
    beta = np.linalg.lstsq(gram + np.diag(np.diag(gram)) / y.std(), moment, rcond=None)[0] if np.ptp(y) else np.zeros(x.shape[1])
    return new[:, -1] - y.mean() - np.divide(new[:, :-1] - mean, std, out=np.zeros_like(new[:, :-1]), where=std > 0) @ beta


def test_every_day_is_refitted_on_earlier_records(spark, sf0001):
    typed = type_fuel_records(read_fuel_records(spark, sf0001), keep=["loaded_at"]).where("reason IS NULL").toPandas()
    days = typed["loaded_at"].dt.date.to_numpy()
    values = typed[[*FEATURES, "mpg"]].to_numpy()
    found = sorted(fuel_evaluation.fuel_daily_backtest(spark, sf0001).collect())
    assert sum(r.n_new for r in found) == len(typed) and [r.day for r in found] == sorted(set(days))
    for row in found:
        fit, new = values[days < row.day], values[days == row.day]
        assert (row.n_fit, row.n_new) == (len(fit), len(new))
        if len(fit) < 2:
            assert row.rmse is None and row.mean_residual is None
        else:
            errors = ridge_errors(fit, new)
            assert row.rmse == pytest.approx(math.sqrt((errors**2).mean()), rel=1e-6)
            assert row.mean_residual == pytest.approx(errors.mean(), abs=1e-6)


def test_feature_search_equals_separate_fits(spark, sf0001):
    found = {r.features: r for r in fuel_evaluation.fuel_feature_search(spark, sf0001).collect()}
    assert len(found) == 63
    assert found["displacement,weight,acceleration"].test_r2 == pytest.approx(fuel.regression_r2(spark, sf0001).first().r2, abs=1e-9)
    split = assign_folds(fuel.split_rows(fuel.typed_records(spark, sf0001)).where("is_train"), "record_id", 2).toPandas()
    folds = [split[split["fold"] == i][["cylinders", "model_year", "mpg"]].to_numpy() for i in (0, 1)]
    expected = sum(math.sqrt((ridge_errors(a, b) ** 2).mean()) for a, b in (folds, folds[::-1])) / 2
    assert found["cylinders,model_year"].cv_rmse == pytest.approx(expected, rel=1e-9)


def test_moments_add_up_and_notice_constant_columns(spark):
    rows = [(i % 3, 0.1 + i * i, 0.7, 0.3) for i in range(10)]
    parts = group_moments(spark.createDataFrame(rows, "part int, x double, same double, y double"), ["x", "same", "y"], "part")
    total = sum(parts.values(), Moments.none(["x", "same", "y"]))
    x = np.array([r[1] for r in rows])
    assert total.n == 10 and total.products[0, 0] == pytest.approx(((x - x.mean()) ** 2).sum())
    assert total.varies().tolist() == [True, False, False]
    fit = ridge_from_moments(total, ["x", "same"], "y", 1.0)
    assert fit.slopes.tolist() == [0.0, 0.0] and fit.errors(total, "y")[1] < 1e-20


def test_estimates_cover_records_without_a_mileage(spark, sf0001):
    found = fuel_evaluation.fuel_mpg_estimates(spark, sf0001).collect()
    missing = {r[0] for r in fuel.fuel_records_quarantine(spark, sf0001).where("reason = 'mpg'").select("record_id").collect()}
    assert {r.record_id for r in found} == missing and len(found) == len(missing)
    assert all(r.predicted_mpg is None or 0 < r.predicted_mpg < 60 for r in found)


def test_seed_stability_on_cars(spark, sf0001):
    found = cars.cluster_seed_stability(spark, sf0001).collect()
    assert len(found) == 10 and all(0 <= r.rand_index <= 1 and r.seed_a < r.seed_b for r in found)


def test_auc_of_groups_equals_comparing_pairs(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), rng.randrange(8) / 7, float(rng.random() < 0.5)) for _ in range(300)] + [("one", 0.5, 1.0), (None, 0.1, 0.0)]
    found = {r.g: r.auc for r in roc_auc_by_group(spark.createDataFrame(rows, "g string, score double, label double"), "g").collect()}
    assert found.pop("one") is None and set(found) == set("abc")
    for group, auc in found.items():
        good, bad = ([s for g, s, label in rows if g == group and label == side] for side in (1.0, 0.0))
        assert auc == pytest.approx(sum((a > b) + (a == b) / 2 for a in good for b in bad) / len(good) / len(bad))


def test_ranges_come_from_errors_on_other_records(spark, sf0001):
    found = {r.record_id: r for r in fuel_evaluation.fuel_mpg_intervals(spark, sf0001).collect()}
    split = fuel.split_rows(fuel.typed_records(spark, sf0001)).withColumn("fits", unit_interval(7, "record_id") < 0.5).toPandas()
    train, test = split[split["is_train"]], split[~split["is_train"]]
    fitting, others = (train[train["fits"] == side] for side in (True, False))
    values = [*FEATURES, "mpg"]
    errors = np.abs(ridge_errors(fitting[values].to_numpy(), others[values].to_numpy()))
    residuals = dict(zip(test["record_id"], ridge_errors(fitting[values].to_numpy(), test[values].to_numpy())))
    assert set(found) == set(residuals)
    for record, cylinders, mpg in test[["record_id", "cylinders", "mpg"]].itertuples(index=False):
        row, margins = found[record], np.sort(errors[(others["cylinders"] == cylinders).to_numpy()])
        k = -(-9 * (len(margins) + 1) // 10)
        assert row.label == mpg and row.prediction == pytest.approx(mpg - residuals[record])
        if k > len(margins):
            assert row.low is None and row.high is None
        else:
            assert (row.low, row.high) == pytest.approx((row.prediction - margins[k - 1], row.prediction + margins[k - 1]))


def test_best_number_of_segments_is_marked_once(spark, sf0001):
    found = cars.car_segment_count(spark, sf0001).collect()
    assert [r.k for r in found] == list(range(2, 9)) and [r.is_best for r in found].count(True) == 1
    assert max(found, key=lambda r: r.silhouette).is_best


def test_car_prices_are_compared_without_broadcasts(spark, sf0001, capsys):
    checked = cars.car_price_check(spark, sf0001)
    assert checked.collect()
    checked.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_segments_read_points_that_were_prepared_once(spark, sf0001, monkeypatch):
    read, fit = [], cars.fit_kmeans_many
    monkeypatch.setattr(cars, "fit_kmeans_many", lambda df, *args, **kwargs: read.extend(df.inputFiles()) or fit(df, *args, **kwargs))
    assert cars.car_segment_count(spark, sf0001, ks=(2,)).count() == 1
    assert read and not any("car_specs.parquet" in file for file in read)
