"""How the mileage model does over time, with other features, and on records without a mileage."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlbatch.functions.cells import is_decimal_text, parse_double
from mlbatch.functions.dates import utc_day
from mlbatch.functions.hashing import unit_interval
from mlbatch.operators.cleaning import dedup_by_key, type_fuel_records
from mlbatch.operators.moments import Moments, group_moments, ridge_from_moments
from mlbatch.operators.ordering import kth_smallest_by_group
from mlbatch.operators.ridge import fit_scaled_ridge
from mlbatch.operators.sampling import assign_folds
from mlbatch.plans.fuel import FEATURES, LABEL, REG_PARAM, split_rows, typed_records
from mlbatch.sources.keyed_table import store_result
from mlbatch.sources.schemas import FUEL_NUMERIC_COLUMNS
from mlbatch.sources.tables import read_fuel_records

CANDIDATES = tuple(c for c in FUEL_NUMERIC_COLUMNS if c != LABEL)

# Decides which train records fit the model and which measure its errors.
CALIBRATION_SEED = 7


def fuel_daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each UTC day of loading, the model of all earlier records tested on that day's.

    Returns ``day``, ``n_fit``, ``n_new``, ``rmse`` and ``mean_residual``; the last two are null when fewer
    than two records came earlier. One scan serves all days.
    """
    typed = type_fuel_records(read_fuel_records(spark, data_dir), keep=["loaded_at"]).where("reason IS NULL")
    days = group_moments(typed.withColumn("day", utc_day("loaded_at")), [*FEATURES, LABEL], "day")
    earlier, rows = Moments.none([*FEATURES, LABEL]), []
    for date, new in sorted(days.items()):
        mean = square = None
        if earlier.n >= 2:
            mean, square = ridge_from_moments(earlier, FEATURES, LABEL, REG_PARAM).errors(new, LABEL)
        rows.append((date, earlier.n, new.n, None if square is None else math.sqrt(square), mean))
        earlier = earlier + new
    return spark.createDataFrame(rows, "day date, n_fit long, n_new long, rmse double, mean_residual double")


def fuel_feature_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of the six numeric columns as features: ``features``, ``cv_rmse`` and ``test_r2``.

    ``cv_rmse`` is the mean error of two folds of the train records, each predicted by a model of the
    other; ``test_r2`` is that of the model of all train records. One scan serves all 63 models.
    """
    parted = assign_folds(split_rows(typed_records(spark, data_dir)), "record_id", 2)
    parts = group_moments(parted.withColumn("part", F.when(F.col("is_train"), F.col("fold")).otherwise(2)), [*CANDIDATES, LABEL], "part")
    one, other, test = (parts.get(i, Moments.none([*CANDIDATES, LABEL])) for i in range(3))
    train, rows = one + other, []
    for size in range(1, len(CANDIDATES) + 1):
        for features in combinations(CANDIDATES, size):
            error = r2 = None
            if min(one.n, other.n) >= 2:
                pairs = ((one, other), (other, one))
                error = sum(math.sqrt(ridge_from_moments(a, features, LABEL, REG_PARAM).errors(b, LABEL)[1]) for a, b in pairs) / 2
            label = test.of([LABEL])
            if train.n and test.n and label.varies()[0]:
                r2 = 1 - ridge_from_moments(train, features, LABEL, REG_PARAM).errors(test, LABEL)[1] * test.n / float(label.products[0, 0])
            rows.append((",".join(features), error, r2))
    return spark.createDataFrame(rows, "features string, cv_rmse double, test_r2 double")


def fuel_mpg_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of predicted mileages of the records whose own mileage cell is no number.

    ``predicted_mpg`` is null when one of the model's features is no number either.
    """
    raw = dedup_by_key(read_fuel_records(spark, data_dir).select("record_id", LABEL, *FEATURES), ["record_id"])
    unknown = raw.where(~F.coalesce(is_decimal_text(LABEL), F.lit(False))).select("record_id", *(parse_double(f).alias(f) for f in FEATURES))
    scaler, (model,) = fit_scaled_ridge(split_rows(typed_records(spark, data_dir)).where("is_train"), FEATURES, LABEL, (REG_PARAM,))
    estimates = scaler.transform(unknown, keep=["record_id"]).select("record_id", model.prediction().alias("predicted_mpg"))
    return store_result(estimates, data_dir, "fuel_records", "mpg_estimates", ["record_id"])


def fuel_mpg_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mileage range for every test record that should hold its true mileage nine times in ten.

    Half of the train records fit the model. Its errors on the other half, by number of cylinders, say how
    wide a range must be. Returns ``record_id``, ``label``, ``prediction``, ``low`` and ``high``; the range is
    null for cylinder counts with too few records to tell.
    """
    split = split_rows(typed_records(spark, data_dir))
    fits = unit_interval(CALIBRATION_SEED, "record_id") < 0.5
    part = F.when(~F.col("is_train"), "test").when(fits, "fit").otherwise("calibration")
    parted = split.select("record_id", "cylinders", LABEL, *FEATURES, part.alias("part"))
    fitting = group_moments(parted.where("part = 'fit'"), [*FEATURES, LABEL], "part").get("fit")
    prediction = F.lit(None).cast("double")
    if fitting and fitting.n >= 2:
        prediction = ridge_from_moments(fitting, FEATURES, LABEL, REG_PARAM).prediction()
    scored = parted.select("record_id", "cylinders", "part", F.col(LABEL).alias("label"), prediction.alias("prediction"))
    errors = scored.where("part = 'calibration' AND prediction IS NOT NULL").select("cylinders", F.abs(F.col("label") - F.col("prediction")).alias("margin"))
    margins = kth_smallest_by_group(errors, "cylinders", "margin", F.ceil((F.col("n_rows") + 1) * 9 / 10))
    return scored.where("part = 'test'").join(margins, "cylinders", "left").select(
        "record_id", "label", "prediction",
        (F.col("prediction") - F.col("margin")).alias("low"), (F.col("prediction") + F.col("margin")).alias("high"),
    )
