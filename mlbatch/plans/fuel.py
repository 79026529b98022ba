"""Fuel-economy regression: typing, validation, correlation, split, scaling and ridge fit.

The model predicts mpg from displacement, weight and acceleration. Rows are split 80/20 by a
hash of record_id; features are standardised with train statistics only; ridge uses penalty 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlbatch.functions.cells import is_decimal_text, parse_double, trim_ascii
from mlbatch.functions.encode import impute_sentinel, is_sentinel
from mlbatch.operators.cleaning import (
    FUEL_TYPED_COLUMNS,
    HORSEPOWER_FILL,
    HORSEPOWER_SENTINEL,
    dedup_by_key,
    fuel_cell_validation as _cell_validation,
    quarantined_rows,
    type_fuel_records,
    typed_rows,
)
from mlbatch.operators.layout import preview
from mlbatch.operators.metrics import regression_metrics
from mlbatch.operators.ridge import fit_scaled_ridge
from mlbatch.operators.sampling import split_by_key
from mlbatch.operators.stats import scaler_stats_frame, target_correlation
from mlbatch.plans.sql_cells import sql_parses, sql_sentinel, sql_trim, sql_unit, sql_value
from mlbatch.sources.keyed_table import store_result
from mlbatch.sources.schemas import FUEL_NUMERIC_COLUMNS
from mlbatch.sources.tables import read_fuel_records

FEATURES = ("displacement", "weight", "acceleration")
LABEL = "mpg"
TRAIN_FRACTION = 0.8
SPLIT_SEED = 42
REG_PARAM = 1.0
SWEEP_REG_PARAMS = (0.0, 0.1, 1.0, 10.0)


# ---------------------------------------------------------------- typing and validation


def typed_or_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_fuel_records(read_fuel_records(spark, data_dir))


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record_id whose seven numeric cells parse (horsepower ``?`` as 80.0)."""
    return typed_rows(typed_or_failed(spark, data_dir), FUEL_TYPED_COLUMNS)


def fuel_records_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of typed records; rejected ones are stored in the quarantine table."""
    fuel_records_quarantine(spark, data_dir)
    return store_result(typed_records(spark, data_dir), data_dir, "fuel_records", "fuel_typed", ["record_id"])


def fuel_records_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of records that do not type: first failing column and its raw cell."""
    rejected = quarantined_rows(typed_or_failed(spark, data_dir), "record_id")
    return store_result(rejected, data_dir, "fuel_records", "fuel_quarantine", ["record_id"])


def fuel_cell_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, blank, sentinel, unparsable and valid cell counts per numeric column, all rows."""
    return _cell_validation(read_fuel_records(spark, data_dir))


def fuel_records_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record_id, all columns unchanged."""
    return dedup_by_key(read_fuel_records(spark, data_dir), ["record_id"])


def parse_double_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric cell as a double, null where it is not a number (``?`` included)."""
    raw = read_fuel_records(spark, data_dir).select("record_id", *FUEL_NUMERIC_COLUMNS)
    return dedup_by_key(raw, ["record_id"]).select(
        "record_id", *[parse_double(c).alias(c) for c in FUEL_NUMERIC_COLUMNS]
    )


def impute_horsepower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horsepower with the sentinel filled by the constant 80.0, and whether it was filled."""
    raw = dedup_by_key(read_fuel_records(spark, data_dir).select("record_id", "horsepower"), ["record_id"])
    return raw.select(
        "record_id",
        impute_sentinel("horsepower", HORSEPOWER_SENTINEL, HORSEPOWER_FILL).alias("horsepower"),
        is_sentinel("horsepower", HORSEPOWER_SENTINEL).alias("imputed"),
    )


# ---------------------------------------------------------------- model inputs


def fuel_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id, mpg as label and [displacement, weight, acceleration] unscaled."""
    typed = typed_records(spark, data_dir)
    return typed.select(
        "record_id", F.col(LABEL).alias("label"), F.array(*[F.col(f) for f in FEATURES]).alias("features")
    )


def split_rows(typed: DataFrame) -> DataFrame:
    return split_by_key(typed, "record_id", TRAIN_FRACTION, SPLIT_SEED)


def fuel_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id and is_train: u(42, record_id) < 0.8."""
    return split_rows(typed_records(spark, data_dir)).select("record_id", "is_train")


def fuel_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample Pearson correlation of mpg with each numeric column over all typed rows."""
    return target_correlation(typed_records(spark, data_dir), LABEL, FUEL_NUMERIC_COLUMNS)


def fuel_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The typed rows with the lowest record_ids (a top-k, not a full sort)."""
    return preview(typed_records(spark, data_dir), n, order_by="record_id")


def fuel_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each feature over the train rows."""
    train = split_rows(typed_records(spark, data_dir)).where("is_train")
    return scaler_stats_frame(train, FEATURES)


# ---------------------------------------------------------------- fitting and scoring


def _fit(split: DataFrame, reg_params=(REG_PARAM,)):
    return fit_scaled_ridge(split.where("is_train"), FEATURES, LABEL, reg_params)


def fuel_scaled_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides standardised with the train statistics."""
    split = split_rows(typed_records(spark, data_dir))
    scaler, _ = _fit(split)
    return scaler.transform(split, keep=["record_id", "is_train"])


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients (standardised units) and intercept of the ridge fit on the train rows.

    They are stored together with the scaler that the model's inputs need.
    """
    split = split_rows(typed_records(spark, data_dir))
    scaler, (model,) = _fit(split)
    store_result(scaler.to_frame(spark), data_dir, "fuel_records", "ridge_scaler", ["feature"])
    return store_result(model.terms_frame(spark), data_dir, "fuel_records", "ridge_terms", ["term"])


def predictions(split: DataFrame, scaler, model) -> DataFrame:
    scaled = scaler.transform(split.where(~F.col("is_train")), keep=["record_id", LABEL])
    return scaled.select("record_id", F.col(LABEL).alias("label"), model.prediction().alias("prediction"))


def ridge_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted mpg for each test record_id."""
    split = split_rows(typed_records(spark, data_dir))
    scaler, (model,) = _fit(split)
    return predictions(split, scaler, model)


def fuel_residuals_by_cylinders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of the test residuals per cylinder count; positive means predicted too low."""
    cylinders = typed_records(spark, data_dir).select("record_id", "cylinders")
    residual = F.col("label") - F.col("prediction")
    return ridge_predict(spark, data_dir).join(cylinders, "record_id").groupBy("cylinders").agg(
        F.count("*").alias("n_rows"), F.avg(residual).alias("mean_residual"), F.stddev_samp(residual).alias("std_residual")
    )


def regression_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(ridge_predict(spark, data_dir)).select("r2")


def regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(ridge_predict(spark, data_dir)).select("rmse")


def holdout_report(split: DataFrame, scaler, model) -> DataFrame:
    """n_train, n_test and the test R² and RMSE, in one aggregate over both sides."""
    scaled = scaler.transform(split, keep=["is_train", LABEL])
    test = ~F.col("is_train")
    err = F.col(LABEL) - model.prediction()
    stats = scaled.agg(
        F.count_if("is_train").alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.sum(F.when(test, err * err)).alias("sse"),
        F.var_pop(F.when(test, F.col(LABEL))).alias("var_y"),
    )
    has_test = F.col("n_test") > 0
    return stats.select(
        "n_train",
        "n_test",
        F.when(has_test, 1.0 - F.try_divide(F.col("sse"), F.col("var_y") * F.col("n_test"))).alias("r2"),
        F.when(has_test, F.sqrt(F.col("sse") / F.col("n_test"))).alias("rmse"),
    )


def regression_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test counts with the test R² and RMSE."""
    split = split_rows(typed_records(spark, data_dir))
    scaler, (model,) = _fit(split)
    return holdout_report(split, scaler, model)


def ridge_regparam_sweep(spark: SparkSession, data_dir: str, reg_params=SWEEP_REG_PARAMS) -> DataFrame:
    """Coefficients and test fit for several penalties, all solved from one scan of train rows."""
    split = split_rows(typed_records(spark, data_dir))
    scaler, models = _fit(split, reg_params)
    test = scaler.transform(split.where(~F.col("is_train")), keep=[LABEL])
    per_model = test.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m.reg_param).cast("double").alias("reg_param"),
                        F.col(LABEL).alias("label"),
                        m.prediction().cast("double").alias("prediction"),
                    )
                    for m in models
                ]
            )
        ).alias("p")
    ).select("p.*")
    err = F.col("label") - F.col("prediction")
    fit = per_model.groupBy("reg_param").agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"), F.var_pop("label").alias("var_y")
    )
    coefs = spark.createDataFrame(
        [(float(m.reg_param), *m.coefficients, m.intercept) for m in models],
        "reg_param double, coef_displacement double, coef_weight double, coef_acceleration double, intercept double",
    )
    return coefs.join(F.broadcast(fit), "reg_param", "left").select(
        "reg_param",
        "coef_displacement",
        "coef_weight",
        "coef_acceleration",
        "intercept",
        F.when(F.col("n") > 0, 1.0 - F.try_divide(F.col("sse"), F.col("var_y") * F.col("n"))).alias("r2"),
        F.when(F.col("n") > 0, F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"),
    )


# ---------------------------------------------------------------- the job


def run_regression_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Type, validate, correlate, split, scale, fit and evaluate; write every table to the new folder ``out_dir``.

    Writes checked/ (every record with its failure, if any), typed/, quarantine/, correlation/,
    scaler/, coefficients/, predictions/ and report/.
    The typed table is written once and read back, so later steps start from stored rows rather
    than from the raw input's lineage.
    """
    out = out_dir.rstrip("/")
    checked = typed_or_failed(spark, data_dir)
    checked.write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    typed = typed_rows(checked, FUEL_TYPED_COLUMNS)
    typed.write.parquet(f"{out}/typed")
    quarantined_rows(checked, "record_id").write.parquet(f"{out}/quarantine")
    typed = spark.read.parquet(f"{out}/typed")

    target_correlation(typed, LABEL, FUEL_NUMERIC_COLUMNS).write.parquet(f"{out}/correlation")
    split = split_rows(typed)
    scaler, (model,) = _fit(split)
    scaler.to_frame(spark).write.parquet(f"{out}/scaler")
    model.terms_frame(spark).write.parquet(f"{out}/coefficients")
    predictions(split, scaler, model).write.parquet(f"{out}/predictions")
    report = holdout_report(split, scaler, model).select(
        "n_train",
        "n_test",
        "r2",
        "rmse",
        *[F.lit(c).cast("double").alias(f"coef_{f}") for f, c in zip(FEATURES, model.coefficients)],
        F.lit(model.intercept).cast("double").alias("intercept"),
    )
    report.write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def fuel_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression job with its tables under a fresh folder of the checkpoint location."""
    from mlbatch.session import scratch_path

    return run_regression_job(spark, data_dir, scratch_path(spark, "fuel_regression_job"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NUMERIC = FUEL_NUMERIC_COLUMNS


def _hp_ok() -> str:
    return f"({sql_sentinel('horsepower')} OR {sql_parses('horsepower')})"


def _ok(c: str) -> str:
    return _hp_ok() if c == "horsepower" else sql_parses(c)


def _val(c: str) -> str:
    if c == "horsepower":
        return f"CASE WHEN {sql_sentinel(c)} THEN 80.0 ELSE {sql_value(c)} END"
    return sql_value(c)


_DEDUP = "SELECT DISTINCT ON (record_id) * FROM fuel_records"
_ALL_OK = " AND ".join(_ok(c) for c in _NUMERIC)

TYPED_FUEL_RECORDS_SQL = f"""
SELECT record_id, {", ".join(f"{_val(c)} AS {c}" for c in _NUMERIC)}, car_name
FROM ({_DEDUP}) d
WHERE {_ALL_OK}
"""

QUARANTINED_FUEL_RECORDS_SQL = f"""
SELECT record_id,
  CASE {" ".join(f"WHEN NOT {_ok(c)} THEN '{c}'" for c in _NUMERIC)} END AS reason,
  CASE {" ".join(f"WHEN NOT {_ok(c)} THEN {c}" for c in _NUMERIC)} END AS bad_value
FROM ({_DEDUP}) d
WHERE NOT ({_ALL_OK})
"""

FUEL_CELL_COUNTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {sql_trim(c)} = '') AS n_blank,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {sql_sentinel(c)}) AS n_sentinel,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {sql_trim(c)} <> '' AND NOT {sql_sentinel(c)} AND NOT {sql_parses(c)}) AS n_bad,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {sql_parses(c)}) AS n_valid
FROM fuel_records"""
    for c in _NUMERIC
)

DEDUPLICATED_FUEL_RECORDS_SQL = _DEDUP

LENIENT_FUEL_NUMBERS_SQL = f"""
SELECT record_id, {", ".join(f"{sql_value(c)} AS {c}" for c in _NUMERIC)}
FROM ({_DEDUP}) d
"""

IMPUTED_HORSEPOWER_SQL = f"""
SELECT record_id, {_val('horsepower')} AS horsepower, {sql_sentinel('horsepower')} AS imputed
FROM ({_DEDUP}) d
"""

FUEL_LABELED_POINTS_SQL = f"""
SELECT record_id, mpg AS label, [displacement, weight, acceleration] AS features
FROM ({TYPED_FUEL_RECORDS_SQL}) t
"""

FUEL_SPLIT_SQL = f"""
SELECT record_id, {sql_unit(42, 'record_id')} < 0.8 AS is_train
FROM ({TYPED_FUEL_RECORDS_SQL}) t
"""

MPG_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    + ("CASE WHEN stddev_samp(mpg) > 0 THEN 1.0 END" if c == "mpg" else
       f"CASE WHEN stddev_samp({c}) > 0 AND stddev_samp(mpg) > 0 THEN covar_samp(mpg, {c}) / (stddev_samp(mpg) * stddev_samp({c})) END")
    + f" AS correlation FROM ({TYPED_FUEL_RECORDS_SQL}) t"
    for c in _NUMERIC
)

FUEL_PREVIEW_SQL = f"SELECT * FROM ({TYPED_FUEL_RECORDS_SQL}) t ORDER BY record_id LIMIT 5"

_TRAIN = f"SELECT * FROM ({TYPED_FUEL_RECORDS_SQL}) t WHERE {sql_unit(42, 'record_id')} < 0.8"
_TEST = f"SELECT * FROM ({TYPED_FUEL_RECORDS_SQL}) t WHERE NOT ({sql_unit(42, 'record_id')} < 0.8)"

TRAIN_SCALER_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, avg({f}) AS mean, stddev_samp({f}) AS std FROM ({_TRAIN}) tr" for f in FEATURES
)

_STATS = "SELECT " + ", ".join(f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in FEATURES) + f" FROM ({_TRAIN}) tr"


def _z(f: str) -> str:
    return f"CASE WHEN s.s_{f} IS NULL OR s.s_{f} = 0 THEN 0.0 ELSE ({f} - s.m_{f}) / s.s_{f} END"


SCALED_HOLDOUT_SQL = f"""
SELECT record_id, {sql_unit(42, 'record_id')} < 0.8 AS is_train, {", ".join(f"{_z(f)} AS {f}" for f in FEATURES)}
FROM ({TYPED_FUEL_RECORDS_SQL}) t CROSS JOIN ({_STATS}) s
"""


def _ridge_sql(reg_params: tuple[float, ...]) -> str:
    """Per penalty: the three standardised coefficients by Cramer's rule, intercept and scaler."""
    lams = ", ".join(f"({float(v)}::DOUBLE)" for v in reg_params)
    return f"""
WITH s AS (
  SELECT count(*) AS n, avg(mpg) AS ym, stddev_pop(mpg) AS ys,
    avg(displacement) AS m1, avg(weight) AS m2, avg(acceleration) AS m3,
    CASE WHEN stddev_samp(displacement) > 0 THEN 1 / stddev_samp(displacement) ELSE 0 END AS i1,
    CASE WHEN stddev_samp(weight) > 0 THEN 1 / stddev_samp(weight) ELSE 0 END AS i2,
    CASE WHEN stddev_samp(acceleration) > 0 THEN 1 / stddev_samp(acceleration) ELSE 0 END AS i3,
    covar_pop(displacement, displacement) AS c11, covar_pop(displacement, weight) AS c12,
    covar_pop(displacement, acceleration) AS c13, covar_pop(weight, weight) AS c22,
    covar_pop(weight, acceleration) AS c23, covar_pop(acceleration, acceleration) AS c33,
    covar_pop(displacement, mpg) AS d1, covar_pop(weight, mpg) AS d2, covar_pop(acceleration, mpg) AS d3
  FROM ({_TRAIN}) tr
), lam AS (SELECT * FROM (VALUES {lams}) v(reg_param)),
a AS (
  SELECT lam.reg_param, s.*,
    CASE WHEN lam.reg_param > 0 THEN lam.reg_param / ys ELSE 0 END AS k,
    d1 * i1 AS b1, d2 * i2 AS b2, d3 * i3 AS b3
  FROM s CROSS JOIN lam
), m AS (
  SELECT *, c11 * i1 * i1 * (1 + k) AS a11, c12 * i1 * i2 AS a12, c13 * i1 * i3 AS a13,
         c22 * i2 * i2 * (1 + k) AS a22, c23 * i2 * i3 AS a23, c33 * i3 * i3 * (1 + k) AS a33
  FROM a
), d AS (
  SELECT *, a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) AS det
  FROM m
)
SELECT reg_param, ym AS intercept, m1, m2, m3, i1, i2, i3,
  (b1 * (a22 * a33 - a23 * a23) - a12 * (b2 * a33 - a23 * b3) + a13 * (b2 * a23 - a22 * b3)) / det AS beta1,
  (a11 * (b2 * a33 - a23 * b3) - b1 * (a12 * a33 - a23 * a13) + a13 * (a12 * b3 - b2 * a13)) / det AS beta2,
  (a11 * (a22 * b3 - b2 * a23) - a12 * (a12 * b3 - b2 * a13) + b1 * (a12 * a23 - a22 * a13)) / det AS beta3
FROM d
"""


_RIDGE_ONE = _ridge_sql((1.0,))
_PREDICT = "r.intercept + r.beta1 * (te.displacement - r.m1) * r.i1 + r.beta2 * (te.weight - r.m2) * r.i2 + r.beta3 * (te.acceleration - r.m3) * r.i3"

RIDGE_TERMS_SQL = f"""
SELECT 'displacement' AS term, beta1 AS value FROM ({_RIDGE_ONE}) r UNION ALL
SELECT 'weight', beta2 FROM ({_RIDGE_ONE}) r UNION ALL
SELECT 'acceleration', beta3 FROM ({_RIDGE_ONE}) r UNION ALL
SELECT 'intercept', intercept FROM ({_RIDGE_ONE}) r
"""

RIDGE_TEST_PREDICTIONS_SQL = f"""
SELECT te.record_id, te.mpg AS label, {_PREDICT} AS prediction
FROM ({_TEST}) te CROSS JOIN ({_RIDGE_ONE}) r
"""

RESIDUALS_BY_CYLINDERS_SQL = f"""
SELECT t.cylinders, count(*) AS n_rows, avg(p.label - p.prediction) AS mean_residual,
       stddev_samp(p.label - p.prediction) AS std_residual
FROM ({RIDGE_TEST_PREDICTIONS_SQL}) p JOIN ({TYPED_FUEL_RECORDS_SQL}) t USING (record_id)
GROUP BY t.cylinders
"""

_FIT = f"""
SELECT count(*) AS n, sum((label - prediction) * (label - prediction)) AS sse, var_pop(label) AS var_y
FROM ({RIDGE_TEST_PREDICTIONS_SQL}) p
"""

TEST_R2_SQL = f"SELECT CASE WHEN n > 0 AND var_y > 0 THEN 1 - sse / (var_y * n) END AS r2 FROM ({_FIT}) f"

TEST_RMSE_SQL = f"SELECT CASE WHEN n > 0 THEN sqrt(sse / n) END AS rmse FROM ({_FIT}) f"

HOLDOUT_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM ({_TRAIN}) tr) AS n_train, f.n AS n_test,
       CASE WHEN f.n > 0 AND f.var_y > 0 THEN 1 - f.sse / (f.var_y * f.n) END AS r2,
       CASE WHEN f.n > 0 THEN sqrt(f.sse / f.n) END AS rmse
FROM ({_FIT}) f
"""

REGRESSION_JOB_REPORT_SQL = f"""
SELECT h.*, r.beta1 AS coef_displacement, r.beta2 AS coef_weight, r.beta3 AS coef_acceleration, r.intercept
FROM ({HOLDOUT_REPORT_SQL}) h CROSS JOIN ({_RIDGE_ONE}) r
"""

_RIDGE_SWEEP = _ridge_sql(SWEEP_REG_PARAMS)

PENALTY_SWEEP_SQL = f"""
WITH r AS ({_RIDGE_SWEEP}),
p AS (SELECT r.reg_param, te.mpg AS label, {_PREDICT} AS prediction FROM ({_TEST}) te CROSS JOIN r),
f AS (SELECT reg_param, count(*) AS n, sum((label - prediction) * (label - prediction)) AS sse, var_pop(label) AS var_y FROM p GROUP BY reg_param)
SELECT r.reg_param, r.beta1 AS coef_displacement, r.beta2 AS coef_weight, r.beta3 AS coef_acceleration, r.intercept,
       CASE WHEN f.n > 0 AND f.var_y > 0 THEN 1 - f.sse / (f.var_y * f.n) END AS r2,
       CASE WHEN f.n > 0 THEN sqrt(f.sse / f.n) END AS rmse
FROM r LEFT JOIN f USING (reg_param)
"""
