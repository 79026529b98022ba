"""Each deterministic query against its reference SQL, run by DuckDB over the same tables.

Both the regular sample tables and the odd copy (nulls, repeated rows and keys) are checked.
"""

from __future__ import annotations

import pytest

from mlbatch.plans import cars, fuel, posts
from mlbatch.streaming import queries as streams
from tests.conftest import duckdb_rows, rows_of

CASES = [
    (fuel.fuel_records_typed, fuel.TYPED_FUEL_RECORDS_SQL),
    (fuel.fuel_records_quarantine, fuel.QUARANTINED_FUEL_RECORDS_SQL),
    (fuel.fuel_cell_validation, fuel.FUEL_CELL_COUNTS_SQL),
    (fuel.fuel_records_dedup, fuel.DEDUPLICATED_FUEL_RECORDS_SQL),
    (fuel.parse_double_lenient, fuel.LENIENT_FUEL_NUMBERS_SQL),
    (fuel.impute_horsepower, fuel.IMPUTED_HORSEPOWER_SQL),
    (fuel.fuel_labeled_points, fuel.FUEL_LABELED_POINTS_SQL),
    (fuel.fuel_split, fuel.FUEL_SPLIT_SQL),
    (fuel.fuel_target_correlation, fuel.MPG_CORRELATION_SQL),
    (fuel.fuel_preview, fuel.FUEL_PREVIEW_SQL),
    (fuel.fuel_scaler_stats, fuel.TRAIN_SCALER_STATS_SQL),
    (fuel.fuel_scaled_holdout, fuel.SCALED_HOLDOUT_SQL),
    (fuel.ridge_fit, fuel.RIDGE_TERMS_SQL),
    (fuel.ridge_predict, fuel.RIDGE_TEST_PREDICTIONS_SQL),
    (fuel.fuel_residuals_by_cylinders, fuel.RESIDUALS_BY_CYLINDERS_SQL),
    (posts.author_share_report, posts.AUTHOR_SHARES_SQL),
    (fuel.regression_r2, fuel.TEST_R2_SQL),
    (fuel.regression_rmse, fuel.TEST_RMSE_SQL),
    (fuel.regression_holdout_report, fuel.HOLDOUT_REPORT_SQL),
    (fuel.ridge_regparam_sweep, fuel.PENALTY_SWEEP_SQL),
    (fuel.fuel_regression_job, fuel.REGRESSION_JOB_REPORT_SQL),
    (cars.car_specs_encoded, cars.ENCODED_CAR_SPECS_SQL),
    (cars.car_specs_quarantine, cars.QUARANTINED_CAR_SPECS_SQL),
    (cars.car_specs_dedup, cars.DEDUPLICATED_CAR_SPECS_SQL),
    (cars.encode_doors_body, cars.DOORS_BODY_CODES_SQL),
    (cars.car_row_count, cars.ENCODED_CAR_COUNT_SQL),
    (cars.car_row_ids, cars.CAR_ROW_IDS_SQL),
    (cars.car_feature_vectors, cars.CAR_FEATURE_VECTORS_SQL),
    (cars.car_scaled_features, cars.SCALED_CAR_FEATURES_SQL),
    (cars.kmeans_assign, cars.NEAREST_OF_FIRST_FOUR_SQL),
    (cars.cluster_sizes, cars.SIZES_OF_FIRST_FOUR_SQL),
    (cars.kmeans_wssse, cars.COST_OF_FIRST_FOUR_SQL),
    (cars.car_price_check, cars.COMPARABLE_CAR_PRICES_SQL),
    (streams.tag_sentiment_alerts, streams.TAG_SENTIMENT_DAYS_SQL),
    (posts.posts_latest_version, posts.LATEST_POST_VERSIONS_SQL),
    (posts.posts_labeled, posts.LABELED_POSTS_SQL),
    (posts.posts_quarantine, posts.QUARANTINED_POSTS_SQL),
    (posts.sentiment_label, posts.SENTIMENT_LABELS_SQL),
    (posts.posts_split, posts.POSTS_SPLIT_SQL),
    (posts.posts_folds, posts.POSTS_FOLDS_SQL),
    (posts.posts_split_by_text, posts.POSTS_SPLIT_BY_TEXT_SQL),
    (posts.split_label_balance, posts.SPLIT_LABEL_COUNTS_SQL),
    (posts.fold_label_balance, posts.FOLD_LABEL_COUNTS_SQL),
    (posts.majority_baseline, posts.MAJORITY_BASELINE_SQL),
    (posts.text_copy_leak, posts.TEXT_ON_BOTH_SIDES_SQL),
    (posts.confusion_matrix, posts.STAND_IN_CONFUSION_SQL),
    (posts.classification_accuracy, posts.STAND_IN_ACCURACY_SQL),
    (posts.accuracy_percent, posts.STAND_IN_ACCURACY_PERCENT_SQL),
    (posts.roc_auc, posts.STAND_IN_AUC_SQL),
    (posts.post_tokens, posts.POST_TOKENS_SQL),
    (posts.token_document_frequency, posts.TOKEN_DOCUMENT_COUNTS_SQL),
    (posts.post_term_counts, posts.POST_TERM_COUNTS_SQL),
    (posts.post_idf, posts.POST_IDF_SQL),
    (posts.post_tfidf, posts.POST_TFIDF_SQL),
    (posts.hashing_collision_report, posts.TOKEN_BUCKET_COLLISIONS_SQL),
    (posts.idf_per_fold, posts.FOLD_IDF_SQL),
    (posts.tfidf_holdout, posts.HOLDOUT_TFIDF_SQL),
    (streams.posts_stream_labeling, streams.STREAM_LABELED_POSTS_SQL),
    (streams.posts_stream_label_counts, streams.STREAM_LABEL_COUNTS_SQL),
    (streams.posts_stream_hourly_counts, streams.HOURLY_POST_COUNTS_SQL),
    (streams.posts_stream_dedup, streams.DISTINCT_POST_VERSIONS_SQL),
    (streams.posts_stream_daily_tokens, streams.DAILY_TOKEN_DOCUMENTS_SQL),
    (streams.fuel_stream_validation, streams.FUEL_STREAM_TOTALS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf0001, query, sql):
    assert rows_of(query(spark, sf0001)) == duckdb_rows(sql, sf0001)


ODD_CASES = [c for c in CASES if c[0].__module__ != streams.__name__]


@pytest.mark.parametrize("query, sql", ODD_CASES, ids=[q.__name__ for q, _ in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert rows_of(query(spark, odd_dir)) == duckdb_rows(sql, odd_dir)


def test_approximations_stay_within_tolerance(spark, sf0001):
    exact_tokens = posts.hashing_collision_report(spark, sf0001).first()["n_tokens"]
    approx_tokens = posts.vocabulary_size_approx(spark, sf0001).first()["n_tokens"]
    assert abs(approx_tokens - exact_tokens) <= 0.05 * exact_tokens
    exact_auc = posts.roc_auc(spark, sf0001).first()["auc"]
    assert abs(posts.roc_auc_binned(spark, sf0001).first()["auc"] - exact_auc) <= 0.01
