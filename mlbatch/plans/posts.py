"""Post sentiment: latest versions, labels, splits, text features, forests and model search.

A post's current row is its highest version. Its label is 1.0 when the raw marker contains
``1`` and 0.0 otherwise; posts with a blank marker or no text are quarantined. Posts are split
70/30 by a hash of post_id, and training posts into two folds by another hash.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mlbatch.functions.encode import label_contains
from mlbatch.operators.cleaning import label_posts, latest_version
from mlbatch.operators.forest import (
    FOREST_SEED,
    ForestParams,
    fit_text_model,
    grid,
    score_columns,
    tree_summary,
)
from mlbatch.operators.metrics import (
    accuracy as _accuracy,
    accuracy_percent as _accuracy_percent,
    confusion_counts,
    confusion_matrix as _confusion_matrix,
    majority_baseline as _majority_baseline,
    roc_auc as _roc_auc,
    roc_auc_binned as _roc_auc_binned,
)
from mlbatch.operators.sampling import assign_folds, label_balance, split_by_key, split_by_text
from mlbatch.operators.text import (
    collision_report,
    distinct_tokens,
    document_frequency,
    term_count_rows,
    tfidf_rows,
    token_document_frequency as _token_document_frequency,
    tokenize,
    vocabulary_size_approx as _vocabulary_size_approx,
)
from mlbatch.operators.tuning import best_params, cross_validate, grid_scores
from mlbatch.plans.sql_cells import SQL_ASCII_WHITESPACE, sql_trim, sql_unit
from mlbatch.plans.sql_hashing import bucket_cte
from mlbatch.session import input_fingerprint, list_dir, path_exists, scratch_path, work_path
from mlbatch.sources.keyed_table import store_result
from mlbatch.sources.tables import read_posts, table_path

TRAIN_FRACTION = 0.7
SPLIT_SEED = 42
FOLD_SEED = 7
NUM_BUCKETS = 1000
GRID_BUCKETS = (10, 100, 1000)
GRID_TREES = (30, 50)
GRID_DEPTHS = (5, 10)
FOREST = ForestParams(num_features=1000, num_trees=50, max_depth=10)
# Stand-in scorer for checking metrics without a model: long posts are predicted positive.
STAND_IN_MIN_CHARS = 60
CV_PARALLELISM = 6
# Part of the key of saved models and search results; raise it when fitting changes.
RESULTS_VERSION = 3


# ---------------------------------------------------------------- versions and labels


def posts_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of posts: all columns of each post_id's highest version."""
    return store_result(read_posts(spark, data_dir), data_dir, "posts", "latest", ["post_id"], "version")


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    # Project before the aggregate: columns inside max_by's payload cannot be pruned afterwards.
    needed = read_posts(spark, data_dir).select("post_id", "version", "sentiment", "post_text")
    return label_posts(latest_version(needed, "post_id", "version"))


def labeled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id, label and the exact text, for latest versions with a usable marker and text."""
    return _checked(spark, data_dir).where(F.col("reason").isNull()).select("post_id", "label", "post_text")


def posts_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of labelled posts; unusable ones are stored in the quarantine table."""
    posts_quarantine(spark, data_dir)
    return store_result(labeled_posts(spark, data_dir), data_dir, "posts", "labeled", ["post_id"])


def posts_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of latest versions that cannot train: ``no_text`` or ``no_label``, with the marker."""
    unusable = _checked(spark, data_dir).where(F.col("reason").isNotNull()).select("post_id", "reason", "sentiment")
    return store_result(unusable, data_dir, "posts", "quarantine", ["post_id"])


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's latest raw marker and its label (null when not usable)."""
    latest = latest_version(read_posts(spark, data_dir).select("post_id", "version", "sentiment"), "post_id", "version")
    return latest.select("post_id", "sentiment", label_contains("sentiment").alias("label"))


# ---------------------------------------------------------------- splits and folds


def posts_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled posts with their texts and ``is_train``."""
    return split_by_key(labeled_posts(spark, data_dir), "post_id", TRAIN_FRACTION, SPLIT_SEED)


def posts_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts_split_rows(spark, data_dir).select("post_id", "label", "is_train")


def _folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_folds(posts_split_rows(spark, data_dir).where("is_train"), "post_id", 2, FOLD_SEED)


def posts_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _folds(spark, data_dir).select("post_id", "label", "fold")


def posts_split_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by the exact text, so identical texts never fall on both sides."""
    return split_by_text(labeled_posts(spark, data_dir), "post_text", TRAIN_FRACTION, SPLIT_SEED).select(
        "post_id", "is_train"
    )


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_balance(posts_split(spark, data_dir), "is_train")


def fold_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_balance(posts_folds(spark, data_dir), "fold")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _majority_baseline(posts_split(spark, data_dir))


def text_copy_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact texts held by both train and test rows, with the row count on each side."""
    counts = posts_split_rows(spark, data_dir).groupBy("post_text").agg(
        F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test")
    )
    return counts.where((F.col("n_train") > 0) & (F.col("n_test") > 0))


# ---------------------------------------------------------------- text features


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize(labeled_posts(spark, data_dir)).select("post_id", "tokens")


def post_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, bucket, tf) for every non-zero bucket of 1000."""
    return term_count_rows(post_tokens(spark, data_dir), "post_id", NUM_BUCKETS)


def _n_docs(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def post_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_freq and idf for all 1000 buckets over all labelled posts."""
    tokens = post_tokens(spark, data_dir)
    return document_frequency(term_count_rows(tokens, "post_id", NUM_BUCKETS), _n_docs(tokens), NUM_BUCKETS)


def post_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = post_tokens(spark, data_dir)
    counts = term_count_rows(tokens, "post_id", NUM_BUCKETS)
    idf = document_frequency(counts, _n_docs(tokens), NUM_BUCKETS)
    return tfidf_rows(counts, idf, "post_id")


def token_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _token_document_frequency(post_tokens(spark, data_dir))


def hashing_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return collision_report(distinct_tokens(post_tokens(spark, data_dir)), GRID_BUCKETS)


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vocabulary_size_approx(post_tokens(spark, data_dir))


def idf_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF over each fold's fitting rows (the rows of the other fold)."""
    tokens = tokenize(_folds(spark, data_dir))
    parts = []
    for f in (0, 1):
        fitting = tokens.where(F.col("fold") != f)
        counts = term_count_rows(fitting, "post_id", NUM_BUCKETS)
        parts.append(
            document_frequency(counts, _n_docs(fitting), NUM_BUCKETS).select(
                F.lit(f).alias("fold"), "bucket", "doc_freq", "idf"
            )
        )
    return parts[0].unionByName(parts[1])


def tfidf_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test posts' bucket counts weighted by IDF learned on the train posts only."""
    tokens = tokenize(posts_split_rows(spark, data_dir))
    train = tokens.where("is_train")
    idf = document_frequency(term_count_rows(train, "post_id", NUM_BUCKETS), _n_docs(train), NUM_BUCKETS)
    test_counts = term_count_rows(tokens.where(~F.col("is_train")), "post_id", NUM_BUCKETS)
    return tfidf_rows(test_counts, idf, "post_id")


# ---------------------------------------------------------------- stand-in scorer metrics


def _stand_in_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    test = posts_split_rows(spark, data_dir).where(~F.col("is_train"))
    score = F.char_length("post_text")
    return test.select(
        "post_id",
        "label",
        score.cast("double").alias("score"),
        F.when(score >= STAND_IN_MIN_CHARS, 1.0).otherwise(0.0).alias("prediction"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _confusion_matrix(_stand_in_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return _roc_auc(_stand_in_scored(spark, data_dir), score="score", label="label")


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return _roc_auc_binned(_stand_in_scored(spark, data_dir), score="score", label="label", num_bins=1000)


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _accuracy(_stand_in_scored(spark, data_dir))


def accuracy_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return _accuracy_percent(_accuracy(_stand_in_scored(spark, data_dir)))


def author_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct posts and share of all rows per author, to size hot authors before grouping."""
    rows = read_posts(spark, data_dir).select("author", "post_id")
    authors = rows.groupBy("author").agg(F.count("*").alias("n_rows"), F.count_distinct("post_id").alias("n_posts"))
    return authors.crossJoin(F.broadcast(rows.agg(F.count("*").alias("_all")))).select(
        "author", "n_rows", "n_posts", (F.col("n_rows") / F.col("_all")).alias("row_share")
    )


AUTHOR_SHARES_SQL = """
SELECT author, count(*) AS n_rows, count(DISTINCT post_id) AS n_posts,
       count(*) / (SELECT count(*) FROM posts)::DOUBLE AS row_share
FROM posts GROUP BY author
"""


# ---------------------------------------------------------------- fitted models


def results_path(spark: SparkSession, data_dir: str, *parts) -> str:
    """A stable folder for models and results that ``parts`` and this state of the posts decide."""
    fingerprint = input_fingerprint(spark, table_path(data_dir, "posts"))
    tag = hashlib.sha1(repr((RESULTS_VERSION, fingerprint, TRAIN_FRACTION, SPLIT_SEED, FOLD_SEED, FOREST_SEED, spark.conf.get("spark.sql.shuffle.partitions"), parts)).encode()).hexdigest()[:16]
    return work_path(spark, "posts", tag)


def _saved_model(spark: SparkSession, root: str) -> str | None:
    """The folder of a wholly saved model under ``root``.

    Spark writes a model's metadata before its stages, so only a marker of our own says it is whole.
    """
    for name in list_dir(spark, f"{root}/complete"):
        if path_exists(spark, f"{root}/complete/{name}/_SUCCESS"):
            return f"{root}/models/{name}"
    return None


def _fit_or_load(spark: SparkSession, data_dir: str, params: ForestParams) -> PipelineModel:
    """Fit the text model on the train rows, or load the copy an earlier run saved."""
    root = results_path(spark, data_dir, "model", params)
    if _saved_model(spark, root) is None:
        name = uuid.uuid4().hex
        train = posts_split_rows(spark, data_dir).where("is_train")
        fit_text_model(train, params, "post_id").save(f"{root}/models/{name}")
        spark.range(1).write.parquet(f"{root}/complete/{name}")
    return PipelineModel.load(_saved_model(spark, root))


def saved_text_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the 1000-bucket, 50-tree, depth-10 model of the train rows is saved."""
    _fit_or_load(spark, data_dir, FOREST)
    return _saved_model(spark, results_path(spark, data_dir, "model", FOREST))


def fitted_text_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The model of the train posts with 1000 buckets, 50 trees and depth 10."""
    return _fit_or_load(spark, data_dir, FOREST)


def train_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled posts that models are fitted on."""
    return posts_split_rows(spark, data_dir).where("is_train")


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and node count of each of the 50 trees."""
    model = _fit_or_load(spark, data_dir, FOREST)
    return spark.createDataFrame(tree_summary(model), "tree int, depth int, n_nodes bigint")


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes, probability and prediction for each test post."""
    model = _fit_or_load(spark, data_dir, FOREST)
    test = posts_split_rows(spark, data_dir).where(~F.col("is_train"))
    return model.transform(test).select("post_id", "label", *score_columns(FOREST.num_trees))


def text_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted unit applied unchanged to the test posts."""
    model = _fit_or_load(spark, data_dir, FOREST)
    test = posts_split_rows(spark, data_dir).where(~F.col("is_train"))
    scored = model.transform(test).select("post_id", "label", *score_columns(FOREST.num_trees))
    return scored.select(
        "post_id", "label", "prob_1", F.when(F.col("prob_1") > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )


# ---------------------------------------------------------------- parameter search


def _fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    folds = tokenize(_folds(spark, data_dir))
    combos = grid(GRID_BUCKETS, GRID_TREES, GRID_DEPTHS)
    results = results_path(spark, data_dir, "grid", tuple(combos)) + "/fold_scores"
    return cross_validate(spark, folds, combos, "post_id", results_dir=results, parallelism=CV_PARALLELISM)


def sentiment_cv_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fold_scores(spark, data_dir)


def sentiment_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_scores(_fold_scores(spark, data_dir))


def sentiment_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combination with the best mean AUC; its refit on all train rows is saved for later use."""
    _best(spark, data_dir)
    return best_params(grid_scores(_fold_scores(spark, data_dir)))


def _best(spark: SparkSession, data_dir: str) -> tuple[ForestParams, PipelineModel]:
    row = best_params(grid_scores(_fold_scores(spark, data_dir))).first()
    params = ForestParams(row["num_features"], row["num_trees"], row["max_depth"])
    return params, _fit_or_load(spark, data_dir, params)


def best_model_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of the selected model's predictions for the test posts."""
    params, model = _best(spark, data_dir)
    test = posts_split_rows(spark, data_dir).where(~F.col("is_train"))
    scored = model.transform(test)
    cols = score_columns(params.num_trees)
    predicted = scored.select("post_id", "label", *cols).select(
        "post_id", "label", "raw_1", "prob_1", F.when(F.col("prob_1") > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )
    return store_result(predicted, data_dir, "posts", "test_predictions", ["post_id"])


def sentiment_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability of the selected model's probabilities on the test posts.

    Test posts are binned by prob_1 into tenths (bin 9 includes 1.0); per bin: post count, mean
    predicted probability and the observed share of positive labels. A well-calibrated model has
    the two close in every bin.
    """
    scored = best_model_test_predictions(spark, data_dir)
    bin_index = F.least(F.floor(F.col("prob_1") * 10), F.lit(9)).cast("int")
    return scored.groupBy(bin_index.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("prob_1").alias("mean_prob_1"),
        F.avg((F.col("label") == 1.0).cast("double")).alias("positive_rate"),
    )


def posts_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of scores of every current post with text, labelled or not."""
    params, model = _best(spark, data_dir)
    needed = read_posts(spark, data_dir).select("post_id", "version", "post_text")
    current = latest_version(needed, "post_id", "version").where(F.col("post_text").isNotNull())
    scored = model.transform(current)
    scores = scored.select("post_id", *score_columns(params.num_trees)).select(
        "post_id", "prob_1", F.when(F.col("prob_1") > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )
    return store_result(scores, data_dir, "posts", "scores", ["post_id"])


def run_sentiment_job(
    spark: SparkSession, data_dir: str, out_dir: str, fold_scores_dir: str | None = None
) -> DataFrame:
    """Label, split, search, refit, score and report; write every table to the new folder ``out_dir``.

    Writes latest/, labeled/, quarantine/, fold_scores/, model/, predictions/ and report/.
    ``fold_scores_dir`` may name an earlier run's fold scores; finished combinations are kept.
    """
    out = out_dir.rstrip("/")
    latest_version(read_posts(spark, data_dir), "post_id", "version").write.parquet(f"{out}/latest")
    checked = label_posts(spark.read.parquet(f"{out}/latest").select("post_id", "version", "sentiment", "post_text"))
    checked.where(F.col("reason").isNull()).select("post_id", "label", "post_text").write.parquet(f"{out}/labeled")
    checked.where(F.col("reason").isNotNull()).select("post_id", "reason", "sentiment").write.parquet(f"{out}/quarantine")
    labeled = spark.read.parquet(f"{out}/labeled")
    split = split_by_key(labeled, "post_id", TRAIN_FRACTION, SPLIT_SEED)
    folds = tokenize(assign_folds(split.where("is_train"), "post_id", 2, FOLD_SEED))
    combos = grid(GRID_BUCKETS, GRID_TREES, GRID_DEPTHS)
    fold_scores = cross_validate(spark, folds, combos, "post_id", results_dir=fold_scores_dir or f"{out}/fold_scores", parallelism=CV_PARALLELISM)
    best = best_params(grid_scores(fold_scores)).first()
    params = ForestParams(best["num_features"], best["num_trees"], best["max_depth"])
    model = fit_text_model(split.where("is_train"), params, "post_id")
    model.save(f"{out}/model")
    test = split.where(~F.col("is_train"))
    scored = model.transform(test)
    scored.select("post_id", "label", *score_columns(params.num_trees)).write.parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    counts = split.agg(F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test")).first()
    confusion = confusion_counts(predictions).first()
    acc = _accuracy(predictions).first()["accuracy"]
    pct = None if acc is None else int(_floor_half_up(acc))
    schema = T.StructType(
        [
            T.StructField("n_train", T.LongType()),
            T.StructField("n_test", T.LongType()),
            T.StructField("num_features", T.IntegerType()),
            T.StructField("num_trees", T.IntegerType()),
            T.StructField("max_depth", T.IntegerType()),
            T.StructField("mean_auc", T.DoubleType()),
            T.StructField("true_pos", T.LongType()),
            T.StructField("false_pos", T.LongType()),
            T.StructField("true_neg", T.LongType()),
            T.StructField("false_neg", T.LongType()),
            T.StructField("accuracy", T.DoubleType()),
            T.StructField("accuracy_percent", T.LongType()),
        ]
    )
    report = spark.createDataFrame(
        [
            (
                counts["n_train"],
                counts["n_test"],
                params.num_features,
                params.num_trees,
                params.max_depth,
                best["mean_auc"],
                confusion["true_pos"],
                confusion["false_pos"],
                confusion["true_neg"],
                confusion["false_neg"],
                acc,
                pct,
            )
        ],
        schema,
    )
    report.coalesce(1).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def _floor_half_up(accuracy: float) -> float:
    import math

    return math.floor(round(accuracy * 100.0, 9) + 0.5)


def post_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment job with its tables under a fresh folder of the checkpoint location."""
    combos = grid(GRID_BUCKETS, GRID_TREES, GRID_DEPTHS)
    shared = results_path(spark, data_dir, "grid", tuple(combos)) + "/fold_scores"
    return run_sentiment_job(spark, data_dir, scratch_path(spark, "post_sentiment_job"), fold_scores_dir=shared)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LATEST = "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY version DESC) = 1"
_USABLE = f"(sentiment IS NOT NULL AND {sql_trim('sentiment')} <> '')"
_LABEL = f"CASE WHEN {_USABLE} THEN CASE WHEN contains(sentiment, '1') THEN 1.0 ELSE 0.0 END END"

LATEST_POST_VERSIONS_SQL = _LATEST

LABELED_POSTS_SQL = f"""
SELECT post_id, {_LABEL} AS label, post_text
FROM ({_LATEST}) l WHERE {_USABLE} AND post_text IS NOT NULL
"""

QUARANTINED_POSTS_SQL = f"""
SELECT post_id, CASE WHEN post_text IS NULL THEN 'no_text' ELSE 'no_label' END AS reason, sentiment
FROM ({_LATEST}) l WHERE NOT ({_USABLE} AND post_text IS NOT NULL)
"""

SENTIMENT_LABELS_SQL = f"SELECT post_id, sentiment, {_LABEL} AS label FROM ({_LATEST}) l"

_SPLIT = f"SELECT post_id, label, post_text, {sql_unit(42, 'post_id')} < 0.7 AS is_train FROM ({LABELED_POSTS_SQL}) p"

POSTS_SPLIT_SQL = f"SELECT post_id, label, is_train FROM ({_SPLIT}) s"

_FOLDS = f"""
SELECT post_id, label, post_text, CASE WHEN {sql_unit(7, 'post_id')} < 0.5 THEN 0 ELSE 1 END AS fold
FROM ({_SPLIT}) s WHERE is_train
"""

POSTS_FOLDS_SQL = f"SELECT post_id, label, fold FROM ({_FOLDS}) f"

POSTS_SPLIT_BY_TEXT_SQL = f"""
SELECT post_id, (('0x' || substr(md5('42:' || post_text), 1, 8))::UBIGINT / 4294967296.0) < 0.7 AS is_train
FROM ({LABELED_POSTS_SQL}) p
"""

SPLIT_LABEL_COUNTS_SQL = f"SELECT is_train, label, count(*) AS n_rows FROM ({_SPLIT}) s GROUP BY ALL"

FOLD_LABEL_COUNTS_SQL = f"SELECT fold, label, count(*) AS n_rows FROM ({_FOLDS}) f GROUP BY ALL"

MAJORITY_BASELINE_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE is_train AND label = 1.0) AS tp,
         count(*) FILTER (WHERE is_train AND label <> 1.0) AS tn,
         count(*) FILTER (WHERE NOT is_train AND label = 1.0) AS sp,
         count(*) FILTER (WHERE NOT is_train) AS st
  FROM ({_SPLIT}) s
)
SELECT CASE WHEN tp + tn > 0 THEN CASE WHEN tp >= tn THEN 1.0 ELSE 0.0 END END AS majority_label,
       CASE WHEN tp + tn > 0 AND st > 0 THEN (CASE WHEN tp >= tn THEN sp ELSE st - sp END) / st END AS baseline_accuracy
FROM c
"""

TEXT_ON_BOTH_SIDES_SQL = f"""
SELECT post_text, count(*) FILTER (WHERE is_train) AS n_train, count(*) FILTER (WHERE NOT is_train) AS n_test
FROM ({_SPLIT}) s GROUP BY post_text HAVING n_train > 0 AND n_test > 0
"""

_STAND_IN = f"""
SELECT post_id, label, length(post_text)::DOUBLE AS score,
       CASE WHEN length(post_text) >= 60 THEN 1.0 ELSE 0.0 END AS prediction
FROM ({_SPLIT}) s WHERE NOT is_train
"""

STAND_IN_CONFUSION_SQL = f"SELECT label, prediction, count(*) AS n_rows FROM ({_STAND_IN}) t GROUP BY ALL"

STAND_IN_ACCURACY_SQL = f"SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM ({_STAND_IN}) t"

STAND_IN_ACCURACY_PERCENT_SQL = f"""
SELECT floor(round(100.0 * accuracy, 9) + 0.5)::BIGINT AS accuracy_percent FROM ({STAND_IN_ACCURACY_SQL}) a
"""

STAND_IN_AUC_SQL = f"""
WITH g AS (
  SELECT score, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label <> 1.0) AS neg
  FROM ({_STAND_IN}) t GROUP BY score
), c AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM g
)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc FROM c
"""

_TOKENS = f"""
CASE WHEN post_text = '' THEN ['']
     WHEN rtrim(post_text, {SQL_ASCII_WHITESPACE}) = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(lower(rtrim(post_text, {SQL_ASCII_WHITESPACE})), '[ \\t\\n\\v\\f\\r]') END
"""

POST_TOKENS_SQL = f"SELECT post_id, {_TOKENS} AS tokens FROM ({LABELED_POSTS_SQL}) p"

TOKEN_DOCUMENT_COUNTS_SQL = f"""
SELECT token, count(DISTINCT post_id) AS n_docs, count(*) AS n_occurrences
FROM (SELECT post_id, unnest(tokens) AS token FROM ({POST_TOKENS_SQL}) t) u
GROUP BY token
"""


def _term_counts_sql(rows_sql: str) -> str:
    """(post_id, bucket, tf) over 1000 buckets for the posts of ``rows_sql`` (post_id, post_text)."""
    return f"""
WITH toks AS (SELECT post_id, unnest({_TOKENS}) AS token FROM ({rows_sql}) r),
distinct_tokens AS (SELECT DISTINCT token FROM toks),
{bucket_cte("SELECT token FROM distinct_tokens", (NUM_BUCKETS,))}
SELECT toks.post_id, CAST(hashed.b{NUM_BUCKETS} AS INTEGER) AS bucket, CAST(count(*) AS DOUBLE) AS tf
FROM toks JOIN hashed USING (token) GROUP BY ALL
"""


def _idf_sql(rows_sql: str) -> str:
    return f"""
WITH counts AS ({_term_counts_sql(rows_sql)}),
df AS (SELECT bucket, count(*) AS doc_freq FROM counts GROUP BY bucket),
n AS (SELECT count(*) AS n FROM ({rows_sql}) r)
SELECT CAST(b.range AS INTEGER) AS bucket, coalesce(df.doc_freq, 0) AS doc_freq,
       ln((n.n + 1.0) / (coalesce(df.doc_freq, 0) + 1.0)) AS idf
FROM range({NUM_BUCKETS}) b LEFT JOIN df ON df.bucket = b.range CROSS JOIN n
"""


POST_TERM_COUNTS_SQL = _term_counts_sql(LABELED_POSTS_SQL)

POST_IDF_SQL = _idf_sql(LABELED_POSTS_SQL)

POST_TFIDF_SQL = f"""
SELECT c.post_id, c.bucket, c.tf * i.idf AS weight
FROM ({POST_TERM_COUNTS_SQL}) c JOIN ({POST_IDF_SQL}) i USING (bucket)
"""

TOKEN_BUCKET_COLLISIONS_SQL = f"""
WITH distinct_tokens AS (SELECT DISTINCT unnest(tokens) AS token FROM ({POST_TOKENS_SQL}) t),
{bucket_cte("SELECT token FROM distinct_tokens", GRID_BUCKETS)}
""" + " UNION ALL ".join(
    f"""SELECT {n} AS num_features, sum(c) AS n_tokens, count(*) AS n_buckets_used, max(c) AS max_tokens_per_bucket
FROM (SELECT b{n}, count(*) AS c FROM hashed GROUP BY b{n}) g{n}"""
    for n in GRID_BUCKETS
)

FOLD_IDF_SQL = " UNION ALL ".join(
    f"SELECT {f} AS fold, * FROM ({_idf_sql(f'SELECT post_id, post_text FROM ({_FOLDS}) x WHERE fold <> {f}')}) i{f}"
    for f in (0, 1)
)

HOLDOUT_TFIDF_SQL = f"""
SELECT c.post_id, c.bucket, c.tf * i.idf AS weight
FROM ({_term_counts_sql(f"SELECT post_id, post_text FROM ({_SPLIT}) s WHERE NOT is_train")}) c
JOIN ({_idf_sql(f"SELECT post_id, post_text FROM ({_SPLIT}) s WHERE is_train")}) i USING (bucket)
"""
