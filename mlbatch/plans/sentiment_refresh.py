"""A sentiment model that is refitted every week and replaced only by a better one."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mlbatch.operators.forest import fit_text_model, score_columns
from mlbatch.operators.metrics import roc_auc
from mlbatch.plans.posts import FOREST, results_path
from mlbatch.plans.sentiment_evaluation import dated_posts
from mlbatch.session import list_dir, path_exists, scratch_path

DECISION_SCHEMA = (
    "week_start date, n_fit long, n_eval long, candidate_auc double, current_auc double, promoted boolean, model string"
)


def _decision(spark: SparkSession, root: str, week: dt.date) -> Row | None:
    """The stored decision of a week, if one was wholly written."""
    folder = f"{root}/weeks/{week}"
    for name in list_dir(spark, folder):
        if path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return spark.read.schema(DECISION_SCHEMA).parquet(f"{folder}/{name}").first()
    return None


def model_in_use(spark: SparkSession, root: str) -> str | None:
    """Where the model lies that scoring jobs should load: the one the last decision under ``root`` left in use."""
    for week in reversed(list_dir(spark, f"{root}/weeks")):
        decision = _decision(spark, root, dt.date.fromisoformat(week))
        if decision:
            return decision.model
    return None


def refresh_weekly(posts: DataFrame, root: str) -> DataFrame:
    """Handle every week of ``posts`` but the first, in order, and return the decisions.

    ``posts`` has ``post_id``, ``label``, ``post_text`` and ``week_start``. A candidate fitted on all earlier
    weeks replaces the model in use if it ranks the week's posts better. Only such a model is saved, and it
    comes into use with the week's decision, which is written last; a run that stops goes on after the last
    decided week. Posts without a date take no part.
    """
    spark = posts.sparkSession
    sizes = sorted((row.week_start, row["count"]) for row in posts.where("week_start IS NOT NULL").groupBy("week_start").count().collect())
    decisions, current, n_fit = [], None, 0
    for i, (week, n_eval) in enumerate(sizes):
        if i:
            decision = _decision(spark, root, week)
            if decision is None:
                new = posts.where(F.col("week_start") == F.lit(week))

                def auc(model: PipelineModel) -> float | None:
                    return roc_auc(model.transform(new).select("label", *score_columns(FOREST.num_trees)), "prob_1").first()["auc"]

                candidate = fit_text_model(posts.where(F.col("week_start") < F.lit(week)), FOREST, "post_id")
                candidate_auc, current_auc = auc(candidate), auc(PipelineModel.load(current)) if current else None
                promoted = current is None or (candidate_auc is not None and candidate_auc > current_auc)
                model = current
                if promoted:
                    model = f"{root}/models/{uuid.uuid4().hex}"
                    candidate.save(model)
                decision = (week, n_fit, n_eval, candidate_auc, current_auc, promoted, model)
                spark.createDataFrame([decision], DECISION_SCHEMA).write.parquet(f"{root}/weeks/{week}/{uuid.uuid4().hex}")
                decision = _decision(spark, root, week)
            decisions.append(decision)
            current = decision.model
        n_fit += n_eval
    return spark.createDataFrame(decisions, DECISION_SCHEMA).drop("model")


def sentiment_weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly decisions over all labelled posts: ``week_start``, sizes, both AUCs and ``promoted``."""
    # Stored once, as every week reads all posts before it.
    path = scratch_path(spark, "dated-posts")
    dated_posts(spark, data_dir).write.partitionBy("week_start").parquet(path)
    return refresh_weekly(spark.read.parquet(path), results_path(spark, data_dir, "weekly refresh", FOREST))
