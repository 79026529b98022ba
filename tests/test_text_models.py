"""Forests, the text pipeline and the restartable parameter search on planted signal."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mlbatch.operators.forest import ForestParams, fit_text_model, score_columns, tree_summary


def _planted(spark, n=600, seed=2):
    """Made-up posts whose label is carried by the word ``great`` (positive) or ``awful``."""
    rnd = random.Random(seed)
    filler = ["car", "road", "fuel", "the", "a", "drive", "city", "engine", "trip", "mpg"]
    rows = []
    for i in range(n):
        label = float(rnd.random() < 0.6)
        words = rnd.sample(filler, 5) + (["great"] if label == 1.0 else ["awful"])
        rnd.shuffle(words)
        rows.append((i, label, " ".join(words)))
    return spark.createDataFrame(rows, "post_id long, label double, post_text string")


def test_text_model_learns_planted_token(spark):
    df = _planted(spark)
    train, test = df.where("post_id % 10 < 7"), df.where("post_id % 10 >= 7")
    params = ForestParams(100, 10, 5)
    model = fit_text_model(train, params, "post_id")
    scored = model.transform(test).select("label", *score_columns(params.num_trees))
    rows = scored.collect()
    assert all(r["raw_0"] + r["raw_1"] == pytest.approx(params.num_trees) for r in rows)
    accuracy = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    majority = max(sum(r["label"] for r in rows), len(rows) - sum(r["label"] for r in rows)) / len(rows)
    assert accuracy > majority
    summary = tree_summary(model)
    assert len(summary) == 10 and all(d <= 5 and n % 2 == 1 for _, d, n in summary)


def test_test_rows_do_not_change_the_fit(spark):
    df = _planted(spark, n=300)
    more = df.where("post_id % 10 >= 7").withColumns({"post_id": F.col("post_id") + 1000, "post_text": F.lit("awful words")})
    params = ForestParams(50, 5, 3)

    def fitted(rows):
        return fit_text_model(rows.where("post_id % 10 < 7"), params, "post_id").stages[-1].toDebugString.split("\n", 1)[1]

    assert fitted(df) == fitted(df.unionByName(more))
    assert fitted(df) != fitted(df.where("post_id > 50"))
