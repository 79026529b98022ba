"""Forests grown level by level, against splits and scores worked out one post at a time."""

from __future__ import annotations

import random

import numpy as np
import pytest

from mlbatch.operators.forest import ForestParams, fit_text_model, forest_posts, idle_buckets, score_columns
from mlbatch.operators.text import hashed_counts, tokenize
from mlbatch.operators import trees as counting
from mlbatch.operators.trees import _bootstrap, grow_trees, score_posts


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts of repeated words, whose label depends on two of them."""
    rng, rows = random.Random(4), []
    for i in range(300):
        words = [rng.choice("abcdef") for _ in range(rng.randrange(1, 9))]
        rows.append((i, float((words.count("a") > 1) != (rng.random() < 0.2)), " ".join(words)))
    return spark.createDataFrame(rows, "post_id long, label double, post_text string")


def _rows(texts, buckets):
    return forest_posts(hashed_counts(tokenize(texts), buckets), "post_id").drop("tf_vector").cache()


def _gini(labels, weights):
    share = (labels * weights).sum() / weights.sum()
    return 2 * share * (1 - share)


def test_root_splits_lower_the_impurity_most(texts):
    # With one bucket to choose from in each node, the best number of tokens is all that is left to find.
    rows = _rows(texts, 1)
    trees = grow_trees(rows, 1, 6, 1, 1, np.array([], int))
    found = rows.toPandas()
    drawn, label = _bootstrap(found["draw"].to_numpy(), 6), found["positive"].to_numpy().astype(float)
    count = found["counts"].map(sum).to_numpy()
    assert 0.9 < drawn.mean() < 1.1 and len(np.unique(drawn, axis=0)) == 6
    for tree, weights in enumerate(drawn.astype(float)):
        gains = {}
        for least in np.unique(count[weights > 0])[1:]:
            right = count >= least
            parts = [weights[side].sum() * _gini(label[side], weights[side]) for side in (right, ~right)]
            gains[least] = _gini(label, weights) - sum(parts) / weights.sum()
        assert trees.gain[tree, 0] == pytest.approx(max(gains.values())) and gains[trees.least[tree, 0]] == pytest.approx(max(gains.values()))
        assert trees.stats[tree, 0].tolist() == [(weights * (1 - label)).sum(), (weights * label).sum()]
        assert (trees.stats[tree, 1] + trees.stats[tree, 2] == trees.stats[tree, 0]).all()


def test_smaller_forests_are_parts_of_larger_ones(texts):
    rows, none = _rows(texts, 20), np.array([], int)
    large, small = grow_trees(rows, 20, 7, 5, 1, none), grow_trees(rows.repartition(3), 20, 4, 3, 1, none)
    for name in ("bucket", "stats"):
        assert (getattr(large.cut(4, 3), name) == getattr(small.cut(4, 3), name)).all()


def test_search_scores_equal_those_of_fitted_models(texts):
    """The model of Spark that is saved gives the same scores as the trees it was made from."""
    params = ForestParams(20, 5, 4)
    model = fit_text_model(texts, params, "post_id")
    rows = _rows(texts, 20)
    trees = grow_trees(rows, 20, 5, 4, 1, idle_buckets(model.stages[2])).cut(5, 4)
    found = sorted(r.score for r in score_posts(rows, [trees]).collect())
    assert found == pytest.approx(sorted(r.raw_1 for r in model.transform(texts).select(*score_columns(5)).collect()))


def test_a_task_adds_up_its_counts(texts, monkeypatch):
    """However many posts a task reads, it passes every count on once."""
    batches, none = _rows(texts, 6).toArrow().combine_chunks().to_batches(), np.array([], int)
    root = counting.Trees(6, np.full((3, 3), 6), np.zeros((3, 3)), np.zeros((3, 3)), np.ones((3, 3, 2)))
    count = counting._count_cells(root, 0, np.ones((3, 1), bool), counting._choices(1, 3, 0, 6), none)
    once = next(count(iter(batches)))
    monkeypatch.setattr(counting, "HELD_CELLS", 500)
    many = list(count(iter(batches * 20)))
    assert len(many) == 1 and many[0].column("cell") == once.column("cell")
    assert many[0].column("n").to_pylist() == [20 * n for n in once.column("n").to_pylist()]
