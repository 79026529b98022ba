"""Laws that the results of the fitted post and car models keep on the sample tables."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mlbatch.plans import cars, posts
from mlbatch.streaming.queries import posts_stream_scoring


@pytest.fixture(scope="module")
def sides(spark, sf0001):
    """Labels of the train and the test posts."""
    found = {True: {}, False: {}}
    for row in posts.posts_split(spark, sf0001).collect():
        found[row.is_train][row.post_id] = row.label
    return found


def test_saved_forest_scores_the_test_posts(spark, sf0001, sides):
    trees = posts.forest_fit(spark, sf0001).collect()
    assert len({t.tree for t in trees}) == len(trees) == 50
    assert all(0 <= t.depth <= 10 and t.n_nodes % 2 == 1 and t.n_nodes < 2 ** (t.depth + 1) for t in trees)
    scored = {r.post_id: r for r in posts.forest_predict(spark, sf0001).collect()}
    assert {i: r.label for i, r in scored.items()} == sides[False]
    for row in scored.values():
        assert row.raw_0 + row.raw_1 == pytest.approx(50) and row.prob_1 == pytest.approx(row.raw_1 / 50)
    whole = posts.text_model_fit(spark, sf0001).collect()
    assert {r.post_id: (r.prob_1, r.prediction) for r in whole} == {i: (r.prob_1, float(r.prob_1 > 0.5)) for i, r in scored.items()}
    streamed = {r.post_id: r.prob_1 for r in posts_stream_scoring(spark, sf0001).collect()}
    assert all(streamed[i] == pytest.approx(r.prob_1) for i, r in scored.items())


def test_search_picks_the_best_mean(spark, sf0001, sides):
    by_combination = defaultdict(list)
    for row in posts.sentiment_cv_fold_scores(spark, sf0001).collect():
        assert row.n_fit + row.n_eval == len(sides[True]) and 0 <= row.auc <= 1
        by_combination[row.num_features, row.num_trees, row.max_depth].append(row.auc)
    assert len(by_combination) == 12 and all(len(scores) == 2 for scores in by_combination.values())
    means = {tuple(r)[:3]: r.mean_auc for r in posts.sentiment_grid_scores(spark, sf0001).collect()}
    assert means == pytest.approx({c: sum(scores) / 2 for c, scores in by_combination.items()})
    best = tuple(posts.sentiment_best_params(spark, sf0001).first())
    assert best[:3] == min(means, key=lambda c: (-means[c], c))


def test_selected_model_and_its_job_agree(spark, sf0001, sides, tmp_out, monkeypatch):
    predicted = {r.post_id: r for r in posts.best_model_test_predictions(spark, sf0001).collect()}
    assert {i: r.label for i, r in predicted.items()} == sides[False]

    bins = defaultdict(list)
    for row in predicted.values():
        bins[min(int(row.prob_1 * 10), 9)].append(row)
    for row in posts.sentiment_calibration(spark, sf0001).collect():
        own = bins.pop(row.bin)
        assert row.n_posts == len(own) and row.positive_rate == pytest.approx(sum(r.label for r in own) / len(own))
        assert row.mean_prob_1 == pytest.approx(sum(r.prob_1 for r in own) / len(own))
    assert not bins

    with_text = posts.posts_latest_version(spark, sf0001).where("post_text IS NOT NULL")
    scores = {r.post_id: r.prob_1 for r in posts.posts_batch_scoring(spark, sf0001).collect()}
    assert set(scores) == {r.post_id for r in with_text.select("post_id").collect()}
    assert all(scores[i] == pytest.approx(r.prob_1) for i, r in predicted.items())

    monkeypatch.setattr(posts, "scratch_path", lambda *_: f"{tmp_out}/job")
    report = posts.post_sentiment_job(spark, sf0001).first()
    assert (report.n_train, report.n_test) == (len(sides[True]), len(sides[False]))
    assert report.true_pos == sum(r.label == r.prediction == 1 for r in predicted.values())
    assert report.true_neg == sum(r.label == r.prediction == 0 for r in predicted.values())
    assert report.accuracy == pytest.approx((report.true_pos + report.true_neg) / report.n_test)
    written = {name: spark.read.parquet(f"{tmp_out}/job/{name}") for name in ("latest", "labeled", "quarantine", "predictions")}
    assert written["labeled"].count() + written["quarantine"].count() == written["latest"].count()
    assert {r.post_id for r in written["predictions"].collect()} == set(sides[False])


def test_clustering_job_matches_its_queries(spark, sf0001, tmp_out):
    report = {r.cluster: r for r in cars.run_clustering_job(spark, sf0001, f"{tmp_out}/job").collect()}
    assert {r.cluster: r.n_rows for r in cars.kmeans_fit(spark, sf0001).collect()} == {c: r.n_rows for c, r in report.items()}
    assigned = spark.read.parquet(f"{tmp_out}/job/assignments")
    for row in assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("sq_distance").alias("cost")).collect():
        assert (row.n, row.cost) == (report[row.cluster].n_rows, pytest.approx(report[row.cluster].cost))
    encoded = spark.read.parquet(f"{tmp_out}/job/encoded")
    profiles = cars.cluster_profiles(spark, sf0001).collect()
    assert {r.cluster: r.n_rows for r in profiles} == {c: r.n_rows for c, r in report.items()}
    overall = encoded.agg(*(F.avg(f).alias(f) for f in cars.FEATURES)).first()
    for feature in cars.FEATURES:
        assert sum(r[feature] * r.n_rows for r in profiles) / encoded.count() == pytest.approx(overall[feature])


def test_interrupted_save_is_fitted_again(spark, sf0001, tmp_out):
    """Leaves what a stopped save leaves: the metadata of a model without its stages."""
    posts.read_posts(spark, sf0001).where("post_id % 4 = 0").write.parquet(f"{tmp_out}/posts.parquet")
    root = posts.results_path(spark, tmp_out, "model", posts.FOREST)
    spark.createDataFrame([("{}",)], "value string").write.text(f"{root}/models/stopped/metadata")
    assert posts.forest_fit(spark, tmp_out).count() == 50
    assert not posts.saved_text_model_path(spark, tmp_out).endswith("stopped")
