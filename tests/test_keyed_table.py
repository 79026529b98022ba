"""Keyed tables: merging by version, repeats, removals, interrupted updates; queries that store theirs."""

from __future__ import annotations

import pytest

from mlbatch.plans import cars, fuel, posts
from mlbatch.session import list_dir
from mlbatch.sources import keyed_table
from mlbatch.sources.keyed_table import read_keyed, unused_folders, upsert
from tests.conftest import rows_of

SCHEMA = "id long, version int, word string"


def test_only_higher_versions_replace(spark, tmp_out):
    path = f"{tmp_out}/table"
    first = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (None, 1, "n"), (2, 1, "c")], SCHEMA)
    assert rows_of(upsert(first, path, ["id"], "version")) == rows_of(spark.createDataFrame([(1, 2, "b"), (2, 1, "c"), (None, 1, "n")], SCHEMA))
    later = spark.createDataFrame([(1, 1, "old"), (2, 1, "same"), (3, 1, "new"), (None, 2, "m")], SCHEMA)
    expected = rows_of(spark.createDataFrame([(1, 2, "b"), (2, 1, "c"), (3, 1, "new"), (None, 2, "m")], SCHEMA))
    assert rows_of(upsert(later, path, ["id"], "version")) == expected
    lists = list_dir(spark, f"{path}/lists")
    assert rows_of(upsert(later.union(first), path, ["id"], "version")) == expected
    assert list_dir(spark, f"{path}/lists") == lists, "repeated rows write nothing"


def test_whole_results_drop_missing_keys(spark, tmp_out):
    path = f"{tmp_out}/table"
    upsert(spark.createDataFrame([(i, 1, "a") for i in range(40)], SCHEMA), path, ["id"], whole=True)
    kept = spark.createDataFrame([(3, 1, "b"), (4, 1, None)], SCHEMA)
    assert rows_of(upsert(kept, path, ["id"], whole=True)) == rows_of(kept)
    assert upsert(kept.limit(0), path, ["id"], whole=True).count() == 0
    assert rows_of(upsert(kept, path, ["id"], whole=True)) == rows_of(kept)


def test_interrupted_update_leaves_the_table(spark, tmp_out):
    path = f"{tmp_out}/table"
    rows = spark.createDataFrame([(1, 1, "a")], SCHEMA)
    assert read_keyed(spark, path, rows.schema).count() == 0
    upsert(rows, path, ["id"])
    # An update that stopped while it wrote its list of buckets.
    spark.range(1).write.parquet(f"{path}/lists/1/_temporary/0")
    assert rows_of(read_keyed(spark, path, rows.schema)) == rows_of(rows)
    changed = spark.createDataFrame([(1, 1, "b")], SCHEMA)
    assert rows_of(upsert(changed, path, ["id"])) == rows_of(changed)


def test_buckets_split_as_a_table_grows(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_BUCKET", 100)
    path = f"{tmp_out}/table"
    rows = spark.range(3000).selectExpr("id", "1 AS version", "concat('w', id) AS word")
    for first, last in ((0, 10), (10, 150), (150, 700), (700, 3000)):
        upsert(rows.where(f"id >= {first} AND id < {last}"), path, ["id"], "version")
    buckets = keyed_table._buckets(spark, path)[1]
    assert rows_of(read_keyed(spark, path, rows.schema)) == rows_of(rows)
    assert sum(b.n_rows for b in buckets) == 3000 and max(b.n_rows for b in buckets) <= 150 and len(buckets) >= 20
    upsert(rows.where("id = 5").selectExpr("id", "2 AS version", "'new' AS word"), path, ["id"], "version")
    after = keyed_table._buckets(spark, path)[1]
    assert len({b.folder for b in after} - {b.folder for b in buckets}) == 1, "a small update rewrites one bucket"
    assert read_keyed(spark, path, rows.schema).where("id = 5").first().word == "new"
    unused = unused_folders(spark, path, keep_lists=1)
    assert unused and not {f"{path}/{b.folder}" for b in after} & set(unused)
    assert set(unused_folders(spark, path, keep_lists=2)) < set(unused)


def test_rows_leave_by_condition(spark, tmp_out):
    path = f"{tmp_out}/table"
    upsert(spark.createDataFrame([(1, 1, "a"), (2, 1, None), (3, 5, "c")], SCHEMA), path, ["id"], "version", gone="word IS NULL")
    later = spark.createDataFrame([(1, 2, None), (2, 1, "b"), (3, 4, None), (4, 1, None)], SCHEMA)
    for _ in range(2):
        left = upsert(later, path, ["id"], "version", gone="word IS NULL")
        assert sorted(tuple(r) for r in left.collect()) == [(2, 1, "b"), (3, 5, "c")]


@pytest.mark.parametrize(
    "query",
    [
        posts.posts_latest_version, posts.posts_labeled, fuel.fuel_records_typed, fuel.ridge_fit,
        cars.car_specs_encoded, cars.kmeans_fit, cars.car_cluster_assignments,
    ],
    ids=lambda q: q.__name__,
)
def test_repeated_queries_keep_their_tables(spark, sf0001, query):
    first, again = query(spark, sf0001), query(spark, sf0001)
    assert first.count() and rows_of(first) == rows_of(again)
    assert sorted(first.inputFiles()) == sorted(again.inputFiles()), "the second run wrote nothing"
