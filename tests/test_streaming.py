"""Streaming jobs over several arriving files, stopped and resumed from their checkpoints."""

from __future__ import annotations

import collections
import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from mlbatch.operators.cleaning import label_posts, latest_version
from mlbatch.sources.schemas import FUEL_RECORDS_SCHEMA, POSTS_SCHEMA
from mlbatch.sources.keyed_table import compare
from mlbatch.streaming import fuel as fuel_streams
from mlbatch.streaming import posts as post_streams
from mlbatch.streaming.common import read_parquet_stream
from mlbatch.streaming.running_counts import add_changes, count_schema, running_counts
from tests.conftest import rows_of

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _post(pid, version, sentiment, text, minutes_posted, minutes_received):
    # Made-up posts for the test.
    return (pid, sentiment, text, "someone", "en", version, T0 + dt.timedelta(minutes=minutes_posted), T0 + dt.timedelta(minutes=minutes_received))


BATCHES = [
    [_post(1, 1, "1", "Good trip", 0, 1), _post(2, 1, "0", "bad fuel", 5, 6), _post(2, 1, "0", "bad fuel", 5, 6)],
    [_post(1, 2, "0", "bad trip after all", 0, 30), _post(3, 2, "1", "edited first", 10, 40), _post(4, 1, None, "no marker", 20, 41)],
    [_post(3, 1, "0", "original arrives late", 10, 300), _post(5, 1, "1", None, 30, 301), _post(2, 1, "0", "bad fuel", 5, 6)],
]


def _write_batches(spark, root, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/part{i:03d}")


def _stream(spark, root, schema):
    return read_parquet_stream(spark, f"{root}/*", schema, max_files_per_trigger=1)


def test_labeling_resumes_and_matches_batch(spark, tmp_out):
    src, out, ck = f"{tmp_out}/src", f"{tmp_out}/out", f"{tmp_out}/ck"
    _write_batches(spark, src, BATCHES[:2], POSTS_SCHEMA)
    post_streams.run_labeling(_stream(spark, src, POSTS_SCHEMA), out, ck)
    _write_batches(spark, f"{src}_late", BATCHES[2:], POSTS_SCHEMA)
    spark.read.parquet(f"{src}_late/part000").write.parquet(f"{src}/part002")
    post_streams.run_labeling(_stream(spark, src, POSTS_SCHEMA), out, ck)
    all_rows = spark.createDataFrame([r for b in BATCHES for r in b], POSTS_SCHEMA)
    expected = label_posts(latest_version(all_rows, "post_id", "version").select("post_id", "version", "sentiment", "post_text"))
    got = post_streams.labeled_table(spark, out)
    assert rows_of(got) == rows_of(expected.where("reason IS NULL").select("post_id", "label", "post_text"))
    quarantined = {r["post_id"]: r["reason"] for r in post_streams.quarantine_table(spark, out).collect()}
    assert quarantined == {4: "no_label", 5: "no_text"}


def test_counts_and_dedup_over_batches(spark, tmp_out):
    src = f"{tmp_out}/src"
    _write_batches(spark, src, BATCHES, POSTS_SCHEMA)
    post_streams.run_label_counts(_stream(spark, src, POSTS_SCHEMA), f"{tmp_out}/lc", f"{tmp_out}/lc_ck")
    counts = {r["label"]: r["n_posts"] for r in post_streams.current_label_counts(spark, f"{tmp_out}/lc").collect()}
    # post 1 moved from 1.0 to 0.0; post 3's late version 1 does not replace version 2.
    assert counts == {0.0: 2, 1.0: 2, None: 1}
    post_streams.run_dedup(_stream(spark, src, POSTS_SCHEMA), f"{tmp_out}/dd", f"{tmp_out}/dd_ck")
    versions = post_streams.deduplicated_versions(spark, f"{tmp_out}/dd", POSTS_SCHEMA)
    assert versions.count() == 7
    post_streams.run_hourly_counts(_stream(spark, src, POSTS_SCHEMA), f"{tmp_out}/hc", f"{tmp_out}/hc_ck")
    hours = {r["window_start"]: (r["n_on_time"], r["n_late"]) for r in post_streams.current_hourly_counts(spark, f"{tmp_out}/hc").collect()}
    # post 3 first arrived 30 minutes after posting (version 2), so it is on time; post 5
    # first arrived four and a half hours after posting, so it is late.
    assert hours == {T0: (4, 1)}
    # The last file arrives five hours after the first posts, which ends their hour.
    final = spark.read.parquet(f"{tmp_out}/hc/final_hours").collect()
    assert [(r["window_start"], r["n_on_time"], r["n_late"]) for r in final] == [(T0, 4, 1)]
    post_streams.run_daily_tokens(_stream(spark, src, POSTS_SCHEMA), f"{tmp_out}/dt", f"{tmp_out}/dt_ck")
    tokens = {r["token"]: r["n_docs"] for r in post_streams.current_daily_tokens(spark, f"{tmp_out}/dt").collect()}
    assert tokens["bad"] == 2 and "good" not in tokens and tokens["edited"] == 1


def test_counts_are_right_after_every_batch(spark, tmp_out):
    """Made-up posts change their label many times, some out of order; a batch that failed half-way is repeated."""
    rng = random.Random(7)
    path, schema = f"{tmp_out}/counts", count_schema(T.StructField("label", T.DoubleType()))
    latest = {}
    for batch in range(6):
        keys = [(rng.randrange(12), rng.randrange(9)) for _ in range(8)]
        rows = [(post, version, [0.0, 1.0, None][(post + version) % 3]) for post, version in keys]
        for post, version, label in rows:
            latest[post] = max(latest.get(post, (-1, None)), (version, label), key=lambda r: r[0])
        arrived = spark.createDataFrame(rows, "post_id long, version int, label double")
        for applied in (False, True) if batch % 2 else (True, True):
            changes = compare(arrived, f"{tmp_out}/posts", ["post_id"], "version")
            add_changes(changes, lambda posts: posts.select("label"), path, batch)
            if applied:
                changes.apply()
        expected = collections.Counter(label for _, label in latest.values())
        assert {r.label: r.n for r in running_counts(spark, path, schema).collect()} == expected


def test_fuel_validation_counts_each_record_once(spark, tmp_out):
    t = dt.datetime(2026, 3, 1)
    # Made-up fuel records for the test: one bad cell, one re-delivery across files.
    rows = [
        [(1, "30", "4", "100", "?", "2000", "15", "80", "x", t), (2, "n/a", "4", "100", "90", "2000", "15", "80", "y", t)],
        [(1, "30", "4", "100", "?", "2000", "15", "80", "x", t), (3, " 25 ", "6", "200", "100", "3000", "12,5", "75", None, t)],
    ]
    src = f"{tmp_out}/src"
    _write_batches(spark, src, rows, FUEL_RECORDS_SCHEMA)
    stream = read_parquet_stream(spark, f"{src}/*", FUEL_RECORDS_SCHEMA, max_files_per_trigger=1)
    fuel_streams.run_validation(stream, f"{tmp_out}/out", f"{tmp_out}/ck")
    report = fuel_streams.validation_report(spark, f"{tmp_out}/out").first()
    assert tuple(report) == (4, 3, 1, 2)
    reasons = {r["record_id"]: r["reason"] for r in fuel_streams.quarantine_table(spark, f"{tmp_out}/out").collect()}
    assert reasons == {2: "mpg", 3: "acceleration"}


def test_streams_read_folders_old_rows_and_utc(spark, tmp_out):
    """A table stored as a folder gives all rows, however old a late file is, in any session time zone."""
    from mlbatch.streaming import queries

    old = _post(9, 1, "1", "much older", -60 * 24 * 30, -60 * 24 * 30 + 1)
    for i, rows in enumerate([*BATCHES, [old]]):
        spark.createDataFrame(rows, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_out}/posts.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert queries.posts_stream_dedup(spark, tmp_out).count() == 8
        hours = queries.posts_stream_hourly_counts(spark, tmp_out).selectExpr("unix_seconds(window_start) % 3600 AS rest", "n_on_time + n_late AS n").collect()
        assert {r["rest"] for r in hours} == {0} and sum(r["n"] for r in hours) == 6
        days = {str(r["day"]) for r in queries.posts_stream_daily_tokens(spark, tmp_out).collect()}
        assert days == {"2026-03-01", "2026-01-30"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_empty_run_leaves_schemas_alone(spark, tmp_out):
    before = post_streams.LABEL_COUNT_SCHEMA.simpleString()
    assert post_streams.current_label_counts(spark, f"{tmp_out}/none").count() == 0
    assert post_streams.LABEL_COUNT_SCHEMA.simpleString() == before


def test_tag_alerts_follow_edits_and_late_posts(spark, tmp_out):
    """Made-up posts: a tag turns sour on its second day; then edits take its bad posts back, one of them moving to another tag."""
    day = 24 * 60
    good = [_post(i, 1, "1", "nice #Trip #trip #", 0, 1) for i in range(20)]
    bad = [_post(100 + i, 1, "0", "awful #TRIP", day, day + 1) for i in range(10)]
    edits = [_post(100 + i, 2, "1", "fine #trip" if i else "fine #other", day, day + 9) for i in range(10)]
    late = [_post(200, 1, "0", "late #trip", 0, 2 * day)]

    def days(rows):
        spark.createDataFrame(rows, POSTS_SCHEMA).coalesce(1).write.parquet(f"{tmp_out}/src/{rows[0][0]}-{rows[0][5]}")
        post_streams.run_tag_alerts(_stream(spark, f"{tmp_out}/src", POSTS_SCHEMA), f"{tmp_out}/out", f"{tmp_out}/ck")
        found = post_streams.current_tag_days(spark, f"{tmp_out}/out").collect()
        return {(r.tag, (r.day - T0.date()).days): (*r[2:6], r.z is None, r.is_alert) for r in found}

    assert days(good) == {("#trip", 0): (20, 0, 0, 0, True, False)}
    assert days(bad)["#trip", 1] == (10, 10, 20, 0, False, True)
    assert days(edits) == {("#trip", 0): (20, 0, 0, 0, True, False), ("#trip", 1): (9, 0, 20, 0, True, False), ("#other", 1): (1, 0, 0, 0, True, False)}
    assert days(late)["#trip", 1] == (9, 0, 21, 1, False, False)
