"""The streaming jobs as queries over a data folder: stream one table, return the final table.

Each call uses a fresh output and checkpoint folder under the session's checkpoint location,
reads the table's file as a stream until it is caught up, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mlbatch.plans.fuel import QUARANTINED_FUEL_RECORDS_SQL, TYPED_FUEL_RECORDS_SQL
from mlbatch.plans.posts import LABELED_POSTS_SQL, POST_TOKENS_SQL, SENTIMENT_LABELS_SQL
from mlbatch.session import scratch_path
from mlbatch.sources.schemas import POSTS_SCHEMA
from mlbatch.sources.tables import table_path
from mlbatch.streaming import fuel as fuel_streams
from mlbatch.streaming import posts as post_streams
from mlbatch.streaming.common import read_parquet_stream


def _posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, "posts"), POSTS_SCHEMA)


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def posts_stream_labeling(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "posts_stream_labeling")
    post_streams.run_labeling(_posts_stream(spark, data_dir), out, ck)
    return post_streams.labeled_table(spark, out)


def posts_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    from mlbatch.plans.posts import saved_text_model_path

    model_path = saved_text_model_path(spark, data_dir)
    out, ck = _folders(spark, "posts_stream_scoring")
    post_streams.run_scoring(_posts_stream(spark, data_dir), model_path, out, ck)
    return post_streams.current_scores(spark, out)


def posts_stream_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "posts_stream_label_counts")
    post_streams.run_label_counts(_posts_stream(spark, data_dir), out, ck)
    return post_streams.current_label_counts(spark, out)


def posts_stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "posts_stream_hourly_counts")
    post_streams.run_hourly_counts(_posts_stream(spark, data_dir), out, ck)
    return post_streams.current_hourly_counts(spark, out)


def posts_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "posts_stream_dedup")
    post_streams.run_dedup(_posts_stream(spark, data_dir), out, ck)
    return post_streams.deduplicated_versions(spark, out, POSTS_SCHEMA).select(
        "post_id", "version", "sentiment", "post_text", "author", "lang", "posted_at", "received_at"
    )


def posts_stream_daily_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "posts_stream_daily_tokens")
    post_streams.run_daily_tokens(_posts_stream(spark, data_dir), out, ck)
    return post_streams.current_daily_tokens(spark, out)


def tag_sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "tag_sentiment_alerts")
    post_streams.run_tag_alerts(_posts_stream(spark, data_dir), out, ck)
    return post_streams.current_tag_days(spark, out)


def fuel_stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "fuel_stream_validation")
    stream = fuel_streams.fuel_stream(spark, table_path(data_dir, "fuel_records"))
    fuel_streams.run_validation(stream, out, ck)
    return fuel_streams.validation_report(spark, out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_LABELED_POSTS_SQL = LABELED_POSTS_SQL

STREAM_LABEL_COUNTS_SQL = f"SELECT label, count(*) AS n_posts FROM ({SENTIMENT_LABELS_SQL}) s GROUP BY label"

HOURLY_POST_COUNTS_SQL = """
WITH first AS (
  SELECT post_id, min(received_at) AS first_arrival, arg_min(posted_at, received_at) AS posted_at
  FROM posts GROUP BY post_id
)
SELECT date_trunc('hour', posted_at) AS window_start,
       count(*) FILTER (WHERE first_arrival - posted_at <= INTERVAL 2 HOUR) AS n_on_time,
       count(*) FILTER (WHERE first_arrival - posted_at > INTERVAL 2 HOUR) AS n_late
FROM first GROUP BY 1
"""

DISTINCT_POST_VERSIONS_SQL = """
SELECT DISTINCT ON (post_id, version) post_id, version, sentiment, post_text, author, lang, posted_at, received_at
FROM posts
"""

DAILY_TOKEN_DOCUMENTS_SQL = f"""
WITH latest AS (
  SELECT post_id, posted_at FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY version DESC) = 1
), toks AS (
  SELECT t.post_id, CAST(l.posted_at AS DATE) AS day, unnest(list_distinct(t.tokens)) AS token
  FROM ({POST_TOKENS_SQL}) t JOIN latest l USING (post_id)
)
SELECT day, token, count(*) AS n_docs FROM toks GROUP BY day, token
"""

TAG_SENTIMENT_DAYS_SQL = f"""
WITH latest AS (
  SELECT post_id, posted_at FROM posts
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY version DESC) = 1
), tags AS (
  SELECT t.post_id, CAST(l.posted_at AS DATE) AS day, unnest(list_distinct(t.tokens)) AS tag
  FROM ({POST_TOKENS_SQL}) t JOIN latest l ON t.post_id IS NOT DISTINCT FROM l.post_id
), days AS (
  SELECT tag, day, count(*) AS n, count(*) FILTER (WHERE label = 0) AS neg
  FROM tags JOIN ({LABELED_POSTS_SQL}) p ON tags.post_id IS NOT DISTINCT FROM p.post_id
  WHERE tag LIKE '#_%' GROUP BY tag, day
), both_periods AS (
  SELECT *, coalesce(sum(n) OVER w, 0) AS m, coalesce(sum(neg) OVER w, 0) AS neg_before FROM days
  WINDOW w AS (PARTITION BY tag ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
), shares AS (
  SELECT *, (neg + neg_before) / (n + m)::DOUBLE AS r FROM both_periods
), scored AS (
  SELECT *, CASE WHEN m > 0 AND r > 0 AND r < 1
                 THEN (neg / n::DOUBLE - neg_before / m::DOUBLE) / sqrt(r * (1 - r) * (1 / n::DOUBLE + 1 / m::DOUBLE)) END AS z
  FROM shares
)
SELECT tag, day, n AS n_posts, neg AS n_negative, m::BIGINT AS n_posts_before, neg_before::BIGINT AS n_negative_before,
       z, coalesce(round(z, 6) >= 3, false) AS is_alert
FROM scored
"""

FUEL_STREAM_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM fuel_records) AS n_rows_read,
       (SELECT count(DISTINCT record_id) FROM fuel_records) AS n_records,
       (SELECT count(*) FROM ({TYPED_FUEL_RECORDS_SQL}) t) AS n_typed,
       (SELECT count(*) FROM ({QUARANTINED_FUEL_RECORDS_SQL}) q) AS n_quarantined
"""
