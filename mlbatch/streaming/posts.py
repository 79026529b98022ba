"""Streaming jobs over arriving posts.

* ``run_labeling``: the current labelled row per post, kept as versions arrive.
* ``run_scoring``: the current score per post under a fixed, saved model.
* ``run_label_counts``: a running count of current posts per label.
* ``run_hourly_counts``: posts per posting hour, with late first arrivals counted apart.
* ``run_dedup``: each post version passed on once.
* ``run_daily_tokens``: per-day document frequencies of tokens in current labelled posts.
* ``run_tag_alerts``: days on which a tag's posts are more negative than in the week before.

Each takes a streaming DataFrame of posts, an output folder and a checkpoint folder. Running
again with the same checkpoint resumes where the last run stopped, without loss or duplicates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Tokenizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mlbatch.functions.dates import utc_day
from mlbatch.functions.encode import label_contains
from mlbatch.operators.cleaning import label_posts
from mlbatch.operators.forest import score_columns
from mlbatch.session import path_exists, scratch_path
from mlbatch.sources.keyed_table import compare, read_keyed, upsert
from mlbatch.streaming.common import batch_folder, run_available, write_batch
from mlbatch.streaming.running_counts import add_changes, count_schema, running_counts

LATE_AFTER_SECONDS = 2 * 3600


def _latest_per_post(stream: DataFrame, columns: list[str]) -> DataFrame:
    """Streaming aggregate holding each post's highest version; emits changed posts per batch."""
    payload = F.struct(F.col("version"), *[F.col(c) for c in columns])
    return stream.groupBy("post_id").agg(F.max_by(payload, F.col("version")).alias("latest")).select(
        "post_id", F.col("latest.version").alias("version"), *[F.col(f"latest.{c}").alias(c) for c in columns]
    )


LABELED_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("post_text", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ]
)


def run_labeling(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep each post's latest version with its label in one table, or with the reason why it has none in another.

    A new version can move a post from either table to the other.
    """
    latest = _latest_per_post(stream, ["sentiment", "post_text"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = label_posts(batch).select(*LABELED_SCHEMA.names)
        upsert(rows, f"{out_dir}/labeled", ["post_id"], "version", gone="reason IS NOT NULL")
        upsert(rows, f"{out_dir}/quarantine", ["post_id"], "version", gone="reason IS NULL")

    _run(latest, checkpoint, sink, "update")


def _run(rows: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Pass everything that has arrived to ``sink``, batch by batch, each one worked out once."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        path = scratch_path(batch.sparkSession, "batch")
        batch.write.parquet(path)
        sink(batch.sparkSession.read.schema(batch.schema).parquet(path), batch_id)

    run_available(
        [
            lambda: rows.writeStream.outputMode(mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(keep)
            .trigger(availableNow=True)
            .start()
        ]
    )


def labeled_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_keyed(spark, f"{out_dir}/labeled", LABELED_SCHEMA).select("post_id", "label", "post_text")


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_keyed(spark, f"{out_dir}/quarantine", LABELED_SCHEMA).select("post_id", "reason", "sentiment")


SCORE_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("prob_1", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


def run_scoring(stream: DataFrame, model_path: str, out_dir: str, checkpoint: str) -> None:
    """Score each post's latest text with a saved model that is loaded once for the whole run.

    Posts whose latest text is null get a null score, which removes them from the current table.
    """
    model = PipelineModel.load(model_path)
    num_trees = len(model.stages[-1].trees)
    latest = _latest_per_post(stream, ["post_text"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        with_text = batch.where(F.col("post_text").isNotNull())
        scored = model.transform(with_text).select("post_id", "version", *score_columns(num_trees))
        scored = scored.select(
            "post_id", "version", "prob_1", F.when(F.col("prob_1") > 0.5, 1.0).otherwise(0.0).alias("prediction")
        )
        gone = batch.where(F.col("post_text").isNull()).select(
            "post_id", "version", F.lit(None).cast("double").alias("prob_1"), F.lit(None).cast("double").alias("prediction")
        )
        upsert(scored.unionByName(gone), f"{out_dir}/scores", ["post_id"], "version")

    _run(latest, checkpoint, sink, "update")


def current_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    scores = read_keyed(spark, f"{out_dir}/scores", SCORE_SCHEMA)
    return scores.where(F.col("prob_1").isNotNull()).select("post_id", "prob_1", "prediction")


# ---------------------------------------------------------------- counts of current posts


def _run_counts(
    posts: DataFrame, version: str, contributions: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str,
    then: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Keep the posts that count and, from what each batch changes in them, their running counts."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = compare(batch, f"{out_dir}/posts", ["post_id"], version)
        add_changes(changes, contributions, f"{out_dir}/counts", batch_id)
        if then:
            then(batch, batch_id)
        changes.apply()

    _run(posts, checkpoint, sink)


def run_label_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Count current posts per label; a new version moves its post from one label to another."""
    labeled = stream.select("post_id", "version", label_contains("sentiment").alias("label"))
    _run_counts(labeled, "version", lambda posts: posts.select("label"), out_dir, checkpoint)


LABEL_COUNT_SCHEMA = count_schema(T.StructField("label", T.DoubleType()))


def current_label_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return running_counts(spark, f"{out_dir}/counts", LABEL_COUNT_SCHEMA).withColumnRenamed("n", "n_posts")


HOUR_COUNT_SCHEMA = count_schema(T.StructField("window_start", T.TimestampType()), T.StructField("late", T.BooleanType()))
NEWEST_SCHEMA = T.StructType([T.StructField("newest", T.TimestampType())])


def run_hourly_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Count posts per posting hour by their first arrival, which decides whether a post was late.

    An hour is final once something arrived over two hours after its end. Each batch writes the
    hours that became final to ``final_hours``, each hour once; late posts keep adding to the
    current counts.
    """
    spark = stream.sparkSession

    def finish_hours(batch: DataFrame, batch_id: int) -> None:
        before = None
        if path_exists(spark, batch_folder(f"{out_dir}/newest", batch_id - 1)):
            before = spark.read.schema(NEWEST_SCHEMA).parquet(batch_folder(f"{out_dir}/newest", batch_id - 1)).first()["newest"]
        now = batch.agg(F.greatest(F.max("received_at"), F.lit(before).cast("timestamp")).alias("newest"))
        write_batch(now, f"{out_dir}/newest", batch_id)
        now = spark.read.schema(NEWEST_SCHEMA).parquet(batch_folder(f"{out_dir}/newest", batch_id)).first()["newest"]
        if now is None:
            return

        def open_from(newest: dt.datetime) -> Column:
            """The first hour that is not final when ``newest`` has arrived."""
            return F.timestamp_seconds(F.floor((F.unix_seconds(F.lit(newest)) - LATE_AFTER_SECONDS) / 3600) * 3600)

        ended = current_hourly_counts(spark, out_dir).where(F.col("window_start") < open_from(now))
        if before is not None:
            ended = ended.where(F.col("window_start") >= open_from(before))
        write_batch(ended, f"{out_dir}/final_hours", batch_id)

    def hours(posts: DataFrame) -> DataFrame:
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("posted_at") / 3600) * 3600)
        late = F.unix_micros("received_at") - F.unix_micros("posted_at") > LATE_AFTER_SECONDS * 1_000_000
        return posts.select(hour.alias("window_start"), late.alias("late"))

    # An earlier arrival replaces a later one, as a higher version would.
    arrivals = stream.select("post_id", "received_at", "posted_at", (-F.unix_micros("received_at")).alias("earliness"))
    _run_counts(arrivals, "earliness", hours, out_dir, checkpoint, finish_hours)


def current_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Posts per UTC posting hour, those that first arrived over two hours later apart."""
    counts = running_counts(spark, f"{out_dir}/counts", HOUR_COUNT_SCHEMA)
    parts = [F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias(name) for name, late in (("n_on_time", ~F.col("late")), ("n_late", F.col("late")))]
    return counts.groupBy("window_start").agg(*parts)


def run_dedup(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Pass each (post_id, version) on once, appending to a Parquet table.

    All keys stay in the state, as a post may first arrive at any time; run long streams with the
    RocksDB state store.
    """
    unique = stream.dropDuplicates(["post_id", "version"])
    run_available(
        [
            lambda: unique.writeStream.outputMode("append")
            .format("parquet")
            .option("checkpointLocation", checkpoint)
            .option("path", f"{out_dir}/versions")
            .trigger(availableNow=True)
            .start()
        ]
    )


def deduplicated_versions(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{out_dir}/versions")


DAY_COUNT_SCHEMA = count_schema(T.StructField("day", T.DateType()), T.StructField("token", T.StringType()))


def run_daily_tokens(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Count, per UTC day, the current labelled posts that hold each token.

    A post that cannot be labelled has no text, and so no tokens.
    """
    usable = label_contains("sentiment").isNotNull()
    day = F.date_from_unix_date(F.floor(F.unix_seconds("posted_at") / 86_400).cast("int"))
    rows = stream.select("post_id", "version", day.alias("day"), F.when(usable, F.col("post_text")).alias("text"))

    def tokens(posts: DataFrame) -> DataFrame:
        tokenized = Tokenizer(inputCol="text", outputCol="tokens").transform(posts.where(F.col("text").isNotNull()))
        return tokenized.select("day", F.explode(F.array_distinct("tokens")).alias("token"))

    _run_counts(rows, "version", tokens, out_dir, checkpoint)


def current_daily_tokens(spark: SparkSession, out_dir: str) -> DataFrame:
    return running_counts(spark, f"{out_dir}/counts", DAY_COUNT_SCHEMA).withColumnRenamed("n", "n_docs")


TAG_COUNT_SCHEMA = count_schema(
    T.StructField("tag", T.StringType()), T.StructField("day", T.DateType()), T.StructField("negative", T.BooleanType())
)
TAG_DAY_SCHEMA = T.StructType(
    [T.StructField("tag", T.StringType()), T.StructField("day", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in ("n_posts", "n_negative", "n_posts_before", "n_negative_before")]
    + [T.StructField("z", T.DoubleType()), T.StructField("is_alert", T.BooleanType())]
)
DAYS_BEFORE, ALERT_FROM = 7, 3.0


def compare_tag_days(counts: DataFrame) -> DataFrame:
    """Each tag's day next to the seven days before, from counts by ``tag``, ``day`` and ``negative``.

    ``z`` says by how many standard deviations the share of negative posts has risen; it is null when there
    is nothing to compare, or when all posts of both periods are alike.
    """
    days = counts.groupBy("tag", "day").agg(
        F.sum("n").alias("n_posts"), F.coalesce(F.sum(F.when(F.col("negative"), F.col("n"))), F.lit(0)).alias("n_negative")
    )
    before = Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)
    days = days.select("*", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n_posts", "n_negative")))
    n, m, negative = F.col("n_posts"), F.col("n_posts_before"), F.col("n_negative") + F.col("n_negative_before")
    share = negative / (n + m)
    z = (F.col("n_negative") / n - F.col("n_negative_before") / m) / F.sqrt(share * (1 - share) * (1 / n + 1 / m))
    days = days.withColumn("z", F.when((n > 0) & (m > 0) & (negative > 0) & (negative < n + m), z))
    return days.withColumn("is_alert", F.coalesce(F.round("z", 6) >= ALERT_FROM, F.lit(False))).select(*TAG_DAY_SCHEMA.names)


def run_tag_alerts(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Keep, per tag and UTC day, the negative posts and whether their share is well above the week before.

    After each batch only the tags that it changed are compared again, so edits and late posts also correct
    the alerts of earlier and later days.
    """
    spark = stream.sparkSession
    rows = stream.select("post_id", "version", "sentiment", "post_text", utc_day("posted_at").alias("day"))
    rows = label_posts(rows).select("post_id", "version", "day", "label", F.when(F.col("reason").isNull(), F.col("post_text")).alias("text"))

    def tags(posts: DataFrame) -> DataFrame:
        tokenized = Tokenizer(inputCol="text", outputCol="tokens").transform(posts.where(F.col("text").isNotNull()))
        tag = F.explode(F.array_distinct(F.filter("tokens", lambda t: t.startswith("#") & (F.length(t) > 1))))
        return tokenized.select(tag.alias("tag"), "day", (F.col("label") == 0.0).alias("negative"))

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        counts = read_keyed(spark, f"{out_dir}/counts", TAG_COUNT_SCHEMA)
        changed = counts.where(F.col("batch") == batch_id).select("tag").distinct()
        upsert(compare_tag_days(counts.join(changed, "tag", "left_semi")), f"{out_dir}/days", ["tag", "day"], gone="n_posts = 0")

    _run_counts(rows, "version", tags, out_dir, checkpoint, update_alerts)


def current_tag_days(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_keyed(spark, f"{out_dir}/days", TAG_DAY_SCHEMA)
