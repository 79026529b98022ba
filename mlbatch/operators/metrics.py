"""Evaluation metrics as aggregates over scored rows.

Every metric is one aggregate; exact ROC AUC additionally ranks distinct scores, which is done by
key ranges (``mlbatch.operators.ordering``) rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mlbatch.operators.ordering import in_key_ranges, range_offsets


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, r2 = 1 − SSE/SST (SST about the mean of these rows) and rmse.

    r2 is null with no rows or a constant label; rmse is null with no rows.
    """
    err = F.col(label) - F.col(prediction)
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.var_pop(label).alias("var_y"),
    )
    return stats.select(
        F.col("n"),
        F.when(F.col("n") > 0, F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var_y") * F.col("n"))).alias("r2"),
        F.when(F.col("n") > 0, F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"),
    )


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: the share of rows whose prediction equals the label; null with no rows."""
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def accuracy_percent(acc: DataFrame) -> DataFrame:
    """Accuracy as a whole percentage with halves rounded up: floor(100·accuracy + 0.5).

    The product is rounded to 9 decimals first, so 0.625 gives 63 even though 100 × 0.625 is not
    exact in binary.
    """
    pct = F.floor(F.round(F.col("accuracy") * 100.0, 9) + F.lit(0.5)).cast("bigint")
    return acc.select(pct.alias("accuracy_percent"))


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Row counts per (label, prediction) pair that occurs."""
    return df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n_rows"))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction", positive: float = 1.0) -> DataFrame:
    """One row of true/false positive/negative counts, with ``positive`` as the positive class."""
    y = F.col(label) == F.lit(positive)
    p = F.col(prediction) == F.lit(positive)
    return df.agg(
        F.count_if(y & p).alias("true_pos"),
        F.count_if(~y & p).alias("false_pos"),
        F.count_if(~y & ~p).alias("true_neg"),
        F.count_if(y & ~p).alias("false_neg"),
    )


def roc_auc(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve: the rank-sum statistic with average ranks for ties.

    Rows are first reduced to one row per distinct score with its positive and negative counts
    (a partial aggregate). One row; null when either class is missing.
    """
    return auc_of_counts(
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(score).cast("double").alias("score"))
        .agg(F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) != 1.0).alias("neg"))
    )


def auc_of_counts(per_score: DataFrame) -> DataFrame:
    """Exact ROC AUC from rows of distinct ``score`` with the counts ``pos`` and ``neg``.

    AUC = Σ_s pos(s)·(neg(< s) + neg(s)/2) / (P·N); the negatives below each score are a running sum
    within its key range plus the totals of all earlier ranges.
    """
    ranged = in_key_ranges(per_score, "score")
    w = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_offset") + F.coalesce(F.sum("neg").over(w), F.lit(0))
    totals = (
        ranged.join(F.broadcast(range_offsets(ranged, weight="neg")), "_range")
        .select("pos", "neg", below.alias("below"))
        .agg(
            F.sum(F.col("pos").cast("double") * (F.col("below") + F.col("neg") * 0.5)).alias("u"),
            F.sum("pos").alias("p"), F.sum("neg").alias("q"),
        )
    )
    return totals.select(
        F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("u") / F.col("p") / F.col("q")).alias("auc")
    )


def roc_auc_by_group(df: DataFrame, group: str, score: str = "score", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve of every group: ``group`` and ``auc``, null for one class only.

    As for one group, rows are first reduced to distinct scores. All groups are then sorted together by
    group and score, so neither a large group nor many small ones weigh on one task.
    """
    per_score = (
        df.where(F.col(group).isNotNull() & F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.struct(F.col(group).alias("group"), F.col(score).cast("double").alias("score")).alias("place"))
        .agg(F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) != 1.0).alias("neg"))
    )
    ranged = in_key_ranges(per_score, "place").withColumn("group", F.col("place.group"))
    # One row for each group and range that meet, of which there are hardly more than groups and ranges.
    parts = ranged.groupBy("group", "_range").agg(F.sum("neg").alias("_neg"))
    ranges = Window.partitionBy("group").orderBy("_range")
    earlier = parts.select("group", "_range", (F.sum("_neg").over(ranges) - F.col("_neg")).alias("_offset"))
    within = Window.partitionBy("_range", "group").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_offset") + F.coalesce(F.sum("neg").over(within), F.lit(0))
    totals = ranged.join(earlier, ["group", "_range"]).withColumn("below", below).groupBy("group").agg(
        F.sum(F.col("pos").cast("double") * (F.col("below") + F.col("neg") * 0.5)).alias("u"), F.sum("pos").alias("p"), F.sum("neg").alias("q")
    )
    both = (F.col("p") > 0) & (F.col("q") > 0)
    return totals.select(F.col("group").alias(group), F.when(both, F.col("u") / F.col("p") / F.col("q")).alias("auc"))


def roc_auc_binned(df: DataFrame, score: str = "score", label: str = "label", num_bins: int = 1000) -> DataFrame:
    """Approximate ROC AUC from at most about ``num_bins`` score thresholds.

    Scores are cut at approximate quantiles; each bin's positives and negatives are counted in one
    aggregate and the curve through the bin edges is integrated with the trapezoid rule, which
    treats each bin like a block of tied scores. Only the bin counts reach the Spark driver.
    """
    from pyspark.ml.feature import Bucketizer

    clean = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("_s"), F.col(label).alias("_y")
    )
    probs = [i / num_bins for i in range(1, num_bins)]
    cuts = sorted(set(clean.approxQuantile("_s", probs, 0.5 / num_bins)))
    if cuts:
        splits = [float("-inf"), *cuts, float("inf")]
        binned = Bucketizer(splits=splits, inputCol="_s", outputCol="_b").transform(clean)
    else:
        binned = clean.withColumn("_b", F.lit(0.0))
    counts = binned.groupBy("_b").agg(
        F.count_if(F.col("_y") == 1.0).alias("pos"), F.count_if(F.col("_y") != 1.0).alias("neg")
    ).collect()
    total_pos = sum(r["pos"] for r in counts)
    total_neg = sum(r["neg"] for r in counts)
    spark = df.sparkSession
    if total_pos == 0 or total_neg == 0:
        return spark.createDataFrame([(None,)], "auc double")
    area = 0.0
    neg_below = 0
    for r in sorted(counts, key=lambda r: r["_b"]):
        area += r["pos"] * (neg_below + 0.5 * r["neg"])
        neg_below += r["neg"]
    return spark.createDataFrame([(area / (total_pos * total_neg),)], "auc double")


def majority_baseline(split: DataFrame, label: str = "label", side: str = "is_train") -> DataFrame:
    """The training majority label (1.0 on a tie) and the share of test rows carrying it."""
    counts = split.agg(
        F.count_if(F.col(side) & (F.col(label) == 1.0)).alias("train_pos"),
        F.count_if(F.col(side) & (F.col(label) != 1.0)).alias("train_neg"),
        F.count_if(~F.col(side) & (F.col(label) == 1.0)).alias("test_pos"),
        F.count_if(~F.col(side)).alias("n_test"),
    )
    has_train = (F.col("train_pos") + F.col("train_neg")) > 0
    majority = F.when(has_train, F.when(F.col("train_pos") >= F.col("train_neg"), 1.0).otherwise(0.0))
    test_with_majority = F.when(majority == 1.0, F.col("test_pos")).otherwise(F.col("n_test") - F.col("test_pos"))
    return counts.select(
        majority.alias("majority_label"),
        F.when(has_train & (F.col("n_test") > 0), test_with_majority / F.col("n_test")).alias("baseline_accuracy"),
    )
