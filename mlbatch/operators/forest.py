"""Random-forest text models: tokens → hashed counts → IDF → forest, as one ``PipelineModel``.

The tokenizer learns nothing, so callers may tokenise once and reuse the tokens for many fits;
IDF is fitted inside each model on that model's own fitting rows, so no validation row leaks
into the weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import IDF, HashingTF, IDFModel, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlbatch.operators.trees import Trees, grow_trees
from mlbatch.session import scratch_path

FOREST_SEED = 1


@dataclass(frozen=True)
class ForestParams:
    num_features: int
    num_trees: int
    max_depth: int


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal rows over all cores, as a level of a forest costs more time than the few bytes of its posts suggest."""
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, key)


def forest_posts(df: DataFrame, key: str, seed: int = FOREST_SEED) -> DataFrame:
    """The rows that trees grow on, from ``key``, ``label``, ``tokens`` and their counted ``tf_vector``."""
    entries = F.unwrap_udt("tf_vector")
    return df.select(
        F.xxhash64(F.lit(seed), key, "tokens").alias("draw"), (F.col("label") == 1.0).alias("positive"),
        entries["indices"].alias("buckets"), entries["values"].alias("counts"), "tf_vector",
    )


def idle_buckets(idf: IDFModel) -> np.ndarray:
    """Buckets that weigh nothing, as every post has them."""
    return np.flatnonzero(idf.idf.toArray() == 0)


def _forest_model(spark: SparkSession, trees: Trees, idf: np.ndarray, params: ForestParams, seed: int) -> RandomForestClassificationModel:
    """The trees as a model of Spark over the weighted features.

    Spark saves a forest as its settings and a table of nodes. The settings come from a forest fitted on two
    empty texts, and the table from ``trees``.
    """
    empty = spark.createDataFrame([(label, Vectors.sparse(params.num_features, [], [])) for label in (0.0, 1.0)], ["label", "features"])
    settings = RandomForestClassifier(numTrees=params.num_trees, maxDepth=params.max_depth, seed=seed).fit(empty.coalesce(1))
    path = scratch_path(spark, "forest")
    settings.save(f"{path}/settings")
    spark.read.text(f"{path}/settings/metadata").coalesce(1).write.text(f"{path}/model/metadata")
    spark.read.parquet(f"{path}/settings/treesMetadata").write.parquet(f"{path}/model/treesMetadata")
    splits = F.when(F.col("left") >= 0, F.array("threshold")).otherwise(F.array().cast("array<double>"))
    node = F.struct(
        "id", "prediction", "impurity", F.array("n_0", "n_1").alias("impurityStats"), (F.col("n_0") + F.col("n_1")).cast("long").alias("rawCount"),
        "gain", F.col("left").alias("leftChild"), F.col("right").alias("rightChild"),
        F.struct("featureIndex", splits.alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories")).alias("split"),
    )
    spark.createDataFrame(_node_table(trees, idf)).select("treeID", node.alias("nodeData")).write.parquet(f"{path}/model/data")
    return RandomForestClassificationModel.load(f"{path}/model")


def _node_table(trees: Trees, idf: np.ndarray) -> pa.Table:
    """One row for each node that a post can reach, numbered from the root down in every tree."""
    reached = np.zeros(trees.bucket.shape, bool)
    reached[:, 0] = True
    inner = trees.bucket < trees.num_features
    for node in range(trees.bucket.shape[1] // 2):
        reached[:, 2 * node + 1] = reached[:, 2 * node + 2] = reached[:, node] & inner[:, node]
    number = np.cumsum(reached, axis=1) - 1
    tree, node = np.nonzero(reached)
    split, positive = inner[tree, node], trees.positive[tree, node]
    child = np.where(split, 2 * node + 1, 0)
    bucket = np.where(split, trees.bucket[tree, node], 0)
    return pa.table({
        "treeID": tree.astype(np.int32), "id": number[tree, node].astype(np.int32),
        "prediction": (trees.stats[tree, node, 1] > trees.stats[tree, node, 0]).astype(float), "impurity": 2 * positive * (1 - positive),
        "n_0": trees.stats[tree, node, 0].astype(float), "n_1": trees.stats[tree, node, 1].astype(float),
        "gain": np.where(split, trees.gain[tree, node], -1.0),
        "left": np.where(split, number[tree, child], -1).astype(np.int32), "right": np.where(split, number[tree, child + split], -1).astype(np.int32),
        "featureIndex": np.where(split, bucket, -1).astype(np.int32), "threshold": (trees.least[tree, node] - 0.5) * idf[bucket],
    })


def score_columns(num_trees: int) -> list:
    """raw_0, raw_1 (summed tree probabilities), prob_1 = raw_1 / trees and the prediction."""
    raw = vector_to_array("rawPrediction")
    # A forest fitted on negatives only knows one class; its vote for 1.0 is then zero.
    raw_1 = F.coalesce(F.get(raw, 1), F.lit(0.0))
    return [
        raw[0].alias("raw_0"),
        raw_1.alias("raw_1"),
        (raw_1 / F.lit(float(num_trees))).alias("prob_1"),
        F.col("prediction").cast("double").alias("prediction"),
    ]


def forest_stage(model: PipelineModel):
    return model.stages[-1]


def tree_summary(model: PipelineModel) -> list[tuple[int, int, int]]:
    """(tree number, depth, node count) for every tree of the fitted forest."""
    return [(i, t.depth, t.numNodes) for i, t in enumerate(forest_stage(model).trees)]


def fit_text_model(train: DataFrame, params: ForestParams, key: str, text: str | None = "post_text") -> PipelineModel:
    """Fit tokenizer (unless ``text`` is None and ``tokens`` already exist), HashingTF, IDF and forest on ``train``."""
    spark = train.sparkSession
    tokenizer = [Tokenizer(inputCol=text, outputCol="tokens")] if text is not None else []
    hashing = HashingTF(inputCol="tokens", outputCol="tf_vector", numFeatures=params.num_features)
    rows = spread(train.select(key, "label", text if text is not None else "tokens"), key)
    for stage in [*tokenizer, hashing]:
        rows = stage.transform(rows)
    rows = forest_posts(rows, key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        idf = IDF(inputCol="tf_vector", outputCol="features").fit(rows)
        trees = grow_trees(rows.drop("tf_vector"), params.num_features, params.num_trees, params.max_depth, FOREST_SEED, idle_buckets(idf))
    finally:
        rows.unpersist()
    forest = _forest_model(spark, trees.cut(params.num_trees, params.max_depth), idf.idf.toArray(), params, FOREST_SEED)
    return PipelineModel([*tokenizer, hashing, idf, forest])


def grid(num_features: Sequence[int], num_trees: Sequence[int], max_depth: Sequence[int]) -> list[ForestParams]:
    """All combinations in ascending order of buckets, trees and depth."""
    return [ForestParams(a, b, c) for a in sorted(num_features) for b in sorted(num_trees) for c in sorted(max_depth)]
