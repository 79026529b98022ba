"""Car-specification segmentation: encoding, row numbers, scaling and k-means.

Five inputs (doors, body, horsepower, peak_rpm, city_mpg) are standardised over all encoded rows
and grouped into four segments by Euclidean k-means with seed 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlbatch.functions.cells import parse_double
from mlbatch.operators.cleaning import (
    CAR_ENCODED_COLUMNS,
    dedup_by_key,
    encode_car_specs,
    encode_doors_body as _encode_doors_body,
    quarantined_rows,
    typed_rows,
)
from mlbatch.operators.clustering import (
    assignment_agreement,
    assign_clusters,
    centres_frame,
    cluster_cost,
    cluster_sizes as _cluster_sizes,
    fit_kmeans,
    fit_kmeans_many,
    nearest_centre,
    silhouettes,
)
from mlbatch.operators.neighbours import neighbour_medians
from mlbatch.operators.ordering import with_row_number
from mlbatch.operators.stats import fit_scaler
from mlbatch.plans.sql_cells import sql_parses, sql_value
from mlbatch.session import scratch_path
from mlbatch.sources.keyed_table import store_result
from mlbatch.sources.tables import read_car_specs

FEATURES = CAR_ENCODED_COLUMNS
K = 4
SEED = 1
MAX_ITER = 20
COST_KS = tuple(range(2, 9))
STABILITY_SEEDS = tuple(range(1, 6))

# How far two cars with equal doors and body may differ and still be comparable.
COMPARABLE_WITHIN = {"horsepower": 10.0, "peak_rpm": 200.0, "city_mpg": 2.0}


def encoded_or_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_car_specs(read_car_specs(spark, data_dir))


def encoded_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per spec_id that encodes: the five clustering inputs as doubles."""
    return typed_rows(encoded_or_failed(spark, data_dir), ("spec_id", *FEATURES))


def car_specs_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of encoded specifications; rejected ones are stored in the quarantine table."""
    car_specs_quarantine(spark, data_dir)
    return store_result(encoded_specs(spark, data_dir), data_dir, "car_specs", "car_encoded", ["spec_id"])


def car_specs_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of specifications that do not encode: first failing column and its raw cell."""
    rejected = quarantined_rows(encoded_or_failed(spark, data_dir), "spec_id")
    return store_result(rejected, data_dir, "car_specs", "car_quarantine", ["spec_id"])


def car_specs_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per spec_id, all columns unchanged."""
    return dedup_by_key(read_car_specs(spark, data_dir), ["spec_id"])


def encode_doors_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """doors and body coded 1.0 (exactly ``two`` / ``sedan``) or 2.0, per distinct spec_id."""
    return _encode_doors_body(read_car_specs(spark, data_dir))


def car_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoded_specs(spark, data_dir).agg(F.count(F.lit(1)).alias("n_rows"))


def car_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id 1..n in ascending spec_id order over the encoded rows."""
    return with_row_number(encoded_specs(spark, data_dir).select("spec_id"), "spec_id")


def car_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """spec_id, row_id and [doors, body, horsepower, peak_rpm, city_mpg] unscaled."""
    encoded = encoded_specs(spark, data_dir)
    vectors = encoded.select("spec_id", F.array(*[F.col(f) for f in FEATURES]).alias("features"))
    return with_row_number(vectors, "spec_id").select("spec_id", "row_id", "features")


def _scaled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, object]:
    encoded = encoded_specs(spark, data_dir)
    scaler = fit_scaler(encoded, FEATURES)
    return scaler.transform(encoded, keep=["spec_id"]), scaler


def car_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five inputs standardised over all encoded rows; a constant column gives 0.0."""
    return _scaled(spark, data_dir)[0]


def _first_rows_as_centres(scaled: DataFrame, k: int = K) -> list[tuple[float, ...]]:
    rows = scaled.orderBy("spec_id").limit(k).collect()
    return [tuple(float(r[f]) for f in FEATURES) for r in rows]


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of the centres given by the four lowest spec_ids, and its squared distance."""
    scaled, _ = _scaled(spark, data_dir)
    centres = _first_rows_as_centres(scaled)
    return assign_clusters(scaled, FEATURES, centres, keep=["spec_id"]).select("spec_id", "cluster", "sq_distance")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cluster_sizes(kmeans_assign(spark, data_dir)).select("cluster", "n_rows")


def kmeans_wssse(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_cost(kmeans_assign(spark, data_dir))


def _fitted(spark: SparkSession, data_dir: str):
    scaled, scaler = _scaled(spark, data_dir)
    centres = fit_kmeans(scaled, FEATURES, k=K, seed=SEED, max_iter=MAX_ITER, key="spec_id")
    return scaled, scaler, centres


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four fitted centres in ascending coordinate order, with their row counts, as stored."""
    scaled, _, centres = _fitted(spark, data_dir)
    counts = _cluster_sizes(assign_clusters(scaled, FEATURES, centres)).select("cluster", "n_rows")
    fitted = (
        centres_frame(spark, FEATURES, centres)
        .join(F.broadcast(counts), "cluster", "left")
        .select("cluster", *FEATURES, F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))
    )
    return store_result(fitted, data_dir, "car_specs", "car_centres", ["cluster"]).orderBy("cluster")


def car_cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of each spec_id's fitted cluster and squared distance."""
    scaled, _, centres = _fitted(spark, data_dir)
    assigned = assign_clusters(scaled, FEATURES, centres, keep=["spec_id"]).select("spec_id", "cluster", "sq_distance")
    return store_result(assigned, data_dir, "car_specs", "car_assignments", ["spec_id"])


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fitted cluster: size and the mean of each encoded value in original units.

    Rows are assigned on their standardised values computed inline, so no join back is needed.
    """
    encoded = encoded_specs(spark, data_dir)
    scaler = fit_scaler(encoded, FEATURES)
    scaled = scaler.transform(encoded, keep=["spec_id"])
    centres = fit_kmeans(scaled, FEATURES, k=K, seed=SEED, max_iter=MAX_ITER, key="spec_id")
    best = nearest_centre([scaler.scaled(f) for f in FEATURES], centres)
    return (
        encoded.withColumn("cluster", best["cluster"])
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(f).alias(f) for f in FEATURES])
    )


def kmeans_cost_by_k(spark: SparkSession, data_dir: str, ks=COST_KS) -> DataFrame:
    """Cost of a k-means fit for each k; all costs are summed in one scan."""
    scaled, _ = _scaled(spark, data_dir)
    fits = fit_kmeans_many(scaled, FEATURES, ks, seed=SEED, max_iter=MAX_ITER, key="spec_id")
    costs = scaled.agg(
        *[F.sum(nearest_centre(FEATURES, fits[k])["sq_distance"]).alias(f"k{k}") for k in ks]
    )
    pairs = ", ".join(f"{k}, `k{k}`" for k in ks)
    return costs.selectExpr(f"stack({len(ks)}, {pairs}) as (k, cost)").select(
        F.col("k").cast("int").alias("k"), F.col("cost").cast("double").alias("cost")
    )


def cluster_seed_stability(spark: SparkSession, data_dir: str, seeds=STABILITY_SEEDS) -> DataFrame:
    """How far the fits of two seeds agree: pairs of cars together and apart in both, and their share."""
    scaled, _ = _scaled(spark, data_dir)
    fits = {seed: fit_kmeans(scaled, FEATURES, k=K, seed=seed, max_iter=MAX_ITER, key="spec_id") for seed in seeds}
    agreement = assignment_agreement(scaled, {seed: nearest_centre(FEATURES, centres)["cluster"] for seed, centres in fits.items()})
    rows = [(a, b, together, apart, (together + apart) / every if every else None) for (a, b), (together, apart, every) in agreement.items()]
    return spark.createDataFrame(rows, "seed_a int, seed_b int, n_together long, n_apart long, rand_index double")


def car_segment_count(spark: SparkSession, data_dir: str, ks=COST_KS) -> DataFrame:
    """How well each number of segments sets the cars apart: ``k``, ``n_clusters``, ``silhouette``, ``is_best``.

    Every car's segment under each k is stored as well.
    """
    # Written once, as fits, segments and scores all read the points.
    path = scratch_path(spark, "scaled-cars")
    _scaled(spark, data_dir)[0].write.parquet(path)
    scaled = spark.read.parquet(path)
    fits = fit_kmeans_many(scaled, FEATURES, ks, seed=SEED, max_iter=MAX_ITER, key="spec_id")
    segments = [F.struct(F.lit(k).alias("k"), nearest_centre(FEATURES, centres)["cluster"].alias("cluster")) for k, centres in fits.items()]
    assigned = scaled.select("spec_id", F.inline(F.array(*segments)))
    store_result(assigned, data_dir, "car_specs", "car_segments_by_k", ["spec_id", "k"])
    scores = silhouettes(scaled, FEATURES, fits)
    _, best = min(((-score, k) for k, (_, score) in scores.items() if score is not None), default=(None, None))
    rows = [(k, n, score, k == best) for k, (n, score) in scores.items()]
    return spark.createDataFrame(rows, "k int, n_clusters int, silhouette double, is_best boolean")


def car_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car's price next to the median price of comparable cars.

    Comparable cars have equal doors and body and are close in horsepower, peak rpm and city mpg
    (``COMPARABLE_WITHIN``). The ratio is null without such cars or with a median of 0.
    """
    encoded = encode_car_specs(read_car_specs(spark, data_dir), keep=["price"]).where("reason IS NULL")
    priced = encoded.withColumn("price", parse_double("price")).where("price IS NOT NULL").select("spec_id", "price", *FEATURES)
    return neighbour_medians(priced, "price", ["doors", "body"], COMPARABLE_WITHIN).select(
        "spec_id", "price", F.col("n_neighbours").alias("n_comparable"), F.col("median_value").alias("median_price"),
        F.try_divide("price", "median_value").alias("price_ratio"),
    )


def run_clustering_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Encode, scale, fit and report; write encoded/, quarantine/, assignments/, centres/, report/."""
    out = out_dir.rstrip("/")
    checked = encoded_or_failed(spark, data_dir)
    checked.write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    typed_rows(checked, ("spec_id", *FEATURES)).write.parquet(f"{out}/encoded")
    quarantined_rows(checked, "spec_id").write.parquet(f"{out}/quarantine")
    encoded = spark.read.parquet(f"{out}/encoded")
    scaler = fit_scaler(encoded, FEATURES)
    scaled = scaler.transform(encoded, keep=["spec_id"])
    centres = fit_kmeans(scaled, FEATURES, k=K, seed=SEED, max_iter=MAX_ITER, key="spec_id")
    centres_frame(spark, FEATURES, centres).write.parquet(f"{out}/centres")
    assign_clusters(scaled, FEATURES, centres, keep=["spec_id"]).select(
        "spec_id", "cluster", "sq_distance"
    ).write.parquet(f"{out}/assignments")
    assigned = spark.read.parquet(f"{out}/assignments")
    _cluster_sizes(assigned).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report").select("cluster", "n_rows", "cost")


def car_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clustering job with its tables under a fresh folder of the checkpoint location."""
    return run_clustering_job(spark, data_dir, scratch_path(spark, "car_clustering_job"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DEDUP = "SELECT DISTINCT ON (spec_id) * FROM car_specs"
_NUMS = ("horsepower", "peak_rpm", "city_mpg")
_OK = " AND ".join(["doors IS NOT NULL", "body IS NOT NULL", *[sql_parses(c) for c in _NUMS]])
_DOORS = "CASE WHEN doors = 'two' THEN 1.0 WHEN doors IS NOT NULL THEN 2.0 END"
_BODY = "CASE WHEN body = 'sedan' THEN 1.0 WHEN body IS NOT NULL THEN 2.0 END"

ENCODED_CAR_SPECS_SQL = f"""
SELECT spec_id, {_DOORS} AS doors, {_BODY} AS body, {", ".join(f"{sql_value(c)} AS {c}" for c in _NUMS)}
FROM ({_DEDUP}) d WHERE {_OK}
"""

QUARANTINED_CAR_SPECS_SQL = f"""
SELECT spec_id,
  CASE WHEN doors IS NULL THEN 'doors' WHEN body IS NULL THEN 'body'
       {" ".join(f"WHEN NOT {sql_parses(c)} THEN '{c}'" for c in _NUMS)} END AS reason,
  CASE WHEN doors IS NULL THEN doors WHEN body IS NULL THEN body
       {" ".join(f"WHEN NOT {sql_parses(c)} THEN {c}" for c in _NUMS)} END AS bad_value
FROM ({_DEDUP}) d WHERE NOT ({_OK})
"""

DEDUPLICATED_CAR_SPECS_SQL = _DEDUP

DOORS_BODY_CODES_SQL = f"SELECT spec_id, {_DOORS} AS doors, {_BODY} AS body FROM ({_DEDUP}) d"

ENCODED_CAR_COUNT_SQL = f"SELECT count(*) AS n_rows FROM ({ENCODED_CAR_SPECS_SQL}) e"

CAR_ROW_IDS_SQL = f"SELECT spec_id, row_number() OVER (ORDER BY spec_id) AS row_id FROM ({ENCODED_CAR_SPECS_SQL}) e"

CAR_FEATURE_VECTORS_SQL = f"""
SELECT spec_id, row_number() OVER (ORDER BY spec_id) AS row_id,
       [doors, body, horsepower, peak_rpm, city_mpg] AS features
FROM ({ENCODED_CAR_SPECS_SQL}) e
"""

_CAR_STATS = "SELECT " + ", ".join(f"avg({f}) AS m_{f}, stddev_samp({f}) AS s_{f}" for f in FEATURES) + f" FROM ({ENCODED_CAR_SPECS_SQL}) e"


def _z(f: str) -> str:
    return f"CASE WHEN s.s_{f} IS NULL OR s.s_{f} = 0 THEN 0.0 ELSE ({f} - s.m_{f}) / s.s_{f} END"


SCALED_CAR_FEATURES_SQL = f"""
SELECT spec_id, {", ".join(f"{_z(f)} AS {f}" for f in FEATURES)}
FROM ({ENCODED_CAR_SPECS_SQL}) e CROSS JOIN ({_CAR_STATS}) s
"""


def _dist(j: int) -> str:
    return " + ".join(f"(p.{f} - c{j}.{f}) * (p.{f} - c{j}.{f})" for f in FEATURES)


_FIRST_FOUR = f"SELECT *, row_number() OVER (ORDER BY spec_id) - 1 AS cluster FROM ({SCALED_CAR_FEATURES_SQL}) z ORDER BY spec_id LIMIT 4"

NEAREST_OF_FIRST_FOUR_SQL = f"""
WITH c AS ({_FIRST_FOUR}),
d AS (
  SELECT p.spec_id, {", ".join(f"{_dist(j)} AS d{j}" for j in range(4))}
  FROM ({SCALED_CAR_FEATURES_SQL}) p, {", ".join(f"(SELECT * FROM c WHERE cluster = {j}) c{j}" for j in range(4))}
)
SELECT spec_id,
  CASE WHEN d0 <= d1 AND d0 <= d2 AND d0 <= d3 THEN 0
       WHEN d1 <= d2 AND d1 <= d3 THEN 1
       WHEN d2 <= d3 THEN 2 ELSE 3 END AS cluster,
  least(d0, d1, d2, d3) AS sq_distance
FROM d
"""

SIZES_OF_FIRST_FOUR_SQL = f"SELECT cluster, count(*) AS n_rows FROM ({NEAREST_OF_FIRST_FOUR_SQL}) a GROUP BY cluster"

COST_OF_FIRST_FOUR_SQL = f"SELECT sum(sq_distance) AS wssse FROM ({NEAREST_OF_FIRST_FOUR_SQL}) a"

COMPARABLE_CAR_PRICES_SQL = f"""
WITH priced AS (
  SELECT e.*, {sql_value("d.price")} AS price
  FROM ({ENCODED_CAR_SPECS_SQL}) e JOIN ({_DEDUP}) d ON e.spec_id IS NOT DISTINCT FROM d.spec_id WHERE {sql_parses("d.price")}
), compared AS (
  SELECT a.spec_id, a.price, count(b.price) AS n_comparable, quantile_cont(b.price, 0.5) AS median_price
  FROM priced a LEFT JOIN priced b
    ON a.spec_id IS DISTINCT FROM b.spec_id AND a.doors = b.doors AND a.body = b.body AND abs(a.horsepower - b.horsepower) <= 10
    AND abs(a.peak_rpm - b.peak_rpm) <= 200 AND abs(a.city_mpg - b.city_mpg) <= 2
  GROUP BY a.spec_id, a.price
)
SELECT *, price / nullif(median_price, 0) AS price_ratio FROM compared
"""
