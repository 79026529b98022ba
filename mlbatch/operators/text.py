"""Text features: tokens, hashed term counts, inverse document frequency and TF-IDF.

Tokens come from ``pyspark.ml.feature.Tokenizer`` (lower-case, split at each ASCII white-space
character; leading and inner empty tokens stay, trailing ones are dropped). Buckets come from
``HashingTF``, the same hash the models use, and the counted vector is opened into
(bucket, count) rows inside the JVM, so per-post counting needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlbatch.functions.vectors import vector_entries


def tokenize(df: DataFrame, text: str = "post_text", out: str = "tokens") -> DataFrame:
    """Adds the token array of ``text``; the text must not be null."""
    return Tokenizer(inputCol=text, outputCol=out).transform(df)


def hashed_counts(df: DataFrame, num_features: int, tokens: str = "tokens", out: str = "tf_vector") -> DataFrame:
    """Adds the sparse vector of token counts in ``num_features`` hashed buckets."""
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=num_features).transform(df)


def term_count_rows(df: DataFrame, key: str, num_features: int, tokens: str = "tokens") -> DataFrame:
    """One row per (key, bucket) with a non-zero count: key, bucket, tf."""
    counted = hashed_counts(df.select(key, tokens), num_features)
    return counted.select(key, F.explode(vector_entries("tf_vector")).alias("e")).select(
        key, F.col("e.index").alias("bucket"), F.col("e.value").alias("tf")
    )


def document_frequency(term_counts: DataFrame, n_docs: DataFrame, num_features: int) -> DataFrame:
    """doc_freq and idf = ln((N + 1) / (doc_freq + 1)) for every bucket 0..num_features-1.

    ``term_counts`` holds (key, bucket, tf) rows; ``n_docs`` is a one-row table with column ``n``
    (documents with no tokens count too). The per-bucket table is bounded by ``num_features``.
    """
    spark = term_counts.sparkSession
    df_counts = term_counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    n_value = n_docs.first()["n"]
    out = buckets.join(F.broadcast(df_counts), "bucket", "left").select(
        "bucket", F.coalesce(F.col("doc_freq"), F.lit(0)).cast("bigint").alias("doc_freq")
    )
    return out.withColumn("idf", F.log((F.lit(n_value) + 1.0) / (F.col("doc_freq") + 1.0)))


def tfidf_rows(term_counts: DataFrame, idf: DataFrame, key: str) -> DataFrame:
    """weight = tf × idf per (key, bucket); the idf table has one row per bucket."""
    return term_counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket").select(
        key, "bucket", (F.col("tf") * F.col("idf")).alias("weight")
    )


def token_document_frequency(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Per distinct token: posts containing it (n_docs) and total occurrences.

    Each post contributes its distinct tokens flagged as document hits and all its tokens as
    occurrences, in one exploded array, so a single aggregate (with a map-side partial step that
    absorbs very common tokens) computes both counts.
    """
    marked = F.concat(
        F.transform(F.array_distinct(F.col(tokens)), lambda t: F.struct(t.alias("token"), F.lit(1).alias("doc"), F.lit(0).alias("occ"))),
        F.transform(F.col(tokens), lambda t: F.struct(t.alias("token"), F.lit(0).alias("doc"), F.lit(1).alias("occ"))),
    )
    return (
        df.select(F.explode(marked).alias("m"))
        .groupBy(F.col("m.token").alias("token"))
        .agg(F.sum("m.doc").cast("bigint").alias("n_docs"), F.sum("m.occ").cast("bigint").alias("n_occurrences"))
    )


def distinct_tokens(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    return df.select(F.explode(F.array_distinct(tokens)).alias("token")).distinct()


def token_buckets(tokens_df: DataFrame, num_features: int, token: str = "token") -> DataFrame:
    """Adds ``bucket``: the hashed bucket of a single token, as ``HashingTF`` computes it."""
    one = tokens_df.withColumn("_one", F.array(F.col(token)))
    hashed = HashingTF(inputCol="_one", outputCol="_v", numFeatures=num_features).transform(one)
    return hashed.withColumn("bucket", vector_entries("_v")[0]["index"]).drop("_one", "_v")


def collision_report(tokens_df: DataFrame, bucket_counts: tuple[int, ...]) -> DataFrame:
    """Per bucket count: distinct tokens, buckets used and the most tokens sharing one bucket."""
    parts = []
    for n in bucket_counts:
        per_bucket = token_buckets(tokens_df, n).groupBy("bucket").agg(F.count(F.lit(1)).alias("c"))
        parts.append(
            per_bucket.agg(
                F.lit(n).cast("int").alias("num_features"),
                F.sum("c").cast("bigint").alias("n_tokens"),
                F.count(F.lit(1)).cast("bigint").alias("n_buckets_used"),
                F.max("c").cast("bigint").alias("max_tokens_per_bucket"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vocabulary_size_approx(df: DataFrame, tokens: str = "tokens", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct tokens; ``rsd`` is its relative standard deviation."""
    return df.select(F.explode(tokens).alias("t")).agg(
        F.approx_count_distinct("t", rsd).cast("double").alias("n_tokens")
    )
