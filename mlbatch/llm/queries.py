"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from mlbatch.llm.decontamination import benchmark_matches
from mlbatch.llm.line_dedup import drop_common_lines
from mlbatch.llm.mixing import mix_sources
from mlbatch.llm.ngram_join import similar_documents
from mlbatch.llm.quality import score_quality
from mlbatch.llm.repeated_passages import drop_repeated_passages
from mlbatch.llm.sharding import shard_documents
from mlbatch.llm.tables import read_corpus_table
from mlbatch.llm.token_counts import count_tokens
from mlbatch.llm.toxicity import score_toxicity
from mlbatch.llm.url_filter import judge_addresses
from mlbatch.llm.vector_codes import compress_vectors, with_label_errors
from mlbatch.llm.vector_search import top_inner_products

# Verdicts that hold whatever the words of an address say.
ADDRESS_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of similar documents."""
    return similar_documents(read_corpus_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mixture of all sources takes."""
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents and whether they exceed a context of 4096 tokens."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents"))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's line counts and the digest of its text without common lines."""
    kept = drop_common_lines(read_corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with the bytes of both."""
    sharded = shard_documents(read_corpus_table(spark, data_dir, "documents"))
    return sharded.select("doc_id", "n_bytes", "shard", "shard_bytes")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_inner_products(read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    found = benchmark_matches(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents; a fifth of the labels is held out."""
    return score_toxicity(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; a quarter of the labels is held out."""
    return score_quality(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels"))


def page_address_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_addresses(read_corpus_table(spark, data_dir, "pages"), ADDRESS_RULES)


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector, its error and its label's, with a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(str(int(v)) for v in codebooks.ravel()).encode()).hexdigest()
    return with_label_errors(codes).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and the digest of its text without passages of earlier documents."""
    kept = drop_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
