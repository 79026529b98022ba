"""Toxicity scores from a factorization machine over hashed words.

A linear model adds up words; the factorization machine also learns a weight for every pair, so that
two words can mean something together that neither means alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlbatch.llm.training_rows import TRAINING_ROWS, hash_remainder, labelled_documents
from mlbatch.llm.words import ALPHANUMERIC, mix, prefix_hashes, split_words, text_buffer, text_slices

BUCKET_BITS = 20
MOST_TERMS, MIN_DOCUMENTS = 512, 8

# Words count as they are and by their first bytes, which inflected forms have in common.
STEM_BYTES = (4, 5)
FACTORS, STEPS, RATE, PENALTY = 8, 300, 0.05, 1e-4


def document_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words and stems of every text: row numbers and buckets, in order of both."""
    data, bounds = text_buffer(texts)
    words = split_words(data, bounds, ALPHANUMERIC)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.first))
    terms = [words.hashes, *(mix(prefix_hashes(data, words, size) + np.uint64(size)) for size in STEM_BYTES)]
    both = np.unique(np.concatenate([(rows << BUCKET_BITS) | (t >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) for t in terms]))
    return both >> BUCKET_BITS, both & ((1 << BUCKET_BITS) - 1)


@dataclass
class FactorizationMachine:
    """Weights of single terms and of their pairs, for presence of the chosen hash buckets."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, rows: np.ndarray, buckets: np.ndarray, count: int) -> np.ndarray:
        """Probabilities for ``count`` texts given as (row, bucket) pairs."""
        at = np.minimum(np.searchsorted(self.buckets, buckets), max(len(self.buckets) - 1, 0))
        known = self.buckets[at] == buckets if len(self.buckets) else np.zeros(len(buckets), dtype=bool)
        rows, at = rows[known], at[known]
        total = self.bias + np.bincount(rows, self.weights[at], count)
        for factor in self.factors.T:
            total += 0.5 * (np.bincount(rows, factor[at], count) ** 2 - np.bincount(rows, factor[at] ** 2, count))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _telling_buckets(rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The buckets whose presence says most about the label, by a likelihood ratio test."""
    size = 1 << BUCKET_BITS
    with_term = np.bincount(buckets, minlength=size).astype(float)
    positive = np.bincount(buckets, labels[rows], size)
    n, p = len(labels), labels.sum()

    def part(seen, expected):
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)

    gain = sum(
        part(seen, margin * share / n)
        for seen, margin, share in (
            (positive, with_term, p), (with_term - positive, with_term, n - p),
            (p - positive, n - with_term, p), (n - p - with_term + positive, n - with_term, n - p),
        )
    )
    gain[with_term < MIN_DOCUMENTS] = 0
    best = np.argsort(-gain, kind="stable")[:MOST_TERMS]
    return np.sort(best[gain[best] > 0])


def fit_factorization_machine(rows: np.ndarray, buckets: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
    """Minimise the logistic loss over all given texts with Adam, from a fixed start."""
    chosen = _telling_buckets(rows, buckets, labels) if len(labels) else np.zeros(0, np.int64)
    telling = np.zeros(1 << BUCKET_BITS, dtype=bool)
    telling[chosen] = True
    known = telling[buckets]
    x = np.zeros((len(labels), len(chosen)), dtype=np.float32)
    x[rows[known], np.searchsorted(chosen, buckets[known])] = 1
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    start = np.random.default_rng(1).normal(0, 0.05, (len(chosen), FACTORS))
    parameters = [np.array([np.log(rate / (1 - rate))]), np.zeros(len(chosen)), start]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, STEPS + 1 if len(chosen) else 1):
        bias, weights, factors = parameters
        sums = x @ factors.astype(np.float32)
        total = bias + x @ weights.astype(np.float32) + 0.5 * ((sums**2).sum(1) - x @ (factors**2).sum(1).astype(np.float32))
        error = ((1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels) / len(labels)).astype(np.float32)
        by_term = x.T @ error
        gradients = [
            np.array([error.sum()]), by_term + PENALTY * weights,
            x.T @ (error[:, None] * sums) - by_term[:, None] * factors + PENALTY * factors,
        ]
        for parameter, gradient, (first, second) in zip(parameters, gradients, moments):
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient**2 - second)
            parameter -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(chosen, float(parameters[0][0]), parameters[1], parameters[2])


def _collect_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            rows, buckets = document_terms(part.column("text"))
            offsets = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
            terms = pa.ListArray.from_arrays(pa.array(offsets), pa.array(buckets.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), terms], ["doc_id", "label", "terms"])


def toxicity_model(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", most_rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most about ``most_rows`` labelled documents for which ``usable`` (by ``doc_id``) holds."""
    sample = labelled_documents(docs.withColumn("doc_id", F.col("doc_id").cast("long")), labels, label, usable, most_rows)
    table = sample.mapInArrow(_collect_terms, "doc_id long, label int, terms array<int>").toArrow().sort_by("doc_id").combine_chunks()
    terms = table.column("terms").combine_chunks()
    rows = np.repeat(np.arange(table.num_rows, dtype=np.int32), np.diff(terms.offsets.to_numpy()))
    return fit_factorization_machine(rows, terms.flatten().to_numpy(), table.column("label").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    ``labels`` has ``doc_id`` and ``toxic``. Labels of documents whose hashed id leaves the remainder
    ``held_out`` modulo ``folds`` are not learned from. Only the text is an input of a score. Null and
    empty texts get the score of a text without known words; without any labels all scores are 0.5.
    """
    remainder = hash_remainder("doc_id", folds)
    model = docs.sparkSession.sparkContext.broadcast(toxicity_model(docs, labels, remainder != held_out))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                scores = model.value.score(*document_terms(part.column("text")), part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select(
        "doc_id", F.coalesce(remainder == held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
