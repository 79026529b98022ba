"""Quality scores learned from preferences between pairs of documents.

A Bradley-Terry model gives every document a worth such that the better one of a pair is preferred
with the logistic probability of the difference. It is fitted on differences of text measures, and
the scale is then set by a quantile of the scores, so that a fixed score separates good from bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from mlbatch.llm.tables import unused_name
from mlbatch.llm.training_rows import TRAINING_ROWS, hash_remainder, labelled_documents
from mlbatch.llm.words import SPACED, mix, split_words, text_buffer, text_slices

# Classes of bytes of which each text's shares are measured.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!?", b"|",
    b"#$%&*", b"<>{}[]\\/=_", b"'\"()-:;", bytes(range(0x80, 0x100)),
)
_CLASS = np.full(256, len(BYTE_CLASSES), dtype=np.int64)
for _number, _bytes in enumerate(BYTE_CLASSES):
    _CLASS[list(_bytes)] = _number

# Steps into which every measure is cut, and the score from which a document counts as good.
STEPS_PER_MEASURE, GOOD = 12, 0.7
PAIRS, ROUNDS, RATE, PENALTY = 200_000, 300, 0.1, 1e-4


def text_measures(texts: pa.Array) -> np.ndarray:
    """One row of measures per text: shares of byte classes, word lengths and repetition."""
    data, bounds = text_buffer(texts)
    count, sizes = len(texts), np.maximum(np.diff(bounds), 1)
    kinds = len(BYTE_CLASSES) + 1
    owners = np.repeat(np.arange(count) * kinds, np.diff(bounds))
    shares = np.bincount(owners + _CLASS[data], minlength=count * kinds).reshape(count, kinds) / sizes[:, None]
    words = split_words(data, bounds, SPACED)
    n_words = np.diff(words.first)
    rows = np.repeat(np.arange(count), n_words)
    lengths = words.ends - words.starts
    some = np.maximum(n_words, 1)

    def distinct(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.lexsort((hashes, of))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (of[order][1:] != of[order][:-1])
        return np.bincount(of[order][new], minlength=count)

    paired = np.flatnonzero(rows[1:] == rows[:-1])
    pairs = mix(words.hashes[paired]) + words.hashes[paired + 1] if len(paired) else np.zeros(0, np.uint64)
    return np.column_stack([
        shares, np.log1p(n_words), np.bincount(rows, lengths, count) / some,
        np.bincount(rows, lengths <= 3, count) / some, np.bincount(rows, lengths >= 12, count) / some,
        distinct(words.hashes, rows) / some, distinct(pairs, rows[paired]) / np.maximum(n_words - 1, 1),
    ])


@dataclass
class PairwiseRanker:
    """Worth of every step of every measure, and the worth from which a document is good."""

    edges: np.ndarray
    worth: np.ndarray
    threshold: float

    def raw(self, measures: np.ndarray) -> np.ndarray:
        total = np.zeros(len(measures))
        for column, edges, worth in zip(measures.T, self.edges, self.worth):
            total += worth[np.searchsorted(edges, column, side="right")]
        return total

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Worth on a scale from 0 to 1, with the threshold at ``GOOD``."""
        return 1 / (1 + np.exp(-np.clip(self.raw(measures) - self.threshold + np.log(GOOD / (1 - GOOD)), -30, 30)))


def fit_pairwise_ranker(measures: np.ndarray, labels: np.ndarray) -> PairwiseRanker:
    """Fit on random pairs of a good and a bad document; with one kind only, all worths are equal."""
    steps = np.linspace(0, 1, STEPS_PER_MEASURE + 1)[1:-1]
    edges = np.quantile(measures, steps, axis=0).T if len(measures) else np.zeros((0, len(steps)))
    worth = np.zeros((len(edges), STEPS_PER_MEASURE))
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        return PairwiseRanker(edges, worth, 0.0 if len(good) or not len(bad) else 1.0)
    places = np.column_stack([
        np.searchsorted(e, column, side="right") + i * STEPS_PER_MEASURE for i, (column, e) in enumerate(zip(measures.T, edges))
    ])
    draw = np.random.default_rng(1)
    better, worse = draw.choice(good, PAIRS), draw.choice(bad, PAIRS)
    flat, first, second = worth.reshape(-1), np.zeros(worth.size), np.zeros(worth.size)
    for step in range(1, ROUNDS + 1):
        raw = flat[places].sum(1)
        error = -1 / (1 + np.exp(np.clip(raw[better] - raw[worse], -30, 30))) / PAIRS
        by_document = np.bincount(better, error, len(labels)) - np.bincount(worse, error, len(labels))
        gradient = np.bincount(places.ravel(), np.repeat(by_document, places.shape[1]), worth.size) + PENALTY * flat
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        flat -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    ranker = PairwiseRanker(edges, worth, 0.0)
    ranker.threshold = float(np.quantile(ranker.raw(measures), len(bad) / len(labels)))
    return ranker


def _measure_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            measures = text_measures(part.column("text"))
            rows = pa.FixedSizeListArray.from_arrays(pa.array(measures.ravel()), measures.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), rows], ["doc_id", "label", "measures"])


def quality_model(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", most_rows: int = TRAINING_ROWS) -> PairwiseRanker:
    """Fit on at most about ``most_rows`` labelled documents for which ``usable`` (by ``doc_id``) holds."""
    sample = labelled_documents(docs.withColumn("doc_id", F.col("doc_id").cast("long")), labels, label, usable, most_rows)
    table = sample.mapInArrow(_measure_labelled, "doc_id long, label int, measures array<double>").toArrow().sort_by("doc_id").combine_chunks()
    flat = table.column("measures").combine_chunks().flatten().to_numpy()
    return fit_pairwise_ranker(flat.reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, 0)), table.column("label").to_numpy())


def add_quality_score(docs: DataFrame, model: PairwiseRanker, name: str = "quality_score") -> DataFrame:
    """Append a score (0 to 1) to every row; null and empty texts are scored as such."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                scores = pa.array(shared.value.score(text_measures(part.column("text"))))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, name])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    ``labels`` has ``doc_id`` and ``quality``. Labels of documents whose hashed id leaves the remainder
    ``held_out`` modulo ``folds`` are not learned from. Only the text is an input of a score. Without
    labels of both kinds all documents get the same score.
    """
    remainder = hash_remainder("doc_id", folds)
    model = quality_model(docs, labels, remainder != held_out)
    scored = add_quality_score(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model)
    return scored.select(
        "doc_id", F.coalesce(remainder == held_out, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD).cast("int").alias("predicted"),
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """The rows of ``docs`` that score as good, with all their columns."""
    model = quality_model(docs, labels, hash_remainder("doc_id", folds) != held_out)
    score = unused_name(docs, "quality_score")
    return add_quality_score(docs, model, score).where(F.col(score) >= GOOD).drop(score)
