"""Verdicts on web addresses from rules and from the words in host names and paths.

Names such as ``cheapflights`` are cut into words by a unigram model with the Viterbi algorithm; a
multinomial naive Bayes model then weighs the words. Both models are counted over all addresses, word
by word. Only words that occur more than once are kept in memory, at 16 bytes each; the others are known
by their absence. Naive Bayes learns from examples that seed words mark, and so finds the other words
that go with them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlbatch.llm.line_dedup import LOWER, UPPER
from mlbatch.llm.words import split_words, text_buffer

# Words that mark a host as an example of an unwanted site.
SEED_WORDS = (
    "adult", "ads", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "lottery", "malware", "phishing",
    "pills", "poker", "porn", "slots", "spam", "viagra", "warez", "xxx",
)

LONGEST_WORD = 20

# How strongly seed words count as known words when names are cut.
SEED_COUNT = 100

_PARTS = re.compile(r"[^\W_]+")


_ANY_BYTE = np.ones(256, dtype=bool)


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of words, none of them empty."""
    return split_words(*text_buffer(words), _ANY_BYTE).hashes.view(np.int64)


@dataclass
class WordTable:
    """A number for each of many words, which are told apart by their 64-bit hashes, in ascending order."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> WordTable:
        order = np.argsort(hashes)
        return cls(hashes[order], values[order])

    def find(self, hashes: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """The numbers of the given words, and ``otherwise`` for those that are not in the table."""
        if not len(self.hashes):
            return otherwise
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.values[at], otherwise)


class HostSegmenter:
    """Cuts names into their most likely words, given how often each known word was counted."""

    def __init__(self, counts: WordTable):
        self.log_total = float(np.log(counts.values.sum() + 1))
        self.costs = WordTable(counts.hashes, self.log_total - np.log(counts.values))

    def segment(self, name: str) -> list[str]:
        spans = [(start, end) for end in range(1, len(name) + 1) for start in range(max(0, end - LONGEST_WORD), end)]
        # An unseen word costs more with every letter, so that names are not built from scraps.
        unseen = np.array([self.log_total + 2.5 * (end - start) for start, end in spans])
        costs = self.costs.find(word_hashes(pa.array([name[start:end] for start, end in spans], pa.string())), unseen)
        best, back = [0.0] + [np.inf] * len(name), [0] * (len(name) + 1)
        for (start, end), cost in zip(spans, costs.tolist()):
            if best[start] + cost < best[end]:
                best[end], back[end] = best[start] + cost, start
        words, end = [], len(name)
        while end:
            words.append(name[back[end] : end])
            end = back[end]
        return words[::-1]


def _page_words(
    batches: Iterator[pa.RecordBatch], segmenter: HostSegmenter, seeds: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Every batch with the row and the hash of each word, and whether each row's host has a seed word."""
    marks = frozenset(seeds)
    segment = lru_cache(maxsize=50_000)(segmenter.segment)
    for batch in batches:
        words, sizes, marked = [], [], []
        for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
            of_host = [w for part in _PARTS.findall(host) for w in segment(part)]
            of_path = ["0" if part.isdigit() else part for part in _PARTS.findall(path.lower())]
            words += of_host + of_path
            sizes.append(len(of_host) + len(of_path))
            marked.append(not marks.isdisjoint(of_host))
        rows = np.repeat(np.arange(batch.num_rows), np.array(sizes, dtype=np.int64))
        yield batch, rows, word_hashes(pa.array(words, pa.string())), np.array(marked, dtype=bool)


def split_address(url: str) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both empty without ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the (``host/path``, verdict) rules that fits ``host`` and ``path``, as a struct."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _word_counts(addresses: DataFrame) -> WordTable:
    """In how many hosts besides a first each part of host names occurs.

    A part that a single host has is no evidence of a word, as it may be several words joined.
    """
    parts = F.array_distinct(F.regexp_extract_all("host", F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))
    shared = (
        addresses.select("host").distinct().select(F.explode(parts).alias("part"))
        .groupBy("part").count().where("count > 1").toArrow()
    )
    hashes = np.concatenate([word_hashes(shared.column("part")), word_hashes(pa.array(SEED_WORDS))])
    counts = np.concatenate([shared.column("count").to_numpy() - 1, np.full(len(SEED_WORDS), SEED_COUNT)])
    hashes, word = np.unique(hashes, return_inverse=True)
    return WordTable(hashes, np.bincount(word, counts))


@dataclass
class WordOdds:
    """Log odds of an unwanted site: of any site, for each word, and for words that occur only once.

    The latter depend on whether the one page that has the word is marked as unwanted.
    """

    prior: float
    words: WordTable
    once_unmarked: float
    once_marked: float

    def score(self, rows: np.ndarray, hashes: np.ndarray, marked: np.ndarray) -> np.ndarray:
        once = np.where(marked, self.once_marked, self.once_unmarked)
        return self.prior + np.bincount(rows, self.words.find(hashes, once[rows]), len(marked))


def _word_odds(addresses: DataFrame, segmenter: HostSegmenter, seeds: Sequence[str]) -> WordOdds:
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, hashes, marked in _page_words(batches, segmenter, seeds):
            # The null word stands for the page itself.
            words = pa.concat_arrays([pa.nulls(batch.num_rows, pa.int64()), pa.array(hashes)])
            unwanted = np.concatenate([marked, marked[rows]]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([words, pa.array(unwanted)], ["word", "unwanted"])

    found = (
        addresses.where("host <> ''").select("host", "path").mapInArrow(examples, "word long, unwanted long")
        .groupBy("word").agg(F.sum("unwanted").alias("unwanted"), F.count("*").alias("all"))
        # All words that occur once become one row.
        .groupBy(F.col("word").isNull().alias("page"), F.when(F.col("all") > 1, F.col("word")).alias("word"))
        .agg(F.sum("unwanted").alias("unwanted"), F.sum("all").alias("all"), F.count("*").alias("words")).toArrow()
    )
    pages = found.column("page").to_numpy()
    bad, every, words = (found.column(c).to_numpy() for c in ("unwanted", "all", "words"))
    good = every - bad
    # Every word counts once more on either side.
    shift = float(np.log((good + words)[~pages].sum() + 1) - np.log((bad + words)[~pages].sum() + 1))
    repeated = found.column("word").is_valid().to_numpy()
    hashes = found.column("word").drop_null().to_numpy()
    return WordOdds(
        float(np.log((bad[pages].sum() + 1) / (good[pages].sum() + 1))),
        WordTable.of(hashes, np.log(bad[repeated] + 1) - np.log(good[repeated] + 1) + shift),
        shift - float(np.log(2)), shift + float(np.log(2)),
    )


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str]], seeds: Sequence[str] = SEED_WORDS) -> DataFrame:
    """Allow or block every address: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    ``pages`` needs ``page_id`` and ``url``. ``rules`` are (``host/path``, verdict) pairs, a few dozen
    at most; a rule fits its host and all hosts below it, if the path starts with the rule's, and the
    longest fitting one decides. Without a rule an address is blocked when naive Bayes gives it more
    than even odds of being unwanted. ``score`` is the log of these odds. Null addresses and those
    without ``://`` have an empty host and path, score 0 and are allowed.
    """
    host, path = split_address("url")
    addresses = pages.select("page_id", host.alias("host"), path.alias("path"))
    segmenter = HostSegmenter(_word_counts(addresses))
    model = pages.sparkSession.sparkContext.broadcast((segmenter, _word_odds(addresses, segmenter, seeds)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter, odds = model.value
        for batch, rows, hashes, marked in _page_words(batches, segmenter, seeds):
            named = pc.not_equal(batch.column("host"), "").to_numpy(zero_copy_only=False)
            scores = np.where(named, odds.score(rows, hashes, marked), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    key = addresses.schema["page_id"].dataType.simpleString()
    scored = addresses.mapInArrow(score, f"page_id {key}, host string, path string, score double")
    ruled = scored.withColumn("_rule", matching_rule(rules))
    learned = F.when(F.col("score") > 0, "block").otherwise("allow")
    return ruled.select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", learned).alias("verdict"), "score"
    )
