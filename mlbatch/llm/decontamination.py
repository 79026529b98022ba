"""Removal of benchmark passages from training text with a suffix automaton.

All benchmark items become one automaton over word numbers. A document's words stream through it,
and at every word the automaton's state tells how long a run of words ending there occurs in some
item. Only stretches in which every pair of neighbouring words also occurs in an item are streamed,
as no match can reach beyond them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlbatch.llm.words import ALPHANUMERIC, mix, split_words, text_buffer, text_slices

# Consecutive item words that make a match.
WINDOW = 10

# Largest benchmark for one automaton, as it travels to every executor. Apply a larger one in parts.
MOST_BENCHMARK_BYTES = 64 << 20


def _pair_hashes(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(31) + mix(words[1:]))


class BenchmarkAutomaton:
    """A suffix automaton of all items, with the items in which each long enough match occurs."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int = WINDOW):
        """``items`` holds an id and the word hashes of each item; items without words are left out."""
        items = [(key, words) for key, words in items if len(words)]
        self.window = window
        self.shortest = min([window, *(len(words) for _, words in items)])
        self.vocabulary = np.unique(np.concatenate([w for _, w in items])) if items else np.zeros(0, np.uint64)
        self.pairs = np.unique(np.concatenate([_pair_hashes(w) for _, w in items])) if items else np.zeros(0, np.uint64)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set] = [set()]
        self.endings: list[list[tuple[int, str | None]]] = [[]]
        for number, (key, words) in enumerate(items):
            self._add(np.searchsorted(self.vocabulary, words).tolist(), key, number)
        self._spread_items()

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        self.items.append(set())
        self.endings.append([])
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the string that ``state`` followed by ``word`` spells, cut off if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, words: list[int], key: str | None, number: int) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1, 0, {}), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
            self.items[last].add((number, key))
        if len(words) < self.window:
            self.endings[last].append((len(words), (number, key)))

    def _spread_items(self) -> None:
        """Pass each state's items on to its suffixes, and find each state's nearest whole short item."""
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        for state in reversed(order):
            if self.length[self.link[state]] >= self.window:
                self.items[self.link[state]] |= self.items[state]
        self.whole = [0] * len(self.length)
        for state in order:
            self.whole[state] = state if self.endings[state] else self.whole[self.link[state]]

    def scan(self, words: np.ndarray) -> tuple[np.ndarray, set]:
        """Mark the words of one text that lie in a match, and name the items that match."""
        hit, found = np.zeros(len(words), dtype=bool), set()
        if not len(self.vocabulary) or len(words) < self.shortest:
            return hit, found
        numbers = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[numbers] == words
        joined = known[:-1] & known[1:]
        at = np.flatnonzero(joined)
        if len(at):
            pairs = _pair_hashes(words)[at]
            place = np.minimum(np.searchsorted(self.pairs, pairs), max(len(self.pairs) - 1, 0))
            joined[at] = self.pairs[place] == pairs if len(self.pairs) else False
        breaks = np.flatnonzero(~joined) + 1
        starts, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(words)]])
        long_enough = (ends - starts >= self.shortest) & known[starts]
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            self._stream(numbers[start:end].tolist(), start, hit, found)
        return hit, found

    def _stream(self, words: list[int], origin: int, hit: np.ndarray, found: set) -> None:
        state = size = 0
        window, link, length = self.window, self.link, self.length
        for at, word in enumerate(words, origin + 1):
            while state and word not in self.next[state]:
                state = link[state]
                size = length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            # Keep to the shortest string that still holds the longest match.
            if size >= window:
                hit[at - size : at] = True
                holder = state
                while length[link[holder]] >= window:
                    holder = link[holder]
                found |= self.items[holder]
            whole = self.whole[state]
            while whole:
                for words_in_item, item in self.endings[whole]:
                    if words_in_item <= size:
                        hit[at - words_in_item : at] = True
                        found.add(item)
                whole = self.whole[link[whole]]


def build_automaton(benchmark: DataFrame, window: int = WINDOW) -> BenchmarkAutomaton:
    """The automaton of a benchmark table (``item_id``, ``text``), built where the job is submitted."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text; apply it in parts of {MOST_BENCHMARK_BYTES} at most")
    table = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").toArrow().combine_chunks()
    data, bounds = text_buffer(table.column("text"))
    words = split_words(data, bounds, ALPHANUMERIC)
    return BenchmarkAutomaton(
        [(key, words.hashes[a:b]) for key, a, b in zip(table.column("item_id").to_pylist(), words.first[:-1], words.first[1:])], window
    )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the benchmark text in every document.

    A window is ``window`` consecutive words of an item, or all words of a shorter one; a document
    word inside any occurrence of a window is hit. Words are runs of ASCII letters, digits and
    characters beyond ASCII, A-Z lower-cased. Returns ``doc_id``, ``n_words``, ``n_hit`` and
    ``item_ids`` (text, sorted, each once), one row per input row. Null and empty texts have no
    words; an empty benchmark hits nothing; items without an id hit words but are not listed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(build_automaton(benchmark, window)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = pickle.loads(shared.value)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                words = split_words(*text_buffer(rows.column("text")), ALPHANUMERIC)
                scans = [automaton.scan(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"), pa.array(np.diff(words.first), pa.int64()),
                        pa.array([int(hit.sum()) for hit, _ in scans], pa.int64()),
                        pa.array([sorted({key for _, key in found if key is not None}) for _, found in scans], pa.list_(pa.string())),
                    ],
                    ["doc_id", "n_words", "n_hit", "item_ids"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, n_words long, n_hit long, item_ids array<string>"
    )


def _clean(automaton: BenchmarkAutomaton, text: str, most_coverage: float) -> str | None:
    """The text without its hit words, or None when they are more than the allowed share.

    A cut can bring two halves of a passage together, so the result is scanned again.
    """
    total = removed = 0
    while True:
        data, bounds = text_buffer(pa.array([text], pa.large_string()))
        words = split_words(data, bounds, ALPHANUMERIC)
        hit, _ = automaton.scan(words.hashes)
        total = total or len(hit)
        if not hit.any():
            return text
        removed += int(hit.sum())
        if removed > most_coverage * total:
            return None
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
        kept, at = [], 0
        for first, last in zip(edges[::2], edges[1::2]):
            kept.append(data[at : words.starts[first]].tobytes())
            at = words.ends[last - 1]
        text = b"".join([*kept, data[at:].tobytes()]).decode()


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_coverage: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of the texts, and drop documents that mostly consist of them.

    Spans of hit words (see ``benchmark_matches``) go; a document of which more than
    ``most_coverage`` of the words are hit goes as a whole. All other rows and columns stay, and
    ``n_chars``, if present, follows the text. Documents without a match are unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(build_automaton(benchmark, window)))
    place = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = pickle.loads(shared.value)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                column = rows.column("text")
                words = split_words(*text_buffer(column), ALPHANUMERIC)
                changed = {
                    i: _clean(automaton, column[i].as_py(), most_coverage)
                    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:]))
                    if automaton.scan(words.hashes[a:b])[0].any()
                }
                if changed:
                    texts = column.to_pylist()
                    for i, text in changed.items():
                        texts[i] = text
                    rows = rows.set_column(place, "text", pa.array(texts, column.type))
                    rows = rows.filter(pa.array([i not in changed or changed[i] is not None for i in range(rows.num_rows)]))
                yield rows

    out = docs.mapInArrow(cut, docs.schema)
    if "n_chars" in docs.columns:
        same = F.col("text").isNull() | (F.length("text") == F.col("n_chars"))
        out = out.withColumn("n_chars", F.when(same, F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return out
