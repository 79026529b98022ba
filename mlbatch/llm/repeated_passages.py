"""Removal of long passages that an earlier document already holds.

Equal passages are found among suffixes, the texts from a word onwards. Two suffixes that start with
the same ``window`` words meet in one node of a suffix tree at that depth. One tree of everything
would be too large, so suffixes are split by a prefix of a variable length:

1. Neighbouring windows are represented by their least run of ``ANCHOR`` words (by hash), so equal
   windows have an equal representative. Only runs that several documents hold go further.
2. Suffixes of one run go to one group together, as a short segment of words, and many runs share a
   group that fits in memory. There, the suffix tree is built down to the depth of a window; a node
   that suffixes of several documents reach is a repeat, and neighbouring ones make it maximal.
3. A run that very many documents hold would make too large a tree. Its suffixes are split by a whole
   window as their prefix instead. Each subtree is then a single node, whose smallest document is an
   ordinary aggregate.

Documents whose texts are equal as a whole are settled by the whole text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlbatch.llm.tables import broadcast_if_small
from mlbatch.llm.words import SPACED, mix, split_words, text_buffer, text_slices
from mlbatch.session import scratch_path

WINDOW, ANCHOR = 50, 16

# Words in the trees of one group, on average, and the most segments of one run that go into a tree.
GROUP_WORDS, TREE_SEGMENTS = 1_000_000, 2_000

# Runs that may be sent to every task, together with the documents that hold them; 32 MiB.
SENT_RUNS = 4 << 20

_STEP = np.uint64(0xD6E8FEB86659FD93)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to the shared folder, packed, and go on from there."""
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` consecutive words, by doubling the length of shorter runs."""
    if len(words) < width:
        return np.zeros(0, dtype=np.uint64)
    size = 1
    while size < width:
        step = min(size, width - size)
        words = mix(words[: len(words) - step] * _STEP + words[step:])
        size += step
    return words


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[: len(values) - step], values[step:])
        size += step
    return values


def _representatives(words: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same least run of words: its hash and the first window.

    A last entry tells where the windows end.
    """
    if len(words) < window:
        return np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
    least = _sliding_least(run_hashes(words, anchor), window - anchor + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first].view(np.int64), np.append(first, len(least))


def _each_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Id, text key, hashes of all words and wanted runs (if the rows name any) of every text."""
    for batch in batches:
        for rows in text_slices(batch, "text"):
            words = split_words(*text_buffer(rows.column("text")), SPACED, fold_case=False)
            ids, keys = (rows.column(c).to_numpy() for c in ("doc_id", "text_key"))
            wanted = rows.column("runs") if "runs" in rows.schema.names else None
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                yield ids[i], keys[i], words.hashes[a:b], None if wanted is None else wanted[i].values.to_numpy()


def _packed(found: Iterator[tuple], names: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """Join the rows of many texts, given as id, text key and columns of equal length, into batches."""
    waiting, size = [], 0

    def joined(parts: tuple) -> pa.Array:
        if isinstance(parts[0], list):
            lists = [p for part in parts for p in part]
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in lists])]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists)))
        return pa.array(np.concatenate(parts))

    def flush() -> pa.RecordBatch:
        ids, keys, *columns = zip(*waiting)
        counts = [len(c) for c in columns[0]]
        first = [pa.array(np.repeat(np.array(c, np.int64), counts)) for c in (ids, keys)]
        return pa.RecordBatch.from_arrays([*first, *map(joined, columns)], ["doc_id", "text_key", *names])

    for row in found:
        waiting.append(row)
        size += sum(map(len, row[-1])) if isinstance(row[-1], list) else len(row[-1])
        if size > 1 << 18:
            yield flush()
            waiting, size = [], 0
    if waiting:
        yield flush()


def _runs_of_documents(window: int, anchor: int):
    """All runs of every text, and how many there are."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs():
            for doc, key, words, _ in _each_text(batches):
                if len(words) >= window:
                    # The text as a whole is one more run, so that equal texts are found in the same way.
                    found = np.append(np.unique(_representatives(words, window, anchor)[0]), key)
                    yield doc, key, found, np.full(len(found), len(found))

        return _packed(runs(), ("run", "n_runs"))

    return find


def _segments(window: int, anchor: int):
    """The words of all windows that a wanted run represents, one row for each stretch of them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def segments():
            for doc, key, words, wanted in _each_text(batches):
                runs, first = _representatives(words, window, anchor)
                chosen = np.flatnonzero(np.isin(runs, wanted))
                if len(chosen):
                    yield doc, key, runs[chosen], first[chosen], [words[first[c] : first[c + 1] + window - 1].view(np.int64) for c in chosen]

        return _packed(segments(), ("run", "first", "words"))

    return cut


def _single_windows(window: int, anchor: int):
    """One row, with its hash, for each window that a wanted run represents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def windows():
            for doc, key, words, wanted in _each_text(batches):
                runs, first = _representatives(words, window, anchor)
                sizes = np.diff(first)
                at = np.flatnonzero(np.repeat(np.isin(runs, wanted), sizes))
                if len(at):
                    yield doc, key, np.repeat(runs, sizes)[at], at, run_hashes(words, window)[at].view(np.int64)

        return _packed(windows(), ("run", "first", "prefix"))

    return cut


def _nodes_at(words: np.ndarray, depth: int) -> np.ndarray:
    """Name the suffix tree's node at ``depth`` words for the suffix from every word.

    Nodes at one depth are the classes of suffixes that start alike. Those at twice the depth follow
    from pairs of them, so a few sorts lead down to any depth.
    """
    names, size = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while size < depth:
        step = min(size, depth - size)
        pairs = names[: len(names) - step] * (len(words) + 1) + names[step:]
        names, size = np.unique(pairs, return_inverse=True)[1].astype(np.int64), size + step
    return names


def _repeats_in_group(window: int):
    def find(table: pa.Table) -> pa.Table:
        lists = table.column("words").combine_chunks()
        bounds = lists.offsets.to_numpy().astype(np.int64)
        words = lists.values.to_numpy()[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        nodes = _nodes_at(words, window)
        # Suffixes shorter than a window end before that depth and cross into the next segment.
        sizes = np.diff(bounds) - window + 1
        segment = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        nodes = nodes[bounds[segment] + place]
        docs = table.column("doc_id").to_numpy()[segment]
        least = np.full(nodes.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, nodes, docs)
        repeated = least[nodes] < docs
        # Neighbouring repeated windows of a segment are one passage.
        before = np.concatenate([[False], repeated[:-1]]) & (place > 0)
        after = np.concatenate([repeated[1:], [False]]) & np.concatenate([place[1:] > 0, [False]])
        opens, closes = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & ~after)
        start = table.column("first").to_numpy()[segment] + place
        return pa.table({
            "doc_id": docs[opens], "text_key": table.column("text_key").to_numpy()[segment[opens]],
            "start": start[opens], "end": start[closes] + window,
        })

    return find


def repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """The passages of every document that a document with a smaller ``doc_id`` holds as well.

    Returns ``doc_id``, ``text_key`` (a hash of the text) and ``passages``, an array of ``start`` and
    ``end`` word positions, whose end is beyond the text's for a text that is repeated as a whole.
    Documents without such a passage have no row.
    """
    anchor = min(anchor, window)
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    found = _stored(texts.mapInArrow(_runs_of_documents(window, anchor), "doc_id long, text_key long, run long, n_runs long"), "runs")
    shared = _stored(
        found.groupBy("run").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("n"))
        .where("least < most").select("run", "least", "n"),
        "shared-runs",
    )
    asked = _stored(
        found.join(broadcast_if_small(shared), "run").groupBy("doc_id", "text_key").agg(
            # All runs of a repeated text are shared, which tells it from one with the same hash by chance.
            (F.max((F.col("run") == F.col("text_key")) & (F.col("least") < F.col("doc_id"))) & (F.count("*") >= F.max("n_runs"))).alias("whole"),
            F.collect_set(F.when((F.col("run") != F.col("text_key")) & (F.col("n") <= TREE_SEGMENTS), F.col("run"))).alias("runs"),
            F.collect_set(F.when((F.col("run") != F.col("text_key")) & (F.col("n") > TREE_SEGMENTS), F.col("run"))).alias("common_runs"),
        ),
        "wanted-runs",
    )

    def wanted(column: str) -> DataFrame:
        rows = asked.where(~F.col("whole") & (F.size(column) > 0)).select("doc_id", "text_key", F.col(column).alias("runs"))
        few = (rows.agg(F.sum(F.size("runs"))).first()[0] or 0) <= SENT_RUNS
        # Repeats of a row give the same passages again, which changes nothing.
        return texts.join(F.broadcast(rows) if few else rows, ["doc_id", "text_key"])

    segment_words = shared.where(F.col("n") <= TREE_SEGMENTS).agg(F.sum("n")).first()[0] or 0
    groups = max(1, segment_words * 2 * window // GROUP_WORDS)
    in_trees = (
        wanted("runs").mapInArrow(_segments(window, anchor), "doc_id long, text_key long, run long, first long, words array<long>")
        .groupBy(F.pmod(F.xxhash64("run"), F.lit(groups)).alias("tree"))
        .applyInArrow(_repeats_in_group(window), "doc_id long, text_key long, start long, end long")
    )
    single = _stored(
        wanted("common_runs").mapInArrow(_single_windows(window, anchor), "doc_id long, text_key long, run long, first long, prefix long"),
        "common-windows",
    )
    nodes = single.groupBy("run", "prefix").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    nodes = _stored(nodes.where("least < most").drop("most"), "common-nodes")
    in_nodes = (
        single.join(broadcast_if_small(nodes), ["run", "prefix"]).where("least < doc_id")
        .select("doc_id", "text_key", F.col("first").alias("start"), (F.col("first") + window).alias("end"))
    )
    whole = asked.where("whole").select("doc_id", "text_key", F.lit(0).cast("long").alias("start"), F.lit(2**62).alias("end"))
    return _stored(
        in_trees.unionByName(in_nodes).unionByName(whole)
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("passages")),
        "passages",
    )


def _without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, "text"):
            data, bounds = text_buffer(rows.column("text"))
            words = split_words(data, bounds, SPACED, fold_case=False)
            kept = np.ones(len(words.starts), dtype=bool)
            for i, passages in enumerate(rows.column("passages")):
                if passages.is_valid:
                    first, last = words.first[i], words.first[i + 1]
                    for start, end in zip(*(passages.values.field(name).to_numpy().tolist() for name in ("start", "end"))):
                        kept[first + start : min(first + end, last)] = False
            # Keep the bytes of each kept word, and the white space after it as a space if another one follows.
            owners = np.repeat(np.arange(rows.num_rows), np.diff(words.first))
            at = np.flatnonzero(kept)
            followed = at[:-1][owners[at][1:] == owners[at][:-1]]
            change = np.zeros(len(data) + 1, dtype=np.int8)
            change[words.starts[at]] += 1
            change[words.ends[at]] -= 1
            stays = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
            stays[words.ends[followed]] = True
            out = data.copy()
            out[words.ends[followed]] = 0x20
            total = np.concatenate([[0], np.cumsum(stays, dtype=np.int64)])[bounds]
            texts = pa.LargeStringArray.from_buffers(rows.num_rows, pa.py_buffer(total), pa.py_buffer(out[stays]))
            counts = np.diff(words.first)
            left = np.bincount(owners[at], minlength=rows.num_rows)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(counts - left, pa.int64()), texts.cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word inside ``window`` consecutive words that start in an earlier document too.

    ``docs`` needs ``doc_id`` and ``text``. Words are runs of characters other than ASCII white space,
    compared unchanged; earlier means a smaller ``doc_id``, and texts are compared as they come in, not
    as they are left. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that stay
    joined by one space, one row for each input row. Null and empty texts have no words. Rows without a
    ``doc_id`` take no part and keep all words; rows that share one do not remove each other's words.
    """
    passages = repeated_passages(docs, window)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("text_key", F.xxhash64("text"))
    joined = texts.join(broadcast_if_small(passages), ["doc_id", "text_key"], "left").select("doc_id", "text", "passages")
    return joined.mapInArrow(_without_passages, "doc_id long, n_words long, n_removed long, text string")
