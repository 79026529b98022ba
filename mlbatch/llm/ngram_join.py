"""Join of documents whose sets of word n-grams overlap, by Jaccard similarity.

The document by n-gram incidence matrix is multiplied with its transpose, but only in those blocks
that can hold a similar pair:

1. Documents with equal sets collapse into one row, whatever their number.
2. A document of which more than a fifth of the n-grams occur nowhere else cannot reach the
   threshold with anything, so it leaves. That removes nearly all text and all documents that share
   only a common passage.
3. Similar sets must share one of their first n-grams in a fixed order (as many as may differ, plus
   one). The most widespread n-grams come last in that order, so that phrases which many different
   documents use bring few of them together. Each of the first n-grams names the most typical document that holds it, and all documents that
   meet under one name form a group. Every document is first compared with the most typical one that
   it meets under. A group that these links connect is settled; in others, all pairs are compared but
   those inside the largest connected part. Large groups are cut into blocks, and each pair of blocks
   is multiplied on its own.
4. A block product accumulates overlap counts over slabs of n-grams, drops pairs below the bound
   that their sizes set, and returns a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlbatch.llm.components import connected_components
from mlbatch.llm.tables import broadcast_if_small, delete_past_shuffles, salted_join, saved
from mlbatch.llm.words import SPACED, shingle_hashes, split_words, text_buffer, text_slices

# Words in an n-gram.
WIDTH = 5

# Two sets are similar when 9 * overlap >= 4 * (sum of sizes), which is a Jaccard index of 0.8.
# It follows that at most a fifth of either set lies outside the other.
OVERLAP_FACTOR, SIZE_FACTOR, MAY_DIFFER = 9, 4, 5

# Share of all n-grams, by hash, over which the first count of unique ones runs.
SCREENED_SHARE = 0.3

# At most so many n-grams, each in at least so many sets, are put last.
WIDESPREAD_GRAMS, WIDESPREAD_IN = 250_000, 8

# Documents and n-grams of one block.
BLOCK_ROWS, BLOCK_GRAMS = 1024, 1_000_000

# N-grams multiplied at a time.
SLAB = 2048


def _gram_sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The sorted distinct n-gram hashes of every text, a slice of rows at a time."""
    for rows in text_slices(batch, "text"):
        words = split_words(*text_buffer(rows.column("text")), SPACED)
        yield rows, [
            np.unique(shingle_hashes(words.hashes[a:b], WIDTH).view(np.int64))
            for a, b in zip(words.first[:-1], words.first[1:])
        ]


def _set_keys(sets: list[np.ndarray]) -> np.ndarray:
    return np.array([s.sum() if len(s) else 0 for s in sets], dtype=np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, sets in _gram_sets(batch):
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), sizes, pa.array(_set_keys(sets))], ["doc_id", "n_shingles", "set_key"]
            )


def _screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    limit = int(-(2**63) + SCREENED_SHARE * 2**64)
    for batch in batches:
        for _, sets in _gram_sets(batch):
            low = [s[: np.searchsorted(s, limit)] for s in sets]
            owners = np.repeat(_set_keys(sets), [len(s) for s in low])
            grams = np.concatenate(low) if low else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(owners)], ["gram", "owner"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-grams of every set that ``set_key`` asks for, once for each task that meets it."""
    seen = set()
    for batch in batches:
        for rows, sets in _gram_sets(batch):
            nodes = []
            for i, (key, asked) in enumerate(zip(_set_keys(sets).tolist(), rows.column("set_key").to_pylist())):
                if key == asked and key not in seen:
                    seen.add(key)
                    nodes.append((key, i))
            sets = [sets[i] for _, i in nodes]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            grams = pa.array(np.concatenate(sets) if sets else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array([key for key, _ in nodes], pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), grams)],
                ["node", "grams"],
            )


def _unique_counts(rows: DataFrame) -> DataFrame:
    """Per owner, the number of its n-grams that no other owner has."""
    return (
        rows.groupBy("gram").agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
        .where("owner = last").groupBy("owner").agg(F.count("*").alias("n_unique"))
    )


def _gram_holders(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per node, the number of its n-grams that no other node has; and the n-grams that many nodes have.

    Both come from one grouping of all n-grams.
    """
    grams = (
        sets.select(F.explode("grams").alias("gram"), "node").groupBy("gram")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"), F.count("*").alias("holders"))
    )
    alone = F.col("node") == F.col("last")
    found = saved(
        grams.where(alone | (F.col("holders") >= WIDESPREAD_IN))
        .select(alone.alias("alone"), F.when(alone, F.col("node")).otherwise(F.col("gram")).alias("key"), "holders")
        .groupBy("alone", "key").agg(F.count("*").alias("n_unique"), F.max("holders").alias("holders"))
    )
    return found.where("alone").select(F.col("key").alias("owner"), "n_unique"), found.where("NOT alone").select(F.col("key").alias("gram"), "holders")


def _most_widespread(grams: DataFrame) -> np.ndarray:
    """The n-grams with the most holders, in ascending order: all from some power of two on, so that they are few enough."""
    power = F.floor(F.log2("holders")).cast("int")
    least, total = 63, 0
    for row in sorted(grams.groupBy(power.alias("power")).count().collect(), reverse=True):
        total += row["count"]
        if total > WIDESPREAD_GRAMS:
            break
        least = row["power"]
    return np.sort(grams.where(power >= least).select("gram").toArrow().column("gram").to_numpy())


def _reordered(widespread: np.ndarray):
    """Put the widespread n-grams of every set after its others, and keep both in ascending order."""

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch.column("grams")
            grams, sizes = sets.flatten().to_numpy(), pc.list_value_length(sets).to_numpy()
            late = np.isin(grams, widespread)
            order = np.argsort(2 * np.repeat(np.arange(len(sizes)), sizes) + late, kind="stable")
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            sets = pa.ListArray.from_arrays(offsets, pa.array(grams[order]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sets], batch.schema.names)

    return reorder


def _block_links(table: pa.Table) -> pa.Table:
    """Multiply the rows of one pair of blocks and link each row to the first of its component."""
    sizes = pc.list_value_length(table.column("grams")).to_numpy().astype(np.int64)
    _, columns, holders = np.unique(
        table.column("grams").combine_chunks().flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    rows = np.repeat(np.arange(len(sizes)), sizes)
    shared = holders[columns] > 1
    rows, columns = rows[shared], np.unique(columns[shared], return_inverse=True)[1]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    overlap = np.zeros((len(sizes), len(sizes)), dtype=np.int64)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, SLAB):
        a, b = np.searchsorted(columns, [first, first + SLAB])
        slab = np.zeros((len(sizes), SLAB), dtype=np.float32)
        slab[rows[a:b], columns[a:b] - first] = 1
        # Exact, as a slab has few enough columns for 32-bit floats; the sum over all slabs may not.
        overlap += (slab @ slab.T).astype(np.int64)
    linked = OVERLAP_FACTOR * overlap >= SIZE_FACTOR * (sizes[:, None] + sizes[None, :])
    nodes = table.column("node").to_numpy()
    roots, before = nodes, None
    while before is None or (roots != before).any():
        before = roots
        roots = np.minimum(roots, np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
    moved = roots != nodes
    return pa.table({"a": nodes[moved], "b": roots[moved]})


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group the documents whose sets of five-word shingles have a Jaccard index of 0.8 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of bytes other
    than ASCII white space, with A-Z lower-cased, and whole texts count. A text of one to four words
    is one shingle; null, empty and blank texts have none and link with nothing.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that can be
    reached over links, one row for each input row. Rows without a ``doc_id`` take no part and keep
    a null component. Rows that share a ``doc_id`` are compared each with its own text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(docs.mapInArrow(_sign, "doc_id long, n_shingles long, set_key long"))
    classes = saved(
        signed.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("n_shingles", "set_key")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )
    merged = connected_components(_class_links(docs, classes))
    members = saved(
        merged.select("node", "component").union(merged.select("component", "component").distinct())
        .join(classes.select(F.col("set_key").alias("node"), "first_id"), "node")
    )
    groups = salted_join(members, members.groupBy("component").agg(F.min("first_id").alias("component_id")), ["component"])
    moved = (
        classes.join(groups.select(F.col("node").alias("set_key"), "component_id"), "set_key", "left")
        .withColumn("component_id", F.coalesce("component_id", "first_id"))
        .where("copies > 1 OR component_id <> first_id")
        .select("n_shingles", "set_key", "component_id")
    )
    return salted_join(signed, moved, ["n_shingles", "set_key"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Drop every document that is similar to one with a smaller ``doc_id``, directly or over others.

    Of each group the document with the smallest ``doc_id`` stays, with all its columns. Rows that
    repeat a ``doc_id`` count as one document, which is dropped only if others hold all its texts;
    rows without one stay.
    """
    groups = similar_documents(docs)
    ends = saved(groups.groupBy("doc_id").agg(F.max("component_id").alias("last")).where("last < doc_id").select("doc_id"))
    return docs.join(broadcast_if_small(ends), "doc_id", "left_anti").select(*docs.columns)


def _class_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between classes of equal sets that span every group of similar ones.

    A class goes by its ``set_key``, as several texts may share a ``doc_id``.
    """
    unique = _unique_counts(docs.where("doc_id IS NOT NULL").mapInArrow(_screened, "gram long, owner long"))
    open_classes = saved(
        classes.join(unique, classes.set_key == unique.owner, "left")
        .where(MAY_DIFFER * F.coalesce("n_unique", F.lit(0)) <= F.col("n_shingles"))
        .select(F.col("first_id").alias("doc_id"), "set_key")
    )
    open_classes = broadcast_if_small(open_classes)
    # The first count is the largest shuffle of all.
    delete_past_shuffles(docs.sparkSession)
    sets = saved(
        docs.join(open_classes, "doc_id").select("doc_id", "set_key", "text")
        .mapInArrow(_full_sets, "node long, grams array<long>")
        .select(F.monotonically_increasing_id().alias("row"), "node", F.size("grams").alias("n"), "grams")
    )
    unique, widespread = _gram_holders(sets)
    # Several tasks may have read repeats of a row, of which one is enough. Only narrow rows are compared for that.
    once = sets.groupBy("node").agg(F.min("row").alias("row"), F.first("n").alias("n"))
    chosen = saved(
        once.join(unique, once.node == unique.owner, "left")
        .select("row", F.coalesce("n_unique", F.lit(0)).alias("n_unique"), "n").where(MAY_DIFFER * F.col("n_unique") <= F.col("n"))
    )
    delete_past_shuffles(docs.sparkSession)
    sets = sets.join(broadcast_if_small(chosen.drop("n")), "row").select("node", "n_unique", "n", "grams")
    ordered = sets.mapInArrow(_reordered(_most_widespread(widespread)), "node long, n_unique long, n int, grams array<long>")
    return _group_links(saved(ordered))


def _similar(overlap: Column, size: Column, other: Column) -> Column:
    return OVERLAP_FACTOR * overlap.cast("long") >= SIZE_FACTOR * (size.cast("long") + other)


def _group_links(sets: DataFrame) -> DataFrame:
    leading = sets.select(
        "node", "n", (F.col("n_unique") / F.col("n")).alias("rarity"),
        F.explode(F.slice("grams", F.lit(1), F.floor(F.col("n") / MAY_DIFFER).cast("int") + 1)).alias("gram"),
    )
    typical = saved(
        leading.groupBy("gram").agg(F.min(F.struct("rarity", "node")).alias("typical"), F.count("*").alias("rows"))
        .where("rows > 1").select("gram", F.col("typical.node").alias("meeting"), F.col("typical.rarity").alias("place"))
    )
    named, leading = broadcast_if_small(typical), leading.select("gram", "node", "n")
    # Beyond a broadcast, common n-grams are dealt over several tasks.
    visits = leading.join(named, "gram") if named is not typical else salted_join(leading, typical, ["gram"])
    visits = saved(visits.select("meeting", "place", "node", "n").distinct())
    direct = _direct_links(sets, visits)
    return direct.unionByName(_meeting_links(sets, _unsettled(visits, direct)))


def _direct_links(sets: DataFrame, visits: DataFrame) -> DataFrame:
    """Link every set to the most typical of the documents that it meets under, if they are similar."""
    first = visits.groupBy("node").agg(F.min(F.struct("place", "meeting")).alias("first")).select("node", F.col("first.meeting").alias("meeting"))
    guests = sets.join(broadcast_if_small(saved(first.where("node <> meeting"))), "node").select("node", "n", "grams", "meeting")
    hosts = sets.select(F.col("node").alias("meeting"), F.col("n").alias("host_n"), F.col("grams").alias("host"))
    overlap = F.size(F.array_intersect("grams", "host"))
    return saved(guests.join(hosts, "meeting").where(_similar(overlap, F.col("n"), F.col("host_n"))).select(F.col("node").alias("a"), F.col("meeting").alias("b")))


def _unsettled(visits: DataFrame, links: DataFrame) -> DataFrame:
    """The visits of groups whose members are not all connected yet.

    ``linked`` marks the members of each group's largest component, which need not meet each other.
    """
    components = broadcast_if_small(connected_components(links))
    placed = saved(visits.join(components, "node", "left").select("meeting", "node", "n", F.coalesce("component", "node").alias("component")))
    largest = (
        placed.groupBy("meeting", "component").agg(F.count("*").alias("rows"))
        .groupBy("meeting").agg(F.max(F.struct("rows", "component")).alias("largest"), F.count("*").alias("components"))
        .where("components > 1").select("meeting", F.col("largest.component").alias("main"))
    )
    return saved(placed.join(broadcast_if_small(saved(largest)), "meeting").select("meeting", "node", "n", (F.col("component") == F.col("main")).alias("linked")))


def _meeting_links(sets: DataFrame, visits: DataFrame) -> DataFrame:
    """Multiply the members of every group, a pair of blocks at a time, and return spanning links."""

    def blocks(which: Column) -> Column:
        rows, grams = F.count_if(which), F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
        return F.ceil(F.greatest(rows / BLOCK_ROWS, grams / BLOCK_GRAMS))

    parts = saved(visits.groupBy("meeting").agg(
        blocks(F.lit(True)).alias("every"), blocks(~F.col("linked")).alias("open"), blocks(F.col("linked")).alias("closed")
    ))
    # Blocks of linked members come after the others, and meet only those. A small group is one block.
    number = F.xxhash64("node")
    own = F.when(F.col("linked"), F.col("open") + F.pmod(number, F.col("closed"))).otherwise(F.pmod(number, F.col("open")))
    last = F.when(F.col("linked"), F.col("open")).otherwise(F.col("open") + F.col("closed")) - 1
    alone = F.col("every") <= 1
    placed = (
        visits.join(broadcast_if_small(parts), "meeting")
        .withColumns({"own": F.when(alone, F.lit(0)).otherwise(own), "last": F.when(alone, F.lit(0)).otherwise(last)})
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last").cast("long"))))
        .select("meeting", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node")
    )
    return (
        sets.select("node", "grams").join(broadcast_if_small(saved(placed)), "node")
        .groupBy("meeting", "low", "high").applyInArrow(_block_links, "a long, b long")
    )
