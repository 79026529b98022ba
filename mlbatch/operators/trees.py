"""Random forests over hashed token counts, grown one level of all trees at a time.

Posts hold few of the hashed buckets, so each pass over them counts only the buckets that a post has:
the posts of each label per tree, node, bucket and number of tokens. Spark adds the counts up and picks
the best split of every node; only the splits, whose number the depth limits, reach the driver.

What is random depends on the seed, the post, the tree and the node alone. A forest is therefore the same
however its posts are laid out, and its first trees, cut at some depth, are the forest that fewer or
lower trees would have given.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Posts looked at together, and counted cells that a task holds before it adds them up.
CHUNK_ROWS, HELD_CELLS = 384, 1 << 21

# Ways in which the buckets of a level are dealt into groups to choose from.
SHUFFLES = 8

# Groups of nodes whose splits are picked together.
NODE_GROUPS = 64

# Bits of a cell: a post's number of tokens in the bucket, its label, and how often a tree drew it.
COUNT_BITS, DRAWN_BITS = 32, 4

CELL_SCHEMA = "part int, cell long, n long"
SPLIT_SCHEMA = "node long, slot long, least long, gain double, right_0 long, right_1 long"


@dataclass(frozen=True)
class Trees:
    """Binary trees as arrays over (tree, node), where node i has the children 2i + 1 and 2i + 2.

    A post with at least ``least`` tokens in ``bucket`` goes right; ``bucket`` is ``num_features`` where a node
    does not split. ``stats`` has the drawn posts of either label.
    """

    num_features: int
    bucket: np.ndarray
    least: np.ndarray
    gain: np.ndarray
    stats: np.ndarray

    @property
    def positive(self) -> np.ndarray:
        """The share of positive posts in every node."""
        return self.stats[..., 1] / np.maximum(self.stats.sum(axis=-1), 1)

    def cut(self, num_trees: int, max_depth: int) -> Trees:
        """The first trees down to ``max_depth``, without splits whose two ends predict the same label."""
        nodes = 2 ** (max_depth + 1) - 1
        bucket, stats = self.bucket[:num_trees, :nodes].copy(), self.stats[:num_trees, :nodes]
        bucket[:, nodes // 2 :] = self.num_features
        predicted = stats[..., 1] > stats[..., 0]
        for node in range(nodes // 2 - 1, -1, -1):
            left, right = 2 * node + 1, 2 * node + 2
            ends = (bucket[:, left] == self.num_features) & (bucket[:, right] == self.num_features)
            bucket[ends & (predicted[:, left] == predicted[:, right]), node] = self.num_features
        return Trees(self.num_features, bucket, self.least[:num_trees, :nodes], self.gain[:num_trees, :nodes], stats)


def _drawn_times() -> np.ndarray:
    """How often a bootstrap sample holds a post (Poisson with mean 1), for each 16-bit random number."""
    chances = np.exp(-1) / np.cumprod([1.0, *range(1, 12)])
    return np.searchsorted(np.cumsum(chances), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


DRAWN_TIMES = _drawn_times()


def _draws(draws: np.ndarray, num_trees: int) -> np.ndarray:
    """How often each post (rows) was drawn by each tree (columns); ``draws`` has a random long per post."""
    words = -(-num_trees // 4)
    mixed = draws.view(np.uint64)[:, None] + np.arange(1, words + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return DRAWN_TIMES.take(mixed.view(np.uint16)[:, :num_trees])


def _bootstrap(draws: np.ndarray, num_trees: int) -> np.ndarray:
    """How often each tree (rows) drew each post (columns)."""
    return np.ascontiguousarray(_draws(draws, num_trees).T)


@dataclass(frozen=True)
class _Posts:
    """Some posts with their non-zero bucket counts: entry i belongs to post ``row[i]``."""

    columns: pa.RecordBatch
    row: np.ndarray
    bucket: np.ndarray
    count: np.ndarray

    def column(self, name: str) -> np.ndarray:
        return self.columns.column(name).to_numpy(zero_copy_only=False)


def _posts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Posts]:
    for batch in batches:
        for first in range(0, batch.num_rows, CHUNK_ROWS):
            rows = batch.slice(first, CHUNK_ROWS)
            buckets = rows.column("buckets")
            sizes = np.diff(buckets.offsets.to_numpy())
            counts = rows.column("counts").flatten().to_numpy().astype(np.int64)
            yield _Posts(rows, np.repeat(np.arange(len(sizes)), sizes), buckets.flatten().to_numpy().astype(np.int64), counts)


def _walk(posts: _Posts, trees: Trees, depth: int, tree: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The places of posts among the nodes of level ``depth``, for pairs of a tree and a post.

    Where a tree ends earlier, posts go on to the left.
    """
    width, nodes = trees.num_features + 1, trees.bucket.shape[1]
    counts = np.zeros(posts.columns.num_rows * width, np.min_scalar_type(int(posts.count.max(initial=0))))
    counts[posts.row * width + posts.bucket] = posts.count
    bucket, least, start = trees.bucket.ravel().astype(np.int64), trees.least.ravel(), row * width
    node = tree * nodes
    step = 1 - node
    for _ in range(depth):
        cell = bucket.take(node, mode="clip")
        cell += start
        right = counts.take(cell, mode="clip") >= least.take(node, mode="clip")
        node *= 2
        node += step
        node += right
    return node + step - 2**depth


def _root_totals(num_trees: int):
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((num_trees, 2), np.int64)
        for posts in _posts(batches):
            drawn, positive = _bootstrap(posts.column("draw"), num_trees), posts.column("positive")
            found += np.stack([drawn[:, ~positive].sum(axis=1), drawn[:, positive].sum(axis=1)], axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(num_trees)), pa.array(found[:, 0]), pa.array(found[:, 1])], ["tree", "n_0", "n_1"])

    return totals


@dataclass(frozen=True)
class _Choices:
    """The buckets that the nodes of a level may split on, at least as many as the root of their number.

    A shuffle deals all buckets into groups, and each node draws one group. Every ``SHUFFLES``-th tree uses the
    same shuffle, so that a post's buckets are sorted by group only once for all of them. ``group`` and ``slot`` say
    by shuffle where each bucket lies, ``members`` which bucket lies there, and ``drawn`` has each node's group.
    """

    group: np.ndarray
    slot: np.ndarray
    members: np.ndarray
    drawn: np.ndarray


def _choices(seed: int, num_trees: int, depth: int, num_features: int) -> _Choices:
    groups = num_features // int(np.ceil(np.sqrt(num_features)))
    order = np.stack([np.random.default_rng((seed, depth, i)).permutation(num_features) for i in range(SHUFFLES)])
    place, shuffle = np.arange(num_features), np.arange(SHUFFLES)[:, None]
    group, slot = np.empty_like(order), np.empty_like(order)
    group[shuffle, order], slot[shuffle, order] = place % groups, place // groups
    members = np.zeros((SHUFFLES, groups, -(-num_features // groups)), np.int64)
    members[:, place % groups, place // groups] = order
    drawn = [np.random.default_rng((seed, depth, SHUFFLES, tree)).integers(groups, size=2**depth) for tree in range(num_trees)]
    return _Choices(group, slot, members, np.stack(drawn))


def _count_cells(trees: Trees, depth: int, is_open: np.ndarray, choices: _Choices, idle: np.ndarray):
    """Count the drawn posts of every open node of a level by bucket, number of tokens and label."""
    num_trees, nodes = is_open.shape
    _, groups, slots = choices.members.shape
    shuffle_of = np.arange(num_trees) % SHUFFLES
    # By bucket and tree. Idle buckets and closed nodes have group numbers of their own, which never meet.
    kind = np.min_scalar_type(groups + 1)
    group_of, slot_of = choices.group[shuffle_of].T.astype(kind), choices.slot[shuffle_of].T.ravel()
    group_of[idle] = groups
    asked = np.where(is_open, choices.drawn, groups + 1).astype(kind).ravel()

    def cells(posts: _Posts) -> np.ndarray:
        """The cells of all drawn posts, with how often they were drawn."""
        times = _draws(posts.column("draw"), num_trees)
        drawn = np.flatnonzero(times)
        row = drawn // num_trees
        tree = drawn - row * num_trees
        node, wanted = np.zeros(times.size, np.int64), np.full(times.size, groups + 1, kind)
        node[drawn] = _walk(posts, trees, depth, tree, row) + tree * nodes
        wanted[drawn] = asked.take(node.take(drawn))
        # Every entry of a post against all trees at once.
        meets = wanted.reshape(times.shape).take(posts.row, axis=0) == group_of.take(posts.bucket, axis=0)
        found = np.flatnonzero(meets)
        entry = found // num_trees
        tree = found - entry * num_trees
        pair = (posts.row * num_trees).take(entry) + tree
        place = node.take(pair) * slots + slot_of.take((posts.bucket * num_trees).take(entry) + tree)
        low = (posts.count << 1 | posts.column("positive").take(posts.row)).take(entry)
        return (place << (COUNT_BITS + 1) | low) << DRAWN_BITS | times.ravel().take(pair)

    def added(cell: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        return cell[first], np.add.reduceat(n, first) if len(first) else first

    def summed(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        packed = np.sort(np.concatenate(held))
        return added(packed >> DRAWN_BITS, packed & (2**DRAWN_BITS - 1))

    def merged(sums: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        cell, n = (np.concatenate(column) for column in zip(*sums))
        order = np.argsort(cell, kind="stable")
        return added(cell[order], n[order])

    def rows(cell: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        part = (cell >> (COUNT_BITS + 1)) // slots % NODE_GROUPS
        return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(cell), pa.array(n)], ["part", "cell", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sums = [], []
        for posts in _posts(batches):
            held.append(cells(posts))
            if sum(map(len, held)) >= HELD_CELLS:
                sums.append(summed(held))
                held = []
                if sum(len(cell) for cell, _ in sums) >= HELD_CELLS:
                    sums = [merged(sums)]
                    # Cells that hardly repeat are left to Spark.
                    if len(sums[0][0]) >= HELD_CELLS // 2:
                        yield rows(*sums.pop())
        if held:
            sums.append(summed(held))
        if sums:
            yield rows(*merged(sums))

    return count


def _gini(negative: np.ndarray, positive: np.ndarray) -> np.ndarray:
    share = positive / np.maximum(negative + positive, 1)
    return 2 * share * (1 - share)


def _pick_splits(stats: np.ndarray, slots: int):
    """The split of each node that lowers the Gini impurity most; ``stats`` has the totals of all nodes."""

    def pick(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("cell").to_numpy())
        cell, n = table.column("cell").to_numpy()[order], table.column("n").to_numpy()[order]
        value = cell >> 1
        first = np.flatnonzero(np.diff(value, prepend=-1))
        value, sides = value[first], [np.add.reduceat(np.where(cell & 1 == side, n, 0), first) for side in (0, 1)]
        feature = value >> COUNT_BITS
        # Posts with at least so many tokens: all from here to the last row of the same node and bucket.
        last = np.searchsorted(feature, feature, side="right")
        sums = [np.concatenate([[0], np.cumsum(side)]) for side in sides]
        right = [total[last] - total[:-1] for total in sums]
        node = feature // slots
        left = [stats[node, side] - right[side] for side in (0, 1)]
        n_right, n_left = right[0] + right[1], left[0] + left[1]
        gain = _gini(*stats[node].T) - (n_left * _gini(*left) + n_right * _gini(*right)) / (n_left + n_right)
        gain[n_left == 0] = 0
        best = np.lexsort([-gain, node])
        best = best[np.flatnonzero(np.diff(node[best], prepend=-1))]
        best = best[gain[best] > 0]
        columns = [node, feature % slots, value & (2**COUNT_BITS - 1), gain, *right]
        return pa.table([pa.array(c[best]) for c in columns], ["node", "slot", "least", "gain", "right_0", "right_1"])

    return pick


def grow_trees(posts: DataFrame, num_features: int, num_trees: int, max_depth: int, seed: int, idle: np.ndarray) -> Trees:
    """Grow trees on bootstrap samples of ``posts``, which is read once per level and should be cached.

    ``posts`` has ``draw``, a random long, ``positive``, and the arrays ``buckets`` and ``counts``. No tree splits
    on the ``idle`` buckets.
    """
    nodes = 2 ** (max_depth + 1) - 1
    trees = Trees(
        num_features, np.full((num_trees, nodes), num_features, np.int32), np.full((num_trees, nodes), 2**31 - 1, np.int32),
        np.full((num_trees, nodes), -1.0), np.zeros((num_trees, nodes, 2), np.int64),
    )
    totals = posts.mapInArrow(_root_totals(num_trees), "tree long, n_0 long, n_1 long").groupBy("tree").agg(F.sum("n_0"), F.sum("n_1"))
    for tree, *stats in totals.collect():
        trees.stats[tree, 0] = stats
    for depth in range(max_depth):
        start, size = 2**depth - 1, 2**depth
        stats = trees.stats[:, start : start + size]
        is_open = (stats > 0).all(axis=-1)
        if not is_open.any():
            break
        choices = _choices(seed, num_trees, depth, num_features)
        cells = posts.mapInArrow(_count_cells(trees, depth, is_open, choices, idle), CELL_SCHEMA)
        # Dealt by groups of nodes first, so that the counts are shuffled only once.
        summed = cells.repartition("part").groupBy("part", "cell").agg(F.sum("n").alias("n"))
        splits = summed.groupBy("part").applyInArrow(_pick_splits(stats.reshape(-1, 2), choices.members.shape[2]), SPLIT_SCHEMA).toArrow()
        place, slot, least, gain, *right = (column.to_numpy() for column in splits.columns)
        tree, place = place // size, place % size
        node, right = start + place, np.stack(right, axis=1)
        trees.bucket[tree, node] = choices.members[tree % SHUFFLES, choices.drawn[tree, place], slot]
        trees.least[tree, node], trees.gain[tree, node] = least, gain
        trees.stats[tree, 2 * node + 1], trees.stats[tree, 2 * node + 2] = trees.stats[tree, node] - right, right
    return trees


def score_posts(posts: DataFrame, forests: Sequence[Trees]) -> DataFrame:
    """``forest`` (its place in ``forests``), ``label`` and ``score``, the trees' summed chances of a positive label."""
    ends = []
    for trees in forests:
        positive = trees.positive
        for node in range(trees.bucket.shape[1] // 2):
            ended = trees.bucket[:, node] == trees.num_features
            positive[ended, 2 * node + 1] = positive[ended, node]
        ends.append(positive[:, trees.bucket.shape[1] // 2 :])

    def is_part(i: int, j: int) -> bool:
        n, pairs = len(ends[i]), ((forests[i].bucket, forests[j].bucket), (forests[i].least, forests[j].least), (ends[i], ends[j]))
        return all(np.array_equal(part, whole[:n]) for part, whole in pairs)

    # Posts walk only once through trees that several forests share.
    wholes = [max((j for j in range(len(ends)) if is_part(i, j)), key=lambda j: len(ends[j])) for i in range(len(ends))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _posts(batches):
            label, chances = pa.array(some.column("positive").astype(np.float64)), {}
            for j in set(wholes):
                tree, row = (pair.ravel() for pair in np.indices((len(ends[j]), some.columns.num_rows)))
                depth = forests[j].bucket.shape[1].bit_length() - 1
                chances[j] = ends[j][tree, _walk(some, forests[j], depth, tree, row)].reshape(len(ends[j]), -1)
            for i, j in enumerate(wholes):
                found = chances[j][: len(ends[i])].sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), i, np.int32)), label, pa.array(found)], ["forest", "label", "score"])

    return posts.mapInArrow(score, "forest int, label double, score double")
