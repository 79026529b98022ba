"""Compression of vectors into short codes, one digit for each part of a vector.

Every part of a vector is replaced by the nearest entry of a small codebook, found by repeated
assignment and averaging in whole numbers. The entries lie in a geometric near-neighbour access tree:
a few entries are split points, every other entry hangs below its nearest one, and each split point
knows the range of its distances to the entries below every other. The distances of a part to the
split points then rule out whole subtrees; integer distances decide among what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlbatch.llm.tables import salted_join, saved

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6

# Split points in each node of the tree.
SPLITS = 4

# Relative error allowed for in distances that are rounded.
SLACK = 1e-9

# Larger components have squares beyond the range of doubles; vectors that hold one take no part.
MOST = 2.0**480

# Totals travel in parts of this many units, as a sum of large components can pass Spark's decimals.
LIMB = 10**18

# Squared distances of components below this size fit 64-bit integers up to 2**15 dimensions.
SMALL = 2**23

VECTORS_AT_A_TIME = 8192


def _squares(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    difference = points - entry
    return (difference * difference).sum(axis=1)


@dataclass
class EntryTree:
    """A geometric near-neighbour access tree over the entries (rows) of one codebook."""

    entries: np.ndarray
    numbers: np.ndarray
    splits: np.ndarray = field(init=False)
    below: list = field(init=False)

    def __post_init__(self) -> None:
        count = len(self.numbers)
        self.splits, self.below = np.arange(min(SPLITS, count)), []
        if count <= SPLITS:
            return
        # Split points that lie far apart: each next one is the farthest from those before it.
        chosen = [0]
        nearest = _squares(self.entries, self.entries[0])
        while len(chosen) < SPLITS:
            chosen.append(int(np.argmax(nearest)))
            nearest = np.minimum(nearest, _squares(self.entries, self.entries[chosen[-1]]))
        self.splits = np.unique(chosen)
        distances = np.column_stack([_squares(self.entries, self.entries[s]) for s in self.splits])
        others = np.setdiff1d(np.arange(count), self.splits)
        owner = np.argmin(distances[others], axis=1)
        for number in range(len(self.splits)):
            rows = others[owner == number]
            if len(rows):
                real = np.sqrt(distances[rows].astype(np.float64))
                subtree = EntryTree(self.entries[rows], self.numbers[rows])
                self.below.append((real.min(axis=0) * (1 - SLACK), real.max(axis=0) * (1 + SLACK), subtree))

    def search(self, points: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        """Lower ``best`` (squared distance) and ``number`` of every point where an entry here is nearer.

        Of entries equally far the lowest number counts.
        """
        distances = np.column_stack([_squares(points, self.entries[s]) for s in self.splits])
        for column, split in zip(distances.T, self.splits):
            nearer = (column < best) | ((column == best) & (self.numbers[split] < number))
            best[nearer], number[nearer] = column[nearer], self.numbers[split]
        if not self.below:
            return
        real = np.sqrt(distances.astype(np.float64))
        for low, high, subtree in self.below:
            reach = (np.sqrt(best.astype(np.float64)) * (1 + SLACK))[:, None]
            # An entry at least ``low`` and at most ``high`` from a split point cannot be nearer than this allows.
            rows = np.flatnonzero(((real * (1 + SLACK) + reach >= low) & (real * (1 - SLACK) - reach <= high)).all(axis=1))
            if len(rows):
                found, named = best[rows], number[rows]
                subtree.search(points[rows], found, named)
                best[rows], number[rows] = found, named


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each point's nearest entry, the lower one of equals, and its squared distance."""
    best = _squares(points, entries[0])
    number = np.zeros(len(points), dtype=np.int64)
    EntryTree(entries, np.arange(len(entries))).search(points, best, number)
    return number, best


def whole_parts(vectors: pa.Array, parts: int = PARTS) -> np.ndarray:
    """Vectors of equal length as whole numbers, cut into parts: vector, part, place within the part."""
    values = np.floor(SCALE * vectors.flatten().to_numpy().astype(np.float64))
    if len(values) and np.abs(values).max() >= SMALL:
        values = np.array([int(v) for v in values], dtype=object)
    else:
        values = values.astype(np.int64)
    return values.reshape(len(vectors), parts, len(values) // max(len(vectors), 1) // parts)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, VECTORS_AT_A_TIME):
            yield batch.slice(at, VECTORS_AT_A_TIME)


def _comparable(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as 64-bit integers, or both as unbounded ones when either holds large numbers."""
    if points.dtype == object or any(abs(v) >= SMALL for v in entries.ravel().tolist()):
        return points.astype(object), entries
    return points, entries.astype(np.int64)


def _part_sums(vectors: DataFrame, codebooks: np.ndarray) -> dict[tuple[int, int], tuple[int, list[int]]]:
    """Per part and entry: how many vectors it is nearest to, and the sums of their components."""
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        counts = np.zeros(books.shape[:2], dtype=object)
        sums = np.zeros(books.shape, dtype=object)
        for batch in _slices(batches):
            whole = whole_parts(batch.column("embedding"), len(books))
            for part, entries in enumerate(books):
                points, entries = _comparable(whole[:, part], entries)
                number, _ = nearest_entries(points, entries)
                for entry in np.unique(number):
                    chosen = points[number == entry]
                    counts[part, entry] += len(chosen)
                    sums[part, entry] += chosen.sum(axis=0)
        rows = [
            (part, entry, place, limb, int(counts[part, entry]), value)
            for part, entry in zip(*np.nonzero(counts)) for place, total in enumerate(sums[part, entry])
            for limb, value in enumerate(_limbs(int(total)))
        ]
        names = ("part", "entry", "place", "limb", "n", "total")
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names))], names)

    exact = F.sum(F.col("total").cast("decimal(20,0)")).cast("decimal(38,0)")
    totals = (
        vectors.select("embedding").mapInArrow(assign, "part long, entry long, place long, limb long, n long, total long")
        .groupBy("part", "entry", "place", "limb").agg(F.sum("n").alias("n"), exact.alias("total"))
    )
    out: dict[tuple[int, int], tuple[int, list[int]]] = {}
    # Every total has a lowest part, which therefore counts all vectors.
    for row in sorted(totals.collect(), key=lambda r: (r["limb"], r["place"])):
        count, sums = out.setdefault((row["part"], row["entry"]), (row["n"], [0] * codebooks.shape[2]))
        sums[row["place"]] += int(row["total"]) * LIMB ** row["limb"]
    return out


def _limbs(total: int) -> list[int]:
    """The digits of a number in base ``LIMB``, lowest first; the last one carries the sign."""
    digits = []
    while not -LIMB < total < LIMB:
        total, digit = divmod(total, LIMB)
        digits.append(digit)
    return [*digits, total]


def usable_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """One vector for each id, all of one length: ``vec_id``, ``embedding``, ``label``.

    Left out are rows without an id or vector, vectors with a null, NaN or infinite component, and
    vectors that cannot be cut into equal parts or differ in length from that of the smallest id.
    Rows that repeat an id count once, by the smallest vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MOST))
    size = F.size("embedding")
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & (size > 0) & (size % parts == 0))
    label = "label" if "label" in vectors.columns else F.lit(None).cast("int").alias("label")
    rows = rows.select("vec_id", "embedding", label)
    first = rows.agg(F.min(F.struct("vec_id", "embedding")).alias("first")).select(F.size("first.embedding")).first()[0]
    one = rows.where(size == (first or 0)).groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("row"))
    return saved(one.select("vec_id", "row.embedding", "row.label"))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, place) of usable vectors, started from those of the smallest ids."""
    start = vectors.orderBy("vec_id").limit(entries).select("vec_id", "embedding").toArrow().sort_by("vec_id").combine_chunks()
    if not start.num_rows:
        return np.zeros((parts, 0, 0), dtype=object)
    codebooks = np.swapaxes(whole_parts(start.column("embedding").combine_chunks(), parts), 0, 1).astype(object)
    for _ in range(rounds):
        for (part, entry), (count, totals) in _part_sums(vectors, codebooks).items():
            codebooks[part, entry] = [total // count for total in totals]
    return codebooks


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, place) that decode them.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``label`` is carried along. Components x count as
    floor(4096 * x). Which rows take part is said under ``usable_vectors``. The result has ``vec_id``,
    ``label``, ``code`` (two hexadecimal digits for each part) and ``error``, the sum of the squared
    distances of all parts to their entries; an error beyond a long is null. With fewer vectors than
    ``entries`` the codebooks are as short.
    """
    kept = usable_vectors(vectors, parts)
    codebooks = fit_codebooks(kept, parts, entries, rounds)
    shared = kept.sparkSession.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            whole = whole_parts(batch.column("embedding"), len(shared.value))
            found = [nearest_entries(*_comparable(whole[:, part], book)) for part, book in enumerate(shared.value)]
            codes = ["".join(f"{n:02x}" for n in row) for row in zip(*(number.tolist() for number, _ in found))]
            errors = [sum(row) for row in zip(*(best.tolist() for _, best in found))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes), pa.array([e if e < 2**63 else None for e in errors], pa.int64())],
                ["vec_id", "label", "code", "error"],
            )

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"
    return kept.mapInArrow(encode, schema), codebooks


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: ``error`` summed over the rows of the same label, null being one."""
    codes = codes.withColumns({"_label": F.coalesce("label", F.lit(0)), "_unlabelled": F.col("label").isNull()})
    sums = codes.groupBy("_label", "_unlabelled").agg(F.sum("error").alias("label_error"))
    return salted_join(codes, sums, ["_label", "_unlabelled"]).drop("_label", "_unlabelled")
