"""Exact search for the highest inner products, by histograms of all scores.

Queries and candidates meet in blocks, each scored as one matrix product. The first rounds count
scores in ever finer histograms until the k-th highest score of every query is known exactly; the
last one returns what reaches that score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mlbatch.llm.tables import saved

SCALE = 1024

# Rows in a block of queries and in a block of candidates.
QUERY_ROWS, CANDIDATE_ROWS = 1024, 8192

BINS = 2048

# Scores are those of a long; below EXACT, products of doubles are exact.
MOST_SCORE, EXACT = 2**63 - 1, 2**53


def _scores(queries: pa.Table, candidates: pa.Table, exact: bool) -> np.ndarray:
    """Integer inner products, one row per query; pairs to leave out get the lowest integer."""
    out = np.full((queries.num_rows, candidates.num_rows), np.iinfo(np.int64).min)

    def by_length(table: pa.Table) -> dict[int, np.ndarray]:
        sizes = np.array([len(v) for v in table.column("embedding")], dtype=np.int64)
        return {n: np.flatnonzero(sizes == n) for n in np.unique(sizes).tolist()}

    def matrix(table: pa.Table, rows: np.ndarray, width: int) -> np.ndarray:
        flat = table.column("embedding").take(pa.array(rows)).combine_chunks().flatten()
        whole = np.floor(SCALE * flat.to_numpy().astype(np.float64)).reshape(len(rows), width)
        return whole if exact else np.array([[int(x) for x in row] for row in whole], dtype=object).reshape(whole.shape)

    left, right = by_length(queries), by_length(candidates)
    for width in left.keys() & right.keys():
        a, b = left[width], right[width]
        product = matrix(queries, a, width) @ matrix(candidates, b, width).T if width else np.zeros((len(a), len(b)))
        out[np.ix_(a, b)] = np.clip(product, -MOST_SCORE, MOST_SCORE).astype(np.int64)
    same = queries.column("query_id").to_numpy()[:, None] == candidates.column("vec_id").to_numpy()[None, :]
    out[same] = np.iinfo(np.int64).min
    return out


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` picks the queries. Components x count
    as floor(1024 * x). Candidates are all rows but the query's own id, of the same length; ties go to
    the smaller ``vec_id``. Rows without an id and vectors that are null or hold a null, NaN or
    infinite component take no part; rows that repeat an id count once. Scores beyond a long count as
    the largest or smallest one. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; all candidates if fewer.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = saved(
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    )
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.floor(SCALE * x.cast("double")).cast("double"), 2.0))
    n_rows, n_queries, norm = valid.agg(F.count("*"), F.count_if(is_query), F.max(square)).first()
    # No score is larger than the largest squared length, which doubles may round down.
    bound = int(min((norm or 0) * (1 + 1e-9) + 1, MOST_SCORE))
    exact = (norm or 0) < EXACT
    query_blocks, row_blocks = -(-n_queries // QUERY_ROWS) or 1, -(-n_rows // CANDIDATE_ROWS) or 1

    def block(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = valid.withColumns({"rows": block("vec_id", row_blocks), "queries": every(query_blocks)})
    queries = valid.where(is_query).withColumnRenamed("vec_id", "query_id")
    queries = queries.select("query_id", "embedding", F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("missing"))

    def meet(queries: DataFrame, score, schema: str) -> DataFrame:
        placed = queries.withColumns({"queries": block("query_id", query_blocks), "rows": every(row_blocks)})
        return placed.groupBy("queries", "rows").cogroup(candidates.groupBy("queries", "rows")).applyInArrow(score, schema)

    def histogram(left: pa.Table, right: pa.Table) -> pa.Table:
        """Counts per bin from the top down, as far as this block's own k-th score in range.

        Distances from the low end are unsigned, as the range can be as wide as all longs.
        """
        ids, bins, counts = [], [], []
        scores = _scores(left, right, exact) if left.num_rows and right.num_rows else []
        state = zip(*(left.column(c).to_pylist() for c in ("query_id", "low", "missing")))
        for (query, low, missing), row in zip(state, scores):
            above = row[row >= low].view(np.uint64) - np.int64(low).view(np.uint64)
            found, number = np.unique(above[above < width] // np.uint64(-(-width // BINS)), return_counts=True)
            upto = int(np.searchsorted(np.cumsum(number[::-1]), missing)) + 1
            ids += [query] * len(found[::-1][:upto])
            bins += found[::-1][:upto].tolist()
            counts += number[::-1][:upto].tolist()
        return pa.table({"query_id": pa.array(ids, pa.int64()), "bin": pa.array(bins, pa.int64()), "found": pa.array(counts, pa.int64())})

    width = 2 * bound + 1
    while width > 1:
        counts = meet(queries, histogram, "query_id long, bin long, found long").groupBy("query_id", "bin").agg(F.sum("found").alias("found"))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        reached = counts.withColumn("upto", F.sum("found").over(down)).join(queries.select("query_id", "missing"), "query_id")
        reached = reached.where("upto >= missing AND upto - found < missing").select("query_id", "bin", (F.col("upto") - F.col("found")).alias("above"))
        step = -(-width // BINS)
        # A query with fewer candidates than asked for keeps the lowest bin, and so gets them all.
        queries = saved(
            queries.join(reached, "query_id", "left").select(
                "query_id", "embedding",
                (F.col("low").cast("decimal(38,0)") + F.coalesce("bin", F.lit(0)).cast("decimal(18,0)") * F.lit(step).cast("decimal(19,0)")).cast("long").alias("low"),
                (F.col("missing") - F.coalesce("above", F.lit(0))).alias("missing"),
            )
        )
        width = step

    def reaching(left: pa.Table, right: pa.Table) -> pa.Table:
        """What reaches the k-th score; of ties no more than a block could need."""
        parts = []
        vectors_here = right.column("vec_id").to_numpy() if right.num_rows else np.zeros(0, np.int64)
        scores = _scores(left, right, exact) if left.num_rows and right.num_rows else []
        for query, low, row in zip(left.column("query_id").to_pylist(), left.column("low").to_pylist(), scores):
            at = np.flatnonzero(row >= low)
            at = at[np.lexsort((vectors_here[at], -row[at]))][:k]
            parts.append((np.full(len(at), query), vectors_here[at], row[at]))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        meet(queries, reaching, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
