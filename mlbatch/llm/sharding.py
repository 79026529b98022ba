"""Assignment of documents to shards of a bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlbatch.llm.tables import broadcast_if_small, saved

HASH_BITS = 64
SHARD_BYTES = 32 << 20


def _prefix(depth: Column) -> Column:
    """The first ``depth`` bits of the document's hash; bit shifts count modulo 64, so 0 is apart."""
    return F.when(depth == 0, F.lit(0)).otherwise(F.call_function("shiftrightunsigned", F.col("_hash"), F.lit(HASH_BITS) - depth)).cast("long")


def shard_directory(sized: DataFrame, most_bytes: int) -> DataFrame:
    """The shards of hashed documents (``_hash``, ``n_bytes``): ``depth``, ``prefix``, ``shard_bytes``.

    A bucket of documents with equal first bits splits on one more bit while it is over the limit.
    Several depths are summed in one pass; only buckets that are still too large after it go into
    another. Documents of one hash cannot be split and stay together whatever their size.
    """
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    first, found, waiting = 0, None, sized
    while True:
        last = min(HASH_BITS, first + max(4, math.ceil(math.log2(max(total / most_bytes, 1))) + 3 if first == 0 else 8))
        leaves = waiting.groupBy(_prefix(F.lit(last)).alias("leaf")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.min("_hash").alias("low"), F.max("_hash").alias("high")
        )
        shift = F.lit(last) - F.col("depth")
        buckets = (
            leaves.withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(last))))
            .withColumn("prefix", F.when(shift >= HASH_BITS, F.lit(0)).otherwise(F.call_function("shiftrightunsigned", F.col("leaf"), shift)).cast("long"))
            .groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
        )
        buckets = saved(buckets.withColumn("closed", (F.col("shard_bytes") <= most_bytes) | (F.col("low") == F.col("high"))))
        split = buckets.where("NOT closed").select(
            (F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix")
        )
        closed = buckets.where("closed").select("depth", "prefix", "shard_bytes")
        shards = closed.join(split, ["depth", "prefix"])
        if first == 0:
            shards = shards.unionByName(closed.where("depth = 0"))
        found = shards if found is None else found.unionByName(shards)
        over = buckets.where(~F.col("closed") & (F.col("depth") == last)).select(F.col("prefix").alias("_over"))
        if last == HASH_BITS or not over.limit(1).count():
            return saved(found)
        waiting = saved(waiting.join(broadcast_if_small(over), _prefix(F.lit(last)) == F.col("_over"), "left_semi"))
        first = last


def shard_documents(docs: DataFrame, most_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes``, ``shard`` and ``shard_bytes`` to every row of ``docs``, in place of columns of that name.

    ``shard`` is the run of hash bits that the shard's documents have in common, as text; it is empty
    when everything fits one shard. No shard holds more than ``most_bytes`` of UTF-8 text, unless a
    single document, or rows equal in ``doc_id`` and text, do. ``docs`` needs ``doc_id`` and ``text``;
    null texts have no bytes. A shard keeps its documents when others are added, until it splits.
    """
    rows = docs.drop("n_bytes", "shard", "shard_bytes")
    sized = rows.select(
        F.struct(*rows.columns).alias("_row"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64("doc_id", "text").alias("_hash"),
    )
    directory = shard_directory(sized.select("_hash", "n_bytes"), most_bytes)
    depths = sorted(row[0] for row in directory.select("depth").distinct().collect())
    if not depths:
        return sized.select("_row.*", "n_bytes", F.lit("").alias("shard"), F.lit(0).cast("long").alias("shard_bytes"))
    slots = F.array(*(F.struct(F.lit(d).alias("depth"), _prefix(F.lit(d)).alias("prefix")) for d in depths))
    directory = directory.select(
        F.struct("depth", "prefix").alias("_slot"),
        F.when(F.col("depth") == 0, "").otherwise(F.expr("right(lpad(bin(prefix), 64, '0'), depth)")).alias("shard"),
        "shard_bytes",
    )
    few = broadcast_if_small(directory)
    if few is not directory:
        found = sized.withColumn("_slot", F.explode(slots)).join(few, "_slot")
    else:
        # Only hashes look for their shards, and the texts follow once.
        hashes = sized.select("_hash").distinct().withColumn("_slot", F.explode(slots)).join(directory, "_slot")
        found = sized.join(hashes, "_hash")
    return found.select("_row.*", "n_bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, most_bytes: int = SHARD_BYTES) -> None:
    """Write every shard as one Parquet folder ``shard_id=...`` below ``path``."""
    sharded = shard_documents(docs, most_bytes)
    sharded.withColumn("shard_id", F.concat(F.lit("b"), "shard")).repartition("shard_id").write.partitionBy("shard_id").parquet(path)
