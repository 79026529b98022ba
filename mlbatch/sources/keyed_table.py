"""Parquet tables that hold one current row per key, take updates and grow.

Rows lie in buckets by the low bits of their key's hash. A bucket that an update makes too large splits
on further bits, so buckets stay bounded however a table grows, and an update reads and writes only the
buckets that it has keys for. New copies of changed buckets go to a folder of their own, and then a new
list of buckets follows. Readers use the newest complete list, so an interrupted update leaves the table
as it was. Older copies stay on disk for running readers; ``unused_folders`` names them for the store's
own retention rules.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mlbatch.session import input_fingerprint, list_dir, path_exists, scratch_path, work_path
from mlbatch.sources.tables import table_path

# Most rows that a bucket should hold.
ROWS_PER_BUCKET = 250_000

# Tasks, and so files, that write a bucket.
FILES_PER_BUCKET = 4


@dataclass(frozen=True)
class Bucket:
    """All keys whose hash ends in the ``depth`` bits of ``low``; without rows there is no folder."""

    depth: int
    low: int
    n_rows: int
    folder: str | None

    @property
    def name(self) -> str:
        return f"b{self.depth}-{self.low}"

    def grown(self, n_rows: int) -> list[Bucket]:
        """This bucket with another number of rows, split until each part is small enough."""
        bits = max(0, math.ceil(math.log2(max(n_rows, 1) / ROWS_PER_BUCKET)))
        return [Bucket(self.depth + bits, self.low + (i << self.depth), 0, None) for i in range(1 << bits)]


def _list_numbers(spark: SparkSession, path: str) -> tuple[list[int], int]:
    """The complete lists of buckets, oldest first, and the number of the next one."""
    numbers = sorted(int(name) for name in list_dir(spark, f"{path}/lists"))
    return [n for n in numbers if path_exists(spark, f"{path}/lists/{n}/_SUCCESS")], numbers[-1] + 1 if numbers else 0


def _buckets(spark: SparkSession, path: str) -> tuple[int, list[Bucket]]:
    """The next list's number and the current buckets; none for a new table."""
    complete, following = _list_numbers(spark, path)
    rows = spark.read.parquet(f"{path}/lists/{complete[-1]}").collect() if complete else []
    return following, [Bucket(row["depth"], row["low"], row["n_rows"], row["folder"]) for row in rows]


def unused_folders(spark: SparkSession, path: str, keep_lists: int = 2) -> list[str]:
    """Folders of rows that none of the newest ``keep_lists`` lists of buckets names."""
    path = path.rstrip("/")
    lists = [f"{path}/lists/{n}" for n in _list_numbers(spark, path)[0][-keep_lists:]]
    used = {row[0] for row in spark.read.parquet(*lists).select("folder").distinct().collect()} if lists else set()
    every = (f"data/{run}/{name}" for run in list_dir(spark, f"{path}/data") for name in list_dir(spark, f"{path}/data/{run}"))
    return [f"{path}/{folder}" for folder in every if "_bucket=" in folder and folder not in used]


def _read(spark: SparkSession, path: str, buckets: Iterable[Bucket], schema: StructType) -> DataFrame:
    paths = [f"{path}/{b.folder}" for b in buckets if b.folder]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _placed(rows: DataFrame, key: list[str], buckets: list[Bucket]) -> DataFrame:
    """Add ``_bucket``, the name of the bucket that a row's key belongs to."""
    names = [
        F.concat(F.lit(f"b{depth}-"), F.xxhash64(*key).bitwiseAND(F.lit((1 << depth) - 1)).cast("string"))
        for depth in sorted({b.depth for b in buckets})
    ]
    if len(names) == 1:
        return rows.withColumn("_bucket", names[0])
    listed = rows.sparkSession.createDataFrame([(b.name,) for b in buckets], "_bucket string")
    # Exactly one of the names exists. One row for each bucket, which holds many of the table's rows.
    return rows.withColumn("_bucket", F.explode(F.array(*names))).join(F.broadcast(listed), "_bucket")


def _same_key(left: DataFrame, right: DataFrame, key: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"_old_{c}"]) for c in key])


def read_keyed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current rows of the table at ``path``; none when nothing was ever stored there."""
    return _read(spark, path.rstrip("/"), _buckets(spark, path.rstrip("/"))[1], schema)


def read_matching(spark: SparkSession, path: str, schema: StructType, keys: DataFrame) -> DataFrame:
    """The stored rows of all buckets that ``keys`` (the key's columns, in order) has keys for."""
    buckets = _buckets(spark, path.rstrip("/"))[1]
    if not buckets:
        return _read(spark, path, [], schema)
    touched = {row[0] for row in _placed(keys, keys.columns, buckets).select("_bucket").distinct().collect()}
    return _read(spark, path.rstrip("/"), [b for b in buckets if b.name in touched], schema)


@dataclass(frozen=True)
class Changes:
    """What an update would do to a table.

    ``rows`` has the new row as ``_new`` (null for a key that leaves), the replaced one as ``_old`` (null
    for a new key) and ``_bucket``. It is stored, and so stays the same when the table moves on.
    """

    path: str
    key: list[str]
    schema: StructType
    following: int
    buckets: list[Bucket]
    rows: DataFrame

    def apply(self) -> DataFrame:
        """Write the changed buckets and a new list of all; returns the whole table."""
        spark = self.rows.sparkSession
        counts = {
            row["_bucket"]: row["more"] for row in self.rows.groupBy("_bucket").agg(
                (F.count_if(F.col("_old").isNull()) - F.count_if(F.col("_new").isNull())).alias("more")
            ).collect()
        }
        if not counts:
            return _read(spark, self.path, self.buckets, self.schema)
        changed = [b for b in self.buckets if b.name in counts]
        after = [part for b in changed for part in b.grown(b.n_rows + counts[b.name])]
        stored = _read(spark, self.path, changed, self.schema)
        fresh = self.rows.where("_new IS NOT NULL").select("_new.*")
        if any(b.folder for b in changed):
            replaced = self.rows.where("_old IS NOT NULL").select(*[F.col(f"_old.{c}").alias(f"_old_{c}") for c in self.key])
            fresh = stored.join(replaced, _same_key(stored, replaced, self.key), "left_anti").unionByName(fresh)
        data = f"data/{uuid.uuid4().hex}"
        placed = _placed(fresh, self.key, after)
        file = F.pmod(F.xxhash64(F.lit("file"), *self.key), F.lit(FILES_PER_BUCKET))
        placed.repartition(len(after) * FILES_PER_BUCKET, "_bucket", file).write.partitionBy("_bucket").parquet(f"{self.path}/{data}")
        written = spark.read.parquet(f"{self.path}/{data}").groupBy(F.col("_bucket").cast("string").alias("_bucket")).count().collect() \
            if any(name.startswith("_bucket=") for name in list_dir(spark, f"{self.path}/{data}")) else []
        sizes = {row["_bucket"]: row["count"] for row in written}
        after = [Bucket(b.depth, b.low, sizes.get(b.name, 0), f"{data}/_bucket={b.name}" if b.name in sizes else None) for b in after]
        buckets = [b for b in self.buckets if b.name not in counts] + after
        listed = [(b.depth, b.low, b.n_rows, b.folder) for b in buckets]
        spark.createDataFrame(listed, "depth int, low long, n_rows long, folder string").coalesce(1).write.parquet(f"{self.path}/lists/{self.following}")
        return _read(spark, self.path, buckets, self.schema)


def compare(rows: DataFrame, path: str, key: list[str], version: str | None = None, whole: bool = False, gone: str | None = None) -> Changes:
    """Find what ``upsert`` with the same arguments would change, without changing it."""
    spark, path, columns = rows.sparkSession, path.rstrip("/"), rows.columns
    following, buckets = _buckets(spark, path)
    buckets = buckets or [Bucket(0, 0, 0, None)]
    order = F.struct(*([version] if version else []), F.xxhash64(*columns))
    given = rows.groupBy(*[F.col(c).alias(f"_key_{c}") for c in key]).agg(
        F.max_by(F.struct(*columns), order).alias("_new")
    ).select("_new.*", "_new")
    given = _placed(given.select("_new", F.coalesce(F.expr(gone or "false"), F.lit(False)).alias("_gone"), *key), key, buckets)
    changes = scratch_path(spark, "changes")
    if not any(b.folder for b in buckets):
        found = given.where("NOT _gone").select("_new", F.lit(None).cast(rows.schema).alias("_old"), "_bucket")
    else:
        if not whole:
            # Stored once, as it says first which buckets to read and then what to compare with them.
            given.write.parquet(f"{changes}/given")
            given = spark.read.parquet(f"{changes}/given")
            touched = {row[0] for row in given.select("_bucket").distinct().collect()}
        old = _read(spark, path, [b for b in buckets if whole or b.name in touched], rows.schema)
        old = _placed(old, key, buckets).select(F.struct(*columns).alias("_old"), F.col("_bucket").alias("_old_bucket"), *[F.col(c).alias(f"_old_{c}") for c in key])
        if version:
            differs = F.col(f"_new.{version}") > F.col(f"_old.{version}")
        else:
            differs = F.col("_gone") | ~F.col("_new").eqNullSafe(F.col("_old"))
        stored, leaves = F.col("_old").isNotNull(), F.col("_new").isNull() | F.col("_gone")
        found = given.join(old, _same_key(given, old, key), "full" if whole else "left").where(
            F.when(F.col("_new").isNull(), True).when(stored, differs).otherwise(~F.col("_gone"))
        ).select(F.when(~leaves, F.col("_new")).alias("_new"), "_old", F.coalesce("_bucket", "_old_bucket").alias("_bucket"))
    found.write.parquet(f"{changes}/found")
    return Changes(path, key, rows.schema, following, buckets, spark.read.parquet(f"{changes}/found"))


def upsert(rows: DataFrame, path: str, key: list[str], version: str | None = None, whole: bool = False, gone: str | None = None) -> DataFrame:
    """Merge ``rows`` into the table at ``path`` and return the whole table.

    With ``version``, a row replaces the stored row of its key only if its version is higher;
    without, whenever it differs. Rows of one key within ``rows`` count once, by the highest
    version. With ``whole``, stored keys that ``rows`` lacks leave the table; so do those of rows for
    which the condition ``gone`` holds, whose versions are then forgotten. A null key is a key like
    any other. Repeating an update writes nothing. Of two updates at the same time one fails and can
    be repeated.
    """
    return compare(rows, path, key, version, whole, gone).apply()


def store_result(rows: DataFrame, data_dir: str, source: str, name: str, key: list[str], version: str | None = None) -> DataFrame:
    """Keep a query's whole result in a table of its own for this state of its ``source`` table."""
    spark = rows.sparkSession
    state = input_fingerprint(spark, table_path(data_dir, source))
    return upsert(rows, work_path(spark, "results", state, name), key, version, whole=True)
