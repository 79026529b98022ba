"""Removal of lines that many documents repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlbatch.llm.tables import salted_join, saved

ASCII_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop every long line that at least ``min_docs`` documents hold, except in the last of them.

    ``docs`` needs ``doc_id`` and ``text``. Lines end at ``\\n``; they are compared without the ASCII
    white space around them and with A-Z lower-cased, and only those of ``min_chars`` characters or
    more can go. The document with the largest ``doc_id`` keeps its copies. Repeats inside a document
    count once. A null or empty text is one empty line. Rows without a ``doc_id`` are not counted and
    keep all lines.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``, the lines that stay joined by ``\\n``.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    lines = texts.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keys = lines.withColumn("line", F.trim("line", F.lit(ASCII_SPACE))).where(F.length("line") >= min_chars)
    keys = keys.withColumn("line", F.translate("line", UPPER, LOWER))
    # Two 64-bit hashes together, as one alone would collide among billions of lines.
    keys = saved(
        keys.where("doc_id IS NOT NULL")
        .select("doc_id", "text_key", "position", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )
    common = (
        keys.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper"))
        .where(F.col("holders") >= min_docs).select("h1", "h2", "keeper")
    )
    dropped = (
        salted_join(keys, common, ["h1", "h2"]).where("doc_id <> keeper")
        .groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("dropped"))
    )
    stays = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("dropped", at))
    return texts.join(dropped, ["doc_id", "text_key"], "left").select(
        "doc_id",
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")).alias("text"),
    )
