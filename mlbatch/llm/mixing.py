"""Mixing of document sources to target weights, in units of words.

Documents of a source are taken in the order of a hash-random key. The key range is cut into equal
parts, so sums per part give the position of every part in the source's order without sorting the
source; only the part in which a source's budget ends is sorted, to find the exact cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mlbatch.llm.tables import broadcast_if_small, saved

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Equal parts of the 63-bit key range: few enough to add up in one task per source, and enough that one
# part of the largest source can be sorted in another.
PART_BITS = 12
_PART_SHIFT = 63 - PART_BITS


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _key() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Divide ``share`` of all words among the sources of ``sizes`` (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn, again from the first when
    they run out. No target exceeds ``most_epochs`` times its source; what is left over goes to the
    others by weight. Adds ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("most", most_epochs * F.col("source_size"))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        # The level, in words per unit of weight, if this source and all that fill later share the rest.
        .withColumn("level", (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
        # Sources that fill at the same level belong together; the first of them still counts them all.
        .withColumn("final", F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", F.col("source").isNull(), "source", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("most", F.coalesce(F.col("final") * F.col("weight"), "most")).alias("target"))
    )


def mixture_cuts(docs: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Per source, how often all of it is taken and where its last, partial pass ends.

    Columns: ``source``, ``source_size``, ``target``, ``epochs``, ``cut_key`` (documents with a lower
    key are taken once more) and ``cut_share`` (share of the words taken at that key itself).
    """
    sized = saved(docs.select("source", _key().alias("key"), word_count("text").alias("size")))
    parts = saved(
        sized.groupBy("source", F.shiftright("key", _PART_SHIFT).alias("part")).agg(F.sum("size").alias("size"))
    )
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_epochs)
    plans = saved(
        targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    small = broadcast_if_small(plans.select(F.col("source").alias("_source"), "rest"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("part")) - F.col("size")
    ends_in = (
        parts.withColumn("before", before).join(small, F.col("source").eqNullSafe(F.col("_source")))
        .where("before <= rest AND rest < before + size")
        .select("_source", "part", "before", "rest")
    )
    ends_in = broadcast_if_small(saved(ends_in))
    within = (
        sized.join(ends_in, F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("key", _PART_SHIFT) == F.col("part")))
        .groupBy("source", "key", "before", "rest").agg(F.sum("size").alias("size"))
        .withColumn("before", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key")) - F.col("size"))
        .where("before <= rest AND rest < before + size")
        .select(F.col("source").alias("_source"), F.col("key").alias("cut_key"), ((F.col("rest") - F.col("before")) / F.col("size")).alias("cut_share"))
    )
    return saved(
        plans.join(within, F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", "target", F.col("epochs").cast("int").alias("epochs"),
                F.coalesce("cut_key", F.lit(0)).alias("cut_key"), F.coalesce("cut_share", F.lit(0.0)).alias("cut_share"))
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_epochs: float = 2
) -> DataFrame:
    """Decide how many words a weighted mixture takes from every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns each row as ``document``, a struct of all
    its columns, with ``size`` (words of the text), ``source_size``, ``target``, ``epochs`` (full passes),
    ``taken`` (words taken, repeats counted) and ``whole`` (how often all of it is taken). A null source is a source of its own. Empty and null texts have size
    0. The choice depends only on ``doc_id`` and text, so reruns agree; rows equal in both are cut
    alike. A mixture takes each source's target to within one word per document at the cut.
    """
    cuts = mixture_cuts(docs, weights, share, most_epochs).withColumnRenamed("source", "_source")
    kept = docs.select(F.struct(*docs.columns).alias("_row"), "source", word_count("text").alias("size"), _key().alias("_key"))
    size = F.col("size")
    last = F.when(F.col("_key") < F.col("cut_key"), size).when(F.col("_key") == F.col("cut_key"), F.floor(size * F.col("cut_share"))).otherwise(0)
    return kept.join(broadcast_if_small(cuts), F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("_row").alias("document"), "size", "source_size", "target", "epochs", (F.col("epochs") * size + last).cast("long").alias("taken"),
        (F.col("epochs") + (F.col("_key") < F.col("cut_key")).cast("int")).alias("whole"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: the columns of ``docs``, one row for each time a document is taken.

    The document at which a source's budget ends is shortened to its first words; ``n_chars``, if
    present, follows the text.
    """
    mixed = mix_sources(docs, **options)
    rest = F.col("taken") - F.col("whole") * F.col("size")
    text = F.col("document.text")
    start = F.array_join(F.slice(F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"), F.lit(1), rest.cast("int")), "")
    texts = F.concat(F.array_repeat(text, F.col("whole").cast("int")), F.when(rest > 0, F.array(start)).otherwise(F.array().cast("array<string>")))
    out = mixed.select("document", F.explode(texts).alias("taken_text"))
    changed = {"text": F.col("taken_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("taken_text").cast(docs.schema["n_chars"].dataType)
    return out.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns))
