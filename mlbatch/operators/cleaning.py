"""Cleaning of raw inputs: de-duplication, latest versions, typing, encoding and quarantine.

Every cleaning step yields two disjoint outputs from one pass: the rows that type or encode
cleanly, and a quarantine of the others with the first failing column and its raw cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mlbatch.functions.cells import is_blank, is_decimal_text, trim_ascii
from mlbatch.functions.encode import encode_binary, impute_sentinel, is_sentinel, label_contains, usable_marker
from mlbatch.sources.schemas import FUEL_NUMERIC_COLUMNS


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for inputs whose repeated keys are identical re-deliveries.

    Because a repeated key always repeats the whole row, de-duplicating whole rows gives one row
    per key. Whole-row ``distinct`` is a hash aggregate with a map-side partial step, so a key
    delivered many times collapses before the shuffle and a hot key cannot overload one task;
    ``dropDuplicates(keys)`` would instead keep ``first()`` of each string column, which Spark
    can only run as a sort-based aggregate.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the table")
    return df.distinct()


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """The row with the highest ``version`` per ``key``, all columns unchanged.

    ``max_by`` is an ordinary aggregate, so it combines map-side before the shuffle. Rows equal in
    key and version are copies, so the result does not depend on input order, and reading the
    input twice gives the same result.
    """
    others = [c for c in df.columns if c not in (key, version)]
    payload = F.struct(F.col(version).alias(version), *[F.col(c) for c in others])
    return (
        df.groupBy(key)
        .agg(F.max_by(payload, F.col(version)).alias("_latest"))
        .select(key, *[F.col("_latest")[c].alias(c) for c in [version, *others]])
        .select(*df.columns)
    )


def _first_failure(checks: Sequence[tuple[str, Column, Column]]) -> tuple[Column, Column]:
    """Reason and raw cell of the first failing check, in the given order; nulls when all pass."""
    reason = None
    bad_value = None
    for name, ok, raw in checks:
        if reason is None:
            reason = F.when(~ok, F.lit(name))
            bad_value = F.when(~ok, raw)
        else:
            reason = reason.when(~ok, F.lit(name))
            bad_value = bad_value.when(~ok, raw)
    return reason, bad_value


# Unknown horsepower is written as this sentinel and filled with a fixed constant.
HORSEPOWER_SENTINEL = "?"
HORSEPOWER_FILL = 80.0


def type_fuel_records(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type de-duplicated fuel records; adds ``reason`` and ``bad_value`` for rows that fail.

    Columns: record_id, the seven numeric columns as doubles (horsepower ``?`` as 80.0), car_name,
    reason (null when the row typed) and bad_value (the raw, untrimmed failing cell), then those of
    ``keep`` unchanged.
    """
    checks = []
    values = []
    for name in FUEL_NUMERIC_COLUMNS:
        cell = F.col(name)
        if name == "horsepower":
            ok = is_sentinel(cell, HORSEPOWER_SENTINEL) | is_decimal_text(cell)
            value = impute_sentinel(cell, HORSEPOWER_SENTINEL, HORSEPOWER_FILL)
        else:
            ok = is_decimal_text(cell)
            value = F.when(ok, trim_ascii(cell).try_cast("double"))
        checks.append((name, ok, cell))
        values.append(value.alias(name))
    reason, bad_value = _first_failure(checks)
    deduped = dedup_by_key(raw.select("record_id", *FUEL_NUMERIC_COLUMNS, "car_name", *keep), ["record_id"])
    return deduped.select(
        "record_id", *values, "car_name", reason.alias("reason"), bad_value.alias("bad_value"), *keep
    )


def typed_rows(typed_or_failed: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    return typed_or_failed.where(F.col("reason").isNull()).select(*value_columns)


def quarantined_rows(typed_or_failed: DataFrame, key: str) -> DataFrame:
    return typed_or_failed.where(F.col("reason").isNotNull()).select(key, "reason", "bad_value")


FUEL_TYPED_COLUMNS = ("record_id", *FUEL_NUMERIC_COLUMNS, "car_name")


def fuel_cell_validation(raw: DataFrame) -> DataFrame:
    """Per numeric fuel column, counts of null, blank, sentinel, unparsable and valid cells.

    All rows count, repeats included. One aggregate computes all 35 counts in a single scan; the
    one-row result is then turned into one row per column.
    """
    aggs = []
    for name in FUEL_NUMERIC_COLUMNS:
        cell = F.col(name)
        null = cell.isNull()
        blank = ~null & is_blank(cell)
        sentinel = ~null & is_sentinel(cell, HORSEPOWER_SENTINEL)
        valid = ~null & is_decimal_text(cell)
        bad = ~null & ~blank & ~sentinel & ~valid
        for kind, cond in (("null", null), ("blank", blank), ("sentinel", sentinel), ("bad", bad), ("valid", valid)):
            aggs.append(F.count_if(cond).alias(f"{name}__{kind}"))
    wide = raw.agg(*aggs)
    rows = ", ".join(
        f"'{name}', `{name}__null`, `{name}__blank`, `{name}__sentinel`, `{name}__bad`, `{name}__valid`"
        for name in FUEL_NUMERIC_COLUMNS
    )
    return wide.selectExpr(
        f"stack({len(FUEL_NUMERIC_COLUMNS)}, {rows}) as (column_name, n_null, n_blank, n_sentinel, n_bad, n_valid)"
    )


# Car specifications: the clustering inputs and the exact category values coded as 1.0.
CAR_ENCODED_COLUMNS = ("doors", "body", "horsepower", "peak_rpm", "city_mpg")
DOORS_MATCH = "two"
BODY_MATCH = "sedan"


def encode_car_specs(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode de-duplicated car specifications; adds ``reason`` and ``bad_value`` for failures.

    doors is 1.0 for exactly ``two`` and body 1.0 for exactly ``sedan``, 2.0 for any other non-null
    cell. horsepower, peak_rpm and city_mpg must parse; ``?`` does not. Columns of ``keep`` follow unchanged.
    """
    checks = [
        ("doors", F.col("doors").isNotNull(), F.col("doors")),
        ("body", F.col("body").isNotNull(), F.col("body")),
    ]
    values = [
        encode_binary("doors", DOORS_MATCH).alias("doors"),
        encode_binary("body", BODY_MATCH).alias("body"),
    ]
    for name in ("horsepower", "peak_rpm", "city_mpg"):
        ok = is_decimal_text(name)
        checks.append((name, ok, F.col(name)))
        values.append(F.when(ok, trim_ascii(name).try_cast("double")).alias(name))
    reason, bad_value = _first_failure(checks)
    deduped = dedup_by_key(raw.select("spec_id", *CAR_ENCODED_COLUMNS, *keep), ["spec_id"])
    return deduped.select("spec_id", *values, reason.alias("reason"), bad_value.alias("bad_value"), *keep)


def encode_doors_body(raw: DataFrame) -> DataFrame:
    """doors and body codes for every distinct spec_id; null cells stay null."""
    deduped = dedup_by_key(raw.select("spec_id", "doors", "body"), ["spec_id"])
    return deduped.select(
        "spec_id",
        encode_binary("doors", DOORS_MATCH).alias("doors"),
        encode_binary("body", BODY_MATCH).alias("body"),
    )


def label_posts(latest: DataFrame) -> DataFrame:
    """Training labels for posts' latest versions: adds ``label``, and ``reason`` for unusable posts.

    reason is ``no_text`` for null text, else ``no_label`` when the marker is null or blank.
    """
    reason = F.when(F.col("post_text").isNull(), F.lit("no_text")).when(
        ~usable_marker("sentiment"), F.lit("no_label")
    )
    return latest.withColumns({"label": label_contains("sentiment"), "reason": reason})
