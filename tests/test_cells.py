"""Hand-written cases for parsing, coding, labels, tokens, hashing and percentages."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from mlbatch.functions.cells import parse_double
from mlbatch.functions.encode import encode_binary, impute_sentinel, label_contains
from mlbatch.operators.metrics import accuracy_percent
from mlbatch.operators.stats import fit_scaler, target_correlation
from mlbatch.operators.text import term_count_rows, token_buckets, tokenize


def _values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_lenient_parse(spark):
    cells = [" 1.5 ", "1e3", "-2", "+.5", "7.", "abc", "", None, "n/a", "--", "12,5", "\t3\n", "1e999", "NaN", "Infinity", " 4"]
    got = _values(spark, cells, parse_double)
    assert got == [1.5, 1000.0, -2.0, 0.5, 7.0, None, None, None, None, None, None, 3.0, None, None, None, None]


def test_strict_parse_fails_on_bad_cell(spark):
    df = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception):
        df.select(parse_double("v", strict=True)).collect()


def test_sentinel_fill_is_constant(spark):
    assert _values(spark, ["?", " ? ", "95", None, "x"], impute_sentinel) == [80.0, 80.0, 95.0, None, None]


def test_binary_codes_are_exact(spark):
    got = _values(spark, ["two", "four", "Two", " two", "?", "", None], lambda c: encode_binary(c, "two"))
    assert got == [1.0, 2.0, 2.0, 2.0, 2.0, 2.0, None]


def test_marker_labels(spark):
    got = _values(spark, ["1", "0", "10", "-1", "4", "1.0", "0.0", " 1", "", "  ", None], label_contains)
    assert got == [1.0, 0.0, 1.0, 1.0, 0.0, 1.0, 0.0, 1.0, None, None, None]


def test_tokens_follow_whitespace_split(spark):
    texts = ["A  b, C!", " lead", "trail  ", "", "  ", "x y　z", "Tab\tNew\nLine\x0bVT\x0cFF\rCR"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, post_text string")
    got = [r["tokens"] for r in tokenize(df).orderBy("i").collect()]
    assert got == [
        ["a", "", "b,", "c!"],
        ["", "lead"],
        ["trail"],
        [""],
        [],
        ["x y　z"],
        ["tab", "new", "line", "vt", "ff", "cr"],
    ]


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain Murmur3 x86 32-bit, written out for checking bucket numbers."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * n:]
    k = 0
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_buckets_match_murmur3(spark):
    words = ["a", "the", "good", "spark", "sentence", "é", "ouè", "", "日本語のテキスト", "#tag", "@user:"]
    df = spark.createDataFrame([(w,) for w in words], "token string")
    got = {r["token"]: r["bucket"] for r in token_buckets(df, 1000).collect()}
    assert got["a"] == 467 and got["the"] == 17
    for w in words:
        assert got[w] == murmur3_32(w.encode("utf-8")) % 1000


def test_term_counts_count_repeats(spark):
    df = spark.createDataFrame([(1, ["the", "the", "a"]), (2, [])], "post_id long, tokens array<string>")
    rows = sorted((r["post_id"], r["bucket"], r["tf"]) for r in term_count_rows(df, "post_id", 1000).collect())
    assert rows == [(1, 17, 2.0), (1, 467, 1.0)]


def test_accuracy_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(5 / 8,), (0.125,), (0.0,), (None,)], "accuracy double")
    assert [r[0] for r in accuracy_percent(df).collect()] == [63, 13, 0, None]


def test_scaler_on_small_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0)], "x double, c double")
    scaler = fit_scaler(df, ["x", "c"])
    rows = scaler.transform(df).collect()
    assert round(rows[0]["x"], 4) == -1.1619
    assert all(r["c"] == 0.0 for r in rows)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.1), (3.0, 5.0, 5.9)], "y double, c double, x double")
    got = {r["column_name"]: r["correlation"] for r in target_correlation(df, "y", ["y", "c", "x"]).collect()}
    assert got["y"] == 1.0 and got["c"] is None and got["x"] > 0.99
