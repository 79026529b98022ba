"""Murmur3 x86 32-bit (seed 42) of a token's UTF-8 bytes, restated in DuckDB SQL.

Reference queries use it to recompute hashed buckets independently of Spark. Arithmetic runs in
HUGEINT and is reduced modulo 2^32 after each step.
"""

_M = "4294967295"


def _mul(x: str, c: int) -> str:
    return f"(({x}) * {c}::HUGEINT) & {_M}"


def _rotl(x: str, r: int) -> str:
    return f"((({x}) << {r}) | (({x}) >> {32 - r})) & {_M}"


def _mix_k(k: str) -> str:
    return _mul(_rotl(_mul(k, 0xCC9E2D51), 15), 0x1B873593)


def _byte(pos: str) -> str:
    return f"('0x' || substr(hx, ({pos}) * 2 + 1, 2))::HUGEINT"


def bucket_cte(tokens_sql: str, bucket_counts: tuple[int, ...]) -> str:
    """CTEs over ``tokens_sql`` (one column ``token``) ending in ``hashed(token, h)``, plus
    ``b{n}`` columns with the non-negative remainder of the signed hash by each bucket count."""
    block = " + ".join(f"{_byte(f'4 * i + {j}')} * {256 ** j}" for j in range(4))
    mix_h = f"(({_mul(_rotl('xor(h, k)', 13), 5)}) + 3864292196) & {_M}"
    tail = " + ".join(
        f"CASE WHEN len % 4 > {j} THEN {_byte(f'(len // 4) * 4 + {j}')} * {256 ** j} ELSE 0 END" for j in range(3)
    )
    buckets = ", ".join(
        f"(((CASE WHEN h5 >= 2147483648 THEN h5 - 4294967296 ELSE h5 END) % {n}) + {n}) % {n} AS b{n}"
        for n in bucket_counts
    )
    return f"""
hx_tokens AS (
  SELECT token, hex(encode(token)) AS hx, octet_length(encode(token)) AS len FROM ({tokens_sql}) t
), body AS (
  SELECT token, hx, len,
    list_reduce(list_prepend(42::HUGEINT, list_transform(range(len // 4), lambda i: {_mix_k(block)})),
                lambda h, k: {mix_h}) AS h0
  FROM hx_tokens
), tailed AS (
  SELECT token, len, CASE WHEN len % 4 > 0 THEN xor(h0, {_mix_k(tail)}) ELSE h0 END AS h1 FROM body
), f1 AS (SELECT token, xor(h1, len::HUGEINT) AS h FROM tailed),
f2 AS (SELECT token, xor(h, h >> 16) AS h FROM f1),
f3 AS (SELECT token, {_mul('h', 0x85EBCA6B)} AS h FROM f2),
f4 AS (SELECT token, xor(h, h >> 13) AS h FROM f3),
f5 AS (SELECT token, {_mul('h', 0xC2B2AE35)} AS h FROM f4),
f6 AS (SELECT token, xor(h, h >> 16) AS h5 FROM f5),
hashed AS (SELECT token, {buckets} FROM f6)
"""
