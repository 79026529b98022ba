"""SQL fragments (DuckDB dialect) that restate the cell-parsing rule for reference queries."""

# Space, tab, line feed, vertical tab, form feed, carriage return.
SQL_ASCII_WHITESPACE = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
SQL_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def sql_trim(col: str) -> str:
    return f"trim({col}, {SQL_ASCII_WHITESPACE})"


def sql_parses(col: str) -> str:
    t = sql_trim(col)
    return (
        f"coalesce(regexp_full_match({t}, {SQL_DECIMAL_PATTERN}) "
        f"AND isfinite(try_cast({t} AS DOUBLE)), false)"
    )


def sql_value(col: str) -> str:
    return f"CASE WHEN {sql_parses(col)} THEN CAST({sql_trim(col)} AS DOUBLE) END"


def sql_sentinel(col: str) -> str:
    return f"coalesce({sql_trim(col)} = '?', false)"


def sql_unit(seed: int, key: str) -> str:
    """u(seed, key): first 8 hex digits of md5('seed:key') over 2^32."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0)"
