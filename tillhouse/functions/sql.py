"""DuckDB equivalents of this package's column expressions.

Each package's ``sql`` module provides reference SQL for its queries. Jobs do not use these modules;
the tests run them on DuckDB as an independent check.
"""

from tillhouse.functions.parsing import MISSING_TOKENS

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def present(text: str) -> str:
    return f"CASE WHEN {text} NOT IN ({_MISSING_TOKENS_SQL}) THEN {text} END"


def as_date(text: str) -> str:
    return rf"""CASE
        WHEN regexp_matches({text}, '^0000-|/0000$') THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN TRY_CAST(left({text}, 10) AS DATE)
        WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d{{4}}')
            THEN try_strptime({text}, '%m/%d/%Y')::DATE
    END"""


def as_number(text: str) -> str:
    number = f"TRY_CAST(trim({text}) AS DOUBLE)"
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def as_quantity(text: str) -> str:
    return f"TRY_CAST(trunc({as_number(text)}) AS INTEGER)"


def exact(amount: str) -> str:
    return f"({amount})::DECIMAL(18, 4)"


def total(amount: str, where: str = "true") -> str:
    """Return SQL for the exact sum cast to double, or 0 if there are no values."""
    return f"coalesce(sum({exact(amount)}) FILTER ({where}), 0)::DOUBLE"


def half_up_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio rounded to four places, with ties away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    n = _to_scaled_integer(numerator)
    d = _to_scaled_integer(denominator)
    rounded = f"(abs({n}) * 20000 + abs({d})) // (2 * abs({d}))"
    return f"CASE WHEN {d} = 0 THEN 0 ELSE (sign({n}) * sign({d}) * ({rounded}))::DOUBLE / 1e4 END"


def half_even_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio rounded to four places, with ties to even."""
    n = _to_scaled_integer(numerator)
    d = _to_scaled_integer(denominator)
    quotient = f"(abs({n}) * 10000 // abs({d}))"
    remainder = f"(abs({n}) * 10000 % abs({d}))"
    rounded = f"{quotient} + (2 * {remainder} + {quotient} % 2 > abs({d}))::INTEGER"
    return f"CASE WHEN {d} = 0 THEN 0 ELSE (sign({n}) * sign({d}) * ({rounded}))::DOUBLE / 1e4 END"


def month_of(date_col: str) -> str:
    return f"strftime({date_col}, '%Y-%m')"


def day_key(date_col: str) -> str:
    return f"strftime({date_col}, '%Y%m%d')::BIGINT"


def _to_scaled_integer(decimal: str) -> str:
    return f"(({decimal})::DECIMAL(30, 4) * 10000)::HUGEINT"
