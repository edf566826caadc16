"""Strict parsing of vendor strings. Invalid values become null and never fail the job.

Spark's casts are too permissive (`7d`, `NaN`, `2024-1-2T`), so the format is validated first.
Nearly all numbers use plain notation and take a single-regex fast path; the rest use a fallback.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers avoid backtracking, so an error page in a field is rejected in linear time.
_SPACE = r"\p{IsWhite_Space}*+"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PLAIN_DECIMAL = r"\A-?+[0-9]{1,30}+\.[0-9]++\z"
_PLAIN_INTEGER = r"\A[0-9]{1,18}+\z"


def padded_pattern(pattern: str) -> str:
    """Build an anchored regex for `pattern` (group 1), allowing surrounding Unicode whitespace."""
    return rf"\A{_SPACE}({pattern}){_SPACE}\z"


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return _extract_trimmed(text, _ISO_DATE).try_cast("date")


def to_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, fraction and exponent as a double."""

    def cast_if_finite(decimal_str: Column) -> Column:
        value = decimal_str.cast("double")
        return F.when(F.abs(value) < math.inf, value)

    fast_path = F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))
    return fast_path.otherwise(_parse_decimal(text, cast_if_finite))


def to_whole_number(text: Column) -> Column:
    """Parse an exact integer that fits in a bigint, such as `100`, `100.0` or `1e2`."""

    def cast_if_integer(decimal_str: Column) -> Column:
        digits = _significant_digits(decimal_str)
        rounded = decimal_str.try_cast("decimal(19, 0)")
        return (
            F.when(digits == "", 0)
            # Check the magnitude first to keep extreme exponents out of decimal arithmetic.
            .when(F.abs(decimal_str.cast("double")) < 1, None)
            # Rounding changes the significant digits of any non-integer value.
            .when(
                _significant_digits(rounded.cast("string")) == digits,
                rounded.try_cast("bigint"),
            )
        )

    fast_path = F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint"))
    return fast_path.otherwise(_parse_decimal(text, cast_if_integer))


def to_flag(text: Column) -> Column:
    """Return true for exactly `1` and false for anything else, including null."""
    return text.eqNullSafe("1")


def _extract_trimmed(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, padded_pattern(pattern), 1), F.lit(""))


def _parse_decimal(text: Column, convert: Callable[[Column], Column]) -> Column:
    """Apply `convert` to the decimal string in `text`, or to null if there is no match.

    `transform` evaluates the regex once and keeps the expression out of codegen. With a feed's nine
    numeric columns, generated code would exceed the JVM's JIT limit and run three times slower.
    """
    return F.transform(F.array(_extract_trimmed(text, _DECIMAL)), convert)[0]


def _significant_digits(decimal_str: Column) -> Column:
    return F.btrim(F.regexp_replace(decimal_str, r"[eE].*|[^0-9]", ""), F.lit("0"))
