"""Stock symbol parsing. The canonical format is six digits, a dot and the exchange: `600519.SH`."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from barvault.functions.text import padded_pattern

# Aliases that vendors and users use for each exchange.
EXCHANGE_NAMES = {
    "SH": ("SH", "SS", "SSE", "XSHG"),
    "SZ": ("SZ", "SZSE", "XSHE"),
    "BJ": ("BJ", "BSE", "BJSE"),
}

# Prefixes used to infer the exchange of a bare code. The first match wins.
EXCHANGE_PREFIXES = {
    "BJ": ("920", "4", "8"),
    "SH": ("6", "9"),
    "SZ": ("0", "2", "3"),
}

# Canonical symbol patterns for each listing board. Unmatched symbols are on the main board.
BOARD_PATTERNS = {
    "bse": r"\.BJ$",
    "star": r"^(688|689)...\.SH$",
    "chinext": r"^(300|301|302)...\.SZ$",
    "b_share": r"^(900...\.SH|200...\.SZ)$",
}

# Accepted formats: `1`, `600519.XSHG`, and `sh.600519` or `SH600519`.
_BARE_CODE_PATTERN = r"[0-9]{1,6}"
_SUFFIXED_PATTERN = r"[0-9]{6}[._-][A-Za-z]{2,4}"
_PREFIXED_PATTERN = r"[A-Za-z]{2,4}[._-]?[0-9]{6}"
_WITH_EXCHANGE_PATTERN = f"{_SUFFIXED_PATTERN}|{_PREFIXED_PATTERN}"

# Fast path: nearly every feed row uses this format, so it is tried first with one regex match.
_VENDOR_SYMBOL_PATTERN = r"\A(?:sh|sz|bj)\.[0-9]{6}\z"


def normalize_symbol(text: Column) -> Column:
    """Convert a symbol in any accepted format to canonical form, or null if it is invalid.

    An explicit exchange is never overridden, which keeps index codes such as `000300.SH` intact.
    """
    text = text.cast("string")
    code = F.lpad(F.regexp_extract(text, "[0-9]+", 0), 6, "0")
    exchange_alias = _ascii_lower(F.regexp_extract(text, "[A-Za-z]+", 0))
    fast_path = _format_symbol(
        text.substr(4, 6), _lookup_group(text.substr(1, 2), EXCHANGE_NAMES)
    )
    return (
        F.when(text.rlike(_VENDOR_SYMBOL_PATTERN), fast_path)
        .when(
            text.rlike(padded_pattern(_WITH_EXCHANGE_PATTERN)),
            _format_symbol(code, _lookup_group(exchange_alias, EXCHANGE_NAMES)),
        )
        .when(
            text.rlike(padded_pattern(_BARE_CODE_PATTERN)),
            _format_symbol(code, _infer_exchange(code)),
        )
    )


def reject_reason(text: Column, symbol: Column) -> Column:
    """Return the reason `normalize_symbol` rejected `text`, or null if it produced a `symbol`."""
    text = text.cast("string")
    return (
        F.when(symbol.isNotNull(), None)
        .when(text.rlike(padded_pattern(_BARE_CODE_PATTERN)), "no_exchange")
        .when(text.rlike(padded_pattern(_WITH_EXCHANGE_PATTERN)), "unknown_exchange")
        .otherwise("bad_shape")
    )


def bare_code(symbol: Column) -> Column:
    """Extract the six-digit code from a canonical symbol."""
    return symbol.substr(1, 6)


def exchange_code(symbol: Column) -> Column:
    """Extract the exchange code (SH, SZ or BJ) from a canonical symbol."""
    return symbol.substr(8, 2)


def vendor_code(symbol: Column) -> Column:
    """Convert a canonical symbol to the vendor's request format, such as `sh.600519`."""
    return F.concat(_ascii_lower(exchange_code(symbol)), F.lit("."), bare_code(symbol))


def board(symbol: Column) -> Column:
    """Return the listing board of a canonical symbol, or null for a null symbol."""
    matches = [
        F.when(symbol.rlike(pattern), name) for name, pattern in BOARD_PATTERNS.items()
    ]
    return F.coalesce(*matches, F.when(symbol.isNotNull(), "main"))


def _format_symbol(code: Column, exchange: Column) -> Column:
    return F.concat(code, F.lit("."), exchange)


def _infer_exchange(code: Column) -> Column:
    prefixes = "|".join(
        prefix for group in EXCHANGE_PREFIXES.values() for prefix in group
    )
    return _lookup_group(F.regexp_extract(code, f"^({prefixes})", 1), EXCHANGE_PREFIXES)


def _lookup_group(member: Column, groups: Mapping[str, Sequence[str]]) -> Column:
    """Return the name of the group containing `member` (must be lowercase), or null if none."""
    group_by_member = {
        item.lower(): name for name, items in groups.items() for item in items
    }
    lookup = F.map_from_arrays(
        F.lit(list(group_by_member)), F.lit(list(group_by_member.values()))
    )
    return F.try_element_at(lookup, member)


def _ascii_lower(text: Column) -> Column:
    # `lower` would make every JVM load its Unicode collation tables first.
    return F.translate(text, ascii_uppercase, ascii_lowercase)
