"""URL host and path normalization, following RFC 3986, section 6.2.

A rule on `example.com/ads/` should also match `user@EXAMPLE.com.:8080/x/../%61ds/`. Normalization
never introduces a `?` or `#`.
"""

import re
import string
from collections.abc import Callable
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that never need percent-encoding, and delimiters allowed unencoded in a path.
_UNRESERVED = frozenset(string.ascii_letters + string.digits + "-._~")
_DELIMITERS = "/:@!$&'()*+,;="
_ESCAPE = re.compile("%([0-9A-Fa-f]{2})?")
_PORT = re.compile(r":[0-9]*+\Z")
_DOMAIN_NAME = re.compile("[a-z0-9._-]*")


def normal_host(host: str) -> str:
    """Return the percent-decoded, lowercase Punycode host without userinfo, port or trailing dots.

    A host that is not a valid domain name, such as an IPv6 address, is only lowercased and stripped
    of its userinfo and port.
    """
    hostname = _PORT.sub("", host.rpartition("@")[2]).lower()
    try:
        domain = (
            unquote(hostname).rstrip(".").encode("idna").decode().lower().rstrip(".")
        )
    except UnicodeError:
        return hostname
    return domain if _DOMAIN_NAME.fullmatch(domain) else hostname


def normal_escapes(path: str) -> str:
    """Percent-encode only where needed, in uppercase. `%2F` differs from `/` and stays encoded."""

    def normalize_escape(escape: re.Match) -> str:
        character = chr(int(escape[1], 16)) if escape[1] else "%"
        return character if character in _UNRESERVED else f"%{ord(character):02X}"

    return quote(_ESCAPE.sub(normalize_escape, path), safe=f"%{_DELIMITERS}")


def normal_path(path: str) -> str:
    """Apply `normal_escapes` and resolve dot segments. The path must be empty or start with `/`."""
    segments = normal_escapes(path).split("/")
    resolved = []
    for segment in segments[1:]:
        if segment == "..":
            del resolved[-1:]
        elif segment != ".":
            resolved.append(segment)
    if segments[-1] in (".", ".."):
        resolved.append("")
    return "/" + "/".join(resolved)


def apply_normalizer(column: Column, normalizer: Callable[[str], str]) -> Column:
    """Apply a normalizer to a string column as an Arrow UDF, preserving nulls."""

    def normalize_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [x if x is None else normalizer(x) for x in batch.to_pylist()], pa.string()
        )

    return F.arrow_udf(normalize_batch, "string")(column)
