"""Row hashing and field-level comparison of record versions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hash input format: values joined by the ASCII unit separator, with a placeholder for null.
HASH_SEPARATOR = "\x1f"
HASH_NULL = "<NULL>"


def row_hash(columns: Sequence[str]) -> Column:
    """Compute an MD5 hash of `columns` for change detection by downstream consumers.

    The store itself compares values, because equal numbers can differ as strings (0.0, -0.0).
    """
    string_values = F.array(*[F.col(name).cast("string") for name in columns])
    return F.md5(F.array_join(string_values, HASH_SEPARATOR, HASH_NULL))


def changed_fields(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of `fields` that differ between two structs (null-safe)."""
    return F.concat_ws(
        ",", *[F.when(~old[name].eqNullSafe(new[name]), name) for name in fields]
    )
