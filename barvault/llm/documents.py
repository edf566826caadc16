"""Column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.operators.bloom import BloomFilter
from barvault.operators.joins import splittable_join

WHITESPACE = r"\x20\x09-\x0D"
# Row keys are 16 bytes, so broadcasting this many takes under 100 MB.
MAX_BROADCAST_KEYS = 1_000_000
MAX_FILTER_BYTES = 4 << 20
_DRAWS = 1 << 40


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def digest(value: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to identify a text in a corpus of any size."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def text_key() -> Column:
    """Return a hash key of the text."""
    return digest(text_or_empty())


def row_key() -> Column:
    """Return a hash key of the ID and text. Unlike the ID, it is never null or ambiguous."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return digest(F.concat(doc_id, F.lit(":"), text_or_empty()))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def exclude_rows(
    docs: DataFrame, exclusions: DataFrame, key: Column | None = None
) -> DataFrame:
    """Anti-join `docs` with the materialized `exclusions` on `row_key`, keeping all columns.

    Pass `key` to join on a different `digest`. Texts are shuffled only if there are too many keys
    to broadcast.
    """
    key = row_key() if key is None else key
    keyed = docs.select(key.alias("row_key"), F.struct("*").alias("row"))
    keys = exclusions.select("row_key")
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return splittable_join(keyed, keys, ["row_key"], "left_anti").select("row.*")


def build_bloom_filter(df: DataFrame, key: Column) -> BloomFilter:
    """Build a Bloom filter to prune texts before a shuffle join with the materialized `df`.

    Uses two bytes per key, up to `MAX_FILTER_BYTES`. More keys only raise the false positive rate.
    """
    return BloomFilter(df, key, min(1024 + 2 * df.count(), MAX_FILTER_BYTES))


def bounded_sample(
    df: DataFrame, sample_hash: Column, size: int, population: int
) -> DataFrame:
    """Sample at most `size` of approximately `population` rows using `sample_hash`.

    Rows are filtered before sorting, so the amount of data sent to a single partition depends on
    neither the population nor the number of partitions.
    """
    bucket = F.pmod(sample_hash, F.lit(_DRAWS))
    fraction = 1.2 * size / max(population, 1)
    return df.filter(bucket < fraction * _DRAWS).orderBy(bucket).limit(size)
