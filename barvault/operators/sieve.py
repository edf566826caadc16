"""Broadcast Bloom filter for pre-filtering a large table by a large key set without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of 64-bit words per block. A key sets one bit in each word of its block.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 40

# Caps the broadcast bitset at 16 MB, regardless of the number of keys.
MAX_BLOCKS = 1 << 18


class BroadcastBloomFilter:
    """A Bloom filter of the keys in `df`, which is evaluated more than once.

    Unlike `BloomFilter`, it is a broadcast table rather than a literal in the query plan, so it can
    hold millions of keys. The false positive rate is below 1% for up to ten million keys and rises
    beyond that. DataFrames being filtered must have key columns with the same names and types.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        n_blocks = min(df.count() // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        block_id = F.pmod(F.hash(*key), F.lit(n_blocks))
        masks = {
            f"_word{n}": _bit_mask(F.xxhash64(*key), n) for n in range(_WORDS_PER_BLOCK)
        }
        word_aggs = [F.bit_or(mask).alias(word) for word, mask in masks.items()]
        self._blocks = F.broadcast(df.groupBy(block_id.alias("_block")).agg(*word_aggs))
        self._conditions = [block_id == F.col("_block")]
        self._conditions += [
            F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()
        ]

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key may be in the filter, including false positives."""
        return df.join(self._blocks, self._conditions, "semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter: the complement of `passed`."""
        return df.join(self._blocks, self._conditions, "anti")


def _bit_mask(hashed: Column, word_index: int) -> Column:
    position = F.shiftright(hashed, 6 * word_index).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
