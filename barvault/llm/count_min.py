"""A count-min sketch stored as a distributed table, so that it scales with its input.

The sketch is blocked: a key's hash selects one block, and one of 16 counters in each of the block's
four rows. Counters have four bits and saturate at 15. A block is thus a table row of four integers,
and an estimate takes one equi-join, regardless of the size of the sketch.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.llm.batches import flat, merge_packed_shards, pack_by_shard, shard_count
from barvault.operators.joins import splittable_join

DEPTH = 4
MAX_COUNT = 15
_KEYS_PER_BLOCK = 3
_BLOCKS_PER_SHARD = 1 << 17
_KEYS_PER_FLUSH = 1 << 21
_ROW_COLUMNS = [f"row_{row}" for row in range(DEPTH)]


def filter_by_min_count(df: DataFrame, min_count: int, n_rows: int) -> DataFrame:
    """Keep rows whose `key`, a 64-bit hash, may occur at least `min_count` (<= `MAX_COUNT`) times.

    The sketch never underestimates, so there are no false negatives. `n_rows` sizes the sketch: if
    it is accurate, under 1% of the keys that occur once are falsely reported as duplicates.
    """
    if not 1 <= min_count <= MAX_COUNT:
        raise ValueError(f"count must be between 1 and {MAX_COUNT}")
    n_blocks = max(math.ceil(n_rows / _KEYS_PER_BLOCK), 1)
    n_shards = shard_count(df, n_blocks, _BLOCKS_PER_SHARD)
    partition_sketches = df.select("key").mapInArrow(
        partial(_sketch_partition, n_blocks=n_blocks, n_shards=n_shards),
        "shard int, addresses array<long>, counts array<byte>",
    )
    sketch = merge_packed_shards(
        partition_sketches,
        partial(_merge_shard, least=min_count),
        ", ".join(f"{name} long" for name in ["block", *_ROW_COLUMNS]),
    )
    probes = df.withColumn("block", F.shiftrightunsigned("key", 16) % n_blocks)
    estimate = F.least(*[_read_counter(row) for row in range(DEPTH)])
    return (
        splittable_join(probes, sketch, ["block"])
        .filter(estimate >= min_count)
        .select(df.columns)
    )


def _read_counter(row: int) -> Column:
    column = F.shiftright("key", 4 * row).bitwiseAND(15).cast("int")
    return F.call_function(
        "shiftright", F.col(_ROW_COLUMNS[row]), 4 * column
    ).bitwiseAND(MAX_COUNT)


def _sketch_partition(
    batches: Iterable[pa.RecordBatch], n_blocks: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sparse sketch as counts per address (a block and four column indices)."""

    def build_sketch(key_chunks: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(key_chunks).view(np.uint64)
        key_addresses = ((keys >> 16) % n_blocks << 16 | keys & 0xFFFF).view(np.int64)
        addresses, counts = np.unique(key_addresses, return_counts=True)
        counts = np.minimum(counts, MAX_COUNT).astype(np.int8)
        return pack_by_shard(
            (addresses >> 16) % n_shards, addresses=addresses, counts=counts
        )

    pending = []
    for batch in batches:
        pending.append(batch["key"].to_numpy())
        if sum(map(len, pending)) >= _KEYS_PER_FLUSH:
            yield build_sketch(pending)
            pending = []
    if pending:
        yield build_sketch(pending)


def _merge_shard(sketches: pa.Table, least: int) -> pa.RecordBatch:
    """Merge one shard of all sketches, keeping the blocks where a key's count can reach `least`."""
    addresses = flat(sketches["addresses"])
    counts = flat(sketches["counts"]).astype(np.int32)
    blocks, block_indices = np.unique(addresses >> 16, return_inverse=True)
    meets_threshold = np.ones(len(blocks), dtype=bool)
    packed = {}
    for row, name in enumerate(_ROW_COLUMNS):
        counters = np.zeros((len(blocks), 16), dtype=np.int32)
        np.add.at(
            counters.ravel(), block_indices * 16 + (addresses >> 4 * row & 15), counts
        )
        meets_threshold &= counters.max(axis=1) >= least
        nibbles = np.minimum(counters, MAX_COUNT).astype(np.uint8)
        packed[name] = (nibbles[:, 0::2] | nibbles[:, 1::2] << 4).view("<i8").ravel()
    return pa.record_batch({"block": blocks, **packed}).filter(
        pa.array(meets_threshold)
    )
