"""Sort-merge join of keys to their prefixes, without holding either side in memory.

In sorted order, the keys sharing a prefix form an interval that starts at the prefix itself, and
any two such intervals are nested or disjoint. A single pass over both sides keeps a stack of open
intervals, so when it reaches a key the stack holds exactly that key's prefixes.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.llm.batches import concat_ranges, shard_count
from barvault.llm.documents import bounded_sample

ROWS_PER_RANGE = 2_000_000
_SAMPLES_PER_RANGE = 50
_MAX_SAMPLES = 500_000
_MAX_BOUNDARY_BYTES = 512
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_UPPER_BOUND_BYTE = b"\xff"


def prefix_join(
    keys: DataFrame, prefixes: DataFrame, longest_only: bool = False
) -> DataFrame:
    """Join each string `key` to every `prefix` it starts with, or optionally only the longest.

    Both sides are range-partitioned on the same boundaries, taken from a bounded sample. Boundaries
    can split a skewed prefix's interval, so a prefix is replicated to every range it overlaps.

    Nulls never match, and the empty prefix matches every key. Duplicate keys are preserved, while
    prefixes are deduplicated. Each input is read three times, so it should be materialized.
    """
    key_entries = keys.selectExpr("binary(key) AS start", "true AS is_key")
    entries = key_entries.union(prefixes.selectExpr("binary(prefix)", "false")).dropna()
    cuts = _sample_range_boundaries(entries)
    assigned = entries.mapInArrow(
        partial(_assign_range_partitions, cuts=cuts),
        "start binary, is_key boolean, part int",
    )
    sorted_entries = assigned.repartitionById(
        len(cuts) + 1, "part"
    ).sortWithinPartitions("start", "is_key")
    match_prefixes = partial(_match_sorted_prefixes, longest_only=longest_only)
    return sorted_entries.drop("part").mapInArrow(
        match_prefixes, "key string, prefix string"
    )


def _sample_range_boundaries(entries: DataFrame) -> list[bytes]:
    """Sample the lower bound of every range except the first. Bounds affect only load balancing."""
    n_entries = entries.count()
    n_ranges = shard_count(entries, n_entries, ROWS_PER_RANGE)
    n_samples = min(_SAMPLES_PER_RANGE * n_ranges, _MAX_SAMPLES)
    sample = bounded_sample(entries, F.xxhash64("start"), n_samples, n_entries)
    truncated = sample.select(F.substring("start", 1, _MAX_BOUNDARY_BYTES)).collect()
    starts = sorted(bytes(start) for (start,) in truncated)
    return sorted(
        {starts[len(starts) * k // n_ranges] for k in range(1, n_ranges) if starts}
    )


def _assign_range_partitions(
    batches: Iterable[pa.RecordBatch], cuts: list[bytes]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = batch["start"].to_pylist()
        first_partition = np.array(
            [bisect_right(cuts, start) for start in starts], dtype=np.int64
        )
        n_partitions = np.ones(len(batch), dtype=np.int64)
        for row in np.flatnonzero(~np.asarray(batch["is_key"])):
            n_partitions[row] += (
                bisect_right(cuts, starts[row] + _UPPER_BOUND_BYTE)
                - first_partition[row]
            )
        replicated = batch.take(np.repeat(np.arange(len(batch)), n_partitions))
        yield replicated.append_column(
            "part", pa.array(concat_ranges(first_partition, n_partitions), pa.int32())
        )


def _match_sorted_prefixes(
    batches: Iterable[pa.RecordBatch], longest_only: bool
) -> Iterator[pa.RecordBatch]:
    """Match sorted keys to prefixes, deduplicating prefixes as a task may get adjacent ranges."""
    prefix_stack = []
    for batch in batches:
        keys, prefixes = [], []
        for start, is_key in zip(*batch.to_pydict().values(), strict=True):
            while prefix_stack and not start.startswith(prefix_stack[-1]):
                prefix_stack.pop()
            if is_key:
                matches = prefix_stack[-1:] if longest_only else prefix_stack
                keys += [start] * len(matches)
                prefixes += matches
            elif start not in prefix_stack[-1:]:
                prefix_stack.append(start)
        columns = [pa.array(values, pa.string()) for values in (keys, prefixes)]
        yield pa.record_batch(columns, names=["key", "prefix"])
