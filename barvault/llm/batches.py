"""Convert between Arrow batches and flat NumPy arrays inside tasks."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 2 << 20
_WORKING_BYTES = 30 << 20


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of about `CHUNK_BYTES` of `text` to bound task memory. Rows are never split."""
    # Allocating and freeing a block this large makes the C allocator reuse memory across chunks,
    # instead of having the OS map and zero new pages for each one.
    np.empty(_WORKING_BYTES, dtype=np.uint8)
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = run_starts(offsets(sizes)[:-1] // CHUNK_BYTES)
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_distinct_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into lists of the given lengths, then sort and deduplicate each list."""
    values, bounds = values.copy(), offsets(lengths)
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, dtype=bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return pa.ListArray.from_arrays(
        np.searchsorted(unique_indices, bounds), values[unique_indices]
    )


def flat(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null lists."""
    return np.asarray(pc.list_value_length(lists).fill_null(0))


def pack_by_shard(shard: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into list columns, with one row per shard.

    When shuffling many small entries, this incurs Spark's per-row overhead once per shard instead
    of once per entry.
    """
    order = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    starts = run_starts(shard[order])
    bounds = np.append(starts, len(shard))
    lists = {
        name: pa.ListArray.from_arrays(bounds, col[order])
        for name, col in columns.items()
    }
    return pa.record_batch({"shard": shard[order[starts]].astype(np.int32), **lists})


def shard_count(df: DataFrame, n_entries: float, shard_size: int) -> int:
    """Return enough shards for about `shard_size` entries each, at least one per shuffle partition."""
    return max(get_shuffle_partitions(df), math.ceil(n_entries / shard_size))


def merge_packed_shards(
    df: DataFrame, merge_fn: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Merge each shard's `pack_by_shard` rows, assigning shards to tasks round-robin for balance."""
    shards = df.repartitionById(get_shuffle_partitions(df), "shard").groupBy("shard")
    return shards.applyInArrow(lambda shard: pa.table(merge_fn(shard)), schema)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
