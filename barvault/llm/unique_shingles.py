"""Build shingle sets and compute a cheap lower bound on the number of shingles unique to each text.

A text with too many unique shingles cannot be similar to any other text. This holds for most
texts, so the bound prunes them before a similarity join without dropping any matching pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barvault.llm import batches
from barvault.llm.tokens import TokenizedTexts

_ENTRIES_PER_SHARD = 2_000_000
_SHARED_OWNER_TAG = 0


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return 64-bit hashes of each text's distinct `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle of all its words. A text with no words
    yields an empty set.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, width)
    shingle_counts = words.counts - widths + 1
    starts = batches.concat_ranges(words.bounds[:-1], shingle_counts)
    return batches.to_distinct_lists(
        words.fingerprints(starts, np.repeat(widths, shingle_counts)), shingle_counts
    )


def count_unique_shingles(
    texts_df: DataFrame, width: int, share: float, n_shingles: int
) -> DataFrame:
    """Return `tag` and `n_unique`, a lower bound on the number of shingles unique to that text.

    `texts_df` has a `text` column and its hash `tag`, with about `n_shingles` shingles in total.
    Only the fraction `share` in a fixed hash range is sampled, and hashes are truncated; both can
    only lower a count. Shingles are deduplicated per chunk, so frequent ones do not cause skew.
    """
    n_shards = batches.shard_count(texts_df, share * n_shingles, _ENTRIES_PER_SHARD)
    shingle_owners_df = texts_df.select("tag", "text").mapInArrow(
        partial(_emit_shingle_owners, width=width, share=share, n_shards=n_shards),
        "shard int, shingles array<int>, owners array<long>",
    )
    partial_counts_df = batches.merge_packed_shards(
        shingle_owners_df,
        partial(_count_single_owner_shingles, n_shards=n_shards),
        "shard int, tags array<long>, counts array<int>",
    )
    return batches.merge_packed_shards(
        partial_counts_df, _sum_counts_by_tag, "tag long, n_unique long"
    )


def _emit_shingle_owners(
    rows: Iterable[pa.RecordBatch], width: int, share: float, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for chunk in batches.iter_text_chunks(rows):
        tags, distinct_text_indices = np.unique(
            chunk["tag"].to_numpy(), return_index=True
        )
        shingles = shingle_sets(chunk["text"].take(distinct_text_indices), width)
        hashes = batches.flat(shingles).view(np.uint64)
        sampled_indices = np.flatnonzero(hashes >> 56 < 256 * share)
        owners = np.repeat(tags, batches.list_lengths(shingles))[sampled_indices]
        hashes = hashes[sampled_indices]
        indices, has_single_owner = _deduplicate_shingles(hashes, owners)
        owners[indices[~has_single_owner]] = _SHARED_OWNER_TAG
        # Restore text order so identical owner tags are adjacent and compress well in the shuffle.
        indices.sort()
        shard_ids = (hashes[indices] >> 32 & 0xFFFFFF) % n_shards
        yield batches.pack_by_shard(
            shard_ids, shingles=hashes[indices].astype(np.int32), owners=owners[indices]
        )


def _deduplicate_shingles(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence per distinct shingle and whether it has a single owner."""
    order = np.argsort(shingles)
    group_starts = batches.run_starts(shingles[order])
    sorted_owners = owners[order]
    has_single_owner = np.minimum.reduceat(
        sorted_owners, group_starts
    ) == np.maximum.reduceat(sorted_owners, group_starts)
    return order[group_starts], has_single_owner


def _count_single_owner_shingles(
    shingle_owners: pa.Table, n_shards: int
) -> pa.RecordBatch:
    owners = batches.flat(shingle_owners["owners"])
    indices, has_single_owner = _deduplicate_shingles(
        batches.flat(shingle_owners["shingles"]), owners
    )
    single_owners = owners[indices[has_single_owner]]
    tags, counts = np.unique(
        single_owners[single_owners != _SHARED_OWNER_TAG], return_counts=True
    )
    return batches.pack_by_shard(
        tags % n_shards, tags=tags, counts=counts.astype(np.int32)
    )


def _sum_counts_by_tag(counts: pa.Table) -> pa.RecordBatch:
    tags, tag_indices = np.unique(batches.flat(counts["tags"]), return_inverse=True)
    totals = np.bincount(tag_indices, weights=batches.flat(counts["counts"])).astype(
        np.int64
    )
    return pa.record_batch({"tag": tags, "n_unique": totals})
