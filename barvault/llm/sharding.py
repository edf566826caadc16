"""Partition a corpus into contiguous shards of near-equal size using global prefix sums."""

import heapq
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barvault.llm.documents import digest, text_key, unique_column_name, text_or_empty
from barvault.llm.prefix_sums import with_prefix_sums
from barvault.llm.workspace import workspace
from barvault.operators.joins import splittable_join
from barvault.operators.ranking import first_per_key, with_rank

# Shard boundaries shift to avoid splitting groups of up to this fraction of a shard.
BALANCE_TOLERANCE = 0.02
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def stored_size() -> Column:
    """Return a document's stored size in bytes: its UTF-8 text plus a separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def build_shard_manifest(docs: DataFrame, n_shards: int) -> DataFrame:
    """Assign documents to shards without shuffling their text.

    Returns `doc_id`, `size`, `text_crc32`, `shard`, `slot` and `is_split`, where `slot` is the
    zero-based row index within a shard.

    Documents are ordered by id, except that duplicates follow the first document with the same
    text. The sequence is split between these groups into `n_shards` shards of near-equal size, so
    a shard can be held out without leaking duplicates.

    Groups larger than `BALANCE_TOLERANCE` of a shard would skew the shard sizes. They are instead
    preassigned, largest first, to the least loaded shard, where they take the first slots. Other
    rows fill the remaining capacity. Only a group that fits in no shard is split, and its rows are
    flagged with `is_split`.

    Null text is treated as empty, and null ids sort first. Tied and duplicate rows get consecutive
    slots. A shard can be empty if there are too few rows or one text is larger than a shard. Other
    columns are ignored, and empty input produces an empty result.
    """
    entries = docs.select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        text_key().alias("text_key"),
    )
    with workspace(docs.sparkSession) as scratch:
        entries = scratch.table(entries)
        groups = entries.groupBy("text_key").agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("n"),
            F.sum("size").alias("total"),
        )
        groups = scratch.table(groups.filter("n > 1"))
        preassigned, loads = _assign_large_groups(
            groups, entries.agg(F.sum("size")).first()[0] or 0, n_shards
        )
        grouped = splittable_join(entries, groups.hint("merge"), ["text_key"], "left")
        grouped = grouped.join(F.broadcast(preassigned), "text_key", "left")
        group_key = F.struct(
            F.coalesce("first_id", "doc_id").alias("first_id"), "text_key"
        )
        prepared = _prepare_shard_rows(
            grouped, F.col("size"), group_key, F.col("doc_id")
        )
        assigned = _assign_shard_slots(
            prepared.withColumn("home", F.col("row.home")), loads
        )
    return assigned.select(
        "row.doc_id", "row.size", "row.text_crc32", "shard", "slot", "is_split"
    )


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add `shard` and `slot` columns to documents in id order.

    Rows with the same id stay together, up to `BALANCE_TOLERANCE` of a shard. Edge cases are
    handled as in `build_shard_manifest`. All columns are preserved, except that an existing
    `shard` or `slot` is replaced.
    """
    prepared = _prepare_shard_rows(
        docs, stored_size(), F.col("doc_id"), F.xxhash64("text")
    )
    return _unpack_rows(_assign_shard_slots(prepared, _empty_shards(n_shards)), docs)


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Shard like `shard_documents`, but in random order, placing duplicate rows independently.

    This spreads out a document's epochs for a trainer that reads slots sequentially. The order is
    deterministic for the same rows and `seed`, regardless of partitioning. Slots are computed from
    keys and sizes, and each distinct row is shuffled only for the join to its assigned slots.
    """
    key = digest(F.to_json(F.struct("*"), _TIMESTAMP_FORMAT_OPTIONS)).alias("key")
    entries = docs.select(
        key, stored_size().alias("size"), F.spark_partition_id().alias("part")
    )
    with workspace(docs.sparkSession) as scratch:
        # Identical rows get consecutive ranks, so a rank identifies a row and its occurrence number.
        ranked = with_rank(
            scratch.table(entries), [F.col("key"), F.col("part")], "rank"
        )
    random_key = F.xxhash64(F.lit(seed), "rank")
    assignments = _assign_shard_slots(
        _prepare_shard_rows(ranked, F.col("size"), random_key, F.col("rank")),
        _empty_shards(n_shards),
    )
    distinct_docs = first_per_key(
        docs.select(key, F.struct("*").alias("row")), "key", F.col("key")
    )
    # Both sides grow with the corpus, so neither should be broadcast.
    assignments = assignments.select("row.key", "shard", "slot").hint("merge")
    return _unpack_rows(splittable_join(assignments, distinct_docs, ["key"]), docs)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _empty_shards(n_shards: int) -> list[int]:
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    return [0] * n_shards


def _assign_large_groups(
    groups: DataFrame, total_size: int, n_shards: int
) -> tuple[DataFrame, list[int]]:
    """Return the `home` shard of each large group that fits, and the bytes assigned per shard.

    Collecting is safe: there are fewer than 1 / `BALANCE_TOLERANCE` large groups per shard,
    regardless of corpus size.
    """
    loads, assignments = _empty_shards(n_shards), {}
    load_heap = [(0, shard) for shard in range(n_shards)]
    large_groups = groups.filter(
        F.col("total") > BALANCE_TOLERANCE * total_size / n_shards
    ).collect()
    for group in sorted(large_groups, key=lambda group: (-group.total, group.text_key)):
        load, shard = load_heap[0]
        if (load + group.total) * n_shards <= total_size:
            assignments[bytes(group.text_key)], loads[shard] = shard, load + group.total
            heapq.heapreplace(load_heap, (loads[shard], shard))
    columns = [
        pa.array(list(assignments), pa.binary()),
        pa.array(list(assignments.values()), pa.int32()),
    ]
    return (
        groups.sparkSession.createDataFrame(pa.table(columns, ["text_key", "home"])),
        loads,
    )


def _prepare_shard_rows(
    df: DataFrame, size: Column, group_key: Column, sort_key: Column
) -> DataFrame:
    return df.select(
        F.struct("*").alias("row"),
        size.alias("size"),
        F.lit(None).cast("int").alias("home"),
        F.struct(group_key.alias("key")).alias("group"),
        sort_key.alias("within"),
    )


def _assign_shard_slots(prepared: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Assign `shard`, `slot` and `is_split` to each `row`, ordering by `group` and `within`.

    Rows with a `home` are preassigned to that shard, and `loads` holds their bytes per shard. The
    other rows fill the remaining capacity.
    """
    with workspace(prepared.sparkSession) as scratch:
        order = [F.asc_nulls_last("home"), "group", "within"]
        prefix_sums = with_prefix_sums(prepared, order, scratch.result)
        total_size = prefix_sums.agg(F.sum("size")).first()[0] or 0
        n_shards = len(loads)
        load_suffix_sums = list(accumulate(reversed(loads)))[::-1]
        cuts = [
            total_size * shard / n_shards + load_suffix_sums[shard]
            for shard in range(n_shards)
        ]
        shard = _bisect_boundaries(cuts, F.col("size_before") + F.col("size") / 2)
        # Both broadcast tables have at most two rows per shard.
        boundary_groups = _find_boundary_groups(
            prefix_sums.filter("home IS NULL"),
            shard,
            BALANCE_TOLERANCE * total_size / n_shards,
        )
        assigned = prefix_sums.join(
            F.broadcast(scratch.result(boundary_groups)), "group", "left"
        ).withColumns(
            {
                "shard": F.coalesce("home", "group_shard", shard),
                "is_filling": F.isnull("home"),
            }
        )
        slot_offsets = scratch.result(_compute_slot_offsets(assigned))
    return assigned.join(F.broadcast(slot_offsets), ["shard", "is_filling"]).select(
        "row",
        "shard",
        (F.col("rows_before") + F.col("shift")).alias("slot"),
        F.col("is_split").eqNullSafe(True).alias("is_split"),
    )


def _bisect_boundaries(cuts: Sequence[float], position: Column) -> Column:
    """Binary search the ascending `cuts` for the index of the last one at or before `position`."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(F.lit(cuts), index + step) <= position, index + step
        ).otherwise(index)

    steps = [1 << power for power in reversed(range(len(cuts).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _find_boundary_groups(
    prefix_sums: DataFrame, shard: Column, max_size: float
) -> DataFrame:
    """Find groups that span a boundary, assigning those up to `max_size` to their midpoint's shard."""
    groups = prefix_sums.withColumn("shard", shard).groupBy("group")
    extents = groups.agg(
        (F.min("shard") != F.max("shard")).alias("is_cut"),
        F.min("size_before").alias("size_before"),
        F.sum("size").alias("size"),
    )
    is_split = F.col("size") > max_size
    return extents.filter("is_cut").select(
        "group",
        F.when(~is_split, shard).alias("group_shard"),
        is_split.alias("is_split"),
    )


def _compute_slot_offsets(assigned: DataFrame) -> DataFrame:
    """Compute offsets from global row index to slot for each shard's preassigned and other rows."""
    segments = assigned.groupBy("shard", "is_filling").agg(
        F.min("rows_before").alias("first"), F.count("*").alias("n")
    )
    running_count = F.sum("n").over(Window.partitionBy("shard").orderBy("is_filling"))
    return segments.select(
        "shard",
        "is_filling",
        (running_count - F.col("n") - F.col("first")).alias("shift"),
    )


def _unpack_rows(assigned: DataFrame, docs: DataFrame) -> DataFrame:
    aliases = {
        name: unique_column_name(docs, f"new_{name}") for name in ("shard", "slot")
    }
    unpacked = assigned.select(
        "row.*", *[F.col(name).alias(alias) for name, alias in aliases.items()]
    )
    return unpacked.drop(*aliases).withColumnsRenamed(
        {alias: name for name, alias in aliases.items()}
    )
