import hashlib
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest

from barvault.llm.sharding import (
    shard_documents,
    build_shard_manifest,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import assert_columns_preserved, documents, to_sorted_tuples


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def sequential_manifest(rows, n_shards):
    groups = defaultdict(list)
    shards = [[] for _ in range(n_shards)]
    for doc_id, text in sorted(rows):
        groups[text.encode()].append(
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        )

    def sum_sizes(records):
        return sum(record[1] for record in records)

    target_size = sum(map(sum_sizes, groups.values())) / n_shards
    first_id_by_crc = {records[0][2]: records[0][0] for records in groups.values()}
    for text in sorted(
        groups, key=lambda x: (-sum_sizes(groups[x]), hashlib.sha256(x).digest())
    ):
        smallest_shard = min(shards, key=sum_sizes)
        if len(groups[text]) > 1 and 0.02 * target_size < sum_sizes(
            groups[text]
        ) <= target_size - sum_sizes(smallest_shard):
            smallest_shard += [(*record, False) for record in groups.pop(text)]
    for shard in shards:
        shard.sort(key=lambda record: first_id_by_crc[record[2]])

    shard_ends, offset = (
        list(accumulate(target_size - sum_sizes(shard) for shard in shards)),
        0,
    )
    for records in groups.values():
        midpoints = [offset + (n + 0.5) * record[1] for n, record in enumerate(records)]
        if sum_sizes(records) <= 0.02 * target_size:
            midpoints = [offset + sum_sizes(records) / 2] * len(records)
        shard_ids = [
            sum(end <= midpoint for end in shard_ends) for midpoint in midpoints
        ]
        for record, shard_id in zip(records, shard_ids, strict=True):
            shards[shard_id].append((*record, len(set(shard_ids)) > 1))
        offset += sum_sizes(records)
    for shard, records in enumerate(shards):
        yield from [
            (*record[:3], shard, slot, record[3]) for slot, record in enumerate(records)
        ]


@pytest.mark.parametrize(("n_copies", "n_homes"), [(2, 1), (12, 1), (100, 1), (101, 2)])
def test_duplicate_group_at_shard_boundary_is_not_split_if_it_fits(
    spark, many_partitions, n_copies, n_homes
):
    rows = [(n, "same" if 99 <= n < 99 + n_copies else f"{n:04}") for n in range(800)]
    manifest = build_shard_manifest(documents(spark, rows), 8).collect()
    assert to_sorted_tuples(manifest) == to_sorted_tuples(sequential_manifest(rows, 8))
    assert all(
        99 <= len(shard_rows) <= 101 for shard_rows in group_by_shard(manifest).values()
    )
    assignments = {
        (row.shard, row.is_split)
        for row in manifest
        if row.text_crc32 == zlib.crc32(b"same")
    }
    assert [is_split for _, is_split in assignments] == [n_homes > 1] * n_homes


def test_manifest_matches_sequential_reference_for_skewed_group_sizes(
    spark, many_partitions
):
    rng = random.Random(0)
    group_ids = [int(rng.paretovariate(0.3)) for _ in range(3000)]
    rows = [
        (n, f"{group_id}{'é' * (group_id % 7)}") for n, group_id in enumerate(group_ids)
    ]
    manifest = build_shard_manifest(documents(spark, rows), 16).collect()
    assert to_sorted_tuples(manifest) == to_sorted_tuples(sequential_manifest(rows, 16))
    sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(manifest).values()
    ]
    assert len(sizes) == 16 and max(sizes) < 1.05 * min(sizes)


def test_seeded_shuffle_separates_duplicates_and_files_preserve_slot_order(
    spark, many_partitions, tmp_path
):
    rows = [(n, f"text {n:03}", "en", None) for n in range(200) for _ in range(3)]
    rows += [(0, "text 000", "de", None), *[(None, None, None, None)] * 2]
    docs = documents(spark, rows)
    sharded = shuffle_into_shards(docs, 4)
    shuffled_rows = sharded.collect()
    assert to_sorted_tuples(row[:4] for row in shuffled_rows) == to_sorted_tuples(rows)
    assert_columns_preserved(sharded, docs)
    for shard_rows in group_by_shard(shuffled_rows).values():
        assert 148 <= len(shard_rows) <= 154
        assert sum(a.doc_id == b.doc_id for a, b in pairwise(shard_rows)) < 5
    assert to_sorted_tuples(
        shuffle_into_shards(docs.repartition(5), 4)
    ) == to_sorted_tuples(shuffled_rows)
    assert to_sorted_tuples(shuffle_into_shards(docs, 4, seed=1)) != to_sorted_tuples(
        shuffled_rows
    )

    write_shards(sharded.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    for shard, shard_rows in group_by_shard(shuffled_rows).items():
        paths = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for path in paths
            for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(shard_rows)))


def test_shard_assignments_match_sequential_prefix_sum(spark, many_partitions):
    rng = random.Random(0)
    rows = [(n, "é" * rng.randrange(300)) for n in rng.sample(range(500), 500)]
    total_size = sum(len(text.encode()) + 1 for _, text in rows)
    offset = 0
    expected = []
    for doc_id, text in sorted(rows):
        size = len(text.encode()) + 1
        expected.append((doc_id, (2 * offset + size) * 8 // (2 * total_size)))
        offset += size
    docs = documents(spark, rows)
    sharded = shard_documents(docs, 8)
    shards = group_by_shard(sharded.collect())
    assert [
        (row.doc_id, row.shard) for shard_rows in shards.values() for row in shard_rows
    ] == expected
    assert_columns_preserved(sharded, docs)


def test_duplicates_are_colocated_unless_they_cause_skew(spark, many_partitions):
    rows = [
        (n, "hot text." if n % 3 == 0 else f"text {n % 301:04}") for n in range(2400)
    ]
    shards = group_by_shard(build_shard_manifest(documents(spark, rows), 8).collect())
    shards_by_crc = defaultdict(set)
    for shard, shard_rows in shards.items():
        assert abs(sum(row.size for row in shard_rows) - 3000) <= 60
        for row in shard_rows:
            shards_by_crc[row.text_crc32].add(shard)
    assert [crc for crc, shard_ids in shards_by_crc.items() if len(shard_ids) > 1] == [
        zlib.crc32(b"hot text.")
    ]


def test_all_edge_case_rows_are_assigned_slots(spark):
    rows = [
        (None, "a"),
        (1, None),
        (2, ""),
        *[(3, "same")] * 40,
        (3, "other"),
        (4, "x" * 10**6),
    ]
    docs = documents(spark, rows)
    manifest = build_shard_manifest(docs, 3).collect()
    group_by_shard(manifest)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert to_sorted_tuples(row[:3] for row in manifest) == to_sorted_tuples(expected)

    resharded = shard_documents(shard_documents(docs, 3), 1)
    assert resharded.columns == [*docs.columns, "shard", "slot"]
    assert len(group_by_shard(resharded.collect())[0]) == len(rows)


def test_empty_input_returns_empty_result(spark):
    assert build_shard_manifest(documents(spark, []), 8).collect() == []
