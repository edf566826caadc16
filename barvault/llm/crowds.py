"""Find Jaccard links within a large group (`crowd`) of variants of one text or page template.

Rare shingles cannot distinguish such texts, since they all share the same ones. Each *variant* is
instead represented by its `changes`, the few shingles where it differs from the group's consensus.
Two variants differ exactly where their changes do, so they link if their changes overlap enough.

The required overlap follows from each variant's `excess`: its distance from the consensus minus
half the distance a link allows. *Core* variants have no excess and all link to each other. *Remote*
variants have more than their changes can offset and never link to each other. All other pairs are
pruned by change bitmaps (Sandes, Teodoro and Melo, "Bitmap Filter", 2020) and verified exactly.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barvault.llm.batches import flat, list_lengths, offsets, get_shuffle_partitions
from barvault.llm.divide_skip import InvertedIndex
from barvault.llm.links import LINKS_SCHEMA, aggregate_links
from barvault.operators.joins import splittable_join

BLOCK_VARIANTS = 2048
BLOCK_CHANGES = 500_000
_BITMAP_WORDS = 8


def find_group_variants(members: DataFrame, percent: int) -> DataFrame:
    """Find the `members` of each `pivot` group that consist mostly of its consensus shingles.

    Returns `crowd`, `node`, `copies`, `changes`, `excess` in units of 1 / (100 + `percent`)
    shingles, and the `kind`: core, remote or open.
    """
    partial_counts = members.select("pivot", "followers", "shingles").mapInArrow(
        _count_shingles, "pivot long, followers long, shingle long, votes long"
    )
    totals = partial_counts.groupBy("pivot", "followers", "shingle").agg(
        F.sum("votes").alias("votes")
    )
    majority = totals.filter("2 * votes > followers")
    consensus = majority.groupBy("pivot").agg(
        F.collect_list("shingle").alias("consensus")
    )

    size = F.col("size")
    n_changes = F.size("changes").cast("long")
    overlap = (F.size("consensus") - F.size("lost")).cast("long")
    distance = size + F.size("consensus") - 2 * overlap
    excess = (100 + percent) * distance - (100 - percent) * size
    kind = F.when(excess <= 0, "core").when(
        excess > (100 + percent) * n_changes, "remote"
    )
    return (
        splittable_join(members, consensus, ["pivot"])
        .withColumn("lost", F.array_except("consensus", "shingles"))
        .filter((100 * overlap >= percent * size) & (F.size("lost") <= overlap))
        .withColumn(
            "changes", F.concat("lost", F.array_except("shingles", "consensus"))
        )
        .withColumns(
            {"crowd": F.col("pivot"), "excess": excess, "kind": kind.otherwise("open")}
        )
        .select("crowd", "node", "copies", "changes", "excess", "kind")
    )


def find_group_links(variants: DataFrame, percent: int) -> DataFrame:
    """Return all links between variants of the same group, in the `aggregate_links` format."""
    cores = variants.filter("kind = 'core'")
    totals = cores.groupBy("crowd").agg(
        F.min("node").alias("other"), F.sum("copies").alias("all")
    )
    core_links = splittable_join(cores, totals, ["crowd"])
    tiles = _tiles(variants).groupBy("crowd", "indexed_block", "query_block")
    tile_links = tiles.applyInArrow(
        lambda tile: _search_tile(tile, percent), LINKS_SCHEMA
    )
    return tile_links.union(core_links.selectExpr("node", "other", "all - copies"))


def _count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate shingle counts per batch, since a group has few distinct shingles."""
    for batch in batches:
        parent_rows = batch.drop_columns("shingles").take(
            batch["shingles"].value_parent_indices()
        )
        exploded = pa.table(
            parent_rows.append_column("shingle", batch["shingles"].flatten())
        )
        counts = exploded.group_by(exploded.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns({"count_all": "votes"}).to_batches()


def _tiles(variants: DataFrame) -> DataFrame:
    """Pack each kind of variant into blocks, and replicate them to the block pairs to search."""
    load = F.greatest(F.lit(1 / BLOCK_VARIANTS), F.size("changes") / BLOCK_CHANGES)
    group_window = Window.partitionBy("crowd")
    layouts = (
        variants.groupBy("crowd", "kind")
        .agg(
            F.ceil(F.sum(F.least(load, F.lit(1.0)).cast("decimal(20, 12)"))).alias(
                "n_own"
            )
        )
        .withColumn("n_own", F.col("n_own").cast("long"))
        .withColumn(
            "first", F.sum("n_own").over(group_window.orderBy("kind")) - F.col("n_own")
        )
        .withColumn("n_blocks", F.sum("n_own").over(group_window))
        .filter("kind = 'open' OR n_own < n_blocks")
    )
    block = (F.col("first") + F.pmod(F.xxhash64("node"), "n_own")).alias("block")
    paired_blocks = F.expr(
        "filter(sequence(0, n_blocks - 1), x -> kind = 'open' OR x < first OR x >= first + n_own)"
    )
    tiles = (
        splittable_join(variants, layouts, ["crowd", "kind"])
        .groupBy(*layouts.columns, block)
        .agg(
            F.collect_list(F.struct("node", "copies", "changes", "excess")).alias(
                "variants"
            )
        )
        .select("crowd", "block", "variants", F.explode(paired_blocks).alias("partner"))
        .withColumn("indexed_block", F.least("block", "partner"))
        .withColumn("query_block", F.greatest("block", "partner"))
    )
    # Tiles are small but slow to process, so Spark must not coalesce the partitions by size.
    return tiles.repartition(
        get_shuffle_partitions(tiles), "crowd", "indexed_block", "query_block"
    )


def _search_tile(tile: pa.Table, percent: int) -> pa.Table:
    variants = pa.Table.from_struct_array(pc.list_flatten(tile["variants"]))
    block = np.repeat(tile["block"].to_numpy(), list_lengths(tile["variants"]))
    indexed = np.flatnonzero(block == tile["indexed_block"][0].as_py())
    queries = np.flatnonzero(block == tile["query_block"][0].as_py())
    excess = variants["excess"].to_numpy()
    sizes = list_lengths(variants["changes"])
    changes = flat(variants["changes"])
    sets = np.split(changes, offsets(sizes)[1:-1])
    bitmaps = _build_bitmaps(changes, sizes)

    def iter_matches() -> Iterator[tuple[int, np.ndarray]]:
        index = InvertedIndex([sets[row] for row in indexed])
        indexed_bitmaps = bitmaps[:, indexed]
        for query in queries:
            should_compare = (block[indexed] != block[query]) | (indexed < query)
            min_overlap = -(-(excess[query] + excess[indexed]) // (2 * (100 + percent)))
            differing_bits = np.bitwise_count(indexed_bitmaps ^ bitmaps[:, query, None])
            min_difference = differing_bits.sum(axis=0, dtype=np.int64)
            min_difference = np.maximum(
                min_difference, np.abs(sizes[query] - sizes[indexed])
            )
            may_link = sizes[query] + sizes[indexed] - min_difference >= 2 * min_overlap
            yield query, indexed[should_compare & (min_overlap <= 0)]
            if len(
                candidates := np.flatnonzero(
                    should_compare & may_link & (min_overlap > 0)
                )
            ):
                yield query, indexed[index.search(sets[query], candidates, min_overlap)]

    return aggregate_links(variants, iter_matches() if len(indexed) else [])


def _build_bitmaps(changes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap column per set. Hamming distance lower-bounds the symmetric difference."""
    bitmaps = np.zeros((_BITMAP_WORDS, len(sizes)), dtype=np.uint64)
    word_index = (changes >> 6) % _BITMAP_WORDS
    set_index = np.repeat(np.arange(len(sizes)), sizes)
    np.bitwise_or.at(
        bitmaps,
        (word_index, set_index),
        np.uint64(1) << (changes & 63).astype(np.uint64),
    )
    return bitmaps
