"""Exact Jaccard self-join on word shingles, using T-occurrence search.

1. Deduplicate identical texts into one *node*, and prune nodes with too many unique shingles.
2. Sort each node's shared shingles by ascending frequency. Similar nodes must have a common shingle
   in their prefixes, so each node is grouped under the *leader* of each prefix shingle: the
   minimum node ID containing it. Near-duplicates share a few leaders, which limits replication.
3. Split groups into blocks of bounded size. Each task indexes one block and queries it with the
   nodes of another using DivideSkip. It returns link counts and a spanning forest, never pairs.
4. Merge the forests into clusters with connected components.

A text with many variants would create a skewed group in which every pair of blocks is compared.
These are handled by `crowds`, which compares the variants by their small diffs from that text.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barvault.llm.batches import flat, list_lengths, offsets, iter_text_chunks
from barvault.llm.crowds import find_group_links, find_group_variants
from barvault.llm.divide_skip import InvertedIndex
from barvault.llm.documents import (
    build_bloom_filter,
    row_key,
    text_key,
    text_or_empty,
    exclude_rows,
)
from barvault.llm.links import LINKS_SCHEMA, aggregate_links
from barvault.llm.unique_shingles import count_unique_shingles, shingle_sets
from barvault.llm.workspace import workspace
from barvault.operators.components import connected_components
from barvault.operators.joins import splittable_join
from barvault.operators.ranking import first_per_key

BLOCK_NODES = 128
BLOCK_SHINGLES = 1_000_000
_NOWHERE = -(1 << 63)


def jaccard_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose `width`-word shingles have at least `percent`% Jaccard similarity.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the minimum ID in the
    connected component) and `n_links` (the number of other rows linked directly). The threshold is
    inclusive. Shingles are compared by 64-bit hash after lowercasing ASCII letters.

    A text shorter than `width` words is one shingle, and long texts are not truncated. Null or
    blank texts have no shingles or links. Duplicate rows link to each other. Rows with null IDs are
    included, and a component with only null IDs has a null `component_id`. Other columns are
    ignored, and empty input gives an empty result.
    """
    components = _assign_components(docs, width, percent)
    return components.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per `jaccard_classes` component, preserving all columns.

    Keeps the row with the minimum ID, ordering nulls last and breaking ties by row hash. Exact
    duplicates are also reduced to one row, but rows without words are never treated as duplicates.
    """
    linked = _assign_components(docs, width, percent).filter("n_links > 0")
    with workspace(docs.sparkSession) as scratch:
        rows = linked.groupBy("class_key", "doc_id", "row_key").agg(
            F.count("*").alias("repeats")
        )
        rows = scratch.table(rows)
        canonical = first_per_key(
            rows, "class_key", F.asc_nulls_last("doc_id"), F.col("row_key")
        )
        canonical = scratch.result(canonical)
        to_drop = scratch.result(
            rows.join(canonical.filter("repeats = 1"), "row_key", "left_anti")
        )
    retained = exclude_rows(docs, to_drop)
    duplicate_keys = canonical.filter("repeats > 1").select("row_key")
    if duplicate_keys.isEmpty():
        return retained
    keyed = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    duplicates = splittable_join(keyed, duplicate_keys, ["row_key"], "left_semi")
    return retained.union(
        first_per_key(duplicates, "row_key", F.xxhash64(F.to_json("row"))).select(
            "row.*"
        )
    )


def _assign_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row_key"),
        text_key().alias("text_key"),
        F.xxhash64(text_or_empty()).alias("tag"),
        "text",
    )
    with workspace(docs.sparkSession) as scratch:
        shingle_counts = texts.mapInArrow(
            partial(_with_shingle_counts, width=width),
            "doc_id long, row_key binary, text_key binary, tag long, size long",
        )
        doc_sizes = scratch.result(shingle_counts)
        nodes = scratch.table(_build_nodes(doc_sizes, texts, width, percent))
        sets = scratch.table(_shingle_nodes(nodes.filter("is_candidate"), texts, width))
        signatures = scratch.table(_build_signatures(sets, percent))
        variants = scratch.table(
            find_group_variants(
                scratch.table(_filter_large_groups(signatures)), percent
            )
        )
        grouped = scratch.table(_explode_prefix_tokens(signatures, variants, percent))
        tile_links = (
            _tiles(grouped)
            .groupBy("leader", "indexed_block", "query_block")
            .applyInArrow(
                lambda tile: aggregate_links(tile, _search_tile(tile, percent)),
                LINKS_SCHEMA,
            )
        )
        links = scratch.table(tile_links.union(find_group_links(variants, percent)))
        components = scratch.result(_build_components(nodes, links))
    return splittable_join(doc_sizes, components, ["text_key"], "left").withColumns(
        {
            "component_id": F.coalesce("component_id", "doc_id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles a node must share with another to link to it."""
    return F.expr(f"(size * {percent} + 99) div 100")


def _build_nodes(
    doc_sizes: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return one node per distinct non-blank text, flagging those that could link to another."""
    distinct = (
        doc_sizes.filter("size > 0")
        .groupBy("text_key", "tag", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min_by("row_key", F.struct(F.isnull("doc_id"), "doc_id")).alias(
                "row_key"
            ),
        )
    )
    n_shingles = doc_sizes.agg(F.sum("size")).first()[0] or 0
    unique_counts = count_unique_shingles(
        texts, width, min(2 * (100 - percent) + 1, 100) / 100, n_shingles
    )
    # If two texts collide on `tag`, the unique shingle count is not valid for either.
    has_unique_tag = F.count("*").over(Window.partitionBy("tag")) == 1
    n_unique = F.coalesce(F.when(has_unique_tag, F.col("n_unique")), F.lit(0))
    with_counts = distinct.join(unique_counts, "tag", "left").withColumn(
        "n_unique", n_unique
    )
    # Give texts with fewer unique shingles lower IDs, so an original is the leader of its variants.
    node_id = (
        F.shiftleft(F.least("n_unique", F.lit(63)), 57)
        + F.monotonically_increasing_id()
    )
    is_candidate = F.col("size") - F.col("n_unique") >= _min_overlap(percent)
    return with_counts.withColumns({"node": node_id, "is_candidate": is_candidate})


def _shingle_nodes(nodes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    node_lookup = nodes.select("row_key", "node", "size", "copies")
    bloom_filter = build_bloom_filter(nodes, F.xxhash64("tag", "first_id"))
    candidates = texts.filter(bloom_filter.may_hold(F.xxhash64("tag", "doc_id")))
    distinct = first_per_key(
        candidates.select("row_key", "text"), "row_key", F.col("row_key")
    )
    node_texts = distinct.join(node_lookup, "row_key").select(
        "node", "size", "copies", "text"
    )
    return node_texts.mapInArrow(
        partial(_with_shingle_sets, width=width),
        "node long, size long, copies long, shingles array<long>",
    )


def _with_shingle_counts(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in _with_shingle_sets(batches, width):
        sizes = pa.array(list_lengths(batch["shingles"]), pa.int64())
        yield batch.drop_columns("shingles").append_column("size", sizes)


def _with_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        yield chunk.drop_columns("text").append_column("shingles", sets)


def _build_signatures(sets: DataFrame, percent: int) -> DataFrame:
    """Return each node's shared shingles, prefix `leaders` and most frequent leader (`pivot`)."""
    postings = sets.select(
        "node", "size", "copies", F.explode("shingles").alias("shingle")
    )
    shared = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"), F.min("node").alias("leader"))
        .filter("frequency > 1")
    )
    by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle", "leader"))
    )
    ranked = (
        splittable_join(postings, shared, ["shingle"])
        # Repartition first to skip costly map-side aggregation, which does not shrink lists.
        .repartition("node")
        .groupBy("node", "size", "copies")
        .agg(by_frequency.alias("ranked"), F.mode("leader").alias("pivot"))
        .withColumn("front", (F.size("ranked") - _min_overlap(percent) + 1).cast("int"))
    )
    leaders = F.sort_array(
        F.array_distinct(F.slice("ranked.leader", 1, F.col("front")))
    )
    return (
        ranked.filter("front > 0")
        .withColumns({"shingles": F.col("ranked.shingle"), "leaders": leaders})
        .drop("ranked", "front")
    )


def _filter_large_groups(signatures: DataFrame) -> DataFrame:
    """Keep nodes whose pivot group size (`followers`) exceeds `BLOCK_NODES`."""
    pivots = signatures.groupBy("pivot").agg(F.count("*").alias("followers"))
    return splittable_join(
        signatures, pivots.filter(F.col("followers") > BLOCK_NODES), ["pivot"]
    )


def _explode_prefix_tokens(
    signatures: DataFrame, variants: DataFrame, percent: int
) -> DataFrame:
    """Return one row per node and leader, with exclusion keys in `places`.

    The keys are the node's variant group (`crowd`) encoded as a negative number, `_NOWHERE` if it
    shares too few shingles to link to any node at least as large, and its smaller leaders. Two
    nodes with a common key are not compared in this group, so every link is counted exactly once.
    """
    rows = signatures.join(variants.select("node", "crowd"), "node", "left").select(
        "*", F.posexplode("leaders").alias("n_lesser", "leader")
    )
    has_low_overlap = (100 + percent) * F.size("shingles").cast(
        "long"
    ) < 2 * percent * F.col("size")
    node_keys = F.array_compact(
        F.array(F.bitwise_not("crowd"), F.when(has_low_overlap, _NOWHERE))
    )
    exclusion_keys = F.concat(node_keys, F.slice("leaders", 1, F.col("n_lesser")))
    return rows.select(
        "leader", "node", "size", "copies", "shingles", exclusion_keys.alias("places")
    )


def _tiles(grouped: DataFrame) -> DataFrame:
    """Split each group into blocks and replicate each block to the block pairs to be searched.

    Nodes sharing the group's most frequent exclusion key need not be compared with each other. If
    they exceed one block, they get separate *settled* blocks, which are paired only with the *open*
    blocks holding the other nodes.
    """
    rows = grouped.withColumn("place", F.get("places", 0))
    load = F.greatest(F.lit(1 / BLOCK_NODES), F.size("shingles") / BLOCK_SHINGLES)
    key_stats = rows.groupBy("leader", "place").agg(
        F.count("*").alias("nodes"), F.sum(F.least(load, F.lit(1.0))).alias("load")
    )
    hot_key = F.when(
        F.col("place").isNotNull() & (F.col("load") > 1), F.struct("load", "place")
    )
    groups = key_stats.groupBy("leader").agg(
        F.sum("nodes").alias("nodes"),
        F.sum("load").alias("load"),
        F.max(hot_key).alias("crowd"),
    )
    settled_load = F.coalesce("crowd.load", F.lit(0.0))
    layouts = groups.filter("nodes > 1").select(
        "leader",
        F.col("crowd.place").alias("settled_place"),
        F.ceil(F.col("load") - settled_load).alias("n_open"),
        F.ceil(settled_load).alias("n_settled"),
    )
    is_settled = F.col("place") == F.col("settled_place")
    node_hash = F.xxhash64("node")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    block = F.when(is_settled, n_open + F.pmod(node_hash, n_settled)).otherwise(
        F.pmod(node_hash, n_open)
    )
    n_partners = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    return (
        splittable_join(rows, layouts.filter("n_open > 0"), ["leader"])
        .select(
            *grouped.columns,
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
        )
        .withColumn("indexed_block", F.least("block", "partner"))
        .withColumn("query_block", F.greatest("block", "partner"))
    )


def _search_tile(tile: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices from the query block with their matches in the indexed block."""
    size, block = (tile[name].to_numpy() for name in ("size", "block"))
    n_shared = list_lengths(tile["shingles"])
    n_keys = list_lengths(tile["places"])
    sets = np.split(flat(tile["shingles"]), offsets(n_shared)[1:-1])
    exclusion_keys = flat(tile["places"])
    key_rows = np.repeat(np.arange(len(tile)), n_keys)
    indexed = np.flatnonzero(block == tile["indexed_block"][0].as_py())
    queries = np.flatnonzero(block == tile["query_block"][0].as_py())
    index = None
    for query in queries:
        min_overlap = -(-percent * (size[query] + size[indexed]) // (100 + percent))
        is_candidate = min_overlap <= np.minimum(n_shared[query], n_shared[indexed])
        is_candidate &= (block[indexed] != block[query]) | (indexed < query)
        if n_keys[query] and is_candidate.any():
            excluded_rows = key_rows[
                np.isin(exclusion_keys, exclusion_keys[key_rows == query])
            ]
            is_candidate &= ~np.isin(indexed, excluded_rows)
        if not is_candidate.any():
            continue
        index = index or InvertedIndex([sets[row] for row in indexed])
        yield query, indexed[
            index.search(sets[query], np.flatnonzero(is_candidate), min_overlap)
        ]


def _build_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the component and link count of every text with an exact or near duplicate."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        nodes.join(link_counts, "node", "left")
        .join(connected_components(links), "node", "left")
        .select(
            "text_key",
            "first_id",
            F.coalesce("component", "node").alias("class_key"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    component_ids = linked.groupBy("class_key").agg(
        F.min("first_id").alias("component_id")
    )
    return splittable_join(linked, component_ids, ["class_key"]).drop("first_id")
