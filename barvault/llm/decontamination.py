"""Detect benchmark items in a corpus, including edited or paraphrased copies.

Each item's rare word pairs are its `seeds`. They join the item to the passages that contain them,
and where enough of them occur close together, Smith-Waterman alignment scores the passage. Seeds
are derived from the score threshold, so the result is the same as aligning every document with
every item.

A small benchmark is broadcast to avoid shuffling the corpus. A larger one stays distributed, and
its seeds are joined to the word pairs of the corpus. Both strategies return the same rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.llm.alignment import MATCH_SCORE, find_best_alignment, preference
from barvault.llm.batches import iter_text_chunks
from barvault.llm.documents import row_key, exclude_rows
from barvault.llm.seed_index import SeedIndex
from barvault.llm.seeds import tokenize_normalized, select_item_seeds, match_seeds
from barvault.llm.workspace import workspace
from barvault.operators.joins import splittable_join
from barvault.scratch import ScratchTables

MIN_COPY_WORDS = 6
BLOCK_BYTES = 8 << 20

_MATCH_COLUMNS = ["item_id", "item_words", "score", "first_word", "end_word"]
_MATCH_SCHEMA = ", ".join(
    ["doc_id long, row_key binary", *(f"{x} long" for x in _MATCH_COLUMNS)]
)
_TILE = ["item_block", "text_block"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    sufficient_words: int = 40,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that it matches.

    Case and punctuation are ignored, and in scripts without spaces each character is a word. A
    matching word scores 2, and a substitution, insertion or deletion -1. `similarity` is the best
    `score` as a fraction of an exact copy's. A match must reach `min_similarity` or the score of
    `sufficient_words` matching words, and at least that of `MIN_COPY_WORDS`; shorter items must
    match exactly. `first_word` and `end_word` (exclusive) are word offsets into the document.

    Texts or items that are null or have no words match nothing, and long ones are searched in full.
    Ties go to the first passage. Duplicate documents are each reported, duplicate items are
    reported once, and null ids are preserved. Other columns are ignored. If either input is empty,
    so is the result. A benchmark of up to `block_bytes` of text is broadcast, and the corpus is
    read twice. A larger one is joined in blocks of about that size, which takes three corpus reads.
    """
    required = _required_score(min_similarity, sufficient_words)
    matches = _find_matches(docs, benchmark, required, block_bytes, _search_batches)
    similarity = (F.col("score") / (MATCH_SCORE * F.col("item_words"))).alias(
        "similarity"
    )
    return matches.select(
        "doc_id", "item_id", "score", similarity, "first_word", "end_word"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    sufficient_words: int = 40,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not match, keeping all columns."""
    required = _required_score(min_similarity, sufficient_words)
    search = partial(_search_batches, any_item=True)
    return exclude_rows(
        docs, _find_matches(docs, benchmark, required, block_bytes, search)
    )


def _required_score(min_similarity: float, sufficient_words: int) -> Column:
    if sufficient_words < 2:
        raise ValueError("enough_words must be at least 2")
    n_words = F.size("words")
    similarity_words = F.greatest(min_similarity * n_words, F.lit(MIN_COPY_WORDS))
    return F.ceil(
        MATCH_SCORE * F.least(similarity_words, F.lit(sufficient_words), n_words)
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    required: Column,
    block_bytes: int,
    search: Callable,
) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"), row_key().alias("row_key"), "text"
    )
    with workspace(docs.sparkSession) as scratch:
        items = scratch.table(select_item_seeds(benchmark, texts, required, scratch))
        n_blocks = math.ceil((items.agg(F.sum("size")).first()[0] or 1) / block_bytes)
        if n_blocks > 1:
            items = items.withColumn(
                "item_block", F.pmod(F.xxhash64("item_key"), F.lit(n_blocks))
            )
            return scratch.result(
                _find_matches_by_join(texts, items, block_bytes, search, scratch)
            )
        search = partial(search, index=SeedIndex(items.toArrow()))
        return scratch.result(texts.mapInArrow(search, _MATCH_SCHEMA))


def _find_matches_by_join(
    texts: DataFrame,
    items: DataFrame,
    block_bytes: int,
    search: Callable,
    scratch: ScratchTables,
) -> DataFrame:
    """Search each text against the item blocks for which it has enough seed matches.

    Seeds are joined to blocks rather than items, so items sharing a seed add no fan-out in a block.
    """

    def search_tile(tile_texts: pa.Table, tile_items: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            search(tile_texts.to_batches(), SeedIndex(tile_items))
        )

    postings = items.select(
        "item_block", "need", F.explode(F.concat("near", "far")).alias("seed")
    )
    seeds = scratch.table(
        postings.groupBy("seed", "item_block").agg(F.min("need").alias("need"))
    )
    block_hits = match_seeds(texts, seeds).groupBy("row_key", "item_block")
    block_hits = block_hits.agg(
        (F.sum("gain") >= F.min("need")).alias("is_met")
    ).filter("is_met")
    candidates = scratch.table(
        splittable_join(texts, scratch.table(block_hits), ["row_key"])
    )

    n_tiles = F.ceil(F.sum(F.octet_length("text")) / block_bytes).alias("n_tiles")
    tile_counts = scratch.table(candidates.groupBy("item_block").agg(n_tiles))
    # Salt by position in the materialized table, so duplicate rows are also spread across tiles.
    salt = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    salted = splittable_join(
        candidates.withColumn("draw", salt), tile_counts, ["item_block"]
    )
    salted = salted.withColumn("text_block", F.pmod("draw", "n_tiles"))
    tiles = scratch.table(salted.select(_TILE).distinct())
    replicated_items = splittable_join(items, tiles, ["item_block"]).groupBy(_TILE)
    return (
        salted.groupBy(_TILE)
        .cogroup(replicated_items)
        .applyInArrow(search_tile, _MATCH_SCHEMA)
    )


def _search_batches(
    batches: Iterable[pa.RecordBatch], index: SeedIndex, any_item: bool = False
) -> Iterator[pa.RecordBatch]:
    """Yield the best alignment per matching text and item; `any_item` stops at one match per text."""
    for chunk in iter_text_chunks(batches):
        words, best, matched_texts = tokenize_normalized(chunk["text"]), {}, set()
        for text, item, start, end in index.passages(words):
            if any_item and text in matched_texts:
                continue
            score, match_start, match_end = find_best_alignment(
                index.words_of(item), words.hashes[start:end]
            )
            if score >= index.required[item]:
                offset = start - words.bounds[text]
                candidate = (score, offset + match_start, offset + match_end)
                best[text, item] = max(
                    best.get((text, item), candidate), candidate, key=preference
                )
                matched_texts.add(text)
        rows = [(*pair, *alignment) for pair, alignment in best.items()]
        text, item, *alignment = np.array(rows, dtype=np.int64).reshape(-1, 5).T
        columns = [index.ids.take(item), index.lengths[item], *alignment]
        yield pa.record_batch(
            [chunk["doc_id"].take(text), chunk["row_key"].take(text), *columns],
            names=["doc_id", "row_key", *_MATCH_COLUMNS],
        )
