"""Select rare word pairs from benchmark items as search seeds, with no false negatives.

A *link* is two consecutive matches in an alignment. It adds 2 to the score if its words are
adjacent on both sides, 1 if one word is substituted, inserted or deleted between them, and nothing
otherwise. All but the first 2 points of a copy therefore come from *pairs*: words one or two
positions apart in both the item and the passage. Each item position starts at most one link.

Skipping the seeds at k positions thus loses at most 2k points. The rest of the required score is
the item's `need`, the minimum seed score of any copy. Positions are skipped only while `need`
remains positive.
"""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barvault.llm.alignment import GAP_SCORE, MATCH_SCORE
from barvault.llm.batches import offsets, iter_text_chunks
from barvault.llm.documents import row_key
from barvault.llm.tokens import WHITESPACE, TokenizedTexts
from barvault.operators.joins import splittable_join
from barvault.scratch import ScratchTables

# Maximum score of a link, keyed by the distance between its words. A single-word item has no
# pairs, so the word itself is its seed (distance 0).
GAINS = {0: MATCH_SCORE, 1: MATCH_SCORE, 2: MATCH_SCORE + GAP_SCORE}
# A pair is *shared* if it occurs in more items than this. Affects search cost only, not results.
SMALL_GROUP_MAX_ITEMS = 8
FILTER_SLOTS = 1 << 24

_SEPARATORS = WHITESPACE + string.punctuation.encode()
# Non-ASCII whitespace and punctuation: the Latin-1, general, CJK and full-width blocks.
_UNICODE_SEPARATORS = (
    r"\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}"
)
# Scripts that are written without spaces.
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
)
_PAIR_MULTIPLIER = 0x9E3779B97F4A7C15
_RARE_FREQUENCY = 1e-8


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split `texts` into lowercase words without punctuation, or characters in unspaced scripts."""
    spaced = pc.replace_substring_regex(
        texts, f"[{_UNICODE_SEPARATORS}]|([{_UNSPACED_SCRIPTS}])", r" \1 "
    )
    return TokenizedTexts(pc.utf8_lower(spaced), _SEPARATORS)


def pair_hashes(word_hashes: np.ndarray, distance: int) -> np.ndarray:
    """Hash each word with the word `distance` positions later, wrapping around at the end."""
    if not distance:
        return word_hashes.view(np.int64)
    return (word_hashes * _PAIR_MULTIPLIER + np.roll(word_hashes, -distance)).view(
        np.int64
    )


def select_item_seeds(
    benchmark: DataFrame,
    texts: DataFrame,
    required_score: Column,
    scratch: ScratchTables,
) -> DataFrame:
    """Select seeds for each item so that every copy reaching `required_score` has a seed match.

    Returns one row per distinct item with words: `item_key`, `item_id`, `size` in bytes,
    `required`, `need`, and hashes of the `words` and of the seeds at distance 1 (`near`) and
    2 (`far`).
    """
    items = scratch.table(_hash_items(benchmark).withColumn("required", required_score))
    exploded = F.posexplode(F.arrays_zip(F.col("words").alias("word"), "near", "far"))
    positions = (
        items.select("item_key", "required", exploded).select("*", "col.*").drop("col")
    )
    frequencies = _word_frequencies(texts, positions.select("word"), scratch)
    shared_flags = positions.groupBy("near").agg(
        (F.count("*") > SMALL_GROUP_MAX_ITEMS).alias("is_shared")
    )
    positions = splittable_join(positions, frequencies, ["word"])
    positions = splittable_join(
        positions, shared_flags.filter("is_shared"), ["near"], "left"
    )
    seeds = (
        _with_seed_flag(positions)
        .groupBy("item_key")
        .agg(
            *[
                F.collect_set(F.when(F.col("is_seed"), F.col(x))).alias(x)
                for x in ("near", "far")
            ],
            F.count_if(~F.col("is_seed")).alias("n_hidden"),
        )
    )
    seeded_items = items.drop("near", "far").join(seeds, "item_key")
    near = F.when(F.size("words") > 1, F.col("near")).otherwise(F.col("words"))
    min_seed_score = F.col("required") - MATCH_SCORE * (1 + F.col("n_hidden"))
    return seeded_items.withColumns({"near": near, "need": min_seed_score}).drop(
        "n_hidden"
    )


def match_seeds(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join `seeds` to each `row_key` whose text contains the `seed`, adding its total `gain`."""
    seed_filter = _HashFilter(seeds, "seed")

    def find_candidate_seeds(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens = tokenize_normalized(chunk["text"])
            hits = []
            for distance, gain in GAINS.items():
                pairs = pair_hashes(tokens.hashes, distance)
                indices = np.flatnonzero(seed_filter.may_hold(pairs))
                columns = [
                    tokens.text_of(indices),
                    pairs[indices],
                    np.full(len(indices), gain),
                ]
                hits.append(pa.table(columns, names=["text", "seed", "gain"]))
            by_seed = pa.concat_tables(hits).group_by(
                ["text", "seed"], use_threads=False
            )
            for batch in by_seed.aggregate([("gain", "sum")]).to_batches():
                columns = [
                    chunk["row_key"].take(batch["text"]),
                    batch["seed"],
                    batch["gain_sum"],
                ]
                yield pa.record_batch(columns, names=["row_key", "seed", "gain"])

    candidates = texts.mapInArrow(
        find_candidate_seeds, "row_key binary, seed long, gain long"
    )
    return splittable_join(candidates, seeds, ["seed"])


def _with_seed_flag(positions: DataFrame) -> DataFrame:
    """Add `is_seed`, which is false for the positions whose pairs are most expensive to search for.

    All shared positions are skipped if together they cannot reach the required score, as with a
    question template. Positions with the most frequent words are skipped next, using up to half of
    the remaining score.
    """
    item_window = Window.partitionBy("item_key")
    required_link_score = F.col("required") - MATCH_SCORE
    next_frequencies = [
        F.lead("frequency", distance).over(item_window.orderBy("pos"))
        for distance in (1, 2)
    ]
    shared_score = MATCH_SCORE * F.count("is_shared").over(item_window)
    scored = positions.withColumns(
        {
            "expected": F.col("frequency") * F.greatest(*next_frequencies, F.lit(0)),
            "from_template": F.when(
                shared_score < required_link_score, shared_score
            ).otherwise(0),
        }
    )
    is_template = F.col("is_shared").isNotNull() & (F.col("from_template") > 0)
    skipped_score = MATCH_SCORE * F.row_number().over(
        item_window.orderBy(~is_template, F.desc("expected"), "pos")
    )
    is_within_budget = 2 * skipped_score <= required_link_score + F.col("from_template")
    is_common = is_within_budget & (F.col("expected") > _RARE_FREQUENCY)
    return scored.withColumn("is_seed", ~is_template & ~is_common)


def _hash_items(benchmark: DataFrame) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens = tokenize_normalized(chunk["text"])
            columns = {name: chunk[name] for name in ("item_key", "item_id", "size")}
            for distance, name in enumerate(["words", "near", "far"]):
                window_starts, window_counts = tokens.windows(distance + 1)
                pairs = pair_hashes(tokens.hashes, distance)[window_starts]
                columns[name] = pa.ListArray.from_arrays(offsets(window_counts), pairs)
            yield pa.record_batch(columns).filter(tokens.counts > 0)

    docs = benchmark.select(F.col("item_id").cast("long").alias("doc_id"), "text")
    items = docs.distinct().select(
        row_key().alias("item_key"),
        F.col("doc_id").alias("item_id"),
        F.octet_length("text").alias("size"),
        "text",
    )
    hash_schema = "words array<long>, near array<long>, far array<long>"
    return items.mapInArrow(
        hash_batches, f"item_key binary, item_id long, size int, {hash_schema}"
    )


def _word_frequencies(
    texts: DataFrame, vocabulary: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Compute the relative corpus frequency of each `word` in `vocabulary`, with add-one smoothing."""
    word_filter = _HashFilter(vocabulary, "word")

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_other_words = 0
        for chunk in iter_text_chunks(batches):
            hashes = tokenize_normalized(chunk["text"]).hashes.view(np.int64)
            candidates = hashes[word_filter.may_hold(hashes)]
            n_other_words += len(hashes) - len(candidates)
            yield pa.record_batch(
                pc.value_counts(candidates).flatten(), names=["word", "n"]
            )
        yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "n": [n_other_words]})

    partial_counts = texts.select("text").mapInArrow(count_words, "word long, n long")
    smoothed = partial_counts.union(vocabulary.distinct().withColumn("n", F.lit(1)))
    counts = scratch.table(smoothed.groupBy("word").agg(F.sum("n").alias("n")))
    total = 1 + (counts.agg(F.sum("n")).first()[0] or 0)
    return counts.select("word", (F.col("n") / total).alias("frequency"))


class _HashFilter:
    """Fixed-size bitmap filter over a hash column. Allows false positives but no false negatives."""

    def __init__(self, df: DataFrame, column: str):
        cell = F.expr(f"shiftright({column} & {FILTER_SLOTS - 1}, 6) AS cell")
        bits = F.expr(f"bit_or(shiftleft(1L, int({column} & 63))) AS bits")
        nonzero_cells = df.groupBy(cell).agg(bits).toArrow()
        self.cells = np.zeros(FILTER_SLOTS >> 6, dtype=np.int64)
        self.cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.cells[(hashes & FILTER_SLOTS - 1) >> 6]
        return (cells >> (hashes & 63) & 1).astype(bool)
