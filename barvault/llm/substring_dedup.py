"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

A corpus has about as many windows as words, and nearly all are unique, so grouping them all would
shuffle several times the corpus size. Instead, a count-min sketch first gives an upper bound on the
number of texts containing each window, and only candidate duplicates are grouped exactly.

The sketch keys each window by its *anchor* (minimizer), the minimum hash of the shorter n-grams
inside it. Equal windows have equal anchors, so counts are never underestimated. Adjacent windows
usually share an anchor too, so a text needs about one update per 16 words.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from barvault.llm.batches import to_distinct_lists, flat, list_lengths, iter_text_chunks
from barvault.llm.count_min import filter_by_min_count
from barvault.llm.documents import build_bloom_filter, text_key
from barvault.llm.tokens import TokenizedTexts, mix64
from barvault.llm.workspace import workspace
from barvault.operators.joins import splittable_join

Batches = Iterable[pa.RecordBatch]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are compared by 128-bit fingerprint, without normalization, and always against the
    original input. Returns one row per input row: `doc_id`, `n_words`, `n_removed` and the
    remaining `text`. Each removed word is dropped along with its trailing whitespace.

    Null and short texts are returned unchanged, and long texts are searched in full. Duplicates
    within a document, or between rows with the same id, are kept. Rows with a null id have no
    ordering, so they are neither modified nor cause removals from other rows. Other columns are
    ignored, and empty input produces an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", text_key().alias("text_key")
    )
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    with workspace(docs.sparkSession) as scratch:
        doc_anchors = scratch.table(_with_anchors(texts_with_id, window))
        candidates = scratch.table(
            _find_candidate_anchors(doc_anchors.filter(~F.col("is_copy")))
        )
        duplicates = doc_anchors.filter("is_copy").groupBy("doc_id")
        removal_plan = scratch.result(
            candidates.join(
                _find_first_occurrences(texts_with_id, candidates, window),
                "doc_id",
                "left",
            ).join(
                duplicates.agg(F.collect_set("text_key").alias("copied")),
                "doc_id",
                "full",
            )
        )
    is_copy = F.coalesce(F.array_contains("copied", F.col("text_key")), F.lit(False))
    may_change = build_bloom_filter(removal_plan, F.col("doc_id")).may_hold(
        F.col("doc_id")
    )
    return (
        splittable_join(texts.filter(may_change), removal_plan, ["doc_id"], "left")
        .unionByName(texts.filter(~may_change), allowMissingColumns=True)
        .select("doc_id", "text", "suspects", "firsts", is_copy.alias("is_copy"))
        .mapInArrow(
            partial(_remove_repeated_words, window=window),
            "doc_id long, n_words long, n_removed long, text string",
        )
    )


def _with_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Compute anchors for texts with at least one window, and flag duplicates of earlier documents.

    An exact duplicate loses all its words and adds no new windows, so it needs no further search.
    """
    anchors = texts.mapInArrow(
        partial(_compute_anchor_sets, window=window),
        "doc_id long, text_key binary, anchors array<long>",
    )
    duplicate_groups = (
        texts.groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    joined = splittable_join(
        anchors.filter(F.size("anchors") > 0), duplicate_groups, ["text_key"], "left"
    )
    return joined.select("doc_id", "text_key", "anchors", is_copy.alias("is_copy"))


def _find_candidate_anchors(doc_anchors: DataFrame) -> DataFrame:
    """Return each document's anchors that the sketch estimates to occur more than once."""
    n_anchors = doc_anchors.agg(F.sum(F.size("anchors"))).first()[0] or 0
    keys = doc_anchors.select("doc_id", F.explode("anchors").alias("key"))
    repeated = filter_by_min_count(keys, 2, n_anchors)
    return _group_by_document(repeated).agg(F.collect_set("key").alias("suspects"))


def _find_first_occurrences(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return each document's candidate windows that occur in no earlier document.

    All other candidates are duplicates. A window is listed only for its first document, so a
    passage shared by many documents is aggregated within each partition and never joined back.
    """
    prefiltered = texts.filter(
        build_bloom_filter(candidates, F.col("doc_id")).may_hold(F.col("doc_id"))
    )
    windows = splittable_join(
        prefiltered.select("doc_id", "text"), candidates, ["doc_id"]
    ).mapInArrow(
        partial(_fingerprint_candidates, window=window),
        "doc_id long, low long, high long",
    )
    first_occurrences = windows.groupBy("low", "high").agg(
        F.min("doc_id").alias("doc_id")
    )
    return _group_by_document(first_occurrences).agg(
        F.collect_list("low").alias("firsts")
    )


def _group_by_document(df: DataFrame) -> GroupedData:
    """Group by `doc_id`, avoiding costly map-side aggregation, which would not shrink the lists."""
    return df.repartition("doc_id").groupBy("doc_id")


def _compute_anchors(
    tokens: TokenizedTexts, window_starts: np.ndarray, window: int
) -> np.ndarray:
    """Compute each window's anchor using a sliding minimum whose span doubles on each pass."""
    ngrams_per_window = 1 << max(2 * window // 3, 1).bit_length() - 1
    width = window - ngrams_per_window + 1
    min_hashes = tokens.fingerprints(np.arange(len(tokens.starts) - width + 1), width)
    span = 1
    while span < ngrams_per_window:
        min_hashes = np.minimum(min_hashes[:-span], min_hashes[span:])
        span *= 2
    # Rehash because minimum hashes are skewed and the sketch needs uniformly distributed keys.
    return mix64(min_hashes[window_starts]).view(np.int64)


def _compute_anchor_sets(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokens = TokenizedTexts(chunk["text"])
        window_starts, window_counts = tokens.windows(window)
        anchors = to_distinct_lists(
            _compute_anchors(tokens, window_starts, window), window_counts
        )
        yield chunk.select(["doc_id", "text_key"]).append_column("anchors", anchors)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return np.asarray(pc.is_in(values, pa.array(value_set)))


def _find_candidate_windows(
    tokens: TokenizedTexts, candidate_anchors: pa.Array, window: int
) -> np.ndarray:
    """Return candidate window start indices. An anchor is a candidate in every text or in none."""
    window_starts, window_counts = tokens.windows(window)
    window_starts = window_starts[
        np.repeat(list_lengths(candidate_anchors) > 0, window_counts)
    ]
    return window_starts[
        _is_in(_compute_anchors(tokens, window_starts, window), flat(candidate_anchors))
    ]


def _fingerprint_candidates(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokens = TokenizedTexts(chunk["text"])
        window_starts = _find_candidate_windows(tokens, chunk["suspects"], window)
        low, high = (
            tokens.fingerprints(window_starts, window, lane) for lane in (0, 1)
        )
        doc_id = chunk["doc_id"].take(tokens.text_of(window_starts))
        yield pa.record_batch({"doc_id": doc_id, "low": low, "high": high})


def _remove_repeated_words(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokens = TokenizedTexts(chunk["text"])
        is_removed = _repeated_word_mask(tokens, chunk, window)
        is_removed |= np.repeat(np.asarray(chunk["is_copy"]), tokens.counts)
        n_removed = np.diff(np.searchsorted(np.flatnonzero(is_removed), tokens.bounds))
        is_changed = n_removed > 0
        cleaned_texts = [
            _join_remaining_words(tokens, i, is_removed)
            for i in np.flatnonzero(is_changed)
        ]
        texts = pc.replace_with_mask(
            chunk["text"], is_changed, pa.array(cleaned_texts, chunk["text"].type)
        )
        yield pa.record_batch(
            [chunk["doc_id"], tokens.counts, n_removed, texts],
            names=["doc_id", "n_words", "n_removed", "text"],
        )


def _repeated_word_mask(
    tokens: TokenizedTexts, chunk: pa.RecordBatch, window: int
) -> np.ndarray:
    """Return a mask of the words covered by a candidate window that is not a first occurrence."""
    window_starts = _find_candidate_windows(tokens, chunk["suspects"], window)
    # Salt hashes by row so that one row's first occurrences do not match duplicates in other rows.
    salts = mix64(np.arange(len(chunk))).view(np.int64)
    candidate_hashes = (
        tokens.fingerprints(window_starts, window)
        ^ salts[tokens.text_of(window_starts)]
    )
    first_occurrence_hashes = flat(chunk["firsts"]) ^ np.repeat(
        salts, list_lengths(chunk["firsts"])
    )
    duplicate_starts = window_starts[~_is_in(candidate_hashes, first_occurrence_hashes)]
    window_ends = np.zeros(len(tokens.starts), dtype=np.int64)
    window_ends[duplicate_starts] = duplicate_starts + window
    return np.maximum.accumulate(window_ends) > np.arange(len(window_ends))


def _join_remaining_words(
    tokens: TokenizedTexts, text_index: int, is_removed: np.ndarray
) -> str:
    word_slice = slice(tokens.bounds[text_index], tokens.bounds[text_index + 1])
    transitions = tokens.starts[word_slice][
        np.diff(is_removed[word_slice], prepend=False)
    ]
    boundaries = [
        tokens.offsets[text_index],
        *transitions,
        tokens.offsets[text_index + 1] - 1,
    ]
    retained_spans = zip(boundaries[0::2], boundaries[1::2], strict=False)
    return b"".join(tokens.data[start:end] for start, end in retained_spans).decode(
        errors="replace"
    )
