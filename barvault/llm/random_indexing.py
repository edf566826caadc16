"""Word vectors by random indexing (Sahlgren, "An Introduction to Random Indexing", 2005).

Every word has a fixed, sparse, random index vector. Its learned vector is the sum of the index
vectors of its neighbours over the whole corpus, so words that occur in similar contexts get similar
vectors. The sums are linear, so each partition computes its partial sums independently.

Words are hashed to a fixed number of rows, which bounds the model size for any vocabulary. Each
word also maps to a row for its *word shape* (its length and the character classes at its start and
end), which acts as a fallback for words too rare to have a meaningful vector of their own.
"""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.llm.batches import flat, iter_text_chunks
from barvault.llm.tokens import TokenizedTexts, mix64

DIMENSIONS = 64
_WORD_ROWS = 1 << 15
_FORM_ROWS = 1 << 12
_CELLS = (_WORD_ROWS + _FORM_ROWS) * DIMENSIONS
_SHARDS = 64
_PARTITIONS_PER_WAVE = 256
_SIGNS = (1, -1, 1, -1)

_CHARACTER_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    string.punctuation,
    string.whitespace,
]
_CLASS_OF_BYTE = np.array(
    [
        next((k for k, x in enumerate(_CHARACTER_CLASSES) if chr(b) in x), 7)
        for b in range(256)
    ]
)


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit vector for each word and word-shape row from all of `text` (9 MB in total).

    Partial sums are tree-aggregated per shard: first within groups of partitions, then globally.
    """
    schema = "shard int, sums array<long>"
    partial_sums = docs.select("text").mapInArrow(_sum_contexts, schema)
    keyed = partial_sums.withColumn(
        "wave", F.floor(F.spark_partition_id() / _PARTITIONS_PER_WAVE)
    )
    group_sums = keyed.groupBy("shard", "wave").applyInArrow(
        lambda group: pa.Table.from_batches(_merge_shard_sums(group.to_batches())),
        schema,
    )
    totals = group_sums.repartitionById(_SHARDS, "shard").mapInArrow(
        _merge_shard_sums, schema
    )
    shards = totals.toArrow().sort_by("shard")
    sums = flat(shards["sums"]) if len(shards) else np.zeros(_CELLS)
    # Apply a signed square root so the most frequent neighbours do not dominate.
    vectors = (np.sign(sums) * np.sqrt(np.abs(sums))).reshape(-1, DIMENSIONS)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, 1)).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool word vectors into one feature row per text. Texts without words get all zeros.

    For both words and word shapes, the features are the mean vector, the variance around it and
    the diversity of the rows used. The last feature is the log of the word count.
    """
    words = TokenizedTexts(texts)
    features = []
    for rows in _rows(words):
        means = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
        n_distinct = np.zeros(len(texts))
        for text_idx, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
            if stop > start:
                unique_rows, counts = np.unique(rows[start:stop], return_counts=True)
                means[text_idx] = (
                    counts.astype(np.float32) @ vectors[unique_rows] / (stop - start)
                )
                n_distinct[text_idx] = len(unique_rows)
        variance = np.where(words.counts > 0, 1 - np.square(means).sum(axis=1), 0)
        features += [means, variance, np.log1p(n_distinct) / np.log(words.counts + 2)]
    return np.column_stack([*features, np.log1p(words.counts)]).astype(np.float32)


def _rows(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row indices for each word and for its word shape."""
    data = np.frombuffer(words.data, dtype=np.uint8)
    shape_id = np.minimum((words.ends - words.starts) // 2, 7)
    for byte_offsets in (words.starts, words.starts + 1, words.ends - 1):
        shape_id = shape_id * 8 + _CLASS_OF_BYTE[data[byte_offsets]]
    return (words.hashes % _WORD_ROWS).astype(np.int32), (_WORD_ROWS + shape_id).astype(
        np.int32
    )


def _sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(_CELLS, dtype=np.int64)
    for chunk in iter_text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        left, _ = words.windows(2)
        # Eight hash bytes select an index vector's nonzero dimensions, four per context side.
        dims = (
            mix64(words.hashes).view(np.uint8).reshape(-1, 2, len(_SIGNS)) % DIMENSIONS
        )
        rows = _rows(words)
        for side, (word, neighbour) in enumerate([(left, left + 1), (left + 1, left)]):
            row_offsets = [row[word].astype(np.int64) * DIMENSIONS for row in rows]
            for dim, sign in zip(dims[neighbour, side].T, _SIGNS, strict=True):
                for row_offset in row_offsets:
                    np.add.at(sums, row_offset + dim, sign)
    if sums.any():
        shards = pa.ListArray.from_arrays(
            np.arange(0, _CELLS + 1, _CELLS // _SHARDS), sums
        )
        yield pa.record_batch(
            {"shard": np.arange(_SHARDS, dtype=np.int32), "sums": shards}
        )


def _merge_shard_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the partial sums for a single shard, one batch at a time."""
    shard, total = None, 0
    for batch in batches:
        shard = batch["shard"][:1]
        total += flat(batch["sums"]).reshape(len(batch), -1).sum(axis=0)
    if shard is not None:
        yield pa.record_batch({"shard": shard, "sums": [total]})
