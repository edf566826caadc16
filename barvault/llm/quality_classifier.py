"""Train and apply a document quality classifier.

Random-indexing word vectors are learned unsupervised from the whole corpus and pooled per document.
A two-layer network maps them to a margin, which temperature scaling converts to a probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.llm.batches import flat, iter_text_chunks
from barvault.llm.calibration import fit_temperature, sigmoid
from barvault.llm.documents import bounded_sample, text_or_empty
from barvault.llm.network import Network, fit_network
from barvault.llm.random_indexing import learn_word_vectors, pool_word_vectors
from barvault.llm.workspace import workspace

_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters needed for scoring: about 10 MB, regardless of corpus size."""

    vectors: np.ndarray
    network: Network
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text has label 1."""
        return sigmoid(
            self.network.margins(pool_word_vectors(texts, self.vectors))
            / self.temperature
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> QualityModel:
    """Train word vectors on all of `docs`, and the network on `labels` (`doc_id`, `quality`).

    The network uses at most `max_examples` labelled documents, sampled by hash. A fifth of their
    texts is held out to calibrate the temperature.

    Null labels and those with no id or no matching document are ignored. Multiple labels for a
    document are averaged, and documents are deduplicated. With no labels, every score is 0.5.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.avg(F.col("quality").cast("double")).alias("label"))
    with workspace(docs.sparkSession) as scratch:
        vectors = learn_word_vectors(docs)
        doc_labels = scratch.table(
            doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        sample_hash = F.xxhash64(F.lit(seed), "doc_id")
        sampled_labels = bounded_sample(
            doc_labels, sample_hash, max_examples, doc_labels.count()
        )
        texts = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = scratch.table(_build_training_examples(texts, vectors))
        sample_hash = F.xxhash64(sample_hash, "text_hash")
        sample = bounded_sample(
            examples, sample_hash, max_examples, examples.count()
        ).toArrow()

    n_features = pool_word_vectors(pa.array([""]), vectors).shape[1]
    features = flat(sample["features"]).reshape(-1, n_features)
    targets = sample["label"].to_numpy()
    is_holdout = sample["text_hash"].to_numpy() % _CALIBRATION_INTERVAL == 0
    network = fit_network(features[~is_holdout], targets[~is_holdout], seed)
    margins = network.margins(features[is_holdout])
    return QualityModel(
        vectors,
        network,
        fit_temperature(margins, targets[is_holdout], 1 - targets[is_holdout]),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every row, in one pass without a shuffle.

    A score depends only on the full text, so null ids, duplicate rows, extra columns and empty
    tables need no special handling. Null texts and texts with no words all get the same score.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            scores = model.probabilities(chunk["text"])
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(score_batches, "doc_id long, score double")


def _build_training_examples(texts: DataFrame, vectors: np.ndarray) -> DataFrame:
    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            features = pa.array(list(pool_word_vectors(chunk["text"], vectors)))
            yield chunk.drop_columns("text").append_column("features", features)

    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    examples = texts.select(
        F.col("doc_id").cast("long"), text_hash, "label", "text"
    ).mapInArrow(
        extract_features,
        "doc_id long, text_hash long, label double, features array<float>",
    )
    return examples.dropDuplicates(["doc_id", "text_hash"])
