import string
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from barvault.llm.calibration import fit_temperature, sigmoid
from barvault.llm.network import fit_network
from barvault.llm.quality_classifier import fit_quality_model, score_quality
from barvault.llm.random_indexing import (
    DIMENSIONS,
    learn_word_vectors,
    pool_word_vectors,
)
from barvault.llm.tokens import TokenizedTexts, mix64
from tests.llm.corpora import documents, make_df, generate_prose, split


def labels(spark, rows):
    return make_df(spark, rows, doc_id="int64", quality="int32")


def text_of(doc_id):
    """Generate prose for a document, deliberately corrupting it for every fourth ID."""
    words = split(generate_prose(doc_id, 40 + doc_id % 200))
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:3] * 40),
    ]
    return " ".join(words) if doc_id % 4 else corrupted_texts[doc_id % 3]


def hash_word(word):
    return TokenizedTexts(pa.array([word])).hashes


def plain_rows(word):
    """Return the lookup keys for a word's two vectors: its hash bucket and its word shape."""
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        ".,;:",
        "!?",
    ]
    char_classes += [
        string.punctuation,
        string.whitespace,
        "".join(map(chr, range(256))),
    ]
    encoded = f"{word} ".encode()
    word_shape = [
        [chr(encoded[i]) in chars for chars in char_classes].index(True)
        for i in (0, 1, -2)
    ]
    return int(hash_word(word)[0] % 2**15), (
        min((len(encoded) - 1) // 2, 7),
        *word_shape,
    )


def reference_features(texts):
    """Yield pooled random indexing features for each text, computed one word at a time."""
    context_sums = defaultdict(lambda: np.zeros(DIMENSIONS))
    for left, right in (pair for text in texts for pair in pairwise(split(text))):
        for word, neighbour, byte_slice in (
            (left, right, slice(4)),
            (right, left, slice(4, 8)),
        ):
            indices = (
                mix64(hash_word(neighbour)).view(np.uint8)[byte_slice] % DIMENSIONS
            )
            for key in plain_rows(word):
                np.add.at(context_sums[key], indices, [1, -1, 1, -1])
    for text in texts:
        features, n_words = [], len(split(text))
        for keys in zip(*map(plain_rows, split(text)), strict=True):
            sqrt_scaled = [
                np.sign(context_sums[key]) * np.sqrt(np.abs(context_sums[key]))
                for key in keys
            ]
            mean = np.mean(
                [vector / max(np.linalg.norm(vector), 1) for vector in sqrt_scaled],
                axis=0,
            )
            features += [
                *mean,
                1 - mean @ mean,
                np.log1p(len(set(keys))) / np.log(n_words + 2),
            ]
        yield [*features, np.log1p(n_words)]


def test_features_and_scores_match_reference_implementation(spark):
    texts = [*map(text_of, range(40)), "Alone"]
    docs = documents(spark, enumerate(texts))
    model = fit_quality_model(
        docs, labels(spark, [(n, int(n % 4 > 0)) for n in range(30)])
    )
    features = np.array(list(reference_features(texts)))
    network = model.network
    assert pool_word_vectors(pa.array(texts), model.vectors) == pytest.approx(
        features, abs=1e-5
    )
    inputs = (features - network.mean) / network.scale
    hidden = np.maximum(inputs @ network.hidden_weights + network.hidden_bias, 0)
    logits = (hidden @ network.output_weights + network.output_bias) / model.temperature
    expected = dict(enumerate(1 / (1 + np.exp(-logits))))
    assert dict(score_quality(docs, model).collect()) == pytest.approx(
        expected, abs=1e-4
    )


def test_words_in_same_context_have_similar_vectors(spark):
    texts = [f"{a} {pet} {b}" for pet in ("cat", "dog") for a in "mnop" for b in "qrst"]
    docs = documents(
        spark, enumerate(texts + [f"{a} tax {b}" for a in "uvw" for b in "xyz"])
    )
    vectors = learn_word_vectors(docs)
    cat, dog, tax = pool_word_vectors(pa.array(["cat", "dog", "tax"]), vectors)[
        :, :DIMENSIONS
    ]
    assert cat @ dog > 0.99 and abs(cat @ tax) < 0.5
    assert np.array_equal(learn_word_vectors(docs.repartition(2)), vectors)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1200, 2))
    targets = features[:, 0] * features[:, 1] > 0
    network = fit_network(features[:1000], targets[:1000], seed=0)
    assert np.mean((network.margins(features[1000:]) > 0) == targets[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, outcomes, 1 - outcomes) == pytest.approx(
        3, rel=0.06
    )


def test_scores_unlabelled_documents_and_edge_cases(spark):
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, " \n"),
        (-4, generate_prose(1, 100_000)),
        (None, text_of(601)),
    ]
    docs = documents(spark, [(n, text_of(n)) for n in [*range(700), 1, 1]] + edge_cases)
    label_rows = [(n, int(n % 4 > 0)) for n in range(500)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (9999, 0),
    ]
    scored = score_quality(
        docs, fit_quality_model(docs, labels(spark, label_rows), 300)
    ).collect()
    scores = dict(scored)
    assert len(scored) == 707 and all(0 <= score <= 1 for score in scores.values())
    assert np.mean([(scores[n] >= 0.3) == (n % 4 > 0) for n in range(500, 700)]) >= 0.98
    assert [scores[-2], scores[-3], scores[None]] == pytest.approx(
        [scores[-1]] * 2 + [scores[601]]
    )


def test_empty_training_data_gives_neutral_scores(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, labels(spark, []))
    assert score_quality(empty_df, model).collect() == []
    assert (
        score_quality(documents(spark, [(1, "some text")]), model).first().score == 0.5
    )
