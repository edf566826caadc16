import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barvault.llm.quality_rules import drop_low_quality, evaluate_quality
from barvault.llm.robust_covariance import chi_square_quantile, fit_mcd
from barvault.llm.text_statistics import text_statistics
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_df,
    make_unique_words,
    generate_prose,
    split,
    to_sorted_tuples,
)

FEATURE_SCALES = [0.05, 0.03, 0.08, 0.05, 0.02, 0.2]
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_feature_vector(text):
    words = split(text)
    lines = [line for line in text.split("\n") if split(line)]
    characters = "".join(words)
    ratios = [
        sum(map(str.isalpha, characters)) / len(characters),
        sum(map(str.isupper, characters)) / len(characters),
        sum(character in "#*$%&|<>" for character in characters) / len(characters),
        1 - len(set(lines)) / len(lines),
    ]
    log_features = [
        np.log(len(characters) / len(words)),
        np.log(len(set(words))) / np.log(len(words)),
    ]
    return tuple(
        np.array([*log_features, *np.arcsin(np.sqrt(ratios))]) / FEATURE_SCALES
    )


def reference_distances(points, centre, precision):
    return np.einsum("ij,jk,ik->i", points - centre, precision, points - centre)


def reference_mcd(points, support=0.6, consistency_factor=1.59420553):
    """Fit the MCD in memory using concentration steps. `consistency_factor` must match `support`."""
    bins = (np.floor(8 * points) + 0.5) / 8
    q1, centre, q3 = np.quantile(bins, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf")
    precision = np.diag(1 / (1 + ((q3 - q1) / 1.349) ** 2))
    prev_log_det = np.inf
    while True:
        dist_bins = np.floor(
            8 * np.log2(1 + reference_distances(points, centre, precision))
        )
        n_closer = (dist_bins < dist_bins[:, None]).sum(1)
        n_tied = (dist_bins == dist_bins[:, None]).sum(1)
        weights = np.clip((support * len(points) - n_closer) / n_tied, 0, 1)
        centre = np.average(points, axis=0, weights=weights)
        covariance = (weights * (points - centre).T) @ (points - centre) / weights.sum()
        scatter = consistency_factor * covariance + np.eye(len(centre))
        precision = np.linalg.inv(scatter)
        log_det = np.linalg.slogdet(scatter)[1]
        if prev_log_det - log_det < 0.003:
            return centre, precision
        prev_log_det = log_det


def make_navigation_text(seed):
    """Generate prose that is deliberately corrupted to look like a navigation bar."""
    return " | ".join(split(generate_prose(seed, 200)))


def test_statistics_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a\n",
        "b ",
        "\n",
        "\r\n",
        " \t",
        "😀|\xa0#\f",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        generate_prose(1, 60_000) + " a" * 60_000,
    ]
    statistics = text_statistics(documents(spark, enumerate(texts)), "doc_id")
    expected = [(n, *brute_force(text)) for n, text in enumerate(texts)]
    assert to_sorted_tuples(
        statistics.select("doc_id", *COUNT_COLUMNS)
    ) == to_sorted_tuples(expected)
    assert_no_python_udfs(statistics)


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)


def test_mcd_recovers_gaussian_parameters_despite_outliers(spark):
    rng = np.random.default_rng(0)
    scatter = np.array([[400.0, 240.0], [240.0, 225.0]])
    clean = rng.multivariate_normal([50, -20], scatter, 6000)
    contaminated = np.vstack([clean, rng.normal([150, -120], 2, (2500, 2))])
    groups = {
        "clean": clean,
        "dirty": contaminated,
        "constant": np.ones((20, 2)),
        "few": clean[:5],
    }
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    points = make_df(spark, rows, group="string", point=pa.list_(pa.float64()))
    estimates = {row.group: row for row in fit_mcd(points, 2, support=0.6).collect()}
    scatters = {
        name: np.linalg.inv(np.reshape(x.precision, (2, 2)))
        for name, x in estimates.items()
    }
    assert {name: row.n_points for name, row in estimates.items()} == Counter(
        x for x, _ in rows
    )
    assert estimates["dirty"].centre == pytest.approx([50, -20], abs=2)
    assert scatters["clean"] == pytest.approx(scatter, rel=0.15)
    assert scatters["dirty"] / scatters["dirty"][0, 0] == pytest.approx(
        scatter / 400, rel=0.15
    )
    assert scatters["constant"] == pytest.approx(np.eye(2))


def test_outliers_are_filtered_per_language_and_source(spark):
    clean = [(n, generate_prose(n, 25 + 3 * n), "en", "web") for n in range(200)]
    tables = [(1000 + n, make_navigation_text(n), "en", "tables") for n in range(120)]
    unlabelled = [
        (2000 + n, generate_prose(500 + n, 200), None, None) for n in range(150)
    ]
    edge_cases = [
        (3000, generate_prose(1, 20_000), "fr", "rare"),
        (None, generate_prose(2, 99), "en", "web"),
    ]
    outliers = [
        *[(-1, make_navigation_text(1), "en", "web")] * 400,
        (-2, generate_prose(2, 200).upper(), "en", "web"),
        (
            -3,
            " ".join(word + "$$$" for word in split(generate_prose(3, 200))),
            None,
            None,
        ),
        (-4, " ".join(map(str, range(10**5, 10**5 + 200))), "fr", "rare"),
    ]
    docs = documents(spark, clean + tables + unlabelled + edge_cases + outliers)
    filtered_df = drop_low_quality(docs)
    expected = [row[:1] for row in clean + tables + unlabelled + edge_cases]
    assert to_sorted_tuples(filtered_df.select("doc_id")) == to_sorted_tuples(expected)
    assert_columns_preserved(filtered_df, docs)


def test_short_and_long_texts_use_same_distance_threshold(spark):
    clean = [(n, generate_prose(n, 25 + 3 * n)) for n in range(200)]
    # Synthetic outlier: a short text ending in leftover navigation bar separators.
    outlier = (-1, " ".join(split(generate_prose(9, 24)) + ["|"] * 6))
    quality_df = evaluate_quality(documents(spark, [*clean, outlier]))
    assert to_sorted_tuples(
        quality_df.filter("NOT kept").select("doc_id", "base_failed")
    ) == [(-1, False)]


def test_distances_and_filter_results_match_reference_across_group_sizes(spark):
    sizes = {
        ("en", "a"): 150,
        ("en", "b"): 30,
        ("en", None): 1,
        ("de", "a"): 9,
        (None, None): 2,
    }
    groups = [group for group, size in sizes.items() for _ in range(size)]
    rows = [
        (n, generate_prose(n, 30 + n) if n % 9 else make_navigation_text(n), *group)
        for n, group in enumerate(groups)
    ]
    expected = {}
    for group in sizes:
        for depth in range(3):
            group_rows = [row for row in rows if row[2 : 2 + depth] == group[:depth]]
            points = np.array([reference_feature_vector(row[1]) for row in group_rows])
            fitted, weight = reference_mcd(points), len(group_rows) ** 2 / (
                len(group_rows) ** 2 + 30**2
            )
            if not depth:
                estimate = fitted
            estimate = [
                a + weight * (b - a) for a, b in zip(estimate, fitted, strict=True)
            ]
        distances = np.sqrt(reference_distances(points, *estimate))
        expected |= {
            row[0]: distance
            for row, distance in zip(group_rows, distances, strict=True)
        }
    actual = evaluate_quality(documents(spark, rows + rows[:20])).collect()
    assert {row.doc_id: row.distance for row in actual} == pytest.approx(
        expected, rel=1e-5
    )
    assert all(row.kept == (expected[row.doc_id] ** 2 <= 38.258) for row in actual)


def test_outliers_are_rejected_regardless_of_group_size(spark):
    rows = [
        (
            n,
            generate_prose(1000 * size + n, 200) if n else make_navigation_text(size),
            "en",
            str(size),
        )
        for size in (1, 2, 5, 29, 30, 31, 99, 100)
        for n in range(size)
    ]
    for input_rows, n_outliers in ((rows, 8), (rows[-199:-100], 1)):
        quality_df = evaluate_quality(documents(spark, input_rows))
        assert (
            to_sorted_tuples(quality_df.filter("NOT kept").select("doc_id"))
            == [(0,)] * n_outliers
        )


def test_base_rules_run_first_and_outlier_detection_works_on_three_texts(spark):
    def make_repetitive_text(n_repeated, n_words):
        repeated_words = make_unique_words("r", n_repeated)
        return " ".join(
            repeated_words
            + make_unique_words("w", n_words - 2 * n_repeated)
            + repeated_words
        )

    texts = [
        None,
        "",
        generate_prose(1, 19),
        make_repetitive_text(15, 99),
        generate_prose(1, 20),
        make_repetitive_text(15, 100),
        make_navigation_text(1),
    ]
    quality_df = evaluate_quality(documents(spark, enumerate(texts)))
    actual = to_sorted_tuples(
        quality_df.selectExpr("doc_id", "base_failed", "distance IS NULL", "kept")
    )
    assert actual == [(n, n < 4, n < 4, n in (4, 5)) for n in range(7)]


def test_empty_input_returns_empty_result(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
