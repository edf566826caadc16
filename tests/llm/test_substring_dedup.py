import random

import pytest
from pyspark.sql import functions as F

from barvault.llm.count_min import filter_by_min_count
from barvault.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    make_unique_words,
    generate_prose,
    split,
    to_sorted_tuples,
)


def brute_force(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_id_by_ngram = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for ngram in get_ngrams(split(text)):
            first_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, removed = split(text), set()
        for i, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and first_id_by_ngram[ngram] < doc_id:
                removed.update(range(i, i + window))
        yield doc_id, len(words), len(removed), [
            w for n, w in enumerate(words) if n not in removed
        ]


def assert_matches_brute_force(spark, rows, window):
    actual = remove_repeated_passages(documents(spark, rows), window).collect()
    assert to_sorted_tuples(
        (*row[:3], split(row.text)) for row in actual
    ) == to_sorted_tuples(brute_force(rows, window))
    return {row.doc_id: row for row in actual}


def test_removes_duplicate_passages_and_handles_edge_cases(spark):
    passage = make_unique_words("p", 60)
    long_text = generate_prose(1, 60_000)
    rows = [
        (5, "intro " + " ".join(passage)),
        (7, "one\ttwo\n" + "\n".join(passage[:50]) + "  three four"),
        (8, "x " + " ".join(passage[:49]) + " y"),
        (9, " ".join(passage).upper()),
        (3, " ".join(make_unique_words("own", 55) * 2)),
        (None, " ".join(passage)),
        (None, generate_prose(2, 80)),
        (10, generate_prose(2, 80)),
        (11, None),
        (12, ""),
        (13, " \n"),
        *[(14, generate_prose(3, 70))] * 2,
        (14, generate_prose(3, 70) + " tail"),
        (15, generate_prose(3, 70)),
        (15, generate_prose(4, 70)),
        (16, long_text),
        (17, generate_prose(5, 30) + " " + long_text[-3000:]),
        (18, "too short"),
        (19, "too short"),
    ]
    results_by_id = assert_matches_brute_force(spark, rows, 50)
    assert results_by_id[7].text == "one\ttwo\nthree four"
    assert [results_by_id[doc_id].n_removed for doc_id in (5, 7, 8, 9, 3, 10)] == [
        0,
        50,
        0,
        0,
        0,
        0,
    ]
    assert (results_by_id[11].text, results_by_id[13].text) == (None, " \n")


def test_densely_overlapping_texts_match_brute_force(spark):
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 60)))) for n in range(150)]
    assert_matches_brute_force(spark, rows, 8)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("stated_size", "most_false"), [(40_000, 300), (50, 30_000)])
def test_count_min_sketch_has_no_false_negatives_even_when_undersized(
    spark, stated_size, most_false
):
    value_col = F.when(F.col("id") < 35_000, F.col("id") % 32_000).otherwise(7)
    keys_df = spark.range(0, 40_000, 1, 5).select(
        value_col.alias("n"), F.xxhash64(value_col).alias("key")
    )
    actual = {row.n for row in filter_by_min_count(keys_df, 2, stated_size).collect()}
    assert actual >= set(range(3000)) and len(actual) - 3000 < most_false
