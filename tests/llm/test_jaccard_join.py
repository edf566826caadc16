import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barvault.llm import crowds, jaccard_join
from barvault.llm.divide_skip import InvertedIndex
from barvault.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_unique_words,
    generate_prose,
    split,
    to_sorted_tuples,
)


def brute_force(rows, width, percent):
    def get_shingles(text):
        words = [word.encode().lower() for word in split(text)]
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        return {tuple(words[start : start + width]) for start in starts}

    sets = [get_shingles(text) for _, text in rows]
    neighbors = [
        {
            m
            for m, b in enumerate(sets)
            if a and m != n and 100 * len(a & b) >= percent * len(a | b)
        }
        for n, a in enumerate(sets)
    ]
    for n, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {n}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[m] for m in frontier)) - visited
        ids = [rows[m][0] for m in visited if rows[m][0] is not None]
        yield doc_id, len(sets[n]), min(ids, default=None), len(neighbors[n])


def assert_matches_brute_force(spark, rows, width=5, percent=80):
    actual = jaccard_classes(documents(spark, rows), width, percent).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force(rows, width, percent)
    )
    return {row.doc_id: row.component_id for row in actual}


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_handles_threshold_boundary_transitive_matches_and_edge_case_rows(spark):
    chain = make_unique_words("c", 200)
    long_text = generate_prose(1, 50_000)
    rows = [
        (1, " ".join(make_unique_words("a", 104))),
        (2, " ".join(make_unique_words("a", 84))),
        (3, " ".join(make_unique_words("b", 104))),
        (4, " ".join(make_unique_words("b", 83))),
        *[(20 - n, " ".join(chain[10 * n : 10 * n + 104])) for n in range(8)],
        (30, "Two  Words"),
        (31, "two\nwords"),
        (32, "École"),
        (33, "école"),
        (40, None),
        (41, ""),
        (42, ""),
        (43, " \t"),
        (None, generate_prose(2, 40)),
        (None, generate_prose(3, 40)),
        (50, generate_prose(3, 40)),
        *[(51, generate_prose(4, 40))] * 3,
        (51, generate_prose(5, 40)),
        (52, generate_prose(4, 40) + " more"),
        (60, long_text),
        (61, long_text[: len(long_text) * 9 // 10]),
        (62, long_text[: len(long_text) // 2] + generate_prose(6, 25_000)),
    ]
    components = assert_matches_brute_force(spark, rows)
    assert [components[n] for n in (2, 4, 20, 31, 33, 42, 61, 62)] == [
        1,
        4,
        13,
        30,
        33,
        42,
        60,
        62,
    ]


def test_clusters_spanning_many_blocks_count_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 12)
    monkeypatch.setattr(crowds, "BLOCK_VARIANTS", 16)
    rng = random.Random(0)
    footer = " ".join(make_unique_words("footer", 60))
    texts = [
        apply_random_edits(
            make_unique_words("w", 200), rng, rng.choice([0, 1, 1, 2, 3, 5])
        )
        for _ in range(150)
    ]
    texts += [f"{generate_prose(n, rng.randint(1, 14))} {footer}" for n in range(60)]
    assert_matches_brute_force(spark, list(enumerate(texts)))


def test_skips_search_for_clusters_of_close_variants_or_shared_template(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 30)
    build_tiles, row_counts = jaccard_join._tiles, []
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda df: row_counts.append(build_tiles(df).count()) or build_tiles(df),
    )
    rng = random.Random(0)
    texts = [
        apply_random_edits(make_unique_words("w", 100), rng, 1) for _ in range(200)
    ]
    texts += [
        " ".join(make_unique_words("template", 90) + make_unique_words(f"own{n}-", 15))
        for n in range(200)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)))
    assert row_counts[0] < len(texts)


def test_searches_loose_cluster_using_only_deltas(spark, monkeypatch):
    row_counts = {}

    def spy_on_tiles(module):
        def wrapper(df, build_tiles=module._tiles):
            row_counts[module] = build_tiles(df).count()
            return build_tiles(df)

        monkeypatch.setattr(module, "_tiles", wrapper)

    spy_on_tiles(jaccard_join)
    spy_on_tiles(crowds)
    rng = random.Random(0)
    texts = [
        apply_random_edits(make_unique_words("w", 200), rng, 3) for _ in range(400)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)))
    assert row_counts[jaccard_join] < len(texts) and 0 < row_counts[crowds] < 10


def test_handles_clusters_with_shared_edits_and_unequal_lengths(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 20)
    monkeypatch.setattr(crowds, "BLOCK_VARIANTS", 32)
    rng, texts = random.Random(2), []
    for n in range(260):
        words = make_unique_words("ab"[n % 2], 60)[
            rng.randrange(12) : 60 - rng.randrange(25)
        ]
        for _ in range(rng.randrange(4)):
            words[rng.randrange(0, len(words), 5)] = rng.choice(["x", "y", f"own{n}"])
        words += make_unique_words("tail", rng.choice([0, 0, 9]))
        texts += [" ".join(words)] * rng.choice([1, 1, 2])
    assert_matches_brute_force(spark, list(enumerate(texts)), width=3, percent=70)


def test_supports_custom_shingle_width_and_threshold(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("abcdef", k=rng.randint(0, 14)))) for n in range(200)
    ]
    assert_matches_brute_force(spark, rows, width=2, percent=50)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    a, b, c = (generate_prose(n, 100) for n in range(3))
    rows = [
        (2, a),
        (1, a + " x"),
        (None, a),
        *[(4, b)] * 3,
        (5, b),
        (6, c),
        (7, None),
        (7, None),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 4, 6, 7, 7]
    assert_columns_preserved(deduped_df, docs)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_classes(documents(spark, [])).collect() == []


TOKENS = st.sets(st.integers(0, 60), min_size=1)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(TOKENS, st.integers(1, 45), st.booleans()), min_size=1), TOKENS
)
def test_index_search_returns_candidates_meeting_min_overlap(entries, excluded_tokens):
    query = set(range(62)) - excluded_tokens
    sets = [
        set(range(62)) - tokens if n % 3 else tokens
        for n, (tokens, _, _) in enumerate(entries)
    ]
    min_overlaps = np.array([count for _, count, _ in entries])
    candidates = [
        n for n, (_, _, is_candidate) in enumerate(entries) if is_candidate or n == 0
    ]
    index = InvertedIndex([np.array(list(tokens)) for tokens in sets])
    matches = index.search(np.array(list(query)), np.array(candidates), min_overlaps)
    assert matches.tolist() == [
        n for n in candidates if len(sets[n] & query) >= min_overlaps[n]
    ]
