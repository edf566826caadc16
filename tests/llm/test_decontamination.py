import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barvault.llm import decontamination, seed_index
from barvault.llm.alignment import find_best_alignment
from barvault.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from barvault.llm.item_families import find_families
from barvault.llm.seeds import tokenize_normalized
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_df,
    make_unique_words,
    generate_prose,
    split,
    to_sorted_tuples,
)

TEMPLATE = "Which one of the following is true?"
BENCHMARK_ITEMS = [
    (n, f"{TEMPLATE} {generate_prose(1000 + n, 33)}") for n in range(30)
] + [(99, generate_prose(99, 600))]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return make_df(spark, rows, item_id="int64", text="string")


def make_contaminated_doc(doc_id, words):
    return (
        doc_id,
        f"{generate_prose(doc_id, 100)} {' '.join(words)} {generate_prose(-doc_id - 500, 100)}",
    )


def reference_alignment(item, passage):
    """Return score, start and end from a full Smith-Waterman matrix of `(score, latest start)`."""
    dp = [[(0, j) for j in range(len(passage) + 1)] for _ in range(len(item) + 1)]
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = (dp[i][j], 2 if a == b else -1)
            moves = [diagonal, (dp[i][j + 1], -1), (dp[i + 1][j], -1)]
            dp[i + 1][j + 1] = max(
                (0, j + 1), *[(x + delta, start) for (x, start), delta in moves]
            )
    score, end, start = max(
        (x, -j, start) for row in dp for j, (x, start) in enumerate(row)
    )
    return score, start, -end


def align_all_pairs(rows, items):
    """Yield the expected matches by aligning every document with every benchmark item."""

    def tokenize(text):
        return re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())

    for doc_id, text in rows:
        passage = np.array([hash(word) for word in tokenize(text)])
        passage_tokens = set(passage)
        for item_id, item in items:
            item = np.array([hash(word) for word in tokenize(item)])
            min_score = 2 * min(max(len(item) / 2, 6), 40, len(item))
            if 2 * sum(word in passage_tokens for word in item) >= min_score > 0:
                score, start, end = find_best_alignment(item, passage)
                if score >= min_score:
                    yield doc_id, item_id, score, score / (2 * len(item)), start, end


# Edit functions that map a word, its position, a random number and a period to replacement words.
EDITS = {
    "random substitutions": lambda word, n, rand, period: (
        ["x"] if rand < 1 / period else [word]
    ),
    "random deletions": lambda word, n, rand, period: (
        [] if rand < 1 / period else [word]
    ),
    "random insertions": lambda word, n, rand, period: [
        word,
        *"x" * (rand < 2 / period),
    ],
    "regular substitutions": lambda word, n, rand, period: (
        [word] if n % period else ["x"]
    ),
    "regular deletions": lambda word, n, rand, period: [word] if n % period else [],
    "regular insertions": lambda word, n, rand, period: [
        word,
        *"x" * (n % (period - 2) == 0),
    ],
    "regular double insertions": lambda word, n, rand, period: [
        word,
        *"xy" * (n % period < 1),
    ],
}


def generate_edited_copies(items, edit, rng):
    for _, text in items:
        words, period = split(text), rng.randint(3, 7)
        yield [
            x
            for n, word in enumerate(words)
            for x in edit(word, n, rng.random(), period)
        ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=15), st.lists(st.integers(0, 4), max_size=30)
)
def test_alignment_matches_full_matrix_reference(item, passage):
    score, start, end = actual = find_best_alignment(np.array(item), np.array(passage))
    assert actual == reference_alignment(item, passage)
    assert score == reference_alignment(item, passage[start:end])[0]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 6000])
def test_matches_brute_force_for_every_edit_type(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(seed_index, "_HITS_AT_ONCE", 5000)
    rng = random.Random(0)
    context = generate_prose(5000, 30)
    texts = [
        generate_prose(3000 + n, rng.choice([7, 12, 25, 40, 110])) for n in range(14)
    ]
    texts += [
        f"{(context, TEMPLATE)[n % 2]} {generate_prose(4000 + n, 4 + n)}"
        for n in range(24)
    ]
    items = list(enumerate(texts))
    copies = [
        words
        for edit in EDITS.values()
        for words in generate_edited_copies(items, edit, rng)
    ]
    rows = [make_contaminated_doc(n, words) for n, words in enumerate(copies)]
    expected = list(align_all_pairs(rows, items))
    assert len({doc_id for doc_id, *_ in expected}) > 0.7 * len(rows)
    docs, items = documents(spark, rows), benchmark(spark, items)
    matches = find_contamination(docs, items, block_bytes=block_bytes)
    assert to_sorted_tuples(matches) == to_sorted_tuples(expected)


def test_matches_brute_force_for_random_overlaps_in_small_vocabulary(spark):
    rng = random.Random(0)
    items, rows = (
        [
            (n, " ".join(rng.choices("abcdefghi", k=rng.randrange(max_len))))
            for n in range(count)
        ]
        for count, max_len in ((50, 22), (150, 120))
    )
    matches = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert to_sorted_tuples(matches) == to_sorted_tuples(align_all_pairs(rows, items))


@pytest.mark.parametrize("n_words", [12, 400])
def test_matches_brute_force_for_copies_spanning_shared_passage_boundaries(
    spark, n_words
):
    rng = random.Random(n_words)
    vocabulary = make_unique_words("w", n_words)

    def sample_words(max_words):
        return rng.choices(vocabulary, k=rng.randint(0, max_words))

    texts = []
    for n_shared, max_before, max_after in [
        (9, 2, 2),
        (20, 6, 6),
        (25, 0, 30),
        (45, 50, 50),
    ]:
        shared = rng.choices(vocabulary, k=n_shared)
        texts += [
            [*sample_words(max_before), *shared, *sample_words(max_after)]
            for _ in range(12)
        ]
    rows = []
    for words in texts * 4:
        length = min(len(words) // 2, 40) + rng.randint(-1, 8)
        excerpt = [
            (0, " ".join(words[rng.randint(0, max(len(words) - length, 0)) :][:length]))
        ]
        edit = rng.choice([*EDITS.values(), *[lambda word, *_: [word]] * 7])
        rows.append(
            [
                *sample_words(30),
                *next(generate_edited_copies(excerpt, edit, rng)),
                *sample_words(30),
            ]
        )
    items, rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, rows)
    )
    expected = list(align_all_pairs(rows, items))
    assert 0.3 * len(rows) < len({doc_id for doc_id, *_ in expected}) < 0.9 * len(rows)
    matches = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert to_sorted_tuples(matches) == to_sorted_tuples(expected)


@settings(database=None, deadline=None)
@given(st.data())
def test_family_member_scores_do_not_exceed_upper_bounds(data):
    def draw_words(min_size, max_size):
        return data.draw(
            st.lists(st.sampled_from("abcde"), min_size=min_size, max_size=max_size)
        )

    shared = draw_words(4, 9)
    items = tokenize_normalized(
        pa.array(
            " ".join(draw_words(0, 4) + shared + draw_words(0, 4)) for _ in range(10)
        )
    )
    passage = tokenize_normalized(pa.array([" ".join(draw_words(1, 25))])).hashes
    for family in find_families(items.hashes, items.bounds):
        for member, bound in zip(
            family.members, family.score_bounds(passage), strict=True
        ):
            item = items.hashes[items.bounds[member] : items.bounds[member + 1]]
            assert find_best_alignment(item, passage)[0] <= bound


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 60])
def test_detects_short_and_cjk_items(spark, block_bytes):
    # Synthetic questions.
    texts = [
        "Photosynthesis?",
        "Define entropy.",
        "Name three primes",
        "What is a quark?",
    ]
    texts += ["Who painted the Mona Lisa?", "中国最长的河流是哪一条？", "水"]
    rows = [make_contaminated_doc(n, [text]) for n, text in enumerate(texts)]
    rows += [
        (7, "请问，中国最长的河是哪一条呢"),
        (8, "Who painted the Mona"),
        (9, "Define"),
        (10, "entropy"),
    ]
    docs = documents(spark, rows)
    items = benchmark(spark, enumerate(texts))
    matches = find_contamination(docs, items, block_bytes=block_bytes).collect()
    assert sorted(row[:2] for row in matches) == [*[(n, n) for n in range(7)], (7, 5)]
    assert to_sorted_tuples(matches) == to_sorted_tuples(
        align_all_pairs(rows, list(enumerate(texts)))
    )


@pytest.mark.parametrize(("n_shared", "n_own", "n_quoted"), [(7, 20, 7), (59, 10, 14)])
def test_shared_phrase_does_not_cause_join_explosion(
    spark, monkeypatch, n_shared, n_own, n_quoted
):
    n_hits = []
    indexes = []
    phrase = split(generate_prose(7000, n_shared))

    def capture_index(items):
        indexes.append(seed_index.SeedIndex(items))
        return indexes[-1]

    def count_joined_hits(rows):
        n_hits.clear()
        assert (
            len(
                list(
                    indexes[0].passages(
                        tokenize_normalized(pa.array(dict(rows).values()))
                    )
                )
            )
            < 300
        )
        return sum(n_hits)

    monkeypatch.setattr(decontamination, "SeedIndex", capture_index)
    items = [
        (n, f"{' '.join(phrase)} {generate_prose(8000 + n, n_own)}") for n in range(300)
    ]
    rows = [
        make_contaminated_doc(n, phrase[n % (n_shared - n_quoted + 1) :][:n_quoted])
        for n in range(300)
    ]
    assert (
        find_contamination(documents(spark, rows), benchmark(spark, items)).collect()
        == []
    )

    original_stretches = indexes[0]._stretches
    indexes[0]._stretches = lambda *hits: n_hits.append(
        len(hits[1])
    ) or original_stretches(*hits)
    baseline_hits = count_joined_hits(
        make_contaminated_doc(n, split(generate_prose(9000 + n, n_quoted)))
        for n in range(300)
    )
    assert count_joined_hits(rows) < baseline_hits + 10 * (len(rows) + len(items))


@pytest.mark.parametrize(("n_shared", "n_own"), [(59, 10), (90, 45)])
def test_hit_count_for_quote_just_below_threshold_is_independent_of_item_count(
    spark, monkeypatch, n_shared, n_own
):
    passage = make_unique_words("shared", n_shared)
    indexes = []
    rows = [make_contaminated_doc(n, passage[n:][:34]) for n in range(26)]

    def capture_index(items):
        indexes.append(seed_index.SeedIndex(items))
        return indexes[-1]

    def count_joined_hits(n_items):
        items = [
            (n, " ".join(passage + make_unique_words(f"item{n}word", n_own)))
            for n in range(n_items)
        ]
        assert (
            find_contamination(
                documents(spark, rows), benchmark(spark, items)
            ).collect()
            == []
        )
        n_hits = []
        original_stretches = indexes[-1]._stretches
        indexes[-1]._stretches = lambda *hits: n_hits.append(
            len(hits[1])
        ) or original_stretches(*hits)
        assert (
            list(
                indexes[-1].passages(tokenize_normalized(pa.array(dict(rows).values())))
            )
            == []
        )
        return sum(n_hits)

    monkeypatch.setattr(decontamination, "SeedIndex", capture_index)
    assert 0 < count_joined_hits(500) == count_joined_hits(10)


def test_detects_exact_and_edited_copies(spark):
    item_words = {item_id: split(text) for item_id, text in BENCHMARK_ITEMS}
    rows = [
        make_contaminated_doc(0, item_words[0]),
        make_contaminated_doc(
            1, [f"“{word.upper().replace('SS', 'ß')}!!”" for word in item_words[1]]
        ),
        make_contaminated_doc(
            2, ["other" if n % 5 == 4 else word for n, word in enumerate(item_words[2])]
        ),
        make_contaminated_doc(
            3, [word for n, word in enumerate(item_words[3]) if n % 7]
        ),
        make_contaminated_doc(
            4,
            [
                f"{word} indeed" if n % 6 == 0 else word
                for n, word in enumerate(item_words[4])
            ],
        ),
        make_contaminated_doc(5, item_words[5][15:] + item_words[5][:15]),
        make_contaminated_doc(99, item_words[99][200:260]),
        make_contaminated_doc(40, item_words[6][:12]),
        make_contaminated_doc(41, item_words[7][::-1]),
        *[make_contaminated_doc(n, [TEMPLATE]) for n in range(100, 200)],
    ]
    matches = find_contamination(documents(spark, rows), benchmark(spark)).collect()
    assert sorted(row[:2] for row in matches) == [
        (n, n) for n in (0, 1, 2, 3, 4, 5, 99)
    ]
    assert tuple(min(matches)) == (0, 0, 80, 1.0, 100, 140)
    block_matches = find_contamination(
        documents(spark, rows), benchmark(spark), block_bytes=3000
    )
    assert to_sorted_tuples(block_matches) == to_sorted_tuples(matches)


def test_detects_item_copied_by_most_documents(spark):
    rows = [
        make_contaminated_doc(n, split(BENCHMARK_ITEMS[0][1]) if n else [])
        for n in range(200)
    ]
    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, benchmark(spark))
    assert [row.doc_id for row in clean_df.collect()] == [0]
    assert_columns_preserved(clean_df, docs)


@pytest.mark.parametrize(("n_items", "block_bytes"), [(21, BLOCK_BYTES), (60, 13_000)])
def test_shared_passage_matches_every_item_containing_it(spark, n_items, block_bytes):
    passage = generate_prose(7000, 59)
    items = benchmark(
        spark,
        [(n, f"{passage} {generate_prose(8000 + n, 10)}") for n in range(n_items)],
    )
    docs = documents(
        spark,
        [
            make_contaminated_doc(0, split(passage)),
            make_contaminated_doc(1, split(passage)[:12]),
        ],
    )
    matches = find_contamination(docs, items, block_bytes=block_bytes)
    expected = [(0, n, 100) for n in range(n_items)]
    assert to_sorted_tuples(
        matches.select("doc_id", "item_id", "first_word")
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in drop_contaminated(docs, items).collect()] == [1]


def test_large_benchmark_returns_same_rows_without_collecting_to_driver(
    spark, monkeypatch
):
    items = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[0],
            (None, generate_prose(77, 20)),
            (50, None),
            (51, "?!"),
        ],
    )
    rows = [
        make_contaminated_doc(n, split(BENCHMARK_ITEMS[n][1])) for n in (0, 0, 1, 2, 3)
    ]
    docs = documents(
        spark,
        [
            *rows,
            (None, generate_prose(77, 20)),
            (5, None),
            make_contaminated_doc(6, [TEMPLATE]),
        ],
    )
    expected = to_sorted_tuples(find_contamination(docs, items))
    collected_types = set()

    def spy_on(action):
        def wrapper(df, *args):
            collected_types.update(dtype for _, dtype in df.dtypes)
            return action(df, *args)

        return wrapper

    for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
        monkeypatch.setattr(type(docs), name, spy_on(getattr(type(docs), name)))
    matches = find_contamination(docs, items, block_bytes=3000)
    assert collected_types == {"bigint"}
    assert to_sorted_tuples(matches) == expected
    assert [row[:2] for row in expected] == [(n, n) for n in (0, 0, 1, 2, 3, None)]
    assert (
        find_contamination(documents(spark, []), items, block_bytes=3000).collect()
        == []
    )


def test_handles_edge_case_rows(spark):
    a = generate_prose(1, 20)
    b = generate_prose(2, 20)
    items = benchmark(
        spark, [(1, a), (1, a), (None, b), (2, None), (3, ""), (4, "so far")]
    )
    rows = [
        (1, None),
        (2, ""),
        (None, a),
        *[(3, f"{b} {b}")] * 2,
        (3, "the of and"),
        (5, "So far"),
    ]
    docs = documents(spark, [*rows, (4, f"{generate_prose(3, 100_000)} {a}")])
    matches = find_contamination(docs, items).select("doc_id", "item_id", "first_word")
    assert to_sorted_tuples(matches) == [
        *[(3, None, 0)] * 2,
        (4, 1, 100_000),
        (5, 4, 0),
        (None, 1, 0),
    ]
    clean_df = drop_contaminated(docs, items).select("doc_id", "text")
    assert to_sorted_tuples(clean_df) == [(1, None), (2, ""), (3, "the of and")]


def test_empty_inputs_return_no_rows(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        find_contamination(
            documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
        ).collect()
        == []
    )
