"""Tests for the generic operators, mostly against brute-force references on random data."""

import random
from datetime import timedelta
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from barvault.operators import daysets, ranges, versions
from barvault.operators.asof import asof_day, asof_time
from barvault.operators.components import connected_components
from barvault.operators.correlation import correlation_links
from barvault.operators.joins import splittable_join
from barvault.operators.runs import runs_by_label
from barvault.operators.timeline import with_previous
from tests.building import at, day, make_df, listed
from tests.comparing import assert_same_rows

RANGE_SCHEMA = "k int, start_date date, end_date date, v int"


@pytest.fixture
def draw():
    return random.Random(7)


def random_date(rng, span=400):
    return day("2023-12-15") + timedelta(days=rng.randrange(span))


def random_timestamps(rng, count):
    """Return distinct timestamps around the start of DST in the session time zone."""
    return [
        at("2024-03-09 20:00") + timedelta(minutes=n)
        for n in rng.sample(range(900), count)
    ]


def test_latest_returns_entire_latest_row_without_duplicates(spark):
    rows = [(1, 5.0, "2024-01-01"), (1, None, "2024-01-03"), (1, None, "2024-01-03")]
    history = make_df(spark, "k int, v double, ingested_at timestamp_ntz", rows)
    assert listed(versions.latest(history, ["k"]), "v") == [None]
    assert listed(versions.as_known_at(history, ["k"], at("2024-01-01")), "v") == [5.0]
    assert listed(
        versions.as_known_at(history, ["k"], at("2024-01-03T07:59+08:00")), "v"
    ) == [5.0]
    assert versions.as_known_at(history, ["k"], at("2023-12-31")).isEmpty()


def test_keep_last_respects_order_columns(spark):
    df = make_df(
        spark,
        "k int, a int, b int, v int",
        [(1, 2, 1, None), (1, 1, 9, 7), (2, 1, 1, 3)],
    )
    deduped_df = versions.keep_last(df, ["k"], ["a", "b"])
    assert listed(deduped_df, "k", "v", "n_rows") == [(1, None, 2), (2, 3, 1)]


def test_with_previous_matches_sequential_scan_per_key(spark, draw):
    times = random_timestamps(draw, 90)
    rows = [
        (draw.choice([1, 1, 2, None]), time, draw.choice([None, 1, 2]))
        for time in times
    ]
    expected, last_values, counts = [], {}, {}
    for key, time, value in sorted(rows, key=lambda row: row[1]):
        counts[key] = counts.get(key, 0) + 1
        expected.append((key, time, value, last_values.get(key), counts[key]))
        last_values[key] = last_values.get(key) if value is None else value
    result_df = with_previous(
        make_df(spark, "k int, t timestamp_ntz, v int", rows), ["k"], "t", "v"
    )
    assert_same_rows(result_df.collect(), expected)


def test_detect_sequential_changes_matches_incremental_loads(spark, draw):
    schema = "k int, v int, ingested_at timestamp_ntz"
    rows = [
        (draw.randrange(3), draw.choice([None, 1]), t)
        for t in sorted(random_timestamps(draw, 60))
    ]
    changes, state = [], {}
    for key, value, time in rows:
        if state.get(key, "unseen") != value:
            changes.append((key, value, time, "revised" if key in state else "new"))
        state[key] = value
    incoming_df = make_df(spark, schema, rows)
    assert_same_rows(
        versions.detect_sequential_changes(incoming_df, ["k"], ["v"]).collect(), changes
    )

    stored_df = make_df(spark, schema, [change[:3] for change in changes[::2] * 2])
    remaining_df = versions.detect_sequential_changes(
        incoming_df, ["k"], ["v"], stored_df
    )
    assert_same_rows(remaining_df.collect(), changes[1::2])


@pytest.mark.parametrize(
    "join, kind", [(asof_day, "date"), (asof_time, "timestamp_ntz")]
)
def test_asof_joins_match_latest_row_even_if_value_is_null(spark, draw, join, kind):
    points = (
        [random_date(draw, 40) for _ in range(30)]
        if kind == "date"
        else random_timestamps(draw, 30)
    )
    left = {(draw.randrange(4), draw.choice(points)) for _ in range(60)}
    right = {
        (draw.randrange(3), draw.choice(points)): draw.choice([None, 1, 2])
        for _ in range(30)
    }

    def get_expected_row(key, point):
        matched_time = max(
            (p for k, p in right if k == key and p <= point), default=None
        )
        return key, point, matched_time, right.get((key, matched_time))

    joined_df = join(
        make_df(spark, f"k int, t {kind}", left),
        make_df(
            spark,
            f"k int, t {kind}, v int",
            [(*key_time, v) for key_time, v in right.items()],
        ),
        ["k"],
        "t",
        into="found",
    )
    assert_same_rows(
        joined_df.select("k", "t", "found.*").collect(),
        [get_expected_row(*row) for row in left],
    )


def test_runs_by_label_matches_grouping_consecutive_rows(spark, draw):
    labels = {
        (draw.randrange(2), random_date(draw, 50)): draw.choice(["a", "b", None])
        for _ in range(90)
    }
    expected = []
    for (key, label), run in groupby(
        sorted(labels), key=lambda row: (row[0], labels[row])
    ):
        days = [row[1] for row in run]
        expected += [(key, label, days[0], days[-1], len(days))] if label else []
    df = make_df(
        spark, "k int, d date, tag string", [(*row, tag) for row, tag in labels.items()]
    )
    assert_same_rows(runs_by_label(df, ["k"], F.col("tag"), "d").collect(), expected)


def test_uncovered_ranges_are_adjacent_to_existing_coverage(spark):
    cases = {
        "uncovered": ("2023-01-01", "2023-12-31", None, None),
        "half known": ("2023-01-01", "2023-12-31", "2023-03-01", None),
        "covered": ("2023-01-01", "2023-12-31", "2023-01-01", "2023-12-31"),
        "middle": ("2023-01-01", "2023-12-31", "2023-03-01", "2023-03-31"),
        "long after": ("2023-01-01", "2023-12-31", "2019-01-01", "2019-12-31"),
        "long before": ("2023-01-01", "2023-12-31", "2025-01-01", "2025-12-31"),
        "reversed": ("2023-12-31", "2023-01-01", None, None),
    }
    schema = "name string, s date, e date, cs date, ce date"
    df = make_df(spark, schema, [(name, *dates) for name, dates in cases.items()])
    uncovered_ranges = F.inline(ranges.uncovered(df.s, df.e, df.cs, df.ce))
    assert listed(df.select("name", uncovered_ranges)) == [
        ("half known", "whole", "2023-01-01", "2023-12-31"),
        ("long after", "after", "2020-01-01", "2023-12-31"),
        ("long before", "before", "2023-01-01", "2024-12-31"),
        ("middle", "after", "2023-04-01", "2023-12-31"),
        ("middle", "before", "2023-01-01", "2023-02-28"),
        ("uncovered", "whole", "2023-01-01", "2023-12-31"),
    ]


def random_ranges(rng, count, span, longest):
    """Generate date ranges for a few keys, including reversed ranges, null bounds and duplicates."""
    starts = [random_date(rng, span) for _ in range(count)]
    rows = [
        (
            rng.randrange(3),
            s,
            s + timedelta(rng.randint(-3, longest)),
            rng.randrange(999),
        )
        for s in starts
    ]
    return [*rows, *rows[:5], (0, None, starts[0], 1000), (0, starts[0], None, 1000)]


def expand_date_range(start, end):
    return (
        {start + timedelta(n) for n in range((end - start).days + 1)}
        if start and end
        else set()
    )


def test_find_gaps_returns_days_not_covered_by_any_range(spark, draw):
    rows = random_ranges(draw, 90, span=300, longest=15)
    expected = []
    for key in range(3):
        covered_days = sorted(
            set().union(*[expand_date_range(s, e) for k, s, e, _ in rows if k == key])
        )
        for prev_day, next_day in zip(covered_days, covered_days[1:], strict=False):
            if gap_days := (next_day - prev_day).days - 1:
                expected.append(
                    (key, prev_day + timedelta(1), next_day - timedelta(1), gap_days)
                )
    assert_same_rows(
        ranges.find_gaps(make_df(spark, RANGE_SCHEMA, rows), ["k"]).collect(), expected
    )


def test_max_over_enclosing_ranges_matches_brute_force(spark, draw):
    edge_cases = [
        (2, day("0001-01-01"), day("9999-12-31"), 1),
        (2, *[day("9999-12-31")] * 2, 2),
    ]
    inner = random_ranges(draw, 120, span=40, longest=8) + edge_cases
    outer = random_ranges(draw, 80, span=40, longest=12) + edge_cases

    def get_expected_row(key, start, end):
        enclosing_values = [
            v
            for k, s, e, v in outer
            if s and e and k == key and s <= start and e >= end
        ]
        return key, start, end, max(enclosing_values, default=None)

    dfs = [make_df(spark, RANGE_SCHEMA, rows) for rows in (inner, outer)]
    result_df = ranges.max_over_enclosing_ranges(*dfs, ["k"], "v")
    assert_same_rows(
        result_df.collect(),
        {get_expected_row(*row[:3]) for row in inner if None not in row},
    )


def test_day_masks_round_trip(spark, draw):
    rows = random_ranges(draw, 20, span=400, longest=70)
    expected = {
        (key, date)
        for key, start, end, _ in rows
        for date in expand_date_range(start, end)
    }
    masks = daysets.build_range_masks(
        make_df(spark, RANGE_SCHEMA, rows), "start_date", "end_date", "mask"
    )
    days = daysets.explode_days(masks, ["k"], F.col("mask"), "d")
    merged = daysets.build_presence_masks(days, ["k"], "d", "mask")
    assert_same_rows(
        daysets.explode_days(merged, ["k"], F.col("mask"), "d").collect(), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_splittable_join_matches_standard_join(spark, how):
    left = make_df(spark, "k int, a int", [(1, 1), (1, 2), (2, 3), (None, 4)])
    right = make_df(spark, "k bigint, b int", [(1, 5), (3, 6), (None, 7)])
    assert listed(splittable_join(left, right, ["k"], how)) == listed(
        left.join(right, "k", how)
    )


def reference_components(edges) -> dict:
    """Map each node to the smallest node in its connected component, omitting self-mappings."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: min_node for node, min_node in labels.items() if node != min_node}


def test_connected_components_on_chain_and_random_graph(spark, draw):
    chain = draw.sample(range(24), 24)
    graphs = {
        "chain": list(zip(chain, chain[1:], strict=False)),
        "random": [(draw.randrange(50), draw.randrange(50)) for _ in range(35)]
        + [(3, 3)],
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    result_df = connected_components(
        make_df(spark, "g string, node int, other int", rows), ["g"]
    )
    expected = [
        (g, *item)
        for g, edges in graphs.items()
        for item in reference_components(edges).items()
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("block_size", [4, 100])
def test_correlation_links_yield_same_components_as_brute_force(spark, block_size):
    rng = np.random.default_rng(3)
    latent_factors = rng.normal(size=(5, 60))
    values = np.array([latent_factors[n % 5] + rng.normal(size=60) for n in range(24)])
    values[rng.random(values.shape) < 0.25] = np.nan
    # Edge cases: constant series, series constant on overlapping days, and too few observations.
    values[0] = values[1] = 0.1
    values[2], values[3] = [0.1] * 58 + [0.2, np.nan], [0.3] * 58 + [np.nan, 0.7]
    values[4, 25:] = np.nan

    def is_correlated(x, y):
        overlap = ~np.isnan(x + y)
        x, y = x[overlap], y[overlap]
        return (
            len(x) >= 30 and np.ptp(x) and np.ptp(y) and np.corrcoef(x, y)[0, 1] >= 0.5
        )

    observations = [
        (int(n), day("2024-01-01") + timedelta(int(d)), float(values[n, d]))
        for n, d in np.argwhere(~np.isnan(values))
    ]
    groups = {"all": range(26), "even": range(0, 24, 2)}
    links = correlation_links(
        make_df(
            spark, "group string, node int", [(g, n) for g in groups for n in groups[g]]
        ),
        make_df(spark, "node int, day date, value double", observations),
        min_days=30,
        min_correlation=0.5,
        block_size=block_size,
    ).collect()
    for group, nodes in groups.items():
        pairs = combinations([n for n in nodes if n < len(values)], 2)
        expected = reference_components(
            [(a, b) for a, b in pairs if is_correlated(values[a], values[b])]
        )
        assert expected
        assert (
            reference_components([link[1:] for link in links if link.group == group])
            == expected
        )
