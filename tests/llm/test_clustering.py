import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barvault.llm import clustering
from barvault.llm.clustering import assign_embeddings, cluster_embeddings
from barvault.llm.va_file import (
    CentroidSearch,
    Grid,
    component_limit,
    fit_grid,
    find_nearest_centroids,
)
from tests.llm.corpora import make_df, to_sorted_tuples, with_colliding_columns


def embeddings(spark, rows):
    return with_colliding_columns(
        make_df(spark, rows, vec_id="int64", embedding=pa.list_(pa.float64()))
    )


def brute_force(rows, n_clusters, rounds):
    def sampling_key(point):
        return (
            point[0] is None,
            hashlib.sha256(f"0:{point[0]}".encode()).hexdigest(),
            point[1],
        )

    def find_nearest(vector):
        distances = [
            sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)) for c in centroids
        ]
        return distances.index(min(distances)), min(distances)

    limit = component_limit(len(rows[0][1]))
    points = [
        (n, [math.floor(max(-limit, min(limit, 256 * x))) for x in row])
        for n, row in rows
    ]
    centroids = [vector for _, vector in sorted(points, key=sampling_key)[:n_clusters]]
    for _ in range(rounds):
        labels = [find_nearest(vector)[0] for _, vector in points]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), k in zip(points, labels, strict=True)
                if k == cluster
            ]
            centroids[cluster] = [
                sum(axis) // len(members) for axis in zip(*members, strict=True)
            ]
    return centroids, [(vec_id, *find_nearest(vector)) for vec_id, vector in points]


def assert_matches_brute_force(result, rows, n_clusters, rounds):
    centroids, members = brute_force(rows, n_clusters, rounds)
    assert result.centroids.tolist() == centroids
    assert to_sorted_tuples(result.members.drop("n_contenders")) == to_sorted_tuples(
        members
    )
    inertias = [
        sum(row[2] for row in members if row[1] == k) for k in range(len(centroids))
    ]
    assert result.inertias() == inertias


@pytest.mark.parametrize(("bits", "most_fetched"), [(1, 1.0), (6, 0.3)])
def test_clusters_match_brute_force_at_any_grid_resolution(spark, bits, most_fetched):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6, 10))[rng.integers(6, size=400)] + rng.normal(
        0, 0.5, (400, 10)
    )
    rows = list(enumerate([*vectors.tolist(), *[vectors[0].tolist()] * 200]))
    result = cluster_embeddings(embeddings(spark, rows), 10, 8, rounds=3, bits=bits)
    assert_matches_brute_force(result, rows, 8, 3)
    assert (
        result.members.filter("vec_id < 400 AND n_contenders > 1").count()
        <= most_fetched * 400
    )


def test_distance_bounds_hold_and_only_ambiguous_vectors_are_fetched(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(500, 7)) * [0, 1, 30, 30, 300, 3000, 3000]).astype(
        np.int64
    )
    points = make_df(spark, zip(vectors.tolist()), vector=pa.list_(pa.int32()))
    grid, fetched = fit_grid(points, 7, bits=5), []
    packed = grid.encode(vectors)
    assert {len(code) for code in packed.to_pylist()} == {5}

    def fetch(indices):
        fetched.extend(indices)
        return vectors[indices]

    search = CentroidSearch(grid, vectors[:9])
    cells = grid.decode(packed)
    distances = np.square(vectors[:, None] - vectors[:9]).sum(axis=2)
    lower, upper = search.intervals(cells, grid.norms(vectors))
    assert (lower <= distances).all() and (distances <= upper).all()
    labels, n_candidates = search.nearest(cells, grid.norms(vectors), fetch)
    assert labels.tolist() == distances.argmin(axis=1).tolist()
    assert (
        fetched == np.flatnonzero(n_candidates > 1).tolist() and 0 < len(fetched) < 250
    )


def test_most_vectors_are_not_fetched_even_without_any_cluster_structure(spark):
    rows = list(
        enumerate(np.random.default_rng(2).normal(3, 0.125, (3000, 64)).tolist())
    )
    result = cluster_embeddings(embeddings(spark, rows), 64, 10, rounds=1)
    assert result.members.filter("n_contenders > 1").count() < 0.5 * len(rows)


@settings(database=None, deadline=None)
@given(
    st.data(),
    st.sampled_from([3, 13_000, 30_000, component_limit(3)]),
    st.integers(1, 3),
)
def test_distance_bounds_hold_for_any_grid_up_to_component_limit(data, limit, bits):
    def draw_points(count):
        component = st.integers(-limit, limit) | st.sampled_from([-limit, limit])
        vectors = st.lists(st.tuples(*[component] * 3), min_size=count, max_size=count)
        return np.array(data.draw(vectors), dtype=np.int64)

    vectors = draw_points(6)
    centroids = draw_points(4)
    edges = np.vstack(
        [[-limit] * 3, np.sort(draw_points((1 << bits) - 1), axis=0), [limit + 1] * 3]
    )
    grid = Grid(edges.T, bits)
    search = CentroidSearch(grid, centroids)
    approximations = grid.decode(grid.encode(vectors)), grid.norms(vectors)
    distances = np.square((vectors[:, None] - centroids).astype(object)).sum(axis=2)
    lower, upper = search.intervals(*approximations)
    assert (lower <= distances).all() and (distances <= upper).all()
    labels, _ = search.nearest(*approximations, vectors.__getitem__)
    assert labels.tolist() == distances.argmin(axis=1).tolist()
    block_searches = [
        CentroidSearch(grid, block) for block in np.split(centroids, [1, 3])
    ]
    labels, _ = find_nearest_centroids(
        block_searches, *approximations, vectors.__getitem__
    )
    assert labels.tolist() == distances.argmin(axis=1).tolist()


def test_searches_centroids_in_blocks_when_lookup_tables_exceed_task_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(clustering, "MAX_TABLE_BYTES", 50_000)
    rows = list(
        enumerate((np.random.default_rng(3).integers(6, size=(400, 3)) / 256).tolist())
    )
    result = cluster_embeddings(embeddings(spark, rows), 3, 45, rounds=2)
    assert_matches_brute_force(result, rows, 45, 2)


def test_existing_centroids_support_warm_start_and_assigning_new_vectors(spark):
    rows = list(enumerate(np.random.default_rng(4).normal(size=(200, 2)).tolist()))
    initial = cluster_embeddings(embeddings(spark, rows), 2, 4, rounds=1)
    refined = assign_embeddings(embeddings(spark, rows), initial.centroids, rounds=2)
    assert_matches_brute_force(refined, rows, 4, 3)

    centroids = [[0, 0], [512, 0], [512, 0]]
    new_rows = [(1, [1.0, 0.0]), (2, [90.0, 0.0]), (3, None)]
    assigned = assign_embeddings(embeddings(spark, new_rows), centroids).members.drop(
        "n_contenders"
    )
    assert to_sorted_tuples(assigned) == [(1, 0, 256**2), (2, 1, (88 * 256) ** 2)]
    empty_result = assign_embeddings(embeddings(spark, []), centroids, rounds=1)
    assert (empty_result.centroids.tolist(), empty_result.inertias()) == (
        centroids,
        [0, 0, 0],
    )


def test_handles_ties_and_edge_case_rows(spark):
    collinear = [(n, [n % 5 / 256, -1 / 256]) for n in range(30)]
    valid_rows = [
        *collinear,
        *[(7, [0.0, 0.0])] * 2,
        (None, [-0.001, 1.0]),
        (99, [1e300, -1e300]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    df = embeddings(spark, [*valid_rows, *enumerate(invalid_vectors, 100)])
    for n_clusters in (4, 50):
        result = cluster_embeddings(df, 2, n_clusters, rounds=2)
        assert_matches_brute_force(result, valid_rows, n_clusters, 2)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_vectors_returns_no_clusters(spark, rows):
    result = cluster_embeddings(embeddings(spark, rows), 2, 3, rounds=1)
    assert (len(result.centroids), result.members.collect(), result.inertias()) == (
        0,
        [],
        [],
    )


def test_rejects_oversized_lookup_tables(spark):
    with pytest.raises(ValueError, match="lookup tables"):
        cluster_embeddings(embeddings(spark, []), 1024, 100_000, rounds=1)
