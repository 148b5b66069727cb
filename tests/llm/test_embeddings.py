from collections import Counter

import numpy as np

from camtally.llm.arrays import segment_ids
from camtally.llm.embeddings import SearchConfig, cluster_similar_vectors
from camtally.llm.product_quantiser import ProductQuantiser
from tests.compare import collect_multiset
from tests.llm.made_up import brute_force_components, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def get_groups_and_expected_links(spark, vectors, config=SearchConfig()):
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    np.fill_diagonal(adjacency, False)
    return sorted(cluster_similar_vectors(vectors_df, config).collect()), adjacency


def test_high_recall_at_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(0)
    originals = normalize_vectors(rng.normal(size=(2_000, 64)))
    vectors = np.vstack(
        [originals, rotate_vectors(originals, np.tile([0.9501, 0.9499], 1_000), rng)]
    )
    rows, adjacency = get_groups_and_expected_links(
        spark, vectors * rng.uniform(0.1, 9, (4_000, 1))
    )
    degrees = np.array([row.n_links for row in rows])
    assert adjacency.sum() == 2_000 and np.all(degrees <= adjacency.sum(axis=1))
    assert degrees.sum() >= 0.98 * adjacency.sum()


def test_large_cluster_spanning_many_tiles_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    background = normalize_vectors(rng.normal(size=(300, 20)))
    cluster = rotate_vectors(
        np.tile(background[0], (200, 1)), rng.uniform(0.94, 1, 200), rng
    )
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[:30], cluster[:5]])
    )
    rows, adjacency = get_groups_and_expected_links(
        spark, vectors, SearchConfig(recall=1, tile_side=48)
    )
    components = brute_force_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), components[n], components[n] == n)
        for n in range(len(vectors))
    ]
    assert list(map(tuple, rows)) == expected


def test_finds_all_edges_in_loose_cluster_spanning_many_inverted_lists(spark):
    rng = np.random.default_rng(3)
    background = normalize_vectors(rng.normal(size=(4_000, 64)))
    cluster = rotate_vectors(
        np.tile(background[0], (2_000, 1)), np.full(2_000, 0.96**0.5), rng
    )
    rows, adjacency = get_groups_and_expected_links(
        spark, rng.permutation(np.vstack([background, cluster]))
    )
    assert sum(row.n_links for row in rows) == adjacency.sum()
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()


def test_probes_cover_every_similar_pair_in_at_least_one_direction():
    vectors = normalize_vectors(np.random.default_rng(4).normal(size=(3_000, 4)))
    index = ProductQuantiser.fit(vectors[:500], 100, 0.95, SearchConfig().recall)
    assigned_lists = index.homes(vectors)
    probed_lists, offsets = index.probes(vectors, assigned_lists)
    is_probed = np.zeros((3_000, 100), bool)
    is_probed[segment_ids(offsets), probed_lists] = True
    left, right = np.nonzero(vectors @ vectors.T >= 0.95)
    assert np.all(
        is_probed[left, assigned_lists[right]] | is_probed[right, assigned_lists[left]]
    )
    assert is_probed.mean() < 0.1


def test_estimated_distances_are_within_quantisation_error():
    vectors = normalize_vectors(np.random.default_rng(2).normal(size=(1_500, 20)))
    index = ProductQuantiser.fit(vectors, 1, 0.95, 0.99)
    codes, errors = index.encode(vectors, np.zeros(len(vectors), int))
    estimated = np.sqrt(index.squared_distances(vectors[:50], 0, codes).clip(0))
    exact = np.linalg.norm(vectors[:, None] - vectors[:50], axis=2)
    assert codes.shape == (1_500, 3) and np.all(
        abs(estimated - exact) <= errors[:, None] + 1e-3
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    similar_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    other_rows = [
        (None, [1.0, 1.0]),
        (30, [1.0, 1.0, 0.0]),
        (31, [2.0, 2.0, 0.1]),
        (32, [5.0]),
    ]
    vectors_df = table(
        spark,
        [*enumerate(invalid_vectors * 2), *similar_rows, *other_rows],
        VECTOR_SCHEMA,
    )
    assert collect_multiset(cluster_similar_vectors(vectors_df)) == Counter(
        [(n, 0, n, True) for n in (*range(12), None, 32)]
        + [(n, 2, 20, n == 20) for n in (20, 20, 21, 22)]
        + [(30, 1, 30, True), (31, 1, 30, False)]
    )
