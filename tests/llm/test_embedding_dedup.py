import math

import numpy as np
import pytest

from millbook.llm import embedding_dedup
from millbook.llm.binary_codes import BinaryCoder
from millbook.llm.cosine_search import NO_CELL, CosineSearch
from millbook.llm.embedding_dedup import embedding_groups
from millbook.llm.vector_clusters import fit_centroids, assign_clusters
from tests.llm.support import by_id, find_connected_components, add_conflicting_columns

SCHEMA = "vec_id long, label int, embedding array<float>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def collect_embedding_groups(df, *args):
    return [tuple(row.values()) for row in by_id(embedding_groups(df, *args), "vec_id")]


def generate_anisotropic_vectors(rng, count, mean_cosine, dimension=64):
    """Generate independent unit vectors biased towards a common direction."""
    noise = normalize(rng.normal(size=(count, dimension)))
    return normalize(
        math.sqrt(mean_cosine / dimension) + math.sqrt(1 - mean_cosine) * noise
    )


def generate_clustered_vectors(rng, count, n_clusters, mean_cosine, dimension=64):
    """Generate independent unit vectors, each biased towards one of ``n_clusters`` random directions."""
    directions = normalize(rng.normal(size=(n_clusters, dimension)))[
        rng.integers(0, n_clusters, count)
    ]
    return normalize(
        math.sqrt(mean_cosine) * directions
        + math.sqrt(1 - mean_cosine) * normalize(rng.normal(size=directions.shape))
    )


def generate_neighbors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def assert_equal_to_brute_force(spark, vectors, labels, search):
    ids = range(len(vectors))
    adjacency = (normalize(vectors) @ normalize(vectors).T >= search.threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(ids, np.argwhere(adjacency).tolist())
    df = spark.createDataFrame(
        zip(ids, labels.tolist(), vectors.tolist()), SCHEMA
    ).coalesce(2)
    assert adjacency.any() and collect_embedding_groups(df, search) == [
        (i, adjacency[i].sum(), roots[i], roots[i] == i) for i in ids
    ]


def test_estimates_are_unbiased_with_calibrated_standard_errors():
    vector = np.eye(64)[:1]
    query = np.array([[0.8, 0.6] + [0] * 62])
    z_scores = []
    for seed in range(500):
        coder = BinaryCoder(64, seed)
        codes = coder.encode(vector), coder.encode(query)
        z_scores.append(
            (coder.estimate(*codes).item() - 0.8)
            / coder.standard_errors(*codes, 0.6).item()
        )
    assert abs(np.mean(z_scores)) < 0.15 and 0.85 < np.std(z_scores) < 1.15


def test_bounds_prune_unrelated_pairs_and_keep_near_duplicates():
    rng = np.random.default_rng(14)
    search = CosineSearch()
    vectors = normalize(rng.normal(size=(500, 64)))
    codes = (
        search.encode(side, np.zeros(64))
        for side in (vectors, normalize(vectors + rng.normal(0, 0.02, (500, 64))))
    )
    assert np.array_equal(search.undecided(*codes, 64), np.eye(500, dtype=bool))


@pytest.mark.parametrize("mean_cosine", [0, 0.5, 0.8])
def test_bounds_keep_pairs_at_threshold_and_prune_unrelated_pairs(mean_cosine):
    rng = np.random.default_rng(26)
    search = CosineSearch()
    vectors = generate_anisotropic_vectors(rng, 2000, mean_cosine)
    codes = (
        search.encode(side, vectors.mean(axis=0))
        for side in (vectors, generate_neighbors_at_cosine(rng, vectors, 0.98))
    )
    candidates = search.undecided(*codes, 64)
    assert candidates.diagonal().all() and candidates.sum() < 2400


@pytest.mark.parametrize("threshold", [0.98, 0.6])
@pytest.mark.parametrize("dimension", [3, 64])
@pytest.mark.parametrize("mean_cosine", [0, 0.8, 0.92, 0.999])
def test_pairs_at_threshold_share_lsh_bucket_at_any_distance_from_centroid(
    mean_cosine, dimension, threshold
):
    rng = np.random.default_rng(27)
    search = CosineSearch(threshold)
    vectors = generate_anisotropic_vectors(rng, 1000, mean_cosine, dimension)
    sides = (vectors, generate_neighbors_at_cosine(rng, vectors, threshold))
    centroid = vectors.mean(axis=0)
    assignments = (search.cells(side, centroid, planes=6) for side in sides)
    for left_buckets, right_buckets in zip(
        *(np.split(buckets, offsets[1:-1]) for offsets, buckets in assignments)
    ):
        assert any(
            left == right != NO_CELL for left, right in zip(left_buckets, right_buckets)
        )
    assert (
        search.undecided(*(search.encode(side, centroid) for side in sides), dimension)
        .diagonal()
        .all()
    )


def test_comparisons_per_vector_grow_sublinearly_for_anisotropic_vectors():
    def comparisons_per_vector(count):
        vectors = generate_anisotropic_vectors(np.random.default_rng(28), count, 0.8)
        offsets, buckets = CosineSearch().cells(
            vectors, vectors.mean(axis=0), math.ceil(math.log2(count / 512))
        )
        table_ids = np.arange(len(buckets)) - np.repeat(offsets[:-1], np.diff(offsets))
        return (
            np.bincount((table_ids << 16 | buckets)[buckets != NO_CELL]) ** 2
        ).sum() / count

    assert (
        comparisons_per_vector(200_000) < 2.5 * comparisons_per_vector(20_000) < 30_000
    )


def test_anisotropic_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(29)
    # Some vectors are too close to the centroid for hyperplanes to separate them. The second label is biased in the
    # opposite direction.
    vectors = np.concatenate(
        [
            generate_anisotropic_vectors(rng, 150, mean_cosine, 33)
            for mean_cosine in (0.8, 0.9, 0.97)
        ]
    )
    vectors = np.concatenate(
        [
            vectors,
            generate_neighbors_at_cosine(
                rng, vectors, rng.uniform(0.975, 0.985, (450, 1))
            ),
        ]
    )
    labels = np.tile(rng.integers(0, 2, 450), 2)
    vectors = (vectors * (1 - 2 * labels[:, None])).astype(np.float32).astype(float)
    assert_equal_to_brute_force(
        spark, vectors, labels, CosineSearch(cell_size=120, block_size=150)
    )


@pytest.mark.parametrize(
    "search",
    [CosineSearch(), CosineSearch(cell_size=60, block_size=80)],
    ids=["whole", "tiled"],
)
def test_edges_and_components_match_brute_force(spark, search):
    rng = np.random.default_rng(15)
    # A third of the rows belong to one cluster, and many cosine similarities are close to the threshold.
    cluster_ids = np.where(rng.random(600) < 1 / 3, 0, rng.integers(0, 120, 600))
    vectors = normalize(rng.normal(size=(120, 24)))[cluster_ids] + rng.normal(
        0, 0.03, (600, 24)
    )
    vectors = (
        (vectors * rng.uniform(0.1, 9, (600, 1)))
        .astype(np.float32)[rng.integers(0, 600, 700)]
        .astype(float)
    )
    labels = (rng.random(700) < 0.2).astype(int)
    assert_equal_to_brute_force(spark, vectors, labels, search)


@pytest.mark.parametrize("clusters", [1, 5, 30])
def test_fits_one_centroid_per_cluster_with_minimal_overlap(clusters):
    vectors = generate_clustered_vectors(
        np.random.default_rng(30), 20_000, clusters, 0.8
    )
    radius = CosineSearch().reach
    centroids = fit_centroids(vectors[:2048], radius)
    assert len(centroids) == clusters and assign_clusters(
        vectors, centroids, radius
    ).sum() < 1.01 * len(vectors)


@pytest.mark.parametrize(
    "sample", [np.eye(3)[:1], np.eye(3)[[0] * 200], np.array([[1.0], [-1.0]])]
)
def test_tiny_samples_and_identical_vectors_yield_one_centroid(sample):
    assert len(fit_centroids(sample, 0.1)) == 1


@pytest.mark.parametrize("threshold", [0.98, 0.6])
@pytest.mark.parametrize("dimension", [2, 3, 64])
def test_pairs_at_threshold_share_cluster_for_arbitrary_centroids(dimension, threshold):
    rng = np.random.default_rng(31)
    radius = CosineSearch(threshold).reach
    vectors = normalize(rng.normal(size=(20_000, dimension)))
    centroids = rng.normal(size=(20, dimension))
    left, right = (
        assign_clusters(side, centroids, radius)
        for side in (vectors, generate_neighbors_at_cosine(rng, vectors, threshold))
    )
    assert (left & right).any(axis=1).all()


def test_partitioning_by_cluster_reduces_comparisons_for_tight_clusters():
    def count_comparisons(group):
        offsets, buckets = search.cells(
            group,
            group.mean(axis=0),
            math.ceil(math.log2(len(group) / search.cell_size)),
        )
        table_ids = np.arange(len(buckets)) - np.repeat(offsets[:-1], np.diff(offsets))
        return (np.bincount((table_ids << 16 | buckets)[buckets != NO_CELL]) ** 2).sum()

    vectors = generate_clustered_vectors(np.random.default_rng(32), 200_000, 5, 0.8)
    search = CosineSearch()
    membership = assign_clusters(
        vectors,
        fit_centroids(vectors[: search.sample_size], search.reach),
        search.reach,
    )
    assert (
        sum(count_comparisons(vectors[mask]) for mask in membership.T)
        < count_comparisons(vectors) / 3
    )


def test_edges_across_and_within_clusters_are_counted_once(spark, monkeypatch):
    captured, in_parts = [], embedding_dedup._in_parts
    monkeypatch.setattr(
        embedding_dedup,
        "_in_parts",
        lambda *args: captured.append(in_parts(*args)) or captured[0],
    )
    rng = np.random.default_rng(33)
    # Outliers between clusters are assigned to several of them. The second label has too few rows to be clustered.
    vectors = np.concatenate(
        [
            generate_clustered_vectors(rng, 1200, 4, 0.9, 8),
            normalize(rng.normal(size=(150, 8))),
        ]
    )
    vectors = np.concatenate(
        [
            vectors,
            generate_neighbors_at_cosine(
                rng, vectors, rng.uniform(0.975, 0.999, (1350, 1))
            ),
            vectors[-50:],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    search = CosineSearch(cell_size=100, block_size=150, sample_size=1000)
    assert_equal_to_brute_force(
        spark, vectors.astype(np.float32).astype(float), labels, search
    )
    assert (
        captured[0].filter("earlier_parts > 0").count() > 20
        and captured[0].filter("label = 1 AND part > 0").isEmpty()
    )


def test_handles_edge_case_vectors_duplicate_rows_null_ids_and_conflicting_columns(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(i, 1, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (20, None, [1.0, 0.0]),
        (21, None, [1.0, 0.0]),
        (22, 2, [1.0, 0.0]),
        (23, 1, [1.0, 0.0, 0.0]),
    ]
    rows += [(24, 1, [-1.0, 0.0]), (25, 1, [-1.0])]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, 1, [1.0, 0.0]),
        (30, 1, [1.0, 0.0]),
        (31, 1, [3e38, -0.0]),
        (32, 1, [1e-44, 0.0]),
    ]
    rows += [(40, 1, [1.0]), (41, 1, [2.0]), (None, 1, [1.0, 0.0])]

    actual = collect_embedding_groups(
        add_conflicting_columns(
            spark.createDataFrame(rows, SCHEMA).coalesce(2), "node", "kept", "cells"
        )
    )
    duplicates = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    assert actual == [
        *singletons,
        *duplicates,
        (40, 1, 40, True),
        (41, 1, 40, False),
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_embedding_groups(spark.createDataFrame([], SCHEMA)) == []
