"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm import embedding_dedup, queries, vector_tiles
from tallymill.llm.cross_polytope import (
    choose_family,
    hadamard_transform,
    normalize_rows,
)
from tallymill.llm.embedding_dedup import SearchConfig, find_near_duplicate_vectors
from tests.comparison import assert_rows, collect_rows
from tests.llm.brute_force import component_ids

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    unit_vectors = normalize_rows(vectors.astype(np.float32))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    ids = list(range(len(unit_vectors)))
    rows = zip(
        ids, (adjacency.sum(1) - 1).tolist(), component_ids(ids, adjacency), strict=True
    )
    return [
        (vec_id, n_links, component, vec_id == component)
        for vec_id, n_links, component in rows
    ]


@pytest.fixture
def tiles(monkeypatch):
    """Record the ``as_host`` and ``as_guest`` row counts of every verified tile."""
    original_map_batches = vector_tiles.map_batches
    tile_sizes = []

    def record_tile_sizes(assignments_df, *args):
        counts = (F.count_if(role) for role in ("as_host", "as_guest"))
        tile_sizes.extend(
            row[1:] for row in assignments_df.groupBy("tile").agg(*counts).collect()
        )
        return original_map_batches(assignments_df, *args)

    monkeypatch.setattr(vector_tiles, "map_batches", record_tile_sizes)
    return tile_sizes


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)) == pytest.approx(np.array(signs) / 4)


@pytest.mark.parametrize(("length", "buckets"), [(3, 10), (64, 10**4), (100, 10**9)])
def test_lsh_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(
    length, buckets
):
    rng = np.random.default_rng(5)
    family = choose_family(length, buckets, 0.95, 0.999, 4, 0)
    unit_vectors = normalize_rows(rng.normal(size=(2_000, length)))

    def collision_rate(other_vectors):
        a = family.buckets(unit_vectors)
        b = family.buckets(other_vectors)
        return ((a == b[..., :1]) | (b == a[..., :1])).any((1, 2)).mean()

    assert collision_rate(rotate_to_cosine(unit_vectors, 0.95, rng)) >= 0.99
    assert (
        collision_rate(rotate_to_cosine(unit_vectors, 0.0, rng)) <= 10 / buckets + 0.005
    )
    assert family.tables < choose_family(length, buckets, 0.95, 0.999, 1, 0).tables


@pytest.mark.usefixtures("as_if_large")
def test_clusters_duplicates_and_chain_match_brute_force(table):
    rng = np.random.default_rng(1)
    centers = normalize_rows(rng.normal(size=(300, 48)))
    chain = [centers[3:4]]
    for _ in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    clusters = [
        rotate_to_cosine(centers[[n] * 150], cosine, rng)
        for n, cosine in enumerate([1, 0.999, 0.975])
    ]
    borderline = [
        rotate_to_cosine(centers[10:60], 0.9501, rng),
        7 * rotate_to_cosine(centers[60:110], 0.9499, rng),
    ]
    vectors = rng.permutation(np.vstack([centers, *chain, *clusters, *borderline]))
    vectors_df = table(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    config = SearchConfig(recall=0.999_999, tile_size=160)
    assert_rows(
        find_near_duplicate_vectors(vectors_df, config), brute_force_dedup(vectors)
    )


def test_recall_with_default_config(spark, data_dir):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.normal(size=(1_500, 64)))
    vectors = np.vstack([originals, rotate_to_cosine(originals, 0.951, rng)])
    input_dir = data_dir(embeddings=(list(enumerate(vectors.tolist())), VECTORS_SCHEMA))
    actual = set(collect_rows(queries.embedding_duplicates(spark, input_dir)))
    assert len(actual) == len(vectors)
    assert len(actual.intersection(brute_force_dedup(vectors))) >= 0.99 * len(vectors)


def test_counts_links_in_large_cluster_without_enumerating_pairs(table, tiles):
    rng = np.random.default_rng(3)
    near_duplicates = rotate_to_cosine(
        normalize_rows(np.ones((20_000, 32))), 0.999, rng
    )
    vectors_df = table(list(enumerate(near_duplicates.tolist())), VECTORS_SCHEMA)
    counts_df = (
        find_near_duplicate_vectors(vectors_df)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert collect_rows(counts_df) == [(19_999, 0, 20_000)]
    assert (
        sum(num_hosts * num_guests for num_hosts, num_guests in tiles) < 20_000**2 / 400
    )


def test_comparisons_scale_linearly_with_tight_cluster_size(table, tiles):
    rng = np.random.default_rng(4)
    center = normalize_rows(rng.normal(size=(1, 32)))
    vectors = np.vstack(
        [
            rotate_to_cosine(center[[0] * 2_000], 0.999, rng),
            rotate_to_cosine(center, 0.951, rng),
        ]
    )
    vectors_df = table(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    assert_rows(
        find_near_duplicate_vectors(vectors_df, SearchConfig(tile_size=128)),
        brute_force_dedup(vectors),
    )
    # Only the vector near the similarity threshold is compared with every other vector.
    assert sum(num_hosts * num_guests for num_hosts, num_guests in tiles) < 2 * len(
        vectors
    )


def test_loose_cluster_uses_bounded_tiles_without_double_counting_links(table, tiles):
    rng = np.random.default_rng(7)
    vectors = rotate_to_cosine(normalize_rows(np.ones((2_000, 64))), 0.96, rng)
    vectors_df = table(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    actual = sorted(
        collect_rows(
            find_near_duplicate_vectors(vectors_df, SearchConfig(tile_size=512))
        )
    )
    actual_links, exact_links = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_dedup(vectors))
    )
    assert (
        actual_links <= exact_links
    ).all() and actual_links.sum() >= 0.99 * exact_links.sum() > 5_000
    assert np.max(tiles) < 1.2 * 512 and np.sum(tiles) < 100 * len(vectors)


@pytest.mark.usefixtures("as_if_large")
def test_rehashes_oversized_buckets_of_broad_cluster(table, monkeypatch):
    level_cls = embedding_dedup._Level
    levels = []
    original_links = embedding_dedup._Level.links
    monkeypatch.setattr(
        level_cls,
        "links",
        lambda level, finer: levels.append(level) or original_links(level, finer),
    )
    rng = np.random.default_rng(8)
    cluster = rotate_to_cosine(normalize_rows(np.ones((1_200, 64))), 0.8, rng)
    originals = np.vstack([cluster, normalize_rows(rng.normal(size=(200, 64)))])
    near_duplicates = rotate_to_cosine(originals[-500:], 0.96, rng), rotate_to_cosine(
        cluster[[0] * 40], 0.999, rng
    )
    vectors = np.vstack([originals, *near_duplicates])
    vectors_df = table(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    config = SearchConfig(recall=0.999_999, tile_size=256)
    assert_rows(
        find_near_duplicate_vectors(vectors_df, config), brute_force_dedup(vectors)
    )
    assert len(levels) > 1 and levels[-1].work < levels[0].work / 3


@pytest.mark.usefixtures("as_if_large")
def test_partially_linked_tight_clusters_match_brute_force(table, losses):
    rng = np.random.default_rng(6)
    base_center = normalize_rows(rng.normal(size=(1, 32)))
    centers = np.vstack(
        [
            base_center,
            *(
                rotate_to_cosine(base_center, cosine, rng)
                for cosine in (0.98, 0.95, 0.9)
            ),
        ]
    )
    vectors = rotate_to_cosine(np.repeat(centers, 100, axis=0), 0.9995, rng)
    vectors = rng.permutation(np.vstack([vectors, vectors[::3]]))
    vectors_df = table(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    config = SearchConfig(recall=0.999_999, tile_size=64)
    assert_rows(
        find_near_duplicate_vectors(vectors_df, config), brute_force_dedup(vectors)
    )
    assert losses


def test_invalid_vectors_have_no_links(table):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    singletons = list(
        enumerate(invalid + invalid + [[1.0, 1.0, 0.0], [-1.0, -1.0]], start=10)
    )
    linked = [
        (2, [1e300, 1e300]),
        (1, [1e-300, 1e-300]),
        (1, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    rows = [
        (*row, "x") for row in [*singletons, *linked, (5, [0.0, 1.0]), (6, [-0.0, 1.0])]
    ]
    vectors_df = table(rows, "vec_id bigint, embedding array<double>, vector string")
    expected = [(n, 0, n, True) for n, _ in singletons] + [
        (n, 3, 1, n == 1) for n, _ in linked
    ]
    assert_rows(
        find_near_duplicate_vectors(vectors_df),
        [*expected, (5, 1, 5, True), (6, 1, 5, False)],
    )
