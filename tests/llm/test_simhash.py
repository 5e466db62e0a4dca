"""Tests for SimHash, BK-tree search and near-duplicate clustering, compared with brute force."""

import random

import numpy as np
import pytest
import xxhash

from tallymill.llm import hamming_search, queries, simhash
from tallymill.llm.bk_tree import BkTree
from tests.comparison import assert_rows, collect_rows
from tests.llm.brute_force import component_ids, min_reachable_indices
from tests.llm.samples import DOCS_SCHEMA, make_edge_case_docs, make_prose, split_words


def fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_radius(values, radius):
    return np.bitwise_count(values[:, None] ^ values) <= radius


def make_clustered_hashes(count, bits=64):
    """Generate distinct hashes, mostly by flipping a few of the low ``bits`` bits of an earlier hash."""
    rng, values = random.Random(count), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(bits), rng.randint(1, 4)))
        values.append(
            rng.getrandbits(64)
            if rng.random() < 0.03
            else rng.choice(values) ^ flip_mask
        )
    return np.unique(np.array(values, np.uint64))


@pytest.mark.parametrize("radius", [0, 1, 2, 7, 63, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = make_clustered_hashes(300)
    probes = make_clustered_hashes(120)
    matches = sorted(
        zip(*BkTree.build(np.tile(values, 2)).search(probes, radius), strict=True)
    )
    assert matches == [
        (a, b) for a in probes for b in values if int(a ^ b).bit_count() <= radius
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("radius", "bits", "bucket"), [(2, 64, 10**6), (2, 24, 150), (3, 64, 10**6)]
)
def test_sharded_search_preserves_connectivity_with_skewed_buckets(
    table, radius, bits, bucket
):
    values = make_clustered_hashes(1_200, bits)
    fingerprints_df = table(
        [(value,) for value in values.view(np.int64).tolist()], "fingerprint long"
    )
    edges_df = hamming_search.find_connecting_edges(
        fingerprints_df, radius, 100, bucket
    )
    a, b = np.searchsorted(values, np.array(collect_rows(edges_df)).view(np.uint64)).T
    expected_adjacency = within_hamming_radius(values, radius)
    adjacency = np.zeros((len(values), len(values)), bool)
    adjacency[a, b] = adjacency[b, a] = True
    assert np.array_equal(
        min_reachable_indices(adjacency), min_reachable_indices(expected_adjacency)
    )
    buckets_df = hamming_search._assign_bounded_buckets(fingerprints_df, radius, bucket)
    assert (
        buckets_df.groupBy("free", "agreed")
        .count()
        .filter(f"count > {bucket}")
        .isEmpty()
    )


@pytest.mark.parametrize("wave_size", [700, 10**6])
def test_trees_are_broadcast_in_bounded_batches(
    spark, table, monkeypatch, losses, wave_size
):
    broadcast = spark.sparkContext.broadcast
    batches = []
    values = make_clustered_hashes(1_000)
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda batch: batches.append(batch) or broadcast(batch),
    )
    fingerprints_df = table(
        [(value,) for value in values.view(np.int64).tolist()], "fingerprint long"
    )
    edges_df = hamming_search.find_connecting_edges(
        fingerprints_df, 2, shard_size=50, wave_size=wave_size
    )
    a, b = np.searchsorted(values, np.array(collect_rows(edges_df)).view(np.uint64)).T
    adjacency = np.zeros((len(values), len(values)), bool)
    adjacency[a, b] = adjacency[b, a] = True
    assert np.array_equal(
        min_reachable_indices(adjacency),
        min_reachable_indices(within_hamming_radius(values, 2)),
    )
    assert len(batches) >= 2 * len(values) / wave_size and losses
    assert all(offsets[-2] < wave_size for _, _, offsets in batches)


def test_shuffles_only_duplicate_candidates(table, monkeypatch):
    likely_matches = simhash.likely_matches
    results_by_join_type = {}

    def spy_likely_matches(rows, keys, how="semi"):
        return results_by_join_type.setdefault(how, likely_matches(rows, keys, how))

    monkeypatch.setattr(simhash, "likely_matches", spy_likely_matches)
    unique_docs = [(n, make_prose(n, 30)) for n in range(200)]
    docs_df = table(
        [*unique_docs, unique_docs[0], (300, unique_docs[1][1])], DOCS_SCHEMA
    )
    assert_rows(simhash.drop_near_duplicates(docs_df), unique_docs)
    assert (
        results_by_join_type["semi"].count(),
        results_by_join_type["anti"].count(),
    ) == (3, 199)


def test_components_match_brute_force_for_edge_cases_and_near_duplicates(
    spark, data_dir
):
    truncated_docs = [
        (100 - n, " ".join(make_prose(9, 900).split()[2 * n :])) for n in range(40)
    ]
    docs = (
        make_edge_case_docs()
        + truncated_docs
        + [(200 + n, make_prose(4).upper()) for n in range(30)]
    )
    doc_ids = [row[0] for row in docs]
    fingerprints = [fingerprint(text) for _, text in docs]
    components = component_ids(
        doc_ids, within_hamming_radius(np.array(fingerprints, np.uint64), 2)
    )
    assert len(set(components)) < len(set(fingerprints))
    expected = list(
        zip(
            doc_ids,
            (f"{value:016x}" for value in fingerprints),
            components,
            strict=True,
        )
    )
    assert_rows(
        queries.simhash_components(spark, data_dir(documents=(docs, DOCS_SCHEMA))),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_row_per_component(table):
    unique_docs = [
        (1, make_prose(1)),
        (1, make_prose(2)),
        (None, make_prose(3)),
        (7, None),
    ]
    duplicates = [(n, make_prose(1).upper()) for n in range(2, 40)] + [
        (None, make_prose(1)),
        (8, " "),
    ]
    rows = [(*row, "x", "y") for row in duplicates + unique_docs + unique_docs]
    docs_df = table(rows, f"{DOCS_SCHEMA}, fingerprint string, leader string")
    assert_rows(
        simhash.drop_near_duplicates(docs_df), [(*row, "x", "y") for row in unique_docs]
    )
    component_sizes_df = (
        simhash.find_near_duplicates(docs_df).groupBy("component_id").count()
    )
    assert_rows(component_sizes_df, [(1, 43), (None, 2), (7, 3)])
