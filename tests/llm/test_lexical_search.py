"""Test ranked search against brute-force Python scoring and a reference SQL query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallymill.llm import max_score, queries
from tallymill.llm.lexical_index import Index, build_index
from tallymill.llm.lexical_search import search
from tallymill.llm.max_score import (
    UNPAIRED,
    Postings,
    find_top_k_documents,
    compute_pairwise_max_scores,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.samples import DOCS_SCHEMA, make_edge_case_docs, make_prose, split_words

ITEMS_SCHEMA = "item_id bigint, text string"


def terms(text):
    normalized = " ".join(split_words(text, lower=True))
    return re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", normalized)


def brute_force_search(docs, items, k=10):
    doc_tfs = [(doc_id, tf) for doc_id, text in docs if (tf := Counter(terms(text)))]
    total_length = sum(tf.total() for _, tf in doc_tfs)
    doc_freq = Counter(t for _, tf in doc_tfs for t in tf)

    def score(tf, query_terms):
        length_norm = 10 + 90 * tf.total() * len(doc_tfs) // total_length
        idf = {
            t: int(1000 * math.log((2 * len(doc_tfs) + 2) / (2 * doc_freq[t] + 1)))
            for t in query_terms
        }
        return sum(
            w * (10**9 * tf[t] // (1000 * tf[t] + 8 * length_norm))
            for t, w in idf.items()
        )

    expected = []
    for item_id, query_terms in (
        (item_id, set(terms(text))) for item_id, text in items
    ):
        hits = [(doc_id, score(tf, query_terms & tf.keys())) for doc_id, tf in doc_tfs]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        expected += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(hits[:k], start=1)
            if hit[1]
        ]
    return expected


def random_shard(rng, num_docs, num_terms, levels):
    """Generate random posting lists and the equivalent term-document score matrix."""
    impacts = rng.integers(1, levels, (num_terms, num_docs)) ** 2
    impacts *= (
        rng.random((num_terms, num_docs)) < 0.5 / np.arange(1, num_terms + 1)[:, None]
    )
    impacts[np.arange(num_terms), rng.integers(num_docs, size=num_terms)] = 1
    posting_lists = [
        Postings(
            int(row.max()) * (n + 9),
            n + 9,
            n,
            np.flatnonzero(row).astype("u2"),
            row[row > 0],
        )
        for n, row in enumerate(impacts)
    ]
    return posting_lists, impacts * np.arange(9, num_terms + 9)[:, None]


def test_pairwise_max_scores_match_posting_list_intersections(monkeypatch):
    monkeypatch.setattr(max_score, "_DOCS_AT_ONCE", 64)
    posting_lists, matrix = random_shard(np.random.default_rng(1), 200, 30, 100)
    expected = [
        max(
            (x + y for x, y in zip(matrix[a], matrix[b], strict=True) if x and y),
            default=0,
        )
        for a in range(30)
        for b in range(a)
    ]
    assert (
        compute_pairwise_max_scores(posting_lists[::-1], 30, 200).tolist() == expected
        and 0 in expected
    )


@pytest.mark.parametrize("levels", [3, 1_000])
def test_pairwise_bounds_prune_more_than_single_term_bounds_with_same_results(levels):
    rng = np.random.default_rng(levels)
    num_docs = 3_000
    postings_read = Counter()
    posting_lists, matrix = random_shard(rng, num_docs, 60, levels)
    pair_bounds = compute_pairwise_max_scores(
        posting_lists, len(posting_lists), num_docs
    )
    for _ in range(300):
        query_terms, k = rng.permutation(len(posting_lists))[
            : rng.integers(1, 12)
        ], rng.integers(1, 12)
        scores, paired = matrix[query_terms].sum(0), [
            posting_lists[n] for n in query_terms
        ]
        top_docs = [
            doc for doc in np.argsort(-scores, kind="stable")[:k] if scores[doc]
        ]
        unpaired = [term._replace(slot=UNPAIRED) for term in paired]
        for name, query_postings in {"paired": paired, "single": unpaired}.items():
            hits = find_top_k_documents(query_postings, pair_bounds, num_docs, k)
            assert (
                hits.docs.tolist() == top_docs
                and hits.scores.tolist() == scores[top_docs].tolist()
            )
            postings_read[name] += hits.read
        postings_read["all"] += np.count_nonzero(matrix[query_terms])
    assert postings_read["paired"] < postings_read["single"] < postings_read["all"]


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_and_duplicates_match_brute_force_across_shards_and_blocks(
    table, losses
):
    docs = make_edge_case_docs() + [
        (n, make_prose(n, 5 + n % 40)) for n in range(20, 5_000)
    ]
    docs += [(n, make_prose(1)) for n in [None, *range(-300, 0)]]
    items = [
        *make_edge_case_docs(2_000),
        (50, "unheard of"),
        *((n, make_prose(n, 9)) for n in range(60, 75)),
    ]
    shuffled = [(*row, 0) for row in random.Random(1).sample(docs, len(docs))]
    docs_df = table(shuffled, f"{DOCS_SCHEMA}, score int").coalesce(2)
    index = build_index(docs_df, shard_postings=1, paired_terms=40)
    items_df = table([(*row, "x") for row in items], f"{ITEMS_SCHEMA}, doc_id string")
    assert_rows(
        search(index, items_df, block_bytes=10_000), brute_force_search(docs, items)
    )
    assert index.shards.count() > 2 and losses


def test_large_shard_does_not_overflow_document_ordinals(spark, table):
    docs_df = spark.range(140_000, numPartitions=1).selectExpr(
        "-id doc_id", "'w' || id % 65535 text"
    )
    hits_df = search(
        build_index(docs_df, paired_terms=2), table([(1, "w0")], ITEMS_SCHEMA)
    )
    assert_rows(hits_df.select("rank", "doc_id"), [(1, -131_070), (2, -65_535), (3, 0)])


def test_saved_index_overwrites_previous_and_returns_same_results(
    spark, table, tmp_path
):
    docs = [(n, make_prose(n, 30)) for n in range(40)]
    items = [(1, make_prose(3, 9)), (2, None)]
    build_index(table([], DOCS_SCHEMA)).save(str(tmp_path))
    empty_index = Index.load(spark, str(tmp_path))
    build_index(table(docs, DOCS_SCHEMA)).save(str(tmp_path))
    loaded_index = Index.load(spark, str(tmp_path))
    assert all(
        str(tmp_path) in uri
        for df in vars(loaded_index).values()
        for uri in df.inputFiles()
    )
    assert_rows(
        search(loaded_index, table(items, ITEMS_SCHEMA)),
        brute_force_search(docs, items),
    )
    assert search(empty_index, table(items, ITEMS_SCHEMA)).collect() == []


def test_documents_without_terms_never_match(table):
    index = build_index(table([(1, None), (2, "?!")], DOCS_SCHEMA))
    assert search(index, table([(1, "a")], ITEMS_SCHEMA)).collect() == []


def test_benchmark_search_matches_reference_sql(spark, medium_dir):
    hits_df = queries.benchmark_hits(spark, medium_dir)
    assert_matches_sql(hits_df, queries.BENCHMARK_HITS_SQL, medium_dir)
