"""Tests for weighted fingerprints, compared with the exact generalised Jaccard similarity."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymill.llm import weighted_fingerprints
from tallymill.llm.texts import Texts
from tallymill.llm.weighted_fingerprints import (
    SAMPLES,
    fingerprint_similarity,
    compute_signatures,
    with_bag_fingerprints,
    with_fingerprints,
)
from tests.comparison import assert_rows
from tests.llm.samples import DOCS_SCHEMA, make_edge_case_docs, make_prose, split_words

BAGS_SCHEMA = "id long, weights map<string, double>"


def jaccard(first, second):
    a, b = (Counter(split_words(text, lower=True)) for text in (first, second))
    return (a & b).total() / (a | b).total() if a or b else 1.0


def sampled(*texts, **options):
    return compute_signatures(Texts.of(pa.array(texts, pa.string())), **options)


def test_collision_rate_matches_generalised_jaccard_similarity():
    pairs = [
        ("a", "a a a"),
        ("a " * 900 + "b", "a " * 600 + "b " * 50),
        ("A b", "b a"),
        ("a", "b"),
    ]
    pairs += [
        ("x y z z", "z y y w"),
        (make_prose(1), make_prose(2)),
        (make_prose(1), make_prose(1) + make_prose(3, 70)),
    ]
    n_samples = 10_000
    signatures = sampled(*(text for pair in pairs for text in pair), samples=n_samples)
    for pair, first, second in zip(
        pairs, signatures[::2], signatures[1::2], strict=True
    ):
        exact = jaccard(*pair)
        std_error = math.sqrt(exact * (1 - exact) / n_samples)
        assert np.mean(first == second) == pytest.approx(
            exact, abs=4 * std_error + 3e-4
        )


def test_estimates_are_unbiased_with_binomial_variance():
    z_scores = []
    for seed in range(150):
        pair = make_prose(seed), make_prose(seed, 100) + " " + make_prose(
            seed + 999, 30 + seed
        )
        exact, (first, second) = jaccard(*pair), sampled(*pair, seed=seed)
        z_scores.append(
            (np.mean(first == second) - exact)
            / math.sqrt(exact * (1 - exact) / SAMPLES)
        )
    assert abs(np.mean(z_scores)) < 0.3 and 0.8 < np.std(z_scores) < 1.2


def test_edge_case_fingerprints_are_independent_of_batching(table):
    rows = [(*row, "old", "kept") for row in make_edge_case_docs()]
    docs_df = table(
        rows, f"{DOCS_SCHEMA}, Fingerprint string, source string"
    ).repartition(3)
    expected = [(n, text, "kept", sampled(text).tobytes()) for n, text, *_ in rows]
    assert_rows(with_fingerprints(docs_df), expected)
    assert not sampled(None, "", " \n").any() and sampled("a").all()


def test_fingerprint_similarity_compares_two_columns(table):
    pairs = [
        (None, " "),
        ("", "a"),
        (make_prose(1), make_prose(1).upper()),
        (make_prose(1), make_prose(1, 100)),
    ]
    fingerprints_df = with_fingerprints(
        table(pairs, "a string, b string"), {"x": "a", "y": "b"}
    )
    similarities = [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(F.col("x"), F.col("y"))
        ).collect()
    ]
    assert similarities == [1, 0, 1, np.equal(*sampled(*pairs[3])).mean()]


def test_bag_of_words_fingerprint_matches_text_fingerprint(table, monkeypatch):
    monkeypatch.setattr(weighted_fingerprints, "_TERMS_AT_ONCE", 50)
    ignored_weights = {
        "Zero": 0.0,
        "Negative": -1.0,
        "Null": None,
        "Nan": math.nan,
        "Endless": math.inf,
    }
    texts = [text for _, text in make_edge_case_docs(2_000)]
    bags = [
        {**ignored_weights, **Counter(split_words(text, lower=True))} for text in texts
    ]
    rows = [(n, bag, "old") for n, bag in enumerate([*bags, None, {}])]
    result_df = with_bag_fingerprints(
        table(rows, f"{BAGS_SCHEMA}, Fingerprint string")
    ).drop("weights")
    assert_rows(
        result_df,
        [(n, sampled(text).tobytes()) for n, text in enumerate([*texts, "", ""])],
    )
    assert with_bag_fingerprints(table([], BAGS_SCHEMA)).collect() == []


def test_collision_rate_matches_jaccard_similarity_across_weight_scales(table):
    pair = {"a": 0.2, "b": 0.7, "c": 1.5}, {"a": 0.5, "b": 0.1, "c": 1.5, "d": 0.3}
    exact = (0.2 + 0.1 + 1.5) / (0.5 + 0.7 + 1.5 + 0.3)
    scales = [1e-20, 1e-3, 1, 1e6, 1e20]
    bags = [
        {term: scale * bag[term] for term in bag} for scale in scales for bag in pair
    ]
    n_samples = 4_000
    fingerprints_df = with_bag_fingerprints(
        table(list(enumerate(bags)), BAGS_SCHEMA), samples=n_samples
    )
    signatures = [
        np.frombuffer(row.fingerprint, "u2")
        for row in fingerprints_df.orderBy("id").collect()
    ]
    collision_rates = np.equal(signatures[::2], signatures[1::2]).mean(1)
    assert collision_rates == pytest.approx(
        exact, abs=4 * math.sqrt(exact * (1 - exact) / n_samples)
    )
