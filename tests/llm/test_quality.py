"""Test the quality rules against a pure-Python implementation and the classifier on held-out labels."""

import math
import random
import re
import string
import zlib
from collections import Counter
from itertools import pairwise
from statistics import median

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import quality_classifier, queries
from tallymill.llm.boosted_trees import BoostingParams, fit_forest
from tallymill.llm.quality_rules import fit_references, jensen_shannon_distance, judge
from tallymill.llm.texts import Texts
from tallymill.sources.tables import read_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import (
    COMMON_WORDS,
    DOCS_SCHEMA,
    make_low_quality_text,
    make_edge_case_docs,
    make_prose,
    split_words,
)

LANG_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"
CLEAN_DOCS = [
    (n, make_prose(n, 150 + n, lang), lang) for n, lang in enumerate(["en", "de"] * 20)
]


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def class_counts(text):
    prose_punctuation = ".,;:?'\"()-"
    counts = [0] * 12
    ascii_classes = [string.ascii_lowercase, string.ascii_uppercase, string.digits]
    ascii_classes += [string.whitespace, prose_punctuation, string.punctuation]
    class_by_end = {
        0x80: 6,
        0xC0: 7,
        0x380: 8,
        0x2000: 9,
        0x3000: 7,
        0xE000: 10,
        0x110000: 11,
    }
    for character, count in Counter(text or "").items():
        matches = [
            index for index, members in enumerate(ascii_classes) if character in members
        ]
        counts[
            [
                *matches,
                *(class_by_end[end] for end in class_by_end if ord(character) < end),
            ][0]
        ] += count
    return counts


def shares(counts):
    return [count / max(sum(counts), 1) for count in counts]


def reference_predictions(docs):
    """Yield each document's ID, ``kept``, ``abstained``, nearest language, and character and word distances."""

    def extract_letter_words(text):
        return re.findall(
            r"[a-z\x80-\U0010ffff]+", " ".join(split_words(text, lower=True))
        )

    def build_histograms(text, common_words):
        word_counts = Counter(extract_letter_words(text))
        return class_counts(text), [
            *(word_counts.pop(word, 0) for word in common_words),
            word_counts.total(),
        ]

    def js_distance(first, second):
        pairs = [*zip(first, second, strict=True), *zip(second, first, strict=True)]
        return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)

    references = {}
    for lang in {row[2] for row in docs}:
        lang_texts = [
            text
            for _, text, label in docs
            if label == lang and len(extract_letter_words(text)) >= 100
        ]
        if len(lang_texts) >= (5 if lang else 20):
            doc_freq = Counter(
                word for text in lang_texts for word in set(extract_letter_words(text))
            )
            common_words = sorted(
                (w for w in doc_freq if doc_freq[w] >= 5),
                key=lambda w: (-doc_freq[w], w),
            )[:20]
            distributions = [
                shares(
                    [
                        median(round(1e4 * s) for s in bin_shares)
                        for bin_shares in zip(*map(shares, histograms))
                    ]
                )
                for histograms in zip(
                    *(build_histograms(text, common_words) for text in lang_texts),
                    strict=True,
                )
            ]
            references[lang] = len(lang_texts), common_words, distributions
    for doc_id, text, lang in docs:
        min_docs = max(20, references.get(lang, [0])[0] / 20)
        candidates = []
        for ref_lang, (n_docs, common_words, distributions) in references.items():
            if ref_lang == lang or (ref_lang and n_docs >= min_docs):
                counts = build_histograms(text, common_words)
                distances = list(map(js_distance, map(shares, counts), distributions))
                checks = zip(
                    distances,
                    map(sum, counts),
                    (0.17, 0.2),
                    (26, 10),
                    (100, 50),
                    strict=True,
                )
                is_outlier = any(
                    n >= min_count and d * d > a * a + b / n
                    for d, n, a, b, min_count in checks
                )
                candidates.append((is_outlier, sum(distances), ref_lang, *distances))
        is_outlier, _, *nearest = min(candidates)
        abstained = lang not in references
        yield doc_id, (abstained or not is_outlier) and not base_counts(text)[
            -1
        ], abstained, *nearest


def plain_features(text):
    words = split_words(text)
    n_newlines = (text or "").count("\n")
    n, n_chars, _, n_duplicate_lines, n_repeated, _ = base_counts(text)
    n_single_byte = sum(len(word.encode()) == 1 for word in words)
    n_adjacent_repeats = sum(first == second for first, second in pairwise(words))
    raw_counts = (
        n_chars,
        n_newlines,
        len(set(words)),
        n_single_byte,
        n_adjacent_repeats,
        n_repeated,
    )
    equal_pairs = sum(count * (count - 1) for count in Counter(words).values())
    ratios = n_duplicate_lines / (n_newlines + 1), equal_pairs / max(n * (n - 1), 1)
    return [
        n,
        *(count / max(n, 1) for count in raw_counts),
        *ratios,
        *shares(class_counts(text)),
    ]


def make_cyrillic_text(seed):
    return (
        make_prose(seed)
        .lower()
        .translate({ord("a") + n: ord("а") + n for n in range(26)})
    )


@pytest.fixture(scope="module")
def references(table):
    return fit_references(table(CLEAN_DOCS, LANG_DOCS_SCHEMA))


@pytest.fixture
def verdicts(table, references):
    def get_verdicts(texts, column="kept"):
        verdicts_df = judge(
            table(list(enumerate(texts)), DOCS_SCHEMA), references, lang=None
        )
        return [row[column] for row in verdicts_df.collect()]

    return get_verdicts


def test_base_counts_match_brute_force(spark, data_dir):
    rng = random.Random(4)
    fragments = ["a", "b", "A", "a b a b", "é#"]
    random_texts = [
        "".join(rng.choice(fragments) + rng.choice("   \n\t") for _ in range(i % 40))
        for i in range(600)
    ]
    docs = [*make_edge_case_docs(), *enumerate(random_texts, start=100)]
    input_dir = data_dir(documents=([(*row, None) for row in docs], LANG_DOCS_SCHEMA))
    result_df = queries.divergence_verdicts(spark, input_dir)
    assert_rows(
        result_df.select(result_df.columns[:7]),
        [(n, *base_counts(text)) for n, text in docs],
    )
    assert result_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_base_rule_threshold_boundaries(verdicts):
    def make_text(n_unique, n_repeated):
        words = [f"w{n}" for n in range(n_unique + n_repeated)]
        return " ".join(words + words[:n_repeated])

    texts = [make_text(19, 0), make_text(20, 0), make_text(70, 15), make_text(69, 15)]
    assert verdicts(texts, "base_failed") == [True, False, False, True]


def test_jensen_shannon_distance_matches_known_values():
    first = np.array([[1, 0], [1, 0], [0.5, 0.5]])
    second = np.array([[1, 0], [0, 1], [1, 0]])
    expected = [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    assert jensen_shannon_distance(first, second) == pytest.approx(expected)


def test_keeps_unseen_prose_and_detects_its_language(verdicts):
    texts = [
        make_prose(100 + n, 20 + 13 * n, lang)
        for n, lang in enumerate(["en", "de"] * 30)
    ]
    assert all(verdicts(texts))
    assert verdicts(texts, "nearest_lang") == ["en", "de"] * 30


def test_character_or_word_divergence_rejects_texts_that_pass_base_rules(verdicts):
    words = make_prose(7, 900).split()
    keywords = " ".join(
        word for word in words if word.lower().strip(".") not in COMMON_WORDS["en"]
    )
    texts = [make_low_quality_text(0), make_low_quality_text(1), keywords]
    assert verdicts(texts, "base_failed") == verdicts(texts) == [False] * 3
    assert verdicts([keywords], "character_distance")[0] < 0.1
    assert verdicts([" ".join(keywords.split()[:40])]) == [True]


def test_reference_is_robust_to_one_third_duplicate_spam(table):
    docs_df = table(CLEAN_DOCS + [(99, "BUY### " * 5_000, "en")] * 10, LANG_DOCS_SCHEMA)
    accepted_df = (
        judge(docs_df, fit_references(docs_df)).filter("kept").select("doc_id")
    )
    assert_rows(accepted_df, [(row[0],) for row in CLEAN_DOCS])


def test_falls_back_to_base_rules_without_references(table):
    docs_df = table(
        [(1, make_low_quality_text(0), "xx", "old")], f"{LANG_DOCS_SCHEMA}, kept string"
    )
    verdicts_df = judge(docs_df, fit_references(docs_df))
    assert collect_rows(verdicts_df.select("kept", "word_distance")) == [(True, None)]


def test_abstains_and_keeps_documents_beyond_max_languages(table):
    docs_df = table(
        CLEAN_DOCS + [(n, make_cyrillic_text(n), "ru") for n in range(50, 56)],
        LANG_DOCS_SCHEMA,
    )
    verdicts_df = judge(docs_df, fit_references(docs_df, max_languages=2))
    expected = [("en", True, False), ("de", True, False), ("ru", True, True)]
    assert_rows(verdicts_df.select("lang", "kept", "abstained").distinct(), expected)


def test_verdicts_match_pure_python_and_rare_languages_do_not_affect_others(table):
    noisy_docs = [(100 + n, make_low_quality_text(4 * n), "en") for n in range(3)] + [
        (103, make_prose(7, 900, "de"), "en")
    ]
    rare_lang_docs = [
        (200 + 10 * k + n, make_cyrillic_text(n), f"ru-{k}")
        for k in (1, 4, 5)
        for n in range(k)
    ]
    unknown_lang_docs = [
        (300 + n, make_low_quality_text(40 + 4 * n), [None, "xx"][n % 2])
        for n in range(10)
    ]
    docs_df = table(
        CLEAN_DOCS + noisy_docs + rare_lang_docs + unknown_lang_docs, LANG_DOCS_SCHEMA
    ).repartition(3)
    columns = (
        "doc_id",
        "kept",
        "abstained",
        "nearest_lang",
        "character_distance",
        "word_distance",
    )
    expected = list(
        reference_predictions(
            CLEAN_DOCS + noisy_docs + rare_lang_docs + unknown_lang_docs
        )
    )
    assert_rows(judge(docs_df, fit_references(docs_df)).select(*columns), expected)
    assert [doc_id for doc_id, kept, *_ in expected if not kept] == [100, 101, 102]
    assert expected[: len(CLEAN_DOCS + noisy_docs)] == list(
        reference_predictions(CLEAN_DOCS + noisy_docs)
    )


def test_common_words_include_long_non_latin_words(table):
    word = "достопримечательности"
    (reference,) = fit_references(
        table([(1, f"{word} " * 100, "ru")] * 5, LANG_DOCS_SCHEMA)
    )
    assert reference.words == [word.encode()]


def test_edge_case_features_and_scores_match_pure_python(table):
    training_texts = [
        make_low_quality_text(n // 2) if n % 2 else make_prose(n) for n in range(80)
    ]
    forest = fit_forest(
        np.array(list(map(plain_features, training_texts))), 1.0 - np.arange(80) % 2
    )
    docs = [*make_edge_case_docs(), (99, make_low_quality_text(0, 250_000))]
    features = np.array([plain_features(text) for _, text in docs])
    texts = Texts.of(pa.array([text for _, text in docs]))
    assert quality_classifier.features(texts) == pytest.approx(features)
    scores = forest.probabilities(features).tolist()
    expected = [
        (*row, score, int(score >= 0.7))
        for row, score in zip(docs, scores, strict=True)
    ]
    assert_rows(quality_classifier.classify(table(docs, DOCS_SCHEMA), forest), expected)
    assert [row[-1] for row in expected if len(row[1] or "") > 10**6] == [1, 0]


def test_tree_splits_match_exhaustive_search():
    rng = np.random.default_rng(5)
    rows = rng.integers(9, size=(400, 4)).astype(float)
    labels = (rows @ [1, -2, 0.5, 0] + rng.normal(size=400) * 4 > 0).astype(float)
    forest = fit_forest(rows, labels, BoostingParams(trees=3, depth=3, feature_share=1))
    margins = [forest.bias] * len(rows)

    def compute_gradient_stats(indices):
        probabilities = [1 / (1 + math.exp(-margins[n])) for n in indices]
        return sum(labels[indices]) - sum(probabilities), 1 + sum(
            p * (1 - p) for p in probabilities
        )

    def split_node(indices, feature, threshold):
        return [
            [n for n in indices if (rows[n, feature] > threshold) == is_right]
            for is_right in (0, 1)
        ]

    def compute_gain(indices, *split):
        subsets = [*split_node(indices, *split), indices]
        left, right, parent = (
            residual**2 / hessian
            for residual, hessian in map(compute_gradient_stats, subsets)
        )
        return left + right - parent if min(map(len, subsets)) >= 2 else 0

    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        nodes = [list(range(len(rows)))]
        for indices, split in zip(nodes, zip(features, thresholds, strict=True)):
            best_gain = max(
                compute_gain(indices, feature, threshold)
                for feature in range(4)
                for threshold in range(9)
            )
            assert compute_gain(indices, *split) == pytest.approx(
                best_gain if best_gain > 1 else 0
            )
            nodes += split_node(indices, *split)
        for indices, leaf_value in zip(nodes[len(features) :], leaves, strict=True):
            residual, hessian = compute_gradient_stats(indices)
            assert leaf_value == pytest.approx(0.15 * residual / hessian)
            margins = [
                margin + leaf_value * (n in indices) for n, margin in enumerate(margins)
            ]


@pytest.mark.parametrize("labels", [[], [0] * 30, [1, 0]])
def test_degenerate_forest_keeps_all_documents(table, labels):
    features = np.array([plain_features(make_prose(n)) for n in range(30)])
    forest = fit_forest(features[: len(labels)], np.array(labels, float))
    with pytest.warns(UserWarning, match="all are kept"):
        assert_rows(
            quality_classifier.filter_accepted(
                table(CLEAN_DOCS, LANG_DOCS_SCHEMA), forest
            ),
            CLEAN_DOCS,
        )


def test_forest_learns_feature_interaction_despite_label_noise():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(4_000, 5))
    true_labels = (rows[:, 0] > 0.3) ^ (rows[:, 3] > -0.5)
    forest = fit_forest(
        rows[:3_000], (true_labels ^ (rng.random(4_000) < 0.05))[:3_000].astype(float)
    )
    probabilities = forest.probabilities(rows[3_000:])
    assert np.mean((probabilities > 0.5) == true_labels[3_000:]) > 0.97

    def predict_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves, strict=True))
    margins = [
        forest.bias + sum(predict_tree(row, *tree) for tree in trees)
        for row in rows[3_000:3_050]
    ]
    assert probabilities[:50] == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )


def test_classifier_accuracy_on_held_out_documents(spark, medium_dir):
    scored_df = queries.quality_scores(spark, medium_dir).filter("held_out")
    rows = scored_df.join(read_table(spark, medium_dir, "labels"), "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.97


def test_held_out_labels_are_excluded_from_training(spark, data_dir):
    held_out_ids = [n for n in range(200) if zlib.crc32(str(n).encode()) % 4 == 2]
    docs = make_edge_case_docs() + [(n, make_prose(n)) for n in held_out_ids]
    input_dir = data_dir(
        documents=(docs, DOCS_SCHEMA),
        labels=([(n, 1) for n in held_out_ids], LABELS_SCHEMA),
    )
    expected = [(doc_id, doc_id in held_out_ids, 0.5, 0) for doc_id, _ in docs]
    assert_rows(queries.quality_scores(spark, input_dir), expected)


def test_sampled_training_with_invalid_labels_is_independent_of_partitioning(table):
    docs = [
        (n, make_low_quality_text(n // 2) if n % 2 else make_prose(n), 0, 0)
        for n in range(200)
    ]
    docs = table(
        [*docs, *docs[:9], (None, "", 0, 0)], f"{DOCS_SCHEMA}, label int, score int"
    )
    invalid_labels = [(None, 1), (0, None), (1, 7), (2, 0), (999, 1)]
    labels_df = table(
        [(n, 1 - n % 2) for n in range(200)] + invalid_labels, LABELS_SCHEMA
    )
    input_dfs = docs, docs.repartition(5)
    forests = [
        quality_classifier.train(df, labels_df, max_rows=120) for df in input_dfs
    ]
    assert np.array_equal(forests[0].leaves, forests[1].leaves)
    unseen_df = table(
        [(make_prose(500), 9), (make_low_quality_text(500), 9), (None, 9), ("", 9)],
        "text string, score int",
    )
    good, bad, null, empty = quality_classifier.classify(
        unseen_df, forests[0]
    ).collect()
    assert (good.predicted, bad.predicted) == (1, 0)
    assert 0 < null.score == empty.score < 1
