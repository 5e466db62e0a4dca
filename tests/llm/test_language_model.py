"""Test the language model's unigram baseline, probability normalisation and held-out performance."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import context_mixing, language_model, queries
from tallymill.llm.context_mixing import (
    BANDS,
    GATES,
    STEP_DECISIONS,
    ngrams,
    build_token_streams,
)
from tallymill.llm.language_model import LanguageModelConfig
from tallymill.llm.texts import Texts
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import DOCS_SCHEMA, make_edge_case_docs, make_prose, split_words

SMALL_SETTINGS = LanguageModelConfig(
    table_bits=18, grams_per_mixer=3_000, frequent_words=50
)
TRAINING_DOCS = [(n, make_prose(n, 400)) for n in range(60)]


def baseline(training_docs, docs):
    def tokenize(text):
        return [*split_words(text, lower=True), None]

    counts = Counter(token for _, text in training_docs for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in docs)
    ]


def select_base_columns(scored_df):
    return scored_df.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )


def code_lengths(model, streams, rate=SMALL_SETTINGS.adaptation_rate):
    return model.predictor.value.code_lengths(streams, model.mixer_state, rate)


def to_token_streams(*texts):
    return build_token_streams(Texts.of(pa.array(texts)))


def get_huffman_path(contexts, prev_byte, byte):
    """Return the (node, bit) pairs of a byte's Huffman code, given the previous byte."""
    code_slice = slice(*contexts.code_offsets[256 * prev_byte + byte :][:2])
    return list(
        zip(
            contexts.nodes[code_slice].tolist(),
            contexts.bits[code_slice].tolist(),
            strict=True,
        )
    )


def to_word_tokens(text):
    return [word.encode() + b" " for word in split_words(text, lower=True)] + [b"\n"]


def compute_match_log_odds(contexts, text):
    """Yield the match model's log-odds of a 1 bit for each binary decision.

    The model predicts the word that most recently followed the same three-word context.
    """
    words = to_word_tokens(text)
    next_word_by_context = {}
    prev_byte = 0
    match_length = 0
    for index, word in enumerate(words):
        context = tuple(words[index - 3 : index]) if index >= 3 else index
        predicted_word, next_word_by_context[context] = (
            next_word_by_context.get(context),
            word,
        )
        for offset, byte in enumerate(word):
            prefix_matches = predicted_word and predicted_word[:offset] == word[:offset]
            path = get_huffman_path(contexts, prev_byte, byte)
            predicted_path = (
                get_huffman_path(contexts, prev_byte, predicted_word[offset])
                if prefix_matches
                else []
            )
            for depth in range(len(path)):
                path_matches = prefix_matches and predicted_path[:depth] == path[:depth]
                yield (
                    (2 * predicted_path[depth][1] - 1)
                    * math.log(1 + match_length / 0.4)
                    if path_matches
                    else 0
                )
            prev_byte = byte
            match_length = min(match_length + 1, 127) if predicted_path == path else 0


@pytest.fixture(scope="module")
def model(table):
    return language_model.train(table(TRAINING_DOCS, DOCS_SCHEMA), SMALL_SETTINGS)


def test_baseline_uses_only_training_split_of_edge_case_documents(spark, data_dir):
    docs = make_edge_case_docs() + [
        (n, make_prose(n) + " Only" + "x" * n) for n in range(20, 60)
    ]
    training_docs = [
        row for row in docs if row[0] is None or zlib.crc32(b"%d" % row[0]) % 5 != 1
    ]
    scored_df = queries.language_model_scores(
        spark, data_dir(documents=(docs, DOCS_SCHEMA))
    )
    assert_rows(select_base_columns(scored_df), baseline(training_docs, docs))
    assert scored_df.filter("NOT held_out").count() == len(training_docs)
    assert all(
        -math.inf < row.score < 0 < row.bits_per_byte for row in scored_df.collect()
    )


@pytest.mark.usefixtures("as_if_large")
def test_rare_word_join_is_exact_with_skewed_keys(table, model):
    rare_word = max(split_words(TRAINING_DOCS[0][1]), key=len)
    docs = [
        (n % 5, make_prose(100 + n) + " unseen" * n + f" {rare_word}" * 99)
        for n in range(12)
    ]
    conflicting_df = table(
        [(*row, 0, 0) for row in docs], f"{DOCS_SCHEMA}, score int, row int"
    )
    assert_rows(
        select_base_columns(language_model.score(conflicting_df, model)),
        baseline(TRAINING_DOCS, docs),
    )


def test_scores_documents_with_empty_training_set(table):
    empty_model = language_model.train(table([], DOCS_SCHEMA), SMALL_SETTINGS)
    scored_df = language_model.score(
        table([(1, "a b"), (2, None)], DOCS_SCHEMA), empty_model
    )
    assert_rows(select_base_columns(scored_df), [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)])
    assert [row.bits_per_byte for row in scored_df.collect()] == pytest.approx([8, 8])


@pytest.mark.parametrize("repeated", [0, 50])
def test_next_byte_probabilities_sum_to_one(model, repeated):
    prefix = (make_prose(70, 90) + " " + make_prose(70, 90)[:repeated]).lower().encode()
    streams = Texts.of(
        pa.array([prefix, *(prefix + bytes([byte]) for byte in range(256))])
    )
    prefix_bits, *extended_bits = code_lengths(model, streams)
    assert sum(2 ** (prefix_bits - bits) for bits in extended_bits) == pytest.approx(
        1, abs=1e-3
    )


def test_vectorized_scoring_matches_sequential_reference(model):
    passage = make_prose(71, 150, "de")
    predictor = model.predictor.value
    text = f"{passage} {passage.replace(' die ', ' dieser ')} a a a a a a ab {passage[:300]}"
    decisions = predictor.contexts.decisions(
        ngrams(to_token_streams(text), max(SMALL_SETTINGS.orders))
    )
    state = model.mixer_state.astype(float)
    gradient = np.zeros(len(model.mixer_state))
    total_bits = 0
    match_logits = compute_match_log_odds(predictor.contexts, text)
    match_weight = 1
    match_gradient = 0
    examples = zip(
        *predictor.opinions(decisions), match_logits, decisions.bits, strict=True
    )
    for step, (inputs, gate, match_logit, bit) in enumerate(examples, start=1):
        logit = (
            state[:-BANDS].reshape(GATES, -1)[gate] @ inputs
            + match_weight * match_logit
        )
        band = int(np.clip(logit + BANDS // 2, 0, BANDS - 1)) - BANDS
        probability = 1 / (1 + math.exp(-logit - state[band]))
        total_bits -= math.log2(probability if bit else 1 - probability)
        gradient[:-BANDS].reshape(GATES, -1)[gate] += (bit - probability) * inputs
        gradient[band] += bit - probability
        match_gradient += (bit - probability) * match_logit
        if step % STEP_DECISIONS == 0:
            match_weight = (
                match_weight + SMALL_SETTINGS.adaptation_rate * match_gradient
            )
            match_gradient = 0
            state = state + SMALL_SETTINGS.adaptation_rate * gradient
            gradient = 0 * gradient
    batch_bits = code_lengths(model, to_token_streams("", text, make_prose(72, 900)))
    assert batch_bits[1] == pytest.approx(total_bits, rel=1e-4)


@pytest.mark.parametrize("values", [[], [0], [7, 0, -1, 0], [*range(-500, 500)] * 2])
def test_factorize_ngrams_handles_hash_collisions(values, monkeypatch):
    monkeypatch.setattr(context_mixing, "_LOOKUP_BITS", 4)
    codes, distinct = context_mixing.factorize_ngrams(np.array(values, np.int64))
    assert distinct[codes].tolist() == values
    assert sorted(distinct) == sorted(set(values))


def test_batch_scoring_matches_individual_scoring(model):
    texts = [make_prose(n, 7 * n) for n in range(1, 80)]
    individual_bits = [code_lengths(model, to_token_streams(text))[0] for text in texts]
    assert code_lengths(model, to_token_streams(*texts)) == pytest.approx(
        individual_bits, rel=1e-6
    )


@pytest.mark.parametrize("window", [1, 1_500, 7_777])
def test_adaptive_scoring_is_independent_of_window_size(model, monkeypatch, window):
    streams = to_token_streams(
        "short", make_prose(73, 3_000, "de") + " " + make_prose(73, 900, "de")
    )
    expected = code_lengths(model, streams)
    monkeypatch.setattr(context_mixing, "_WINDOW_BYTES", window)
    assert code_lengths(model, streams) == pytest.approx(expected, rel=1e-7)


def test_repeated_passage_adds_little_code_length(model):
    passage = make_prose(74) + " "
    bits_1x, bits_2x, bits_50x = code_lengths(
        model, to_token_streams(passage, passage * 2, passage * 50)
    )
    assert bits_2x < 1.1 * bits_1x and bits_50x < 2 * bits_1x


@pytest.mark.parametrize("table_bits", [10, 18])
def test_context_lookup_returns_exact_or_zero_counts_even_when_table_is_full(
    table, model, table_bits
):
    if table_bits != SMALL_SETTINGS.table_bits:
        model = language_model.train(
            table(TRAINING_DOCS, DOCS_SCHEMA),
            LanguageModelConfig(table_bits=table_bits),
        )
    predictor = model.predictor.value
    expected_counts = defaultdict(lambda: [0, 0])
    streams = [bytes(4) + b"".join(to_word_tokens(text)) for _, text in TRAINING_DOCS]
    ngram_counts = Counter(
        stream[i : i + 5] for stream in streams for i in range(len(stream) - 4)
    )
    paths = {
        ngram: get_huffman_path(predictor.contexts, *ngram[3:])
        for ngram in ngram_counts
    }
    for ngram, order in product(ngram_counts, SMALL_SETTINGS.orders):
        for node, bit in paths[ngram]:
            expected_counts[ngram[4 - order : 4], node][bit] += ngram_counts[ngram]
    decisions = predictor.contexts.decisions(
        np.array(list(map(int.from_bytes, ngram_counts)))
    )
    actual_counts = {}
    for order, keys in zip(SMALL_SETTINGS.orders, decisions.keys, strict=True):
        context_nodes = (
            (ngram[4 - order : 4], node)
            for ngram in ngram_counts
            for node, _ in paths[ngram]
        )
        actual_counts.update(
            zip(
                context_nodes,
                np.transpose(predictor.look_up(keys)).tolist(),
                strict=True,
            )
        )
    stored = {
        key: bit_counts for key, bit_counts in actual_counts.items() if any(bit_counts)
    }
    assert stored.items() <= expected_counts.items() and len(
        stored
    ) == predictor.load * len(predictor.counts)
    assert len(stored) >= min(0.85 * len(expected_counts), 0.99 * 2**table_bits)


def test_mixing_training_and_adaptation_each_reduce_held_out_code_length(model):
    predictor = model.predictor.value
    text = make_prose(80, 5_000)
    streams = to_token_streams(text)
    shuffled = to_token_streams("".join(random.Random(1).sample(text, len(text))))
    decisions = predictor.contexts.decisions(
        ngrams(streams, max(SMALL_SETTINGS.orders))
    )
    signed_logits = (
        predictor.opinions(decisions)[0] * np.where(decisions.bits, 1, -1)[:, None]
    )
    single_context_bits = np.log2(1 + np.exp(-signed_logits)).sum(0)
    untrained_bits = predictor.code_lengths(
        streams, context_mixing.Mixer.untrained_state(4), 0
    )
    assert code_lengths(model, streams) < min(*single_context_bits, *untrained_bits)
    assert 2 * code_lengths(model, streams) < code_lengths(model, shuffled)
    assert code_lengths(model, shuffled) < 0.9 * code_lengths(model, shuffled, rate=0)


def test_scores_are_independent_of_partitioning(table, model):
    docs_df = table(TRAINING_DOCS[::-1], DOCS_SCHEMA).repartition(5)
    actual_df = language_model.score(
        docs_df, language_model.train(docs_df, SMALL_SETTINGS)
    ).select("doc_id", "score")
    expected_df = language_model.score(table(TRAINING_DOCS, DOCS_SCHEMA), model).select(
        "doc_id", "score"
    )
    assert dict(collect_rows(actual_df)) == pytest.approx(
        dict(collect_rows(expected_df)), rel=1e-6
    )
