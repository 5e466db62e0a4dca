"""Test BPE encoding and token counts against the tokenizers library."""

import hashlib
import math
import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import bpe, queries, token_counts
from tallymill.llm.texts import Texts
from tests.comparison import assert_rows, collect_rows
from tests.llm.samples import DOCS_SCHEMA, make_edge_case_docs, make_prose

EDGE_CASE_FRAGMENTS = [
    *"'sd \n\t1é²!\0\x1c\x85\xa0\u3000😀",
    *("'s", "'re", "ll", "  ", "\r\n", "the", "23", "中文", "<|", "<|endoftext|>"),
    *("a" * 70, "." * 99),
]


def encode_all(vocabulary, texts):
    ids, offsets = vocabulary.encode(Texts.of(pa.array(texts, pa.string())))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_encodes_random_edge_case_fragments(vocabulary, ids_of):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 10)))
        for _ in range(5_000)
    ]
    assert encode_all(vocabulary, texts) == list(map(ids_of, texts))


def test_encodes_characters_across_unicode_range(vocabulary, ids_of):
    characters = [
        chr(code) for code in range(0, 0x110000, 37) if not 0xD800 <= code < 0xE000
    ]
    texts = [f"a{c} {c}1{c}'s  {c}" for c in characters]
    assert encode_all(vocabulary, texts) == list(map(ids_of, texts))


def test_encodes_long_runs_without_word_boundaries(vocabulary, ids_of):
    texts = [
        "a" * 20_001,
        " " * 5_000,
        "".join(make_prose(5, 3_000).split()),
        "1234567890" * 500,
    ]
    assert encode_all(vocabulary, texts) == list(map(ids_of, texts))


def test_splits_words_at_byte_pairs_absent_from_vocabulary(vocabulary, tokenizer):
    word = "strongqjzxWQordingxqz"
    vocab_pairs = {a + b for token in tokenizer.get_vocab() for a, b in pairwise(token)}
    split_offsets = [
        i for i in range(1, len(word)) if word[i - 1 : i + 1] not in vocab_pairs
    ]
    assert split_offsets
    assert (
        vocabulary.fragments(Texts.of(pa.array([word]))).texts.offsets[1:-1].tolist()
        == split_offsets
    )


def test_special_token_matching_can_be_disabled(tokenizer_file, ids_of):
    plain_vocabulary = bpe.Vocabulary.load(str(tokenizer_file), match_special=False)
    assert encode_all(plain_vocabulary, ["<|endoftext|>"]) == [
        ids_of("<|endoftext") + ids_of("|>")
    ]


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(str(tokenizer_file.with_name("word_bpe_49k.json")))


def test_decoding_arbitrary_ids_matches_library(table, vocabulary, tokenizer):
    id_lists = [
        [50256, 99_999],
        *np.random.default_rng(2).integers(0, 400, (300, 6)).tolist(),
    ]
    ids_df = table([(ids,) for ids in [*id_lists, None, [None, -1]]], "ids array<int>")
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [text for _, text in collect_rows(bpe.decode(ids_df, vocabulary))] == [
        *expected,
        "",
        "",
    ]


def test_round_trips_edge_case_documents(spark, data_dir, ids_of):
    docs = make_edge_case_docs()
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
        for doc_id, text in docs
        for ids in [ids_of(text)]
    ]
    assert_rows(
        queries.bpe_round_trip(spark, data_dir(documents=(docs, DOCS_SCHEMA))), expected
    )


def test_replaces_conflicting_columns(table, vocabulary, ids_of):
    docs_df = table(
        [("hi", "old", 1, 2)], "text string, ids string, decoded int, length int"
    )
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert collect_rows(decoded_df) == [("hi", 2, ids_of("hi"), "hi")]
    assert collect_rows(token_counts.length_histogram(docs_df, vocabulary)) == [(1, 1)]


@pytest.mark.usefixtures("as_if_large")
def test_suffix_sum_statistics_match_raw_lengths(table, vocabulary, ids_of):
    docs = make_edge_case_docs(3_000) + [(n, make_prose(n, n % 9)) for n in range(84)]
    lengths = sorted(len(ids_of(text)) for _, text in docs)
    histogram_df = token_counts.length_histogram(table(docs, DOCS_SCHEMA), vocabulary)
    sums_df = token_counts.with_suffix_sums(histogram_df)

    def truncation_stats(limit):
        return sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths)

    totals = len(lengths), sum(lengths)
    counts = Counter(lengths).items()
    expected_sums = [
        (n, count, *truncation_stats(n), 1 - truncation_stats(n)[0] / 100, *totals)
        for n, count in counts
    ]
    assert_rows(sums_df, expected_sums)
    limits = [*range(40), 2_048, 10**9]
    assert_rows(
        token_counts.truncation_at_limits(sums_df, limits),
        [(n, *truncation_stats(n)) for n in limits],
    )
    quantiles = [n / 100 for n in range(101)]
    indices = [
        max(math.ceil(Fraction(str(q)) * len(lengths)) - 1, 0) for q in quantiles
    ]
    expected = [
        (q, lengths[index]) for q, index in zip(quantiles, indices, strict=True)
    ]
    assert_rows(token_counts.length_quantiles(sums_df, quantiles), expected)
