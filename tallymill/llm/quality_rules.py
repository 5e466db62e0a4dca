"""Quality rules based on distribution divergence.

Prose has stable frequencies of character classes and of its language's most common words. Each
document's two histograms are compared with a per-language reference by Jensen-Shannon distance.
To allow for sampling noise in short texts, a histogram is not checked below a minimum length, and
above it the distance limit tightens as the text grows.

A text can only be rejected by its own language's reference. Because language labels can be wrong,
another reference may still accept it, provided it was fitted on enough texts to be trusted.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.binding import column_named
from tallymill.llm import text_statistics as statistics
from tallymill.llm.arrays import row_histograms
from tallymill.llm.tasks import (
    Batches,
    Columns,
    combine_counts,
    map_batches,
    slice_batches,
    text_column,
    with_computed_columns,
)
from tallymill.llm.texts import Parts, Texts
from tallymill.operators.ranking import top, top_per_group

COMMON_WORDS = 20
# Frequencies are quantised to this many steps to bound the aggregation state of an exact median.
SHARE_STEPS = 10_000

_VERDICT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, abstained boolean,
    nearest_lang string, character_distance double, word_distance double
"""


@dataclass(frozen=True)
class DistanceLimit:
    """The maximum allowed distance between a histogram of n items and its reference.

    The limit is ``sqrt(distance ** 2 + slack / n)``, since the divergence of an unbiased sample
    scales as 1 / n. Histograms with fewer than ``min_items`` items are never rejected.
    """

    distance: float
    slack: float
    min_items: int

    def used(self, distances: np.ndarray, item_counts: np.ndarray) -> np.ndarray:
        """Return the ratio of each distance to its limit; a ratio above 1 means rejection."""
        limits = np.sqrt(self.distance**2 + self.slack / np.maximum(item_counts, 1))
        return np.where(item_counts >= self.min_items, distances / limits, 0.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two base rules, the two histogram distances, and trusting a reference.

    A reference may accept texts of another language if it has a language label and was fitted on at
    least ``trusted_docs`` texts and at least ``trusted_share`` times as many as their own reference.
    The reference for unlabelled texts needs ``trusted_docs`` texts to be used at all.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    characters: DistanceLimit = DistanceLimit(distance=0.17, slack=26.0, min_items=100)
    words: DistanceLimit = DistanceLimit(distance=0.20, slack=10.0, min_items=50)
    trusted_docs: int = 20
    trusted_share: float = 0.05


@dataclass(frozen=True)
class LanguageReference:
    """A language's typical frequencies of character classes and of common and all other words."""

    lang: str | None
    docs: int
    words: Sequence[bytes]
    class_shares: np.ndarray
    word_shares: np.ndarray


def fit_references(
    docs: DataFrame,
    text_col: str = "text",
    lang: str | None = "lang",
    min_docs: int = 5,
    min_words: int = 100,
    max_languages: int = 1_000,
    max_word_bytes: int = 256,
) -> list[LanguageReference]:
    """Fit a reference for each language with at least ``min_docs`` texts of ``min_words`` or more.

    All qualifying texts are used. Common words are those with the highest document frequency, with
    ties broken by byte order. Frequencies are medians across texts, so they are robust to junk or
    duplicates that make up less than half of a language. Null is treated as a separate language,
    and ``lang=None`` assigns it to all texts.

    References are collected to the driver, so their size is bounded: only the ``max_languages``
    largest languages get one, and common words are limited to ``max_word_bytes``. ``judge`` abstains
    on languages without a reference. Other columns are ignored; empty input gives no references.
    """
    texts = docs.select(_language_column(lang), text_column(text_col))
    vocabulary = _find_common_words(
        texts, min_docs, min_words, max_languages, max_word_bytes
    )
    if not vocabulary:
        return []
    n_classes = len(statistics.CHARACTER_CLASSES)
    bin_cols = [f"share_{i}" for i in range(n_classes + COMMON_WORDS + 1)]

    def compute_frequencies(batches: Batches) -> Iterator[Columns]:
        for language, group in _group_by_language(batches):
            if language in vocabulary:
                words = _extract_letter_words(group)
                counts = statistics.count_character_classes(group), _word_counts(
                    words, vocabulary[language]
                )
                frequencies = np.hstack([_normalise_counts(c) for c in counts])[
                    words.counts >= min_words
                ]
                quantised = np.rint(SHARE_STEPS * frequencies).astype(np.int32)
                yield [[language] * len(quantised), *quantised.T]

    text_frequencies = map_batches(
        texts,
        compute_frequencies,
        ", ".join(["lang string", *(f"{b} int" for b in bin_cols)]),
    )
    medians = (
        text_frequencies.groupBy("lang")
        .agg(F.count("*"), F.array(*map(F.median, bin_cols)))
        .collect()
    )
    return [
        LanguageReference(
            language,
            n_docs,
            vocabulary[language],
            *map(_normalise_counts, np.split(np.array(bin_medians), [n_classes])),
        )
        for language, n_docs, bin_medians in sorted(
            medians, key=lambda row: (row.lang is None, row.lang)
        )
    ]


def judge(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang: str | None = "lang",
) -> DataFrame:
    """Add base counts over the full text, distances from ``nearest_lang``, and a ``kept`` flag.

    A text is kept if it passes the base rules and both histograms are within the limits for its own
    reference or a trusted one. If its language has no reference, ``abstained`` is true and only the
    base rules apply. With ``lang=None``, every text is assumed to be in the most common language.
    Null and empty texts have no words and fail the base rules.

    Rows are evaluated independently, so duplicates are preserved and empty input gives empty output.
    Existing columns with the output names are overwritten. A task needs about 25 times its longest
    text in memory.
    """
    usable_refs = [
        ref
        for ref in references
        if ref.lang is not None or ref.docs >= rules.trusted_docs
    ]
    default_lang = F.lit(
        max(usable_refs, key=lambda ref: ref.docs).lang if usable_refs else None
    ).cast("string")

    def evaluate_batch(rows: pa.Array) -> Columns:
        texts = Texts.of(pc.list_element(rows, 0))
        langs = pc.list_element(rows, 1)
        n_words = texts.words.counts
        n_repeated = statistics.count_repeated_words(texts.words)
        too_repetitive = 100 * n_repeated > rules.max_repeated_percent * n_words
        base_failed = (n_words < rules.min_words) | too_repetitive
        within_limits, abstained, *nearest_columns = _match_references(
            texts, langs, usable_refs, rules
        )
        count_fns = [
            statistics.word_characters,
            statistics.symbols,
            statistics.duplicate_lines,
        ]
        base_columns = [
            n_words,
            *(count_fn(texts) for count_fn in count_fns),
            n_repeated,
            base_failed,
        ]
        return [
            *base_columns,
            (within_limits | abstained) & ~base_failed,
            abstained,
            *nearest_columns,
        ]

    text_and_lang = F.array(
        text_column(text_col), _language_column(lang) if lang else default_lang
    )
    return with_computed_columns(docs, text_and_lang, evaluate_batch, _VERDICT_SCHEMA)


def jensen_shannon_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return the square root of the base-2 JS divergence along the last axis, from 0 to 1."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(-1)

    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.sqrt(divergence.clip(0, 1))


def _language_column(lang: str | None) -> Column:
    return (column_named(lang) if lang else F.lit(None)).cast("string").alias("lang")


def _match_references(
    texts: Texts,
    langs: pa.Array,
    references: list[LanguageReference],
    rules: QualityRules,
) -> Columns:
    """Match each text against its eligible references.

    Return columns for whether any reference accepts the text, whether its own language has no
    reference, and the best match's language, character distance and word distance.
    """
    if not references:
        return [
            np.zeros(len(texts), bool),
            np.ones(len(texts), bool),
            *[pa.nulls(len(texts))] * 3,
        ]
    ref_langs = pa.array([reference.lang for reference in references], langs.type)
    doc_counts = np.array([[reference.docs] for reference in references])
    is_own_lang = (
        pc.index_in(langs, ref_langs).fill_null(-1).to_numpy()
        == np.arange(len(ref_langs))[:, None]
    )
    required_docs = np.maximum(
        rules.trusted_docs, rules.trusted_share * (doc_counts * is_own_lang).sum(0)
    )
    is_labelled = np.array([[reference.lang is not None] for reference in references])
    is_eligible = is_own_lang | (is_labelled & (doc_counts >= required_docs))

    words = _extract_letter_words(texts)
    class_counts = statistics.count_character_classes(texts)
    char_distances, word_distances = np.ones((2, len(references), len(texts)))
    for i in np.flatnonzero(is_eligible.any(1)):
        word_shares = _normalise_counts(_word_counts(words, references[i].words))
        char_distances[i] = jensen_shannon_distance(
            _normalise_counts(class_counts), references[i].class_shares
        )
        word_distances[i] = jensen_shannon_distance(
            word_shares, references[i].word_shares
        )
    limit_ratios = np.maximum(
        rules.characters.used(char_distances, class_counts.sum(1)),
        rules.words.used(word_distances, words.counts),
    )
    best_ref = np.lexsort(
        (char_distances + word_distances, limit_ratios > 1, ~is_eligible), axis=0
    )[0]
    best_index = best_ref, np.arange(len(texts))
    is_unmatched = (class_counts.sum(1) == 0) | ~is_eligible[best_index]
    return [
        is_eligible[best_index] & (limit_ratios[best_index] <= 1),
        ~is_own_lang.any(0),
        ref_langs.take(pa.array(best_ref, mask=is_unmatched)),
        pa.array(char_distances[best_index], mask=is_unmatched),
        pa.array(word_distances[best_index], mask=is_unmatched | (words.counts == 0)),
    ]


def _find_common_words(
    texts: DataFrame,
    min_docs: int,
    min_words: int,
    max_languages: int,
    max_word_bytes: int,
) -> Mapping[str | None, list]:
    def count_doc_frequencies(batches: Batches) -> Iterator[Columns]:
        for language, group in _group_by_language(batches):
            words = _extract_letter_words(group)
            codes, distinct = words.factorized
            is_first = statistics.first_occurrence_mask(
                statistics.factorize_per_text(words)
            )
            eligible_codes = codes[is_first & (words.counts >= min_words)[words.owners]]
            doc_freqs = np.bincount(eligible_codes, minlength=len(distinct))
            is_candidate = (doc_freqs > 0) & (
                pc.binary_length(distinct).to_numpy() <= max_word_bytes
            )
            langs = pa.repeat(pa.scalar(language, pa.string()), int(is_candidate.sum()))
            yield [langs, distinct.filter(is_candidate), doc_freqs[is_candidate]]

    partial_counts = map_batches(
        texts,
        lambda batches: combine_counts(count_doc_frequencies(batches)),
        "lang string, word binary, n long",
    )
    total_counts = partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    frequent_words = total_counts.filter(F.col("n") >= min_docs)
    top_words = top_per_group(
        frequent_words, ["lang"], [F.desc("n"), "word"], COMMON_WORDS
    )
    word_lists = top_words.groupBy("lang").agg(
        F.array_sort(F.collect_list("word")), F.max("n").alias("n")
    )
    top_languages = top(word_lists, [F.desc("n"), "lang"], max_languages).collect()
    return {language: list(map(bytes, words)) for language, words, _ in top_languages}


def _group_by_language(batches: Batches) -> Iterator[tuple[str | None, Texts]]:
    for batch in slice_batches(batches, "text"):
        langs = pc.dictionary_encode(batch["lang"], null_encoding="encode")
        for code, language in enumerate(langs.dictionary.to_pylist()):
            yield language, Texts.of(
                batch["text"].filter(langs.indices.to_numpy() == code)
            )


def _extract_letter_words(texts: Texts) -> Parts:
    """Tokenise into runs of lowercased letters, treating every non-ASCII character as a letter."""
    lowered = texts.lower()
    return lowered.split_at(
        ((lowered.data - np.uint8(ord("a"))) >= 26) & (lowered.data < 0x80)
    )


def _word_counts(words: Parts, common_words: Sequence[bytes]) -> np.ndarray:
    """Count each common word per text; the last column counts all other words."""
    codes, distinct = words.factorized
    bins = (
        pc.index_in(distinct, pa.array(common_words, distinct.type))
        .fill_null(COMMON_WORDS)
        .to_numpy()
    )
    return row_histograms(
        words.owners, bins[codes], (len(words.counts), COMMON_WORDS + 1)
    )


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(-1, keepdims=True), 1)
