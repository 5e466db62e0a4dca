"""Compute weighted MinHash fingerprints of documents by consistent weighted sampling.

Each text is treated as a bag of lowercase words weighted by term frequency. Each sample selects a
word and a quantized level within its weight, using gamma variates determined by the word and the
sample index. The probability that two texts produce the same sample equals their generalised
Jaccard similarity: the sum of the minimum weights divided by the sum of the maximum weights (Ioffe,
"Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010). Custom terms and weights,
such as TF-IDF scores, can be supplied as a map column.
"""

from collections.abc import Mapping
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallymill.functions.binding import column_named
from tallymill.functions.numbers import is_finite
from tallymill.llm.arrays import factorize
from tallymill.llm.tasks import SLICE_BYTES, Columns, text_column, with_computed_columns
from tallymill.llm.texts import Texts
from tallymill.schemas import quoted

SAMPLES = 128
# Each sample is stored as a hash of this size, giving a collision probability of 1 in 65,535.
SAMPLE_BYTES = 2

_SAMPLE = np.dtype(f">u{SAMPLE_BYTES}")
_TERMS_AT_ONCE = 1 << 16
_PLACE_BITS = 32
_LEVEL_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_fingerprints(
    docs: DataFrame,
    text_cols: Mapping[str, str] | None = None,
    samples: int = SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Add a binary ``fingerprint`` of the full ``text``, or one for each column in ``text_cols``.

    ``text_cols`` maps output column names to input text columns. A text repeated across these
    columns or in nearby rows is sampled only once. Identical texts have identical fingerprints.
    Nulls and texts without words get an all-zero fingerprint, which matches no other text's. Rows
    are processed independently, so duplicates are preserved and empty input gives empty output.
    Existing output columns are overwritten. Task memory is about 30 times the size of the longest
    row.
    """
    text_cols = text_cols or {"fingerprint": "text"}

    def compute_fingerprints(rows: pa.Array) -> Columns:
        codes, unique_texts = factorize(rows.flatten().fill_null(""))
        packed = _pack_signatures(
            compute_signatures(Texts.of(unique_texts), samples, seed)
        )
        return [
            packed.take(column_codes)
            for column_codes in codes.reshape(-1, len(text_cols)).T
        ]

    source = F.array(*map(text_column, text_cols.values()))
    schema = ", ".join(f"{quoted(name)} binary" for name in text_cols)
    return with_computed_columns(
        docs, source, compute_fingerprints, schema, SLICE_BYTES * len(text_cols)
    )


def with_bag_fingerprints(
    rows: DataFrame,
    weights: str = "weights",
    output: str = "fingerprint",
    samples: int = SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Add a binary fingerprint of ``weights``, a map column from terms to real-valued weights.

    A map of a text's lowercase words to their counts gets the same fingerprint as the text. Terms
    with null, non-finite or non-positive weights are ignored; null maps and maps with no valid
    terms get an all-zero fingerprint. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output. An existing ``output`` column is overwritten. Task memory is
    about 200 bytes per term of the largest map. Sampling uses single precision, so each map's
    largest weight should be between 1e-20 and 1e20.
    """

    def cast_entry(entry: Column) -> Column:
        term = entry["key"].cast("string")
        weight = entry["value"].cast("double")
        return F.struct(term.cast("binary").alias("term"), weight.alias("weight"))

    def compute_fingerprints(bags: pa.Array) -> Columns:
        terms, term_weights = (
            field.to_numpy(zero_copy_only=False) for field in bags.flatten().flatten()
        )
        row_indices = bags.value_parent_indices().to_numpy()
        starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
        signatures = np.zeros((len(bags), samples), _SAMPLE)
        if len(terms):
            hashes = _hash_terms(terms, seed)
            term_indices = np.arange(len(terms))
            signatures[row_indices[starts]] = sample_bags(
                hashes, term_weights, term_indices, starts, samples
            )
        return [_pack_signatures(signatures)]

    entries = F.transform(F.map_entries(column_named(weights)), cast_entry)
    valid_entries = F.filter(
        entries, lambda entry: is_finite(entry["weight"]) & (entry["weight"] > 0)
    )
    return with_computed_columns(
        rows,
        valid_entries,
        compute_fingerprints,
        f"{quoted(output)} binary",
        _TERMS_AT_ONCE,
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate the similarity of two texts as the fraction of matching fingerprint samples."""

    def samples_match(pos: Column) -> Column:
        return F.substring(first, pos, SAMPLE_BYTES) == F.substring(
            second, pos, SAMPLE_BYTES
        )

    starts = F.sequence(F.lit(1), F.length(first), F.lit(SAMPLE_BYTES))
    return (
        F.array_size(F.filter(starts, samples_match)) * SAMPLE_BYTES / F.length(first)
    )


def compute_signatures(
    texts: Texts, samples: int = SAMPLES, seed: int = 0
) -> np.ndarray:
    """Return one row of hashed samples per text. Samples are 0 only if the text has no words."""
    words = texts.lower_words
    signatures = np.zeros((len(texts), samples), _SAMPLE)
    codes, vocabulary = words.factorized
    if len(codes):
        hashes = _hash_terms(vocabulary.to_numpy(zero_copy_only=False), seed)
        doc_term_keys, weights = np.unique(
            words.owners << _PLACE_BITS | codes, return_counts=True
        )
        doc_indices, terms = np.divmod(doc_term_keys, 1 << _PLACE_BITS)
        starts = np.flatnonzero(np.diff(doc_indices, prepend=-1))
        # A (word, weight) pair gets the same draws in every text, so sample each pair only once.
        pair_codes, unique_pairs = factorize(weights << _PLACE_BITS | terms)
        weights, terms = np.divmod(unique_pairs.to_numpy(), 1 << _PLACE_BITS)
        bags = hashes[terms], weights, pair_codes.astype(np.intp), starts
        signatures[doc_indices[starts]] = sample_bags(*bags, samples)
    return signatures


def sample_bags(
    hashes: np.ndarray,
    weights: np.ndarray,
    term_indices: np.ndarray,
    starts: np.ndarray,
    samples: int,
) -> np.ndarray:
    """Draw consistent weighted samples for each bag of terms.

    ``starts`` holds each bag's offset into ``term_indices``, and every bag must be non-empty.
    ``term_indices`` index into the terms' 64-bit ``hashes`` and positive ``weights``.
    """
    low = hashes.astype(np.uint32)
    high = (hashes >> 32).astype(np.uint32)
    log_weights = np.log(weights).astype(np.float32)
    # Each sort key packs a positive float (high bits) with the term's hash rank (low bits), so the
    # minimum key identifies its term and tie-breaking is independent of other texts in the batch.
    hash_order = np.argsort(hashes)
    sort_keys = np.empty(len(hashes), "<i8")
    sort_keys[hash_order] = np.arange(len(hashes))
    signatures = np.empty((len(starts), samples), np.uint64)
    for sample_idx in range(samples):
        u1, u2, u3, u4, beta = (
            _uniform(low, high, 5 * sample_idx + draw) for draw in range(5)
        )
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        level = np.floor(log_weights / r + beta)
        sort_keys.view("<f4")[1::2] = c * np.exp(r * (beta - level - 1))
        min_keys = np.minimum.reduceat(
            sort_keys.take(term_indices, mode="clip"), starts
        )
        selected_terms = hash_order[min_keys % (1 << _PLACE_BITS)]
        # Weights below 1 have negative levels, so cast via a signed integer for portability.
        levels = level[selected_terms].astype(np.int64).view(np.uint64)
        signatures[:, sample_idx] = hashes[selected_terms] + levels * _LEVEL_MULTIPLIER
    return signatures % (256**SAMPLE_BYTES - 1) + 1


def _hash_terms(terms: np.ndarray, seed: int) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, terms, repeat(seed)), np.uint64)


def _pack_signatures(found: np.ndarray) -> pa.Array:
    offsets = found.shape[1] * SAMPLE_BYTES * np.arange(len(found) + 1)
    return Texts(found.view(np.uint8).ravel(), offsets).to_arrow()


def _uniform(low: np.ndarray, high: np.ndarray, stream: int) -> np.ndarray:
    """Map the 32-bit halves of hashes to uniform values in (0, 1) by multiply-shift hashing."""
    a, b = (
        np.uint32(half | 1) for half in divmod(xxh64_intdigest(b"", stream), 1 << 32)
    )
    odd_values = ((low * a + high * b) >> 8 | 1).view(np.int32)
    return odd_values.astype(np.float32) * np.float32(2**-24)
