"""A match model that predicts bytes from repeated word contexts within a text.

The context is the previous ``CONTEXT_WORDS`` words. The model predicts the word that followed the
context's most recent occurrence, byte by byte up to the first mismatch. Its confidence is the
running match length: the number of consecutive correctly predicted bytes. Predictions depend only
on earlier bytes of the same text.
"""

from typing import NamedTuple

import numpy as np

from tallymill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mask_through_first_true,
)
from tallymill.llm.texts import SPACE, Parts, Texts

CONTEXT_WORDS = 3
MAX_HITS = np.iinfo(np.int8).max

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class BytePredictions(NamedTuple):
    """Per-byte prediction (``expected``) and prior match length (``hits``); 0 if no prediction."""

    expected: np.ndarray
    hits: np.ndarray


def predict_bytes(streams: Texts) -> BytePredictions:
    """Return the prediction for each byte of each stream. A word includes its trailing space."""
    words = streams.cut_before(np.roll(streams.data == SPACE, 1))
    (current, previous), starts = _find_previous_contexts(words), words.texts.offsets
    lengths = starts[current + 1] - starts[current]
    positions = concat_ranges(starts[current], lengths)
    expected = streams.data[concat_ranges(starts[previous], lengths)]
    has_prediction = mask_through_first_true(
        expected != streams.data[positions], lengths_to_offsets(lengths)
    )
    positions = positions[has_prediction]
    expected = expected[has_prediction]

    follows_hit = np.zeros(len(positions), bool)
    follows_hit[1:] = (np.diff(positions) == 1) & (expected == streams.data[positions])[
        :-1
    ]
    hits = positions - np.maximum.accumulate(np.where(follows_hit, 0, positions))
    result = BytePredictions(
        np.zeros_like(streams.data), np.zeros(len(streams.data), np.int8)
    )
    result.expected[positions], result.hits[positions] = expected, np.minimum(
        hits, MAX_HITS
    )
    return result


def _find_previous_contexts(words: Parts) -> tuple[np.ndarray, np.ndarray]:
    """Find words whose context occurred earlier in the same text.

    Return their indices in ascending order and, for each, the index of the word that followed the
    context's previous occurrence.
    """
    codes = words.factorized[0]
    hashes = words.owners.astype(np.uint64)
    for lag in range(1, CONTEXT_WORDS + 1):
        rotated = hashes << 32 | hashes >> 32
        hashes = (rotated ^ np.roll(codes, lag).view(np.uint32)) * _HASH_MULTIPLIER
    # Pack the word index into the hash's low bits so one sort orders by context, then position.
    index_bits = len(codes).bit_length()
    keys = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(codes), dtype=np.uint64)
    )
    hash_matches = np.flatnonzero((keys[1:] ^ keys[:-1]) >> index_bits == 0)
    previous, current = (
        keys[hash_matches + step].view(np.int64) % (1 << index_bits) for step in (0, 1)
    )
    same_context = previous - words.offsets[words.owners[current]] >= CONTEXT_WORDS
    for lag in range(1, CONTEXT_WORDS + 1):
        same_context &= codes.take(previous - lag, mode="clip") == codes.take(
            current - lag, mode="clip"
        )
    order = np.argsort(current[same_context])
    return current[same_context][order], previous[same_context][order]
