"""Exact per-text statistics used by the quality rules and the classifier."""

import string

import numpy as np

from tallymill.llm.arrays import factorize, row_sums
from tallymill.llm.texts import NEWLINE, Parts, Texts

REPEAT_WINDOW_WORDS = 8
COUNTED_SYMBOLS = b"#*$%&|<>"

_PROSE_PUNCTUATION = b".,;:?'\"()-"
# Character classes, defined by the leading byte of the UTF-8 encoding.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": string.whitespace.encode(),
    "prose_mark": _PROSE_PUNCTUATION,
    "symbol": string.punctuation.encode().translate(None, _PROSE_PUNCTUATION),
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "typographic": bytes([0xC2, 0xE2]),
    "accented": bytes(range(0xC3, 0xCE)),
    "other_alphabet": bytes(range(0xCE, 0xE2)),
    "east_asian": bytes(range(0xE3, 0xEE)),
    "pictograph": bytes(range(0xEE, 0x100)),
}


def count_character_classes(texts: Texts) -> np.ndarray:
    """Count each text's characters in each of the ``CHARACTER_CLASSES``."""
    class_counts = [
        texts.byte_counts[:, list(lead_bytes)].sum(1)
        for lead_bytes in CHARACTER_CLASSES.values()
    ]
    return np.column_stack(class_counts)


def word_characters(texts: Texts) -> np.ndarray:
    """Count the non-whitespace code points in each text."""
    counts = count_character_classes(texts)
    return counts.sum(1) - counts[:, list(CHARACTER_CLASSES).index("blank")]


def symbols(texts: Texts) -> np.ndarray:
    """Count the occurrences of ``COUNTED_SYMBOLS`` in each text."""
    return texts.byte_counts[:, list(COUNTED_SYMBOLS)].sum(1)


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines = texts.split_at(texts.data == NEWLINE)
    has_word = row_sums(~lines.texts.blanks, lines.texts.offsets) > 0
    return row_sums(
        has_word & ~first_occurrence_mask(factorize_per_text(lines)), lines.offsets
    )


def count_repeated_words(words: Parts) -> np.ndarray:
    """Count the words covered by n-grams of ``REPEAT_WINDOW_WORDS`` words that repeat in a text.

    N-grams are compared exactly by prefix doubling: each gets a code from the codes of its two
    halves. An n-gram can only repeat if both halves do, so few remain after the first doubling.
    """
    codes, width = factorize_per_text(words), 1
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    while width < REPEAT_WINDOW_WORDS:
        is_repeated = np.zeros(len(codes) + width, bool)
        is_repeated[starts] = True
        starts = starts[is_repeated[starts + width]]
        starts = starts[words.owners[starts] == words.owners[starts + width]]
        pair_codes, _ = factorize(codes[starts] << 32 | codes[starts + width])
        codes[starts] = pair_codes
        starts = starts[np.bincount(pair_codes)[pair_codes] > 1]
        width = 2 * width
    is_covered = np.zeros(len(codes), bool)
    for offset in range(width):
        is_covered[starts + offset] = True
    return row_sums(is_covered, words.offsets)


def factorize_per_text(parts: Parts) -> np.ndarray:
    """Assign an integer code to each distinct (text, part) pair, in order of first appearance."""
    codes, _ = factorize(parts.owners << 32 | parts.factorized[0])
    return codes.astype(np.int64)


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each code. Codes must be numbered in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
