r"""Find the word boundaries used by byte-level BPE pre-tokenization.

The boundaries match those of the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each boundary depends only on a few neighbouring characters, so all of them can be found with
vectorized operations on an array of character classes.
"""

import re
from collections.abc import Collection
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tallymill.llm.arrays import factorize
from tallymill.llm.texts import SPACE, Texts

LETTER, NUMBER, OTHER, BLANK = range(4)

# Suffixes that the pattern keeps together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def word_start_mask(texts: Texts) -> np.ndarray:
    """Return a boolean mask of the bytes at which the pattern starts a new word."""
    data = texts.data
    char_classes = _classify_bytes(texts.data)
    text_boundaries = np.zeros(len(data) + 1, bool)
    text_boundaries[texts.offsets] = True
    word_starts = text_boundaries.copy()
    word_starts[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (data[:-1] != SPACE)

    # Split a whitespace run before its last character if more text follows.
    is_space = char_classes == BLANK
    last_spaces = (
        np.flatnonzero(
            is_space[:-2] & is_space[1:-1] & ~is_space[2:] & ~text_boundaries[2:-1]
        )
        + 1
    )
    while (
        is_mid_char := _is_continuation_byte(data[last_spaces])
        & ~text_boundaries[last_spaces]
    ).any():
        last_spaces -= is_mid_char
    word_starts[last_spaces] = True

    # An apostrophe begins a contraction only if it is already at a word start.
    apostrophes = np.flatnonzero((data == ord("'")) & word_starts[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~text_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        word_starts[matches + 1], word_starts[matches + 1 + len(suffix)] = False, True
    return word_starts[:-1]


def find_literals(
    texts: Texts, literals: Collection[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of leftmost-longest matches of ``literals`` in each text."""
    spans, data = [], texts.data.tobytes()
    if present := [literal for literal in literals if literal in data]:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(present, key=len, reverse=True)))
        )
        for start, end in zip(texts.offsets[:-1], texts.offsets[1:], strict=True):
            spans += [match.span() for match in pattern.finditer(data, start, end)]
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    return starts, ends


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    char_classes = np.frombuffer(bytearray(data).translate(_ascii_kinds()), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        is_char_start = ~_is_continuation_byte(data[non_ascii]) | (
            np.diff(non_ascii, prepend=-2) > 1
        )
        characters = Texts(
            data[non_ascii], np.flatnonzero(np.append(is_char_start, True))
        )
        codes, unique_chars = factorize(characters.to_arrow())
        class_by_code = np.array(
            [_classify_character(character) for character in unique_chars.to_pylist()],
            np.uint8,
        )
        char_classes[non_ascii] = np.repeat(
            class_by_code[codes], np.diff(characters.offsets)
        )
    return char_classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


@cache
def _ascii_kinds() -> bytes:
    return bytes(_classify_character(bytes([byte])) for byte in range(256))


@cache
def _classify_character(encoded: bytes) -> int:
    """Classify a character with ``tokenizers``, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    character = encoded.decode(errors="replace")[0]
    for char_class, example_char in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example_char + character)) == 1:
            return char_class
    return BLANK
