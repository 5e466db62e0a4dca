"""Text masking with a character substitution codebook.

Masking is obfuscation, not encryption. It is deterministic, so masked values can still be
aggregated and joined, and anyone who has the codebook can reverse it.
"""

import random
import string
from collections.abc import Iterable, Mapping
from itertools import groupby, pairwise, product

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.parsing import matches_fully
from tallymill.functions.text import lower_case, replace_and_join, replace_chars

CYRILLIC_LETTERS = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
ALPHABET = (
    string.ascii_lowercase + CYRILLIC_LETTERS + string.digits + string.punctuation + " "
)


class Codebook:
    """A mapping from lowercase characters to prefix-free codes."""

    def __init__(self, codes: Mapping[str, str]):
        sorted_codes = sorted(codes.values())
        if not sorted_codes or not sorted_codes[0]:
            raise ValueError(
                "a codebook needs at least one code, and no code may be empty"
            )
        if any(
            next_code.startswith(code) for code, next_code in pairwise(sorted_codes)
        ):
            raise ValueError("no code of a codebook may begin another")
        self.codes = dict(codes)

    @classmethod
    def generate(cls, alphabet: str = ALPHABET) -> "Codebook":
        """Generate a codebook of random three-character alphanumeric codes."""
        symbols = string.ascii_letters + string.digits
        candidate_codes = ["".join(code) for code in product(symbols, repeat=3)]
        codes = random.SystemRandom().sample(candidate_codes, len(alphabet))
        return cls(dict(zip(alphabet, codes, strict=True)))

    def mask(self, text: Column) -> Column:
        """Lowercase the text and replace each mapped character with its code."""
        return replace_chars(lower_case(text), self.codes)

    def unmask(self, masked: Column) -> Column:
        """Decode from left to right, leaving characters that match no code unchanged."""
        tokens = F.regexp_extract_all(
            masked, F.lit(f"(?s){_build_alternation_pattern(self.codes.values())}|."), 0
        )
        return replace_and_join(
            tokens, {code: character for character, code in self.codes.items()}
        )

    def is_masked_number(self, text: Column) -> Column:
        """Check whether the text consists entirely of one or more masked digits."""
        digit_codes = [
            self.codes[digit] for digit in string.digits if digit in self.codes
        ]
        # The possessive quantifier keeps the regex engine from recursing on long values.
        return (
            matches_fully(text, f"(?:{_build_alternation_pattern(digit_codes)})++")
            if digit_codes
            else F.lit(False)
        )


def _build_alternation_pattern(codes: Iterable[str]) -> str:
    """Build a regex that matches any code, grouped by first character to reduce backtracking."""
    return "|".join(
        f"{_escape_regex(prefix)}(?:{'|'.join(_escape_regex(code[1:]) for code in group)})"
        for prefix, group in groupby(sorted(codes), key=lambda code: code[0])
    )


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
