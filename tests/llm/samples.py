"""Synthetic test documents and plain-Python text helpers."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

DOCS_SCHEMA = "doc_id bigint, text string"

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as by be this are at from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "ÄÖ Straße\xa0İstanbul 中文\x85😀\x1c\0 end",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "a a a a a a a a",
    "a a a a a a a a a",
    "#*$%&|<> !?@",
    "it's we'll'' 'd <|endoftext|> <|endof",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ka lo mi ren tu sha vel or an eth".split()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def make_prose(seed: int, num_words: int = 200, lang: str = "en") -> str:
    """Generate sentences in which about a third of the words are the language's stop words."""
    rng = random.Random(seed)
    common_words = COMMON_WORDS[lang]
    weights = [1 / rank for rank in range(1, len(common_words) + 1)]
    words = [
        (
            rng.choices(common_words, weights)[0]
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def make_low_quality_text(seed: int, num_words: int = 200) -> str:
    """Generate prose with one of four quality defects, selected by the seed."""
    words = make_prose(seed, num_words).split()
    return [
        " ".join(word + "###" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:5] for _ in range(num_words // 5)),
    ][seed % 4]


def make_edge_case_docs(
    long_doc_words: int = 250_000,
) -> list[tuple[int | None, str | None]]:
    """Build documents from the edge-case texts.

    Also includes a text longer than one slice, a duplicate row, a duplicate id and a null id.
    """
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, make_prose(1), make_prose(2, long_doc_words)])
    )
    return [*rows, rows[-2], (3, make_prose(3)), (None, make_prose(4))]
