"""Replace PII in text with format-preserving pseudonyms.

A pseudonym depends only on the key and the value. Equal values therefore stay linked across
documents, tasks and runs without a shuffle or lookup table, and distinct values never collide.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallymill.llm.feistel import FormatPreservingCipher
from tallymill.llm.personal_data import PII_TYPES, PiiType
from tallymill.llm.tasks import Columns, text_column, with_computed_columns
from tallymill.schemas import quoted

# Invalid UTF-8 bytes pass through unchanged.
_UTF8_ERROR_HANDLER = "surrogateescape"


class Span(NamedTuple):
    """A pseudonym's location in the output text, as zero-based code point offsets (end exclusive)."""

    start: int
    end: int
    kind: str


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    text_col: str = "text",
    pii_types: Sequence[PiiType] = PII_TYPES,
) -> DataFrame:
    """Replace PII throughout ``text_col`` and add ``n_pseudonyms`` and ``spans`` columns.

    Candidates that fail validation, such as a wrong check digit or 30 February, are left unchanged,
    as is all other text. Only full month names can change a text's length. Null and empty texts
    pass through with no spans. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Existing columns with the output names are overwritten. A task
    needs about ten times its longest text in memory. The key never appears in a query plan.
    """
    return _rewrite_texts(docs, FormatPreservingCipher(key), text_col, pii_types)


def depseudonymise(
    docs: DataFrame,
    key: bytes,
    text_col: str = "text",
    pii_types: Sequence[PiiType] = PII_TYPES,
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and PII types."""
    return _rewrite_texts(
        docs, FormatPreservingCipher(key, step=-1), text_col, pii_types
    )


def replace_pii(
    text: str, cipher: FormatPreservingCipher, pii_types: Sequence[PiiType] = PII_TYPES
) -> tuple[str, list[Span]]:
    """Replace valid PII candidates in one text; return the new text and the replacement spans."""
    replacements, masked_text = {}, text
    for pii_type in pii_types:
        if found := dict(_find_replacements(masked_text, pii_type, cipher)):
            replacements |= found
            masks = {span: "\n" * (span.end - span.start) for span in found}
            masked_text = _apply_replacements(masked_text, masks)
    spans, shift = [], 0
    for original, pseudonym in sorted(replacements.items()):
        spans.append(
            Span(
                original.start + shift,
                original.start + shift + len(pseudonym),
                original.kind,
            )
        )
        shift = spans[-1].end - original.end
    return _apply_replacements(text, replacements), spans


def _find_replacements(
    text: str, pii_type: PiiType, cipher: FormatPreservingCipher
) -> Iterator[tuple[Span, str]]:
    regex = re.compile(pii_type.pattern, re.ASCII)
    position = 0
    while match := regex.search(text, position):
        position = match.start() + 1
        while match and not (pseudonym := pii_type.replace(match, cipher)):
            # A match on space-separated groups may have consumed the next word; retry without it.
            last_space = text.rfind(" ", *match.span())
            match = last_space > 0 and regex.match(text, match.start(), last_space)
        if match:
            yield Span(*match.span("value"), pii_type.name), pseudonym
            position = match.end()


def _apply_replacements(text: str, replacements: Mapping[Span, str]) -> str:
    pieces, position = [], 0
    for span in sorted(replacements):
        pieces += [text[position : span.start], replacements[span]]
        position = span.end
    return "".join([*pieces, text[position:]])


def _rewrite_texts(
    docs: DataFrame,
    cipher: FormatPreservingCipher,
    text_col: str,
    pii_types: Sequence[PiiType],
) -> DataFrame:
    def rewrite_batch(column: pa.Array) -> Columns:
        texts = column.cast(pa.binary()).to_pylist()
        spans = [[] for _ in range(len(column))]
        for row, candidate_types in _detect_candidate_kinds(column, pii_types).items():
            result, spans[row] = replace_pii(
                texts[row].decode(errors=_UTF8_ERROR_HANDLER), cipher, candidate_types
            )
            texts[row] = result.encode(errors=_UTF8_ERROR_HANDLER)
        return [
            pa.array(texts, pa.binary()).view(pa.string()),
            list(map(len, spans)),
            spans,
        ]

    spans_type = "array<struct<start: int, end: int, kind: string>>"
    schema = f"{quoted(text_col)} string, n_pseudonyms int, spans {spans_type}"
    return with_computed_columns(docs, text_column(text_col), rewrite_batch, schema)


def _detect_candidate_kinds(
    column: pa.Array, pii_types: Sequence[PiiType]
) -> dict[int, list[PiiType]]:
    """Map row indices to candidate PII types. This fast Arrow prefilter rules out most texts."""

    def find_matching_rows(texts: pa.Array, hint: str) -> np.ndarray:
        return pc.indices_nonzero(pc.match_substring_regex(texts, hint)).to_numpy()

    rows = find_matching_rows(
        column, "|".join(f"(?:{pii_type.hint})" for pii_type in pii_types)
    )
    texts = column.take(rows)
    types_by_row = defaultdict(list)
    for pii_type in pii_types:
        for row in rows[find_matching_rows(texts, pii_type.hint)].tolist():
            types_by_row[row].append(pii_type)
    return types_by_row
