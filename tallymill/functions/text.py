"""String expressions that operate on code points and are independent of the JVM locale."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.binding import nested_literal

_LOOKUP_BUCKETS = 64


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def lower_case(text: Column) -> Column:
    """Lowercase using the root locale's full Unicode case mapping."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def upper_case(text: Column) -> Column:
    """Uppercase using the root locale's full Unicode case mapping, so 'ß' becomes 'SS'."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def words(text: Column) -> Column:
    """Split text on space, tab, CR and LF into an ordered array of non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(r"[^ \t\r\n]+"), 0)


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URL path, preserving plus signs instead of decoding them as spaces."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def replace_and_join(tokens: Column, mapping: Mapping[str, str]) -> Column:
    """Replace the tokens found in ``mapping`` and concatenate the array into one string.

    Map lookups in Spark are linear scans, so the mapping is split into small buckets indexed by
    each token's first code point.
    """
    buckets: list[dict[str, str]] = [{} for _ in range(_LOOKUP_BUCKETS)]
    for token, replacement in mapping.items():
        buckets[ord(token[0]) % _LOOKUP_BUCKETS][token] = replacement
    lookup_table = nested_literal(buckets, "array<map<string,string>>")

    def replace_token(token: Column) -> Column:
        return F.coalesce(
            F.try_element_at(lookup_table[F.ascii(token) % _LOOKUP_BUCKETS], token),
            token,
        )

    return F.array_join(F.transform(tokens, replace_token), "")


def replace_chars(text: Column, mapping: Mapping[str, str]) -> Column:
    """Replace characters using ``mapping`` in a single pass, leaving unmapped ones unchanged.

    Unlike with ``translate``, a replacement may be empty or several characters long.
    """
    if any(len(character) != 1 for character in mapping):
        raise ValueError("every key of a substitution table must be a single character")
    return replace_and_join(F.split(text, ""), mapping)
