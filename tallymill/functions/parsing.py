"""Strict string parsers that return null where a plain cast would coerce bad input or fail."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIMESTAMP_PATTERN = (
    rf"{ISO_DATE_PATTERN}[T ][0-9]{{2}}:[0-9]{{2}}(?::[0-9]{{2}}(?:\.[0-9]{{1,9}})?)?"
)
_FINITE_NUMBER_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
NUMBER_PATTERN = rf"[+-]?(?:{_FINITE_NUMBER_PATTERN}|(?i:inf|infinity))|(?i:nan)"

_PADDED_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_PATTERNS_BY_TYPE = {
    **dict.fromkeys(["tinyint", "smallint", "int", "bigint"], _PADDED_INTEGER_PATTERN),
    "double": f" *(?:{NUMBER_PATTERN}) *",
    "boolean": "(?i:true|false)",
    "date": ISO_DATE_PATTERN,
    "timestamp_ntz": f"{ISO_TIMESTAMP_PATTERN}|{ISO_DATE_PATTERN}",
}


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. ``$`` would also accept a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_digits(text: Column) -> Column:
    """Check whether the string is non-empty and contains only ASCII digits."""
    return matches_fully(text, "[0-9]+")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an ASCII integer that fits ``data_type``, allowing a sign and surrounding spaces."""
    return F.when(
        matches_fully(text, _PADDED_INTEGER_PATTERN), text.try_cast(data_type)
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return F.when(matches_fully(text, ISO_DATE_PATTERN), text.try_cast("date"))


def parser_for(data_type: str) -> Callable[[Column], Column]:
    """Return the strict parser for ``data_type``, or raise ``ValueError`` if it is unsupported.

    Numbers may be padded with spaces. Decimals must fit without rounding. Dates and timestamps
    must be in ISO format without a time zone, and timestamps keep microsecond precision.
    """
    if data_type == "string":
        return lambda text: text
    if decimal_match := re.fullmatch(r"decimal\([0-9]+, ?([0-9]+)\)", data_type):
        pattern = (
            rf" *[+-]?(?=\.?[0-9])[0-9]*+(?:\.[0-9]{{0,{decimal_match[1]}}}+0*+)? *"
        )
    elif not (pattern := _PATTERNS_BY_TYPE.get(data_type)):
        raise ValueError(f"text cannot be checked against the type {data_type}")
    return lambda text: F.when(matches_fully(text, pattern), text.try_cast(data_type))
